"""Language identification with hyperdimensional letter profiles.

Each letter has a fixed random vector of +1 and -1.  Three letters in a row
are bound into one vector by multiplying their vectors, each permuted by its
place; a text is the sum of its trigram vectors and a language the sum of its
texts.  A text gets the language whose profile has the largest cosine.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.textbuf import slices

DIMENSIONS = 1024
_SYMBOLS = 64  # 0 for anything but a letter, 1-26 for a-z, the rest shared by other letters
UNKNOWN = "und"


def _letter_symbol(code: int) -> int:
    c = chr(code)
    if not c.isalpha():
        return 0
    c = c.lower()[0]
    return ord(c) - 96 if "a" <= c <= "z" else 27 + ord(c) % 37


class _Space:
    """Letter vectors and the symbol of every character, made once per process."""

    current: "_Space | None" = None

    def __init__(self):
        rng = np.random.default_rng(20)
        letters = rng.choice(np.array([-1, 1], np.int8), (_SYMBOLS, DIMENSIONS))
        first, second = np.roll(letters, 2, 1), np.roll(letters, 1, 1)
        self.pairs = (first[:, None] * second[None]).reshape(-1, DIMENSIONS)
        self.letters = letters
        self.symbols = np.array([_letter_symbol(c) for c in range(0x3000)], np.int64)

    @classmethod
    def get(cls) -> "_Space":
        cls.current = cls.current or cls()
        return cls.current

    def vectors(self, trigrams: np.ndarray) -> np.ndarray:
        return (self.pairs[trigrams >> 6] * self.letters[trigrams & 63]).astype(np.float32)

    def symbols_of(self, codes: np.ndarray) -> np.ndarray:
        out = self.symbols[np.minimum(codes, len(self.symbols) - 1)]
        beyond = codes >= len(self.symbols)
        if beyond.any():
            distinct, place = np.unique(codes[beyond], return_inverse=True)
            out[beyond] = np.array([_letter_symbol(int(c)) for c in distinct])[place]
        return out


def text_vectors(column: pa.Array):
    """Yield ``(first row, end row, text vectors, has a letter)`` per slice."""
    space = _Space.get()
    for first, end, data, offsets in slices(column, 1 << 20, rows=500):
        n = end - first
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        row = np.repeat(np.arange(n), np.diff(chars))
        symbols = space.symbols_of(codes)
        letters = np.bincount(row, symbols > 0, n) > 0
        # One gap stands for any run of other characters, and one opens and closes each text.
        edge = np.arange(n)
        row, symbols = np.concatenate([edge, row, edge]), np.concatenate([0 * edge, symbols, 0 * edge])
        order = np.argsort(np.concatenate([edge * 3, row[n:-n] * 3 + 1, edge * 3 + 2]), kind="stable")
        row, symbols = row[order], symbols[order]
        keep = np.ones(len(row), bool)
        keep[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0) | (row[1:] != row[:-1])
        row, symbols = row[keep], symbols[keep]
        trigrams = symbols[:-2] << 12 | symbols[1:-1] << 6 | symbols[2:]
        whole = row[:-2] == row[2:]
        trigrams, row = trigrams[whole], row[:-2][whole]
        present = np.flatnonzero(np.bincount(trigrams, minlength=1 << 18))
        place = np.zeros(1 << 18, np.int64)
        place[present] = np.arange(len(present))
        counts = np.bincount(row * len(present) + place[trigrams], minlength=n * len(present))
        counts = counts.reshape(n, len(present)).astype(np.float32)
        yield first, end, counts @ space.vectors(present), letters


def _sums(batches):
    """This task's sum of text vectors per language."""
    sums: dict[str, np.ndarray] = {}
    for b in batches:
        lang = np.array(b.column("lang").to_pylist(), object)
        for first, end, vectors, _ in text_vectors(b.column("text")):
            for name in set(lang[first:end]):
                here = vectors[lang[first:end] == name].sum(0, dtype=np.float64)
                sums[name] = sums.get(name, 0) + here
    yield pa.RecordBatch.from_pydict({"lang": list(sums), "total": [v.tolist() for v in sums.values()]}, pa.schema(
        [("lang", pa.string()), ("total", pa.list_(pa.float64()))]))


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Unit profile per language from all texts with a non-null ``lang``.

    Each task sends one vector per language to the driver.
    """
    known = docs.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    total: dict[str, np.ndarray] = {}
    for r in known.mapInArrow(_sums, "lang string, total array<double>").collect():
        total[r["lang"]] = total.get(r["lang"], 0) + np.array(r["total"])
    return {k: v / np.linalg.norm(v) for k, v in sorted(total.items()) if np.linalg.norm(v)}


def language_of(profiles: dict[str, np.ndarray], text: Column | str) -> Column:
    """Struct of ``lang`` and ``score`` (cosine, 0 to 1) for each text.

    A null text, one without letters, or an empty set of profiles gives
    ``und`` and 0.  On a tie the first language in name order wins.
    """
    names = np.array([*profiles, UNKNOWN], object)
    matrix = np.array(list(profiles.values()), np.float32).reshape(-1, DIMENSIONS)

    @F.arrow_udf("lang string, score double")
    def best(column: pa.Array) -> pa.Array:
        langs, scores = np.full(len(column), UNKNOWN, object), np.zeros(len(column))
        for first, end, vectors, letters in text_vectors(column) if len(matrix) else ():
            cosines = vectors @ matrix.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
            langs[first:end] = names[np.where(letters, cosines.argmax(1), len(matrix))]
            scores[first:end] = np.where(letters, np.clip(cosines.max(1), 0, 1), 0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return best(text)

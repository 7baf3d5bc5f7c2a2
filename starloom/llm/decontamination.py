"""Benchmark passages in training texts, by spaced seeds.

A seed hashes a few words of a short window and ignores the others, so a
passage is found though some of its words were replaced.  Seeds of benchmark
and training texts are joined, and around each hit the two texts are laid side
by side and compared word by word.  Items shorter than an overlap have seeds of
their own length, which miss none of the replacements allowed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored
from starloom.llm.textbuf import LOWER, mix, slices, span_hashes, words
from starloom.operators.joins import lookup_side

# Words of a window that count (1) and that may differ (0).  Whichever two of ``WINDOW`` words
# differ, one of the masks ignores them at one of its places.
MASKS = ("11011011", "11101001011", "111000100111")
# An overlap is this many aligned words, or a whole shorter item, of which this share is equal.
WINDOW = 13
EQUAL = 0.8
FILTER_BITS = 24

# Lower case, and punctuation as white space, so "word." equals "word".
PLAIN = LOWER.copy()
PLAIN[[ord(c) for c in ".,;:!?\"'()[]{}"]] = 0x20


def plain_words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, word hashes, bounds)`` per slice of texts."""
    for first, end, data, offsets in slices(column, 1 << 20):
        plain = PLAIN[data]
        # Capitals from À to Þ; × stays.
        accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
        plain[accented] += 0x20
        starts, ends, bounds = words(plain, offsets)
        yield first, end, span_hashes(plain, starts, ends), bounds


def whole_masks(n: int) -> list[str]:
    """Masks for items of ``n`` words, under ``WINDOW``: whichever words may
    differ, one of the masks ignores them all."""
    differ = n - math.ceil(EQUAL * n)
    quarter = [4 * k // n for k in range(n)]
    return ["".join("0" if q in ignored else "1" for q in quarter) for ignored in combinations(range(4), differ)]


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The seed of ``mask`` at every word at which its window fits."""
    n = len(hashes) - len(mask) + 1
    out = np.full(max(n, 0), int("1" + mask, 2), np.uint64)
    for k, counts in enumerate(mask):
        if counts == "1" and n > 0:
            out = (out ^ hashes[k : k + n]) * np.uint64(0x9FB21C651E98DF25)
            out ^= out >> np.uint64(29)
    return mix(out)


def _row_seeds(hashes: np.ndarray, bounds: np.ndarray, short: Sequence[int] | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(seeds, row, word in the row)`` per mask, windows within one text only.

    Texts get the seeds of whole items of ``short`` lengths at every word;
    without ``short`` the rows are items, and short ones get those of their own length."""
    sizes = np.diff(bounds)
    lengths = np.unique(sizes[(sizes > 0) & (sizes < WINDOW)]).tolist() if short is None else short
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for mask, whole in [(m, False) for m in MASKS] + [(m, True) for n in lengths for m in whole_masks(n)]:
        found = seeds(hashes, mask)
        at = np.flatnonzero(row[: len(found)] == row[len(row) - len(found) :])
        if whole and short is None:
            at = at[sizes[row[at]] == len(mask)]
        yield found[at], row[at], at - bounds[:-1][row[at]]


ITEM = "item long, words binary, seeds array<long>, places array<int>"


def _described(wanted: np.ndarray | None = None, short: Sequence[int] | None = None):
    """Rows of a text's key, word hashes and seeds: all of an item's, or a text's
    in the filter ``wanted``, for short items of ``short`` lengths too; a text
    without any gives no row."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        bits = None if wanted is None else np.unpackbits(wanted).astype(bool)
        for b in batches:
            for first, end, hashes, bounds in plain_words(b.column(1)):
                found = []
                for seed, row, at in _row_seeds(hashes, bounds, short):
                    for shift in () if bits is None else (0, 20, 40):
                        hit = bits[(seed >> np.uint64(shift)).astype(np.int64) & (len(bits) - 1)]
                        seed, row, at = seed[hit], row[hit], at[hit]
                    found.append((seed, row, at))
                seed, row, at = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(row, kind="stable")
                seed, row, at = seed[order], row[order], at[order]
                rows, cuts = np.unique(row, return_index=True)
                ends = np.append(cuts, len(row)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    b.column(0).slice(first, end - first).cast(pa.int64()).take(pa.array(rows)),
                    pa.array([hashes[bounds[r] : bounds[r + 1]].tobytes() for r in rows], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(seed.view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(at.astype(np.int32)))],
                    ["item", "words", "seeds", "places"])

    return run


def _filter(found: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with three bits of every seed."""
    low = (1 << FILTER_BITS) - 1
    bits = F.array(*[F.shiftrightunsigned("seed", k).bitwiseAND(low).cast("int") for k in (0, 20, 40)])
    at = found.select(F.explode(bits).alias("bit")).distinct().toArrow()["bit"].to_numpy()
    out = np.zeros(1 << FILTER_BITS, bool)
    out[at] = True
    return np.packbits(out)


def _overlaps(batches) -> Iterator[pa.RecordBatch]:
    """Compare text and item along each of their diagonals."""
    for b in batches:
        out = []
        columns = [b.column(c).to_pylist() for c in ("key", "item", "shifts", "text_words", "item_words")]
        for key, item, shifts, text, passage in zip(*columns):
            text, passage = np.frombuffer(text, np.uint64), np.frombuffer(passage, np.uint64)
            size = min(WINDOW, len(passage))
            for shift in shifts:
                first, end = max(0, -shift), min(len(passage), len(text) - shift)
                if end - first < size:
                    continue
                equal = text[first + shift : end + shift] == passage[first:end]
                sums = np.concatenate([[0], np.cumsum(equal)])
                good = np.flatnonzero(sums[size:] - sums[:-size] >= EQUAL * size)
                if len(good):
                    a, z = int(good[0]), int(good[-1]) + size
                    out.append((key, item, first + shift + a, z - a, int(sums[z] - sums[a])))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in out], pa.int64()) for k in range(5)], ["key", "item", "start", "n_words", "n_equal"])


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per text and benchmark item that overlap: ``key``, ``item``,
    ``start_word`` (from 0), ``n_words`` and ``n_equal`` of the longest overlap.

    Texts and items without words overlap with nothing.  Rows with a null key are left out.  Equal texts, and equal
    items, each get their own rows.
    """
    items = benchmark.where(F.col(item).isNotNull()).select(F.col(item).cast("long"), item_text)
    items = stored(items.mapInArrow(_described(), ITEM), "benchmark-items")
    own = items.select("item", F.explode(F.arrays_zip("seeds", "places")).alias("s"))
    own = own.select("item", F.col("s.seeds").alias("seed"), F.col("s.places").alias("item_place"))
    size = F.octet_length("words") / 8
    short = sorted(int(r[0]) for r in items.where(size < WINDOW).select(size).distinct().collect())
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text)
    texts = stored(texts.mapInArrow(_described(_filter(own), short), ITEM), "benchmark-texts").withColumnRenamed("item", "key")
    hits = texts.select("key", F.explode(F.arrays_zip("seeds", "places")).alias("s"))
    hits = hits.select("key", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place")).join(lookup_side(own), "seed")
    # One row per text and item, so a text's words are sent once however often a short item's seeds occur in it.
    hits = hits.groupBy("key", "item").agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts"))
    pairs = hits.join(texts.select("key", F.col("words").alias("text_words")), "key")
    pairs = pairs.join(lookup_side(items.select("item", F.col("words").alias("item_words"))), "item")
    found = pairs.select("key", "item", "shifts", "text_words", "item_words").mapInArrow(
        _overlaps, "key long, item long, start long, n_words long, n_equal long")
    best = found.groupBy("key", "item").agg(F.max(F.struct("n_words", "n_equal", (-F.col("start")).alias("s"))).alias("m"))
    return best.select(F.col("key").alias(key), F.col("item").alias(item), (-F.col("m.s")).alias("start_word"), "m.n_words", "m.n_equal")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", least_words: int = 5) -> DataFrame:
    """``docs`` without the texts that overlap with a benchmark item in at least
    ``least_words`` words; shorter items occur anywhere.  Rows with a null key stay."""
    overlaps = benchmark_overlaps(docs, benchmark, key).where(F.col("n_words") >= least_words)
    found = stored(overlaps.select(F.col(key).alias("_c")).distinct(), "benchmark-drop")
    return docs.join(lookup_side(found), F.col(key) == F.col("_c"), "left_anti")

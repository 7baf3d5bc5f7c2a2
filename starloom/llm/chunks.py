"""Subword ids through a table of distinct chunks.

When no subword may cross from a word into the white space after it, a text's
ids are those of its chunks (white space, then a word) put end to end.  Each
distinct chunk is segmented once and its ids are joined back by position.
Frequent chunks stay in the table for the texts that follow.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

import numpy as np

from starloom.llm.textbuf import span_hashes


def chunk_starts(data: np.ndarray, offsets: np.ndarray, gaps: str) -> np.ndarray:
    """Where chunks start: at each text, and at each first of a run of the
    characters ``gaps``, of which no two runs touch."""
    single = np.zeros(256, bool)
    single[[ord(c) for c in gaps if ord(c) < 128]] = True
    opens = single[data]
    closes = opens.copy()
    for c in {c.encode()[0] for c in gaps if ord(c) > 127}:
        at = np.flatnonzero(data == c)
        for char in (g.encode() for g in gaps):
            if char[0] == c and len(at):
                hit = at[at + len(char) <= len(data)]
                for k, byte in enumerate(char):
                    hit = hit[data[hit + k] == byte]
                opens[hit] = True
                closes[hit + len(char) - 1] = True
    opens[1:] &= ~closes[:-1]
    texts = offsets[:-1][np.diff(offsets) > 0]
    opens[texts] = True
    return np.flatnonzero(opens)


class ChunkTable:
    """Ids of texts.  ``encode`` maps a chunk, and whether it opens its text, to
    ids; after each call at most ``keep`` chunks stay, those met first.

    Chunks are told apart by 64-bit hashes.
    """

    def __init__(self, gaps: str, encode: Callable[[str, bool], bytes], keep: int = 500_000):
        self._gaps = gaps
        self._encode = encode
        self._keep = keep
        self._table: dict[int, bytes] = {}

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The unsigned 32-bit ids of all texts end to end, and their offsets."""
        starts = chunk_starts(data, offsets, self._gaps)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        opening = np.isin(starts, offsets[:-1], kind="sort")
        hashes = span_hashes(data, starts, ends) + opening.astype(np.uint64)
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        names = distinct.tolist()
        codes = list(map(self._table.get, names))
        flat = data.tobytes()
        for i, code in enumerate(codes):
            if code is None:
                k = first[i]
                chunk = flat[starts[k] : ends[k]].decode()
                codes[i] = self._table[names[i]] = self._encode(chunk, bool(opening[k]))
        if len(self._table) > self._keep * 1.2:
            self._table = dict(islice(self._table.items(), self._keep))
        lengths = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        stored = np.frombuffer(b"".join(codes), np.uint32)
        size = lengths[place]
        sums = np.concatenate([[0], np.cumsum(size)])
        # Token j of a chunk's place in the text is token j of its stored ids.
        shift = (np.cumsum(lengths) - lengths)[place] - sums[:-1]
        return stored[np.arange(sums[-1]) + np.repeat(shift, size)], sums[np.searchsorted(starts, offsets)]

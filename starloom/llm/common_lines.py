"""Removal of lines that many documents have.

Lines are compared by the hash of their key: the line in lower case, without
white space at either end.  One small row per line is dealt to tasks in ranges
of hash, document and line number, so a line that fills a third of the corpus
is spread over many tasks.  Each task streams through its rows and finds the
lines that enough documents have; lines at the ends of a range are settled
with its neighbours.  What comes back is no text but a compressed bitmap per
document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from starloom.llm.storage import stored
from starloom.llm.textbuf import IS_SPACE, LOWER, slices, span_hashes

LINE = "hash long, key long, copy int, line int"


def line_keys(data: np.ndarray, offsets: np.ndarray, least_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, line, hash)`` of the lines whose key has at least ``least_chars``
    characters; lines are numbered from 0 in each text."""
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]), kind="stable")
    ends = np.sort(np.concatenate([feeds, offsets[1:]]), kind="stable")
    bounds = np.searchsorted(feeds, offsets) + np.arange(len(offsets))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    solid = np.flatnonzero(~IS_SPACE[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    kept = np.flatnonzero(last > first)
    start, end = solid[first[kept]], solid[last[kept] - 1] + 1
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    enough = chars[end] - chars[start] >= least_chars
    kept, start, end = kept[enough], start[enough], end[enough]
    return row[kept], kept - bounds[row[kept]], span_hashes(LOWER[data], start, end)


def _lines(least_chars: int):
    def run(batches) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, _, data, offsets in slices(b.column(2), 1 << 19):
                row, line, hashes = line_keys(data, offsets, least_chars)
                at = pa.array(first + row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), b.column(0).take(at), b.column(1).take(at), pa.array(line.astype(np.int32))],
                    ["hash", "key", "copy", "line"])

    return run


def _shared(least_docs: int, keep_first: bool):
    """Of rows in order of hash, key and line: those to drop, with a null hash,
    and those of a range's first and last hash that the ranges beside it decide on."""

    def batch(rows: list[np.ndarray], at: np.ndarray, settled: bool) -> pa.RecordBatch:
        columns = [pa.array(r[at]) for r in rows]
        if settled:
            columns[0] = pa.nulls(len(at), pa.int64())
        return pa.RecordBatch.from_arrays(columns, ["hash", "key", "copy", "line"])

    def run(batches) -> Iterator[pa.RecordBatch]:
        # Rows of the last hash, from its first ``least_docs`` documents.
        held = [np.zeros(0, t) for t in (np.int64, np.int64, np.int32, np.int32)]
        first_hash = None
        for b in chain(batches, [None]):
            rows = held if b is None else [np.concatenate([h, b.column(i).to_numpy()]) for i, h in enumerate(held)]
            hashes, keys = rows[:2]
            if not len(hashes):
                continue
            first_hash = hashes[0] if first_hash is None else first_hash
            opens = np.append(True, hashes[1:] != hashes[:-1])
            cuts = np.flatnonzero(opens)
            size = np.diff(np.append(cuts, len(hashes)))
            docs = np.cumsum(opens | np.append(True, keys[1:] != keys[:-1]))
            before = docs - np.repeat(docs[cuts], size)
            many = np.repeat(np.maximum.reduceat(before, cuts) + 1 >= least_docs, size)
            late = before >= least_docs
            last = hashes == hashes[-1]
            edge = (hashes == first_hash) | last
            yield batch(rows, np.flatnonzero(late | (many & ~edge & ~(opens & keep_first))), True)
            yield batch(rows, np.flatnonzero(~late & edge & (~last if b is not None else True)), False)
            held = [r[last & ~late] for r in rows]

    return run


@F.arrow_udf(BinaryType())
def _bitmap(lines: pa.Array) -> pa.Array:
    ends, flat = lines.offsets.to_numpy(), lines.values.to_numpy(zero_copy_only=False)
    out = []
    for a, z in zip(ends[:-1], ends[1:]):
        keep = np.ones((int(flat[a:z].max()) // 8 + 1) * 8, bool)  # whole bytes
        keep[flat[a:z]] = False
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(out, pa.binary())


def kept_lines(bitmap: bytes, count: int) -> np.ndarray:
    """Which of a text's ``count`` lines its bitmap keeps; those past its end stay."""
    keep = np.ones(count, bool)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:count]
    keep[: len(bits)] = bits
    return keep


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows of one key with different texts are told apart by ``copy``."""
    return docs.select(F.col(key).cast("long").alias("key"), F.hash(text).alias("copy"), F.col(text).alias("text"))


def keep_bitmaps(
    docs: DataFrame, least_docs: int = 10, keep_first: bool = False, least_chars: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``copy``, ``n_dropped`` and ``bitmap`` of the documents that lose lines.

    A line goes if at least ``least_docs`` documents have its key and that has at
    least ``least_chars`` characters; with ``keep_first`` the first one, in
    order of ``key`` and line number, stays.  Rows with equal ``key`` count as one
    document, rows with a null one as none.
    """
    lines = _keyed(docs, key, text).where("key is not null").mapInArrow(_lines(least_chars), LINE)
    order = ["hash", "key", "copy", "line"]
    dealt = stored(lines, "line-keys").repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(dealt.mapInArrow(_shared(least_docs, keep_first), LINE), "line-drops")
    # At most two hashes per task are open, each with the lines of ``least_docs`` documents.
    line = F.struct("key", "copy", "line")
    open_rows = found.where("hash is not null")
    many = open_rows.groupBy(F.col("hash").alias("_h")).agg(F.count_distinct("key").alias("docs"), F.min(line).alias("first"))
    closed = open_rows.join(many.where(F.col("docs") >= least_docs), F.col("hash") == F.col("_h"))
    if keep_first:
        closed = closed.where(line != F.col("first"))
    drops = found.where("hash is null").select("key", "copy", "line").union(closed.select("key", "copy", "line"))
    drops = drops.groupBy("key", "copy").agg(F.collect_set("line").alias("lines"))
    return drops.select("key", "copy", F.size("lines").cast("long").alias("n_dropped"), _bitmap("lines").alias("bitmap"))


@F.arrow_udf(StringType())
def _cut(text: pa.Array, bitmap: pa.Array) -> pa.Array:
    if bitmap.null_count == len(bitmap):
        return text
    out = []
    for t, b in zip(text, bitmap):
        if b.is_valid and t.is_valid:
            lines = t.as_py().split("\n")
            out.append("\n".join(lines[i] for i in np.flatnonzero(kept_lines(b.as_py(), len(lines)))))
        else:
            out.append(t.as_py())
    return pa.array(out, pa.string())


def drop_common_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", **rules) -> DataFrame:
    """``docs`` without the lines that ``keep_bitmaps`` drops under ``rules``, and
    with ``n_dropped``, their number.  Other lines and all other columns stay as they
    are; null texts stay null."""
    marks = stored(keep_bitmaps(docs, key=key, text=text, **rules), "line-bitmaps")
    marks = marks.select(F.struct("key", "copy").alias("_line_owner"), F.col("n_dropped").alias("_line_drops"), F.col("bitmap").alias("_line_bits"))
    owner = F.struct(F.col(key).cast("long").alias("key"), F.hash(text).alias("copy"))
    # Bitmaps grow with the corpus, so they are never broadcast.
    rows = docs.join(marks.hint("merge"), owner == F.col("_line_owner"), "left")
    others = [c for c in docs.columns if c != "n_dropped"]
    return rows.withColumn(text, _cut(text, "_line_bits")).select(*others, F.coalesce("_line_drops", F.lit(0)).alias("n_dropped"))

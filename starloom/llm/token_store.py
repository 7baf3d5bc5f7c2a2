"""Token ids on disk as directly addressable codes.

A token file is a Parquet dataset with one row per segment (about a million
tokens of whole documents).  A segment stores its ids as byte levels: level 0
has the lowest byte of every id, and a bitmap marks the ids that go on; level 1
has the next byte of just those, again with a bitmap, and so forth.  A rank
directory counts the marks before every 512th bit, so token ``i`` is found by
one look-up per level, without decoding what comes before it.

Columns of a segment: ``part`` and ``seq`` (its place in the dataset),
``first`` (tokens of the same part before it), ``n_tokens``, ``keys`` and
``ends`` (the documents' keys and the offsets at which they end), ``levels``,
``marks`` and ``ranks`` (one binary value per level).
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.chunks import ChunkTable
from starloom.llm.textbuf import slices

STRIDE = 512
SEGMENT_TOKENS = 1 << 20
SCHEMA = pa.schema([
    ("part", pa.int32()), ("seq", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
    ("keys", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
    ("levels", pa.list_(pa.binary())), ("marks", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary())),
])
DDL = ("part int, seq int, first long, n_tokens long, keys array<long>, ends array<long>, "
       "levels array<binary>, marks array<binary>, ranks array<binary>")


def pack(ids: np.ndarray) -> dict[str, list[bytes]]:
    """Byte levels, continuation bitmaps and rank directories of ``ids``."""
    out: dict[str, list[bytes]] = {"levels": [], "marks": [], "ranks": []}
    while True:
        rest = ids >> 8
        more = rest > 0
        out["levels"].append(ids.astype(np.uint8).tobytes())
        out["marks"].append(np.packbits(more, bitorder="little").tobytes())
        counts = np.add.reduceat(more, np.arange(0, len(more), STRIDE), dtype=np.uint32) if len(more) else np.zeros(0)
        out["ranks"].append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes())
        if not more.any():
            return out
        ids = rest[more]


class Segment:
    """Random access to the tokens of one stored segment."""

    def __init__(self, levels: list[bytes], marks: list[bytes], ranks: list[bytes]):
        self.levels = [np.frombuffer(x, np.uint8) for x in levels]
        self.marks = [np.frombuffer(x, np.uint8) for x in marks]
        self.ranks = [np.frombuffer(x, "<u4") for x in ranks]

    def _rank(self, level: int, i: int) -> int:
        """Marks before position ``i``."""
        block = i // STRIDE
        own = np.unpackbits(self.marks[level][block * STRIDE // 8 : (i + 7) // 8], bitorder="little")
        return int(self.ranks[level][block]) + int(own[: i - block * STRIDE].sum())

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids of tokens ``start`` to ``stop - 1``."""
        out = np.zeros(stop - start, np.uint32)
        where = np.arange(stop - start)
        for level, codes in enumerate(self.levels):
            out[where] |= codes[start:stop].astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(self.marks[level][start // 8 : (stop + 7) // 8], bitorder="little")
            more = bits[start % 8 : start % 8 + stop - start].astype(bool)
            if not more.any():
                break
            start = self._rank(level, start)
            where = where[more]
            stop = start + len(where)
        return out

    def token(self, i: int) -> int:
        """The id of token ``i``."""
        return int(self.tokens(i, i + 1)[0])


# White space as Unicode has it.  A byte-level subword never ends a word and
# goes on into the white space after it.
_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


@lru_cache(maxsize=2)
def _table(tokenizer_json: str) -> ChunkTable:
    """Codes by the tokenizers library.  The model is asked directly for Latin
    words, which the library would hand to it whole anyway."""
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenize = tokenizer.model.tokenize
    spelled = ByteLevel(add_prefix_space=False, use_regex=False)
    blank = spelled.pre_tokenize_str(" ")[0][0]
    letters = {i: spelled.pre_tokenize_str(chr(i))[0][0] for i in range(0x80, 0x250)}

    def whole(chunk: str) -> bytes:
        return array("I", tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()

    ends = {c: whole(c) for c in ".,"}

    def encode(chunk: str, opening: bool) -> bytes:
        # A full stop or comma after a letter is a subword of its own.
        end = ends.get(chunk[-1])
        word = chunk[:-1] if end else chunk
        body = word[1:] if word[:1] == " " else word
        if not body.isalpha() or max(body) > "\u024f":
            return whole(chunk)
        if not body.isascii():
            body = body.translate(letters)
        if word[0] == " ":
            body = blank + body
        ids = array("I", [t.id for t in tokenize(body)]).tobytes()
        return ids + end if end else ids

    return ChunkTable(_SPACE, encode)


def _segments(tokenizer_json: str, end_id: int):
    def run(batches) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table, part = _table(tokenizer_json), TaskContext.get().partitionId()
        keys, ids, sizes, held, seq, first = [], [], [], 0, 0, 0

        def segment() -> pa.RecordBatch:
            tokens = np.concatenate(ids)
            row = {"part": part, "seq": seq, "first": first, "n_tokens": len(tokens), "keys": keys,
                   "ends": np.cumsum(np.concatenate(sizes)).tolist(), **pack(tokens)}
            return pa.RecordBatch.from_pylist([row], SCHEMA)

        for b in batches:
            names = b.column(0).to_pylist()
            for i, j, data, offsets in slices(b.column(1), 1 << 19):
                found, bounds = table.ids(data, offsets)
                keys += names[i:j]
                ids.append(np.insert(found, bounds[1:], np.uint32(end_id)))
                sizes.append(np.diff(bounds) + 1)
                held += len(ids[-1])
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    keys, ids, sizes, held, seq, first = [], [], [], 0, seq + 1, first + held
        if keys:
            yield segment()

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write a token file at ``path``, in ascending order
    of ``key``; ``end_id`` follows each text.

    Null texts count as empty, null keys come first, and equal keys keep no
    particular order.  Texts are dealt to tasks in ranges of the key.
    """
    ranged = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    ranged.mapInArrow(_segments(tokenizer_json, end_id), DDL).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``key``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (unsigned 32-bit little-endian)."""
    rows = spark.read.parquet(path)
    # One row per part of the file.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    parts = parts.select(F.col("part").alias("_p"), (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_before"))
    rows = rows.join(F.broadcast(parts), F.col("part") == F.col("_p"))
    fields = [("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]

    def documents(batches) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in range(len(b)):
                before, keys, ends, *stored = (b.column(i)[row].as_py() for i in range(6))
                segment = Segment(*stored)
                starts = [0, *ends[:-1]]
                for i in range(0, len(keys), 1000):
                    spans = list(zip(starts[i : i + 1000], ends[i : i + 1000]))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[i : i + 1000], pa.int64()), pa.array([before + a for a, _ in spans], pa.int64()),
                        pa.array([z - a for a, z in spans], pa.int64()),
                        pa.array([segment.tokens(a, z).astype("<u4").tobytes() for a, z in spans], pa.binary()),
                    ], schema=pa.schema(fields))

    columns = [(F.col("_before") + F.col("first")).alias("before"), "keys", "ends", "levels", "marks", "ranks"]
    return rows.select(*columns).mapInArrow(documents, "key long, start long, n_tokens long, ids binary")

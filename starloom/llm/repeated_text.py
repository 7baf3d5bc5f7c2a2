"""Removal of text that repeats an earlier document, by sorted suffixes.

Every string of ``LENGTH`` bytes is judged: it goes if it also starts in a
document of smaller key.  Sorting all suffixes of a corpus would move fifty
times its size, so a string is looked up through one of its own places: the
start of its ``LEAD`` bytes of smallest hash, which equal strings share.

1. Leads that only one document has are dropped; what is left is mostly
   repeated text.
2. The strings around one lead form a stretch.  Of equal stretches only the
   earliest document's is looked at further.
3. Stretches are dealt to tasks in ranges of their lead's bytes, from sampled
   splitters.  Each task sorts the suffixes in them by multikey quicksort,
   eight bytes at a time, and gives each run of equal strings its earliest
   document.  A run that goes on in the next batch is carried across.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from starloom.llm.components import KEYED, keyed_batches, rows_with_shared_keys
from starloom.llm.storage import stored
from starloom.llm.textbuf import rolling_hashes, slices, span_hashes
from starloom.operators.joins import lookup_side

LENGTH = 50
LEAD = 20
# About how many stretches a task sorts at once, and from how many a lead's strings are dealt out singly.
SORTED = 20_000


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(row, first, last, lead, hash)`` of each stretch: the strings that start
    at ``first`` to ``last`` share the lead at ``lead``."""
    size = len(data)
    none = np.zeros(0, np.int64)
    if size < LENGTH:
        return none, none, none, none, none.astype(np.uint64)
    hashes = rolling_hashes(data, LEAD)
    # The smallest hash of a window, the leftmost of equal ones.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span, wide = 1, LENGTH - LEAD + 1
    while span * 2 <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (wide - span)], least[wide - span :])
    lead = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(lead)]
    whole = np.flatnonzero(np.arange(LENGTH, LENGTH + len(lead)) <= offsets[1:][row])
    if not len(whole):
        return none, none, none, none, none.astype(np.uint64)
    row, lead = row[whole], lead[whole]
    opens = np.concatenate([[True], (lead[1:] != lead[:-1]) | (row[1:] != row[:-1])])
    closes = np.append(opens[1:], True)
    return row[opens], whole[opens], whole[closes], lead[opens], hashes[lead[opens]]


def _leads(batches) -> Iterator[pa.RecordBatch]:
    def parts():
        for b in batches:
            keys = b.column(0).to_numpy(zero_copy_only=False)
            for first, _, data, offsets in slices(b.column(1), 1 << 19):
                row, *_, hashes = stretches(data, offsets)
                yield hashes, keys[first + row].view(np.uint64), np.zeros(len(row), np.int32)

    return keyed_batches(parts())


def follows(start: np.ndarray, last: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Which spans begin right after the one before them, both having the same non-zero ``of``."""
    out = np.zeros(len(start), bool)
    out[1:] = (start[1:] == last[:-1] + 1) & (of[1:] == of[:-1]) & (of[1:] != 0)
    return out


STRETCH = "id long, key long, start int, last int, lead int, text binary"


def _marked_stretches(batches) -> Iterator[pa.RecordBatch]:
    """The stretches of marked leads.  Those that an earlier document of the same
    batch has too come without their text, neighbours as one."""
    for b in batches:
        keys = b.column(0).to_numpy(zero_copy_only=False)
        ends = b.column(2).offsets.to_numpy()
        marks = b.column(2).values.to_numpy(zero_copy_only=False).view(np.uint32).astype(np.uint64)
        parts = []
        for first, end, data, offsets in slices(b.column(1), 1 << 19):
            row, start, last, lead, hashes = stretches(data, offsets)
            owner = np.repeat(np.arange(end - first), np.diff(ends[first : end + 1])).astype(np.uint64)
            mine = marks[ends[first] : ends[end]] | owner << np.uint64(32)
            hit = np.isin(hashes & np.uint64(0xFFFFFFFF) | row.astype(np.uint64) << np.uint64(32), mine)
            row, start, last, lead = row[hit], start[hit], last[hit], lead[hit]
            ids = span_hashes(data, start, last + LENGTH) + (lead - start).astype(np.uint64)
            parts.append((ids, keys[first + row], start, last, lead - start, offsets[row], data))
        if not parts:
            continue
        ids, key = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        order = np.lexsort((key, ids))
        again = np.zeros(len(ids), bool)
        opens = np.concatenate([[True], ids[order[1:]] != ids[order[:-1]]])[: len(ids)]
        earliest = key[order][np.maximum.accumulate(np.where(opens, np.arange(len(ids)), 0))]
        again[order] = key[order] != earliest
        done = 0
        for ids, key, start, last, lead, begin, data in parts:
            flat, known = data.tobytes(), again[done : done + len(ids)]
            done += len(ids)
            opens = ~follows(start, last, known)
            ids, key, start, lead, begin, known = (x[opens] for x in (ids, key, start, lead, begin, known))
            last = last[np.append(opens[1:], True)] if len(last) else last
            texts = [None if k else flat[s : e + LENGTH] for k, s, e in zip(known, start, last)]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids.view(np.int64)), pa.array(key), pa.array((start - begin).astype(np.int32)),
                pa.array((last - begin).astype(np.int32)), pa.array(lead.astype(np.int32)),
                pa.array(texts, pa.binary())], ["id", "key", "start", "last", "lead", "text"])


def _first_owners(batches) -> Iterator[pa.RecordBatch]:
    """Of equal stretches, sorted by key: keep the text of the first document's
    first, and take it from the later documents' ones."""
    ident, owner = None, None
    for b in batches:
        ids, keys = b.column("id").to_numpy(), b.column("key").to_numpy()
        opens = np.concatenate([[ident is None or ids[0] != ident], ids[1:] != ids[:-1]]) if len(ids) else np.zeros(0, bool)
        at = np.maximum.accumulate(np.where(opens, np.arange(len(ids)), -1))
        owners = np.where(at >= 0, keys[np.maximum(at, 0)], owner if owner is not None else 0)
        if len(ids):
            ident, owner = ids[-1], owners[-1]
        text = pc.if_else(pa.array(keys == owners), b.column("text"), pa.scalar(None, pa.binary()))
        yield pa.RecordBatch.from_arrays([*(b.column(i) for i in range(5)), text], b.schema.names)


def equal_runs(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort of rows of bytes, eight at a time.

    Only rows that are still equal go on to the next bytes.  Returns the rows
    that equal another one, and the number of each one's run, ascending.
    """
    wide = np.zeros((len(texts), -(-texts.shape[1] // 8) * 8), np.uint8)
    wide[:, : texts.shape[1]] = texts
    letters = wide.view(">u8").astype(np.uint64)
    rows, run = np.arange(len(texts)), np.zeros(len(texts), np.int64)
    for letter in letters.T:
        order = np.lexsort((letter[rows], run))
        rows, run = rows[order], run[order]
        value = letter[rows]
        run = np.cumsum(np.concatenate([[False], (run[1:] != run[:-1]) | (value[1:] != value[:-1])])) if len(rows) else run
        tied = np.bincount(run)[run] > 1 if len(run) else np.zeros(0, bool)
        rows, run = rows[tied], run[tied]
    return rows, run


def _earlier_strings(key: np.ndarray, start: np.ndarray, last: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
    """Spans of the given stretches' strings that a smaller key's stretch holds."""
    count = last - start + 1
    stretch = np.repeat(np.arange(len(key)), count)
    step = np.arange(len(stretch)) - np.repeat(np.cumsum(count) - count, count)
    flat = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begin = (np.cumsum(sizes) - sizes)[stretch] + step
    rows, run = equal_runs(np.lib.stride_tricks.sliding_window_view(flat, LENGTH)[begin])
    spans = np.zeros(0, np.int64)
    if len(rows):
        cuts = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
        owner = np.minimum.reduceat(key[stretch[rows]], cuts)
        later = key[stretch[rows]] > np.repeat(owner, np.diff(np.append(cuts, len(run))))
        spans = np.sort(rows[later])
    opens = np.ones(len(spans), bool)
    opens[1:] = (np.diff(spans) != 1) | (np.diff(stretch[spans]) != 0)
    first, final = spans[opens], spans[np.append(opens[1:], True)] if len(spans) else spans
    at = stretch[first]
    return pa.RecordBatch.from_arrays([
        pa.array(key[at]), pa.array((start[at] + step[first]).astype(np.int32)),
        pa.array((start[at] + step[final]).astype(np.int32))], ["key", "start", "last"])


def _sort_suffixes(batches) -> Iterator[pa.RecordBatch]:
    held = None  # rows that wait for the rest of their lead
    for b in batches:
        t = pa.Table.from_batches([b] if held is None else [*held.to_batches(), b])
        if len(t) < SORTED:
            held = t
            continue
        leads = np.array(t["leading"].to_pylist(), object)
        cut = len(t) - int((leads == leads[-1]).sum())
        if cut:
            yield from _judge(t.slice(0, cut), leads[:cut])
            held = t.slice(cut)
        else:  # one string, dealt out singly: its first document speaks for the rest
            yield from _judge(t, leads)
            held = t.slice(0, 1)
    if held is not None:
        yield from _judge(held, np.array(held["leading"].to_pylist(), object))


def _judge(t: pa.Table, leads: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Judge the stretches whose lead others share."""
    same = leads[1:] == leads[:-1]
    rivals = np.concatenate([[False], same]) | np.append(same, False)
    t = t.filter(pa.array(rivals[: len(t)]))
    if len(t):
        yield _earlier_strings(*(t[c].to_numpy() for c in ("key", "start", "last")), t["text"].to_pylist())


@F.arrow_udf(ArrayType(IntegerType()))
def _joined(spans: pa.Array) -> pa.Array:
    """Sorted spans with neighbours joined."""
    ends = spans.offsets.to_numpy().astype(np.int64)
    flat = spans.values.to_numpy(zero_copy_only=False)[ends[0] : ends[-1]]
    ends = (ends - ends[0]) // 2
    start, last = flat[::2], flat[1::2]
    opens = ~follows(start, last, np.repeat(np.arange(1, len(ends)), np.diff(ends)))
    closes = np.append(opens[1:], True)[: len(last)]
    kept = np.concatenate([[0], np.cumsum(opens)])[ends]
    pairs = np.stack([start[opens], last[closes]], axis=1).ravel()
    return pa.ListArray.from_arrays(pa.array((2 * kept).astype(np.int32)), pa.array(pairs, pa.int32()))


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans``: where the strings start that also start in a text
    of smaller key, as flat pairs of first and last start (bytes from 0)."""
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    shared = rows_with_shared_keys(docs.mapInArrow(_leads, KEYED))
    # 32 bits of a lead's hash will do to mark it: one marked by chance is judged like the others.
    marks = stored(shared.groupBy(F.col("node").alias("_k")).agg(
        F.collect_set(F.shiftright(F.shiftleft("key", 32), 32).cast("int")).alias("marks")), "repeat-marks")
    marked = docs.join(_sized(marks, "marks"), F.col("key") == F.col("_k")).select("key", "text", "marks")
    place = F.when(F.col("text").isNull(), F.xxhash64("key", "start")).otherwise(F.col("id"))
    found = marked.mapInArrow(_marked_stretches, STRETCH).repartition(place).sortWithinPartitions("id", "key")
    found = stored(found.mapInArrow(_first_owners, STRETCH), "repeat-stretches")
    # A lead with very many different stretches is dealt out string by string.
    lead = F.substring("text", F.col("lead") + 1, F.lit(LEAD))
    firsts = found.where("text is not null").withColumn("leading", lead)
    often = firsts.groupBy(F.col("leading").alias("_o")).agg(F.count("*").alias("c")).where(F.col("c") >= SORTED).select("_o")
    firsts = firsts.join(lookup_side(stored(often, "repeat-often")), F.col("leading") == F.col("_o"), "left")
    single = F.transform(F.sequence("start", "last"), lambda i: F.struct(
        i.alias("start"), i.alias("last"), F.substring(F.col("text"), i - F.col("start") + 1, F.lit(LENGTH)).alias("text")))
    whole = F.array(F.struct("start", "last", "text"))
    firsts = firsts.select("key", "leading", F.col("_o").isNotNull().alias("hot"), F.explode(F.when(F.col("_o").isNull(), whole).otherwise(single)).alias("s"))
    firsts = firsts.select("key", F.when(F.col("hot"), F.col("s.text")).otherwise(F.col("leading")).alias("leading"), "s.*")
    ranged = firsts.repartitionByRange("leading").sortWithinPartitions("leading", "key")
    judged = ranged.mapInArrow(_sort_suffixes, "key long, start int, last int")
    spans = found.where("text is null").select("key", "start", "last").union(judged)
    spans = spans.groupBy("key").agg(F.flatten(F.sort_array(F.collect_list(F.array("start", "last")))).alias("spans"))
    return spans.select("key", _joined("spans").alias("spans"))


def _sized(side: DataFrame, numbers: str, most: int = 16_000_000) -> DataFrame:
    """``side`` marked for broadcast when its arrays hold at most ``most`` integers in all."""
    total = side.agg(F.sum(F.size(numbers) + 4)).first()[0] or 0
    return F.broadcast(side) if total <= most else side


def removed_bytes(spans: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` bytes the strings starting in ``spans`` cover."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, spans[::2], 1)
    np.add.at(steps, spans[1::2] + LENGTH, -1)
    return np.cumsum(steps)[:-1] > 0


@F.arrow_udf(StructType([StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())]))
def _without(text: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed, runs = [], [], []
    ends, values = spans.offsets.to_numpy(), spans.values.to_numpy(zero_copy_only=False)
    for i, t in enumerate(text):
        data = (t.as_py() or "").encode()
        gone = np.zeros(len(data), bool)
        if ends[i + 1] > ends[i]:
            gone = removed_bytes(values[ends[i] : ends[i + 1]], len(data))
            data = np.frombuffer(data, np.uint8)[~gone].tobytes()
        kept.append(data)
        removed.append(int(gone.sum()))
        runs.append(int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum()))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                      ["kept", "n_removed", "n_spans"])


@F.arrow_udf(StringType())
def _whole_characters(text: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for t, s in zip(text, spans):
        if not len(s):
            out.append(t.as_py())
            continue
        data = np.frombuffer(t.as_py().encode(), np.uint8)
        gone = removed_bytes(np.array(s.as_py()), len(data))
        # A character goes if all of its bytes go.
        char = np.cumsum((data & 0xC0) != 0x80) - 1
        out.append(data[(np.bincount(char, ~gone) > 0)[char]].tobytes().decode())
    return pa.array(out, pa.string())


def _with_spans(docs: DataFrame, key: str, text: str) -> DataFrame:
    spans = stored(repeated_spans(docs, key, text), "repeat-spans").toDF("_repeat_owner", "_repeat_spans")
    return docs.join(_sized(spans, "_repeat_spans"), F.col(key) == F.col("_repeat_owner"), "left").drop("_repeat_owner")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``kept`` (the remaining bytes), ``n_removed`` and
    ``n_spans`` (runs of removed bytes) of every row.

    Null texts count as empty.  Rows with a null key, and the row of smallest
    key among those that share a string, keep all of it; equal keys don't
    judge each other.
    """
    rows = _with_spans(docs.select(key, text), key, text)
    none = F.array().cast("array<int>")
    rows = rows.select(key, F.octet_length(F.coalesce(text, F.lit(""))).cast("long").alias("n_bytes"), _without(F.col(text), F.coalesce("_repeat_spans", none)).alias("r"))
    return rows.select(key, "n_bytes", "r.*")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated text cut out, in whole characters; texts without
    repeats, and all other columns, stay as they are."""
    rows = _with_spans(docs, key, text)
    cut = _whole_characters(F.col(text), F.coalesce("_repeat_spans", F.array().cast("array<int>")))
    return rows.withColumn(text, cut).select(*docs.columns)

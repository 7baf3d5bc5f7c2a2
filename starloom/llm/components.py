"""Connected components and shared keys, for graphs too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored
from starloom.operators.joins import BROADCAST_MAX_ROWS


# How many edges a task holds at once.
HELD_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) of every node that
    has an edge and is not its component's root.

    ``edges`` has the columns ``a`` and ``b``.  Each task first reduces its own
    edges to stars.  Large-star and small-star steps then join what different
    tasks hold: each node hands its neighbours over to the smallest of them,
    until every component is a star.  Few steps are left that way, which matters
    to the driver: it keeps the plan and the tasks of every step.
    """
    edges = _stars(edges)
    while True:
        edges = _stars(edges)  # small files are read together, so these tasks see more of the graph
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"), F.max("b").alias("most")), "components")
        # In a star, only the root has more than one neighbour.
        nodes, unsettled = least.agg(F.count("*"), F.count_if(F.expr("m < a and m <> most"))).first()
        if not unsettled:
            return least.where("m < a").select(F.col("a").alias("node"), F.col("m").alias("root"))
        small_enough = F.broadcast if nodes <= BROADCAST_MAX_ROWS else lambda df: df
        own = least.where("m < a").select("a", F.col("m").alias("b"))
        of_b = small_enough(least.select(F.col("a").alias("b"), "m"))
        large = edges.join(of_b, "b").select("a", F.col("m").alias("b")).union(own)
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(small_enough(low), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _stars(small.union(low.select("a", "m")))


def _stars(edges: DataFrame) -> DataFrame:
    """Stored edges from each node to the smallest that it reaches through edges of its task."""

    def reduce(batches) -> Iterator[pa.RecordBatch]:
        a = b = np.zeros(0, np.int64)
        held, count = [], 0
        for batch in batches:
            held.append([batch.column(c).to_numpy() for c in (0, 1)])
            count += batch.num_rows
            if count >= HELD_EDGES:
                a, b = star_edges(*(np.concatenate(x) for x in zip((a, b), *held)))
                held, count = [], len(a)
                if count > HELD_EDGES // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                    a, b, count = a[:0], b[:0], 0
        a, b = star_edges(*(np.concatenate(x) for x in zip((a, b), *held)))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return stored(edges.where("a <> b").select("a", "b").mapInArrow(reduce, "a long, b long"), "components")


def star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of these edges that has a smaller one in its component, and the smallest there."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
    rest = root != np.arange(len(nodes))
    return nodes[rest], nodes[root[rest]]


KEYED = "key long, node long, info int, kind int"
# Kinds of rows: one to be compared, one known to share its key, one that only stands witness.
OPEN, SHARED, WITNESS = 0, 1, 2
# From this many nodes in one batch a key is known to be shared there and then.
LOCAL_NODES = 32
KEYED_ROWS = 500_000


def keyed_rows(keys: np.ndarray, nodes: np.ndarray, info: np.ndarray) -> pa.RecordBatch:
    """Rows for ``rows_with_shared_keys`` from one batch of a task.

    A key that many nodes of the batch have is known to be shared: its rows
    need no comparison and are dealt out evenly, and two of them stand witness
    for rows from elsewhere.
    """
    kind = np.zeros(len(keys), np.int32)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    cuts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(cuts, len(keys)))
    extra = []
    for c, s in zip(cuts[sizes > LOCAL_NODES], sizes[sizes > LOCAL_NODES]):
        rows = order[c : c + s]
        low, high = rows[nodes[rows].argmin()], rows[nodes[rows].argmax()]
        if nodes[low] != nodes[high]:
            kind[rows] = SHARED
            extra += [low, high]
    extra = np.array(extra, np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([keys, keys[extra]]).view(np.int64)),
        pa.array(np.concatenate([nodes, nodes[extra]]).view(np.int64)),
        pa.array(np.concatenate([info, info[extra]]).astype(np.int32)),
        pa.array(np.concatenate([kind, np.full(len(extra), WITNESS, np.int32)])),
    ], ["key", "node", "info", "kind"])


def keyed_batches(parts: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """``keyed_rows`` of about ``KEYED_ROWS`` rows at a time."""
    held: list[tuple] = []
    for part in parts:
        held.append(part)
        if sum(len(p[0]) for p in held) >= KEYED_ROWS:
            yield keyed_rows(*(np.concatenate(x) for x in zip(*held)))
            held = []
    if held:
        yield keyed_rows(*(np.concatenate(x) for x in zip(*held)))


def rows_with_shared_keys(rows: DataFrame) -> DataFrame:
    """``key``, ``node`` and ``info`` of the rows whose key two different nodes
    have.  A pair of key and node that repeats is given at least once.

    One shuffle; the sorted rows are compared with their neighbours as they
    stream by, so no key needs to fit in memory.
    """
    place = F.when(F.col("kind") == SHARED, F.xxhash64("key", "node")).otherwise(F.col("key"))
    ordered = rows.repartition(place).sortWithinPartitions("key")
    columns = ["key", "node", "info"]

    def compare(batches) -> Iterator[pa.RecordBatch]:
        last, varied = None, False  # the last row, and whether its key is known to be shared
        for b in batches:
            t = pa.Table.from_batches([b])
            known = t["kind"].to_numpy() == SHARED
            if known.any():
                yield from t.filter(pa.array(known)).select(columns).to_batches()
                t = t.filter(pa.array(~known))
            if not len(t):
                continue
            t = t if last is None else pa.concat_tables([last, t])
            key, node, kind = (t[c].to_numpy() for c in ("key", "node", "kind"))
            opens = np.concatenate([[True], key[1:] != key[:-1]])
            fresh = opens | np.concatenate([[True], (node[1:] != node[:-1]) | (kind[:-1] == WITNESS)])
            cuts = np.flatnonzero(opens)
            shared = np.add.reduceat(fresh.astype(np.int64), cuts) > 1
            shared[0] |= varied
            keep = fresh & shared[np.cumsum(opens) - 1] & (kind != WITNESS)
            keep[0] &= not varied  # then it was given out before
            yield from t.filter(pa.array(keep)).select(columns).to_batches()
            varied = bool(shared[-1])
            last = t.slice(len(t) - 1 if varied else cuts[-1], 1)

    return ordered.mapInArrow(compare, "key long, node long, info int")

"""Shards of nearly equal bytes by Karmarkar-Karp differencing.

Rows with equal texts form a group that stays in one shard.  Differencing
starts with every group as a partition of its own, one shard holding the group
and the others nothing, and keeps combining the two partial partitions of
largest spread, the fullest shards of one with the emptiest of the other.
The few groups that make up much of a shard are combined first.  Tasks do the
rest for their own groups, each evening out its share of the heavy ones; without
heavy groups, the partial partitions that tasks end with, one row of shard sizes
each, are combined in the same way on the driver.
"""

from __future__ import annotations

import heapq
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import stored

# Groups that a task deals at once; each takes about 1.4 KB meanwhile.
RUN = 20_000
# A group with more than this part of a shard's bytes is dealt before all others.
HEAVY = 20


def combine(partials: np.ndarray) -> np.ndarray:
    """Combine partial partitions by differencing.

    ``partials`` has one row of shard sizes per partial partition.  Returns,
    for each row, the final shard of each of its shards.
    """
    count, k = partials.shape
    if not count:
        return np.zeros((0, k), np.int64)
    first = np.argsort(-partials, axis=1, kind="stable")
    sizes = [partials[i][first[i]] for i in range(count)]
    heap = [(-int(s[0] - s[-1]), i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    parents: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        both = sizes[a] + sizes[b][::-1]
        order = np.argsort(-both, kind="stable")
        parents.append((a, b, order))
        sizes[a] = sizes[b] = None
        sizes.append(both[order])
        heapq.heappush(heap, (-int(both[order[0]] - both[order[-1]]), len(sizes) - 1))
    final = np.empty((len(sizes), k), np.int64)
    final[-1] = np.arange(k)
    for node in range(len(sizes) - 1, count - 1, -1):
        a, b, order = parents[node - count]
        final[a][order] = final[node]
        final[b] = final[a][::-1]
    out = np.empty((count, k), np.int64)
    np.put_along_axis(out, first, final[:count], axis=1)
    return out


def _add_run(load: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Shards for groups of ``sizes``, given what the shards hold; adds them to ``load``."""
    partials = np.zeros((len(sizes) + 1, len(load)), np.int64)
    partials[0], partials[1:, 0] = load, sizes
    final = combine(partials)
    shard = np.argsort(final[0])[final[1:, 0]]
    np.add.at(load, shard, sizes)
    return shard


def _shares_of_task(heavy: np.ndarray, tasks: int):
    """Deal a task's groups, the largest first, in runs of bounded size.

    What earlier runs have put into the shards is one more partial partition of
    the next run.  The first run starts with the task's share of the heavy groups."""

    def run(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        load = heavy * (part + 1) // tasks - heavy * part // tasks
        held: list[pa.RecordBatch] = []

        def dealt() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            piece = _add_run(load, table["bytes"].to_numpy())
            table = table.append_column("part", pa.array(np.full(len(table), part, np.int32)))
            return table.append_column("piece", pa.array(piece.astype(np.int32)))

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= RUN:
                yield from dealt().to_batches()
                held = []
        if held:
            yield from dealt().to_batches()

    return run


def balanced_shards(rows: DataFrame, shards: int, group: str = "group", size: str = "size") -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0
    in each shard).

    Rows of equal ``group`` share a shard, null being a group of its own; no
    shard differs from the mean by more than differencing leaves or its
    largest group forces.  ``size`` must not be null.  ``rows`` is read more
    than once, so it should be a stored table.  Columns named ``shard`` or ``slot``
    are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop(*{"shard", "slot"} - {group, size})
    groups = stored(rows.groupBy(F.col(group).alias("group")).agg(F.sum(size).cast("long").alias("bytes")), "shard-groups")
    count, total = groups.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    # Groups too large for one task to balance: fewer than HEAVY for each shard.
    is_heavy = F.col("bytes") > total // (HEAVY * shards)
    heavy = groups.where(is_heavy).orderBy(F.desc("bytes"), "group").collect()
    load = np.zeros(shards, np.int64)
    placed = _add_run(load, np.array([r["bytes"] for r in heavy], np.int64))
    # Both the tasks and the groups of each grow with the square root of all groups.
    tasks = isqrt(count) // 32 + 1
    columns = f"group {dict(groups.dtypes)['group']}, bytes long, part int, piece int"
    light = groups.where(~is_heavy).repartition(tasks, "group").sortWithinPartitions(F.desc("bytes"), "group")
    parts = stored(light.mapInArrow(_shares_of_task(load, tasks), columns), "shard-parts")
    # One row per task and shard, however many groups there are.
    sums = parts.groupBy("part", "piece").agg(F.sum("bytes").alias("bytes")).collect()
    names = sorted({r["part"] for r in sums})
    partials = np.zeros((len(names), shards), np.int64)
    for r in sums:
        partials[names.index(r["part"]), r["piece"]] = r["bytes"]
    # Tasks that have balanced a share of the heavy groups keep to these groups' shards.
    final = np.tile(np.arange(shards), (len(names), 1)) if heavy else combine(partials)
    places = [(p, i, int(final[n, i])) for n, p in enumerate(names) for i in range(shards)]
    places = spark.createDataFrame(places, "part int, piece int, shard int")
    named = parts.join(F.broadcast(places), ["part", "piece"]).select(F.col("group").alias("_g"), "shard")
    large = spark.createDataFrame([(r["group"], int(s)) for r, s in zip(heavy, placed)], named.schema)
    # The rows of heavy groups meet them in a broadcast join, so none of these fills a task.
    same = F.col(group).eqNullSafe(F.col("_g"))
    rest = rows.join(F.broadcast(large), same, "left").withColumnRenamed("shard", "_heavy").drop("_g")
    spread = rest.where("_heavy is null").drop("_heavy").join(named, same).drop("_g")
    return with_slots(rest.where("_heavy is not null").withColumnRenamed("_heavy", "shard").unionByName(spread), "shard")


def with_slots(rows: DataFrame, by: str) -> DataFrame:
    """``rows`` with ``slot``: gapless numbers from 0 within each value of ``by``.

    Rows are dealt to tasks in ranges and numbered there; each range then adds
    the counts of the ranges before it, so no task needs a whole shard.
    """
    order = [by, *[c for c, t in rows.dtypes if c != by and t in ("bigint", "int")]]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = stored(dealt.withColumns({"_p": F.spark_partition_id(), "_i": F.monotonically_increasing_id()}), "shard-slots")
    runs = dealt.groupBy(by, "_p").agg(F.count("*").alias("_n"), F.min("_i").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy(by).orderBy("_p")) - F.col("_n")
    # At most one run per task and one more per value of ``by``.
    runs = runs.select(F.col(by).alias("_b"), F.col("_p").alias("_q"), (before - F.col("_first")).alias("_shift"))
    out = dealt.join(F.broadcast(runs), (F.col(by) == F.col("_b")) & (F.col("_p") == F.col("_q")))
    return out.withColumn("slot", F.col("_i") + F.col("_shift")).drop("_p", "_i", "_b", "_q", "_shift")

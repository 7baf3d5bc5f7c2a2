"""Grouping operators: first row per key, counts per key, group sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import BROADCAST_MAX_ROWS, HOT_SHARE, join_lines_to_lookup
from starloom.session import shared_root


def keep_first(df: DataFrame, keys: list[str], order: Column | str, columns: list[str]) -> DataFrame:
    """One row per ``keys`` combination: the row with the smallest ``order``.

    ``min_by`` is computed partially on each task before the shuffle, so a
    hot key costs one row per task, not all its rows in one task.  NULL is a
    key value like any other.
    """
    order = F.col(order) if isinstance(order, str) else order
    payload = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.min_by(payload, order).alias("_first"))
    return picked.select("_first.*")


def count_by(df: DataFrame, keys: list[str], name: str = "n_lines") -> DataFrame:
    """One row per key combination with its row count (NULL forms a group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_group_size(
    df: DataFrame,
    keys: list[str],
    name: str = "group_size",
    null_safe: bool = True,
    share: float = HOT_SHARE,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Attach to each row the number of rows sharing its ``keys``.

    Sizes are counted with partial aggregation and joined back rather than
    computed with a window partitioned by the keys, so a hot group is never
    gathered into one task.  The sizes are checkpointed to the session's
    shared folder once, so proving them few, picking the groups that hold
    at least ``share`` of the rows, and the join itself all read that small
    table instead of aggregating the rows again.  Few sizes are broadcast;
    otherwise hot groups are joined by broadcast and only the rest by a
    shuffle.  NULL matches NULL when ``null_safe``.
    """
    shared_root(df.sparkSession)
    sizes = count_by(df, keys, name).select(*[F.col(k).alias(f"_g_{k}") for k in keys], F.col(name))
    sizes = sizes.checkpoint(eager=True)
    size_keys = [f"_g_{k}" for k in keys]
    total = sizes.select(F.sum(name))
    hot = sizes.where(F.col(name) >= F.lit(share) * total.scalar()).select(*size_keys)
    joined = join_lines_to_lookup(
        df, sizes, keys, size_keys, "left", null_safe=null_safe, hot=hot, share=share,
        max_broadcast_rows=max_broadcast_rows,
    )
    return joined.drop(*size_keys)

"""Joins: size-checked broadcast, hot-key splitting, enrichment and lookups.

Three ways to join a lookup:

* ``lookup_side`` proves the lookup small by counting at most ``max_rows + 1``
  of its rows and only then marks it for broadcast.
* ``join_lines_to_lookup`` is used where the other side is the full
  result-line table: it broadcasts a proven-small lookup, and otherwise
  splits off the keys that hold a large share of the lines, joins those by
  broadcast and shuffles only the rest, so no hot key lands in one task.
* A plain join leaves the choice to Spark: the planner broadcasts a side
  only when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
  and adaptive execution re-plans on measured sizes.  Used where both sides
  are small or already aggregated, where one more check job would cost more
  than it saves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a lookup side may hold to be broadcast.  A lookup of a few
# columns stays well under 100 MB at this size on every executor.
BROADCAST_MAX_ROWS = 500_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap even when
    the answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_sides(dfs: list[DataFrame], max_rows: int = BROADCAST_MAX_ROWS) -> list[tuple[DataFrame, bool]]:
    """``lookup_side`` for several lookups, checked together in one job.
    Returns each frame (marked for broadcast when proven small) with
    whether it was."""
    if not dfs:
        return []
    parts = [
        df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        for i, df in enumerate(dfs)
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = {r["i"]: r["n"] for r in union.collect()}
    out = []
    for i, df in enumerate(dfs):
        small = counts[i] <= max_rows
        out.append((F.broadcast(df) if small else df, small))
    return out


def lookup_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is proven small;
    otherwise unchanged, so the planner shuffles both sides (sort-merge join,
    with adaptive skew splitting)."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def enrich(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    how: str = "left",
    null_safe: bool = False,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    check_size: bool = False,
) -> DataFrame:
    """Single-key equi-join, left outer by default.

    The right side's column names must not clash with the left's; rename
    first.  A duplicate right key multiplies left rows, as in any SQL join.
    NULL keys match nothing unless ``null_safe``.  With ``check_size`` the
    right side is broadcast when proven small (``lookup_side``); otherwise
    Spark's planner chooses.
    """
    r = lookup_side(right, max_broadcast_rows) if check_size else right
    cond = left[left_on].eqNullSafe(r[right_on]) if null_safe else left[left_on] == r[right_on]
    return left.join(r, cond, how)


def map_values(
    df: DataFrame,
    key_col: str,
    lookup: DataFrame,
    lookup_key: str,
    lookup_value: str,
    out_col: str,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    check_size: bool = False,
) -> DataFrame:
    """Exact, case-sensitive lookup of ``key_col`` in a key/value table.

    A miss gives NULL and keeps the row.  The lookup's keys are assumed
    unique; a repeated key would repeat the row.
    """
    pairs = lookup.select(F.col(lookup_key).alias("_lk"), F.col(lookup_value).alias(out_col))
    return enrich(
        df, pairs, key_col, "_lk", "left", max_broadcast_rows=max_broadcast_rows, check_size=check_size
    ).drop("_lk")


# Share of all rows from which a join key counts as hot.  At most 1/HOT_SHARE
# keys can be hot, which bounds what their broadcast holds.
HOT_SHARE = 0.001


def _key_condition(left: DataFrame, right: DataFrame, left_keys, right_keys, null_safe: bool):
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        c = left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk]
        cond = c if cond is None else cond & c
    return cond


def hot_keys(rows: DataFrame, keys: list[str], share: float = HOT_SHARE) -> DataFrame:
    """Key combinations holding at least ``share`` of ``rows``: at most
    ``1/share`` of them.  Counted with partial aggregation; the total is a
    scalar subquery."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = rows.select(F.count(F.lit(1)))
    return counts.where(F.col("_n") >= F.lit(share) * total.scalar()).select(*keys)


def join_lines_to_lookup(
    lines: DataFrame,
    lookup: DataFrame,
    line_keys: list[str],
    lookup_keys: list[str],
    how: str = "left",
    null_safe: bool = False,
    hot: DataFrame | None = None,
    share: float = HOT_SHARE,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join unreduced rows to a keyed lookup without letting a hot key land
    whole in one task.

    A lookup proven small is broadcast.  Otherwise the rows of hot keys
    (``hot``, given with the lookup's key names, or found with ``hot_keys``)
    meet a broadcast of the lookup's hot rows, which is bounded because at
    most ``1/share`` keys can be hot, and only the remaining rows are
    shuffled into a sort-merge join.  ``how`` is ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    (side, small), = lookup_sides([lookup], max_broadcast_rows)
    if small:
        return lines.join(side, _key_condition(lines, side, line_keys, lookup_keys, null_safe), how)
    if hot is None:
        hot = hot_keys(lines, line_keys, share).toDF(*lookup_keys)
    marks = F.broadcast(hot.select(*[F.col(k).alias(f"_hot_{k}") for k in lookup_keys]))
    mark_keys = [f"_hot_{k}" for k in lookup_keys]
    on_lines = _key_condition(lines, marks, line_keys, mark_keys, True)
    on_lookup = _key_condition(lookup, marks, lookup_keys, mark_keys, True)
    hot_lookup = F.broadcast(lookup.join(marks, on_lookup, "left_semi"))
    hot_part = lines.join(marks, on_lines, "left_semi")
    hot_part = hot_part.join(hot_lookup, _key_condition(hot_part, hot_lookup, line_keys, lookup_keys, null_safe), how)
    cold_part = lines.join(marks, on_lines, "left_anti")
    cold_lookup = lookup.join(marks, on_lookup, "left_anti")
    cold_cond = _key_condition(cold_part, cold_lookup, line_keys, lookup_keys, null_safe)
    cold_part = cold_part.join(cold_lookup, cold_cond, how)
    return hot_part.unionByName(cold_part)

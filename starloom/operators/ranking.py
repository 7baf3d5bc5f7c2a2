"""Ranks over all rows without a window over all rows.

A window function would sort each group in one task.  Here equal values are
counted first; only those counts are added up, in ranges of values, and the
rank of each value is joined back to its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A range holds 2 ** RANGE_BITS values: no window sees more rows than that, or than there are ranges.
RANGE_BITS = 16


def with_rank(rows: DataFrame, by: list[str], value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: 1 plus the number of rows of the same ``by`` whose
    ``value``, an integer, is smaller.

    Equal values share a rank, and the ranks after them are skipped.  Rows with
    a NULL in ``by`` or ``value`` are ranked with no others: their rank is NULL.
    """
    known = rows.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in [*by, value])))
    counts = known.groupBy(*by, value).agg(F.count("*").alias("_n")).withColumn("_range", F.shiftright(F.col(value), RANGE_BITS))
    ranges = counts.groupBy(*by, "_range").agg(F.sum("_n").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*by).orderBy("_range")) - F.col("_n")
    ranges = ranges.select(*[F.col(c).alias(f"_r_{c}") for c in by], F.col("_range").alias("_r_range"), before.alias("_before"))
    within = F.sum("_n").over(Window.partitionBy(*by, "_range").orderBy(value)) - F.col("_n")
    same = (F.col("_range") == F.col("_r_range"))
    for c in by:
        same &= F.col(c) == F.col(f"_r_{c}")
    ranks = counts.withColumn("_within", within).join(ranges, same).select(
        *[F.col(c).alias(f"_k_{c}") for c in [*by, value]], (F.col("_before") + F.col("_within") + 1).alias(name))
    match = F.lit(True)
    for c in [*by, value]:
        match &= F.col(c) == F.col(f"_k_{c}")
    return rows.join(ranks, match, "left").drop(*[f"_k_{c}" for c in [*by, value]])

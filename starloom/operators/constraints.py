"""Table rules that Spark's file tables do not enforce: primary keys,
NOT NULL columns and foreign keys.  Each rule is a distributed job that
reports or splits rows; none collects rows to the driver."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.functions import all_present, null_names


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row.

    ``n_rows`` counts the rows of the key, ``n_distinct`` its distinct rows
    over all columns (NULLs equal): 1 means a plain repeat, more a conflict.
    Rows are first reduced to distinct rows with their multiplicity, each
    step with a partial aggregation, so a hot key never travels whole.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_key.where(F.col("n_rows") > 1)


def new_keys_only(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not already in ``stored``.

    The batch is first reduced to one row per key (the smallest row by key
    order of all columns, a stable choice), so the result holds each key once.
    """
    one_per_key = batch.groupBy(key).agg(F.min(F.struct(*batch.columns)).alias("_r")).select("_r.*")
    stored_keys = stored.select(F.col(key).alias("_stored_key")).distinct()
    kept = one_per_key.join(stored_keys, one_per_key[key] == F.col("_stored_key"), "left_anti")
    return kept


@dataclass
class NotNullSplit:
    """Rows split by a NOT NULL rule.

    ``accepted`` keeps the rows with every required column present,
    ``rejected`` the others with a ``missing`` array naming the NULL columns.
    ``accepted_count`` and ``rejected_count`` read observed metrics, filled in
    by the first action that runs the corresponding frame.
    """

    accepted: DataFrame
    rejected: DataFrame
    accepted_obs: Observation
    rejected_obs: Observation

    def accepted_count(self) -> int:
        return int(self.accepted_obs.get["rows"])

    def rejected_count(self) -> int:
        return int(self.rejected_obs.get["rows"])


def split_not_null(df: DataFrame, required: list[str], keep: list[str] | None = None) -> NotNullSplit:
    """Split ``df`` into rows with all ``required`` columns present and rows
    missing some; rejected rows keep ``keep`` (all columns by default) plus
    ``missing``.  Empty strings are values."""
    keep = keep or df.columns
    acc_obs, rej_obs = Observation(), Observation()
    accepted = df.where(all_present(*required)).observe(acc_obs, F.count(F.lit(1)).alias("rows"))
    rejected = (
        df.where(~all_present(*required))
        .select(*keep, null_names(required).alias("missing"))
        .observe(rej_obs, F.count(F.lit(1)).alias("rows"))
    )
    return NotNullSplit(accepted, rejected, acc_obs, rej_obs)


def orphan_rows(fact: DataFrame, key: str, dimension: DataFrame, dim_key: str = "Id") -> DataFrame:
    """Fact rows whose ``key`` equals no ``dim_key`` of ``dimension``.

    A left anti join: it never multiplies fact rows, whatever the
    dimension's duplicates.
    """
    ids = dimension.select(F.col(dim_key).alias("_dim_id"))
    return fact.join(ids, fact[key] == ids["_dim_id"], "left_anti")


def mark_foreign_keys(fact: DataFrame, dimensions: dict[str, DataFrame], dim_key: str = "Id") -> DataFrame:
    """The fact with one ``_found_<key>`` flag per foreign key: false when
    the key's value has no row in its dimension.

    Each dimension contributes its distinct ids through a left join, so fact
    rows are never multiplied and the fact is computed once for all keys;
    the fact is already aggregated, so Spark's planner picks each join.
    Catalyst does not push left joins below the fact's aggregation, unlike
    anti joins, which it would push into a separate scan of the lines for
    every key.
    """
    id_sets = [
        dim.select(F.col(dim_key).alias(f"_id{i}")).distinct().withColumn(f"_hit{i}", F.lit(True))
        for i, dim in enumerate(dimensions.values())
    ]
    marked = fact
    for i, (key, ids) in enumerate(zip(dimensions, id_sets)):
        marked = marked.join(ids, marked[key] == F.col(f"_id{i}"), "left").drop(f"_id{i}")
        marked = marked.withColumn(f"_found_{key}", F.coalesce(F.col(f"_hit{i}"), F.lit(False))).drop(f"_hit{i}")
    return marked


def audit_foreign_keys(fact: DataFrame, dimensions: dict[str, DataFrame], dim_key: str = "Id") -> DataFrame:
    """Per foreign key, the number of fact rows with no dimension row.

    ``dimensions`` maps each fact key column to its dimension.  Every key gets
    a row, 0 when nothing is orphaned.  Keys are audited, never enforced.
    One pass over the fact counts all keys.
    """
    marked = mark_foreign_keys(fact, dimensions, dim_key)
    counts = marked.agg(
        *[F.count_if(~F.col(f"_found_{key}")).alias(f"_n{i}") for i, key in enumerate(dimensions)]
    )
    pairs = F.array(
        *[F.struct(F.lit(key).alias("key"), F.col(f"_n{i}").alias("rows")) for i, key in enumerate(dimensions)]
    )
    return counts.select(F.inline(pairs))


def orphan_key_values(
    fact: DataFrame, dimensions: dict[str, DataFrame], count_col: str = "Number_of_participants", dim_key: str = "Id"
) -> DataFrame:
    """Each orphan value per key, with its fact rows and summed ``count_col``.

    The keys are marked on one fact; every fact row then yields one
    ``(key, value, found)`` row per key and the orphans are grouped in a
    single aggregation, so the fact is computed once for all keys.
    """
    marked = mark_foreign_keys(fact, dimensions, dim_key)
    pairs = F.array(
        *[
            F.struct(
                F.lit(key).alias("key"), F.col(key).cast("string").alias("value"), F.col(f"_found_{key}").alias("found")
            )
            for key in dimensions
        ]
    )
    exploded = marked.select(F.inline(pairs), F.col(count_col).alias("_c")).where(~F.col("found"))
    return exploded.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("_c").alias("participants")
    )

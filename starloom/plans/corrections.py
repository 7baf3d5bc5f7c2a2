"""Corrections of the stored attendance fact.

Loads only ever append, so the stored fact goes wrong when a competition enters
the export after its results, leaves it again or is changed in place.  Here it is
compared in full with a fresh count over each site's latest version, and the
difference is appended as a batch of its own, with negative counts where too
much was stored.  Summed by its keys the fact is then right again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import parent_path, version_number, version_token
from starloom.plans.archive_loads import fact_by_load, load_archive_history, parsed_records
from starloom.plans.facts import COUNT
from starloom.plans.version_loads import fact_per_archive
from starloom.plans.warehouse import StarWarehouse
from starloom.schemas import BATCH_COLUMN, FACT_KEYS, FACT_TABLE
from starloom.session import new_work_dir
from starloom.sources.ledger import rows_of_loads


def latest_archives(lines: DataFrame) -> DataFrame:
    """``site``, ``archive`` and ``version`` of each site's latest version."""
    token = version_token("archive")
    found = lines.select("archive").distinct().select(
        "archive", parent_path("archive").alias("site"), token.alias("version"), version_number(token).alias("_n"))
    latest = F.row_number().over(Window.partitionBy("site").orderBy(F.desc("_n"), F.desc("version")))
    return found.withColumn("_r", latest).where("_r = 1").select("site", "archive", "version")


def fact_differences(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Where two facts with a ``site`` differ once summed by site and keys: both
    sums (0 where a side has no row) and the ``correction`` that makes them equal."""
    keys = ["site", *FACT_KEYS]
    both = stored.select(*keys, F.col(COUNT).alias("stored"), F.lit(0).cast("long").alias("expected")).unionByName(
        expected.select(*keys, F.lit(0).cast("long").alias("stored"), F.col(COUNT).alias("expected")))
    summed = both.groupBy(*keys).agg(F.sum("stored").alias("stored"), F.sum("expected").alias("expected"))
    return summed.withColumn("correction", F.col("expected") - F.col("stored")).where("correction <> 0")


def append_corrections(warehouse: StarWarehouse, corrections: DataFrame, latest: DataFrame) -> None:
    """Append each site's ``corrections`` to the stored fact as a batch of its own.

    The batches are numbered past all that were ever written, also by loads that
    broke off, and count once the ledger names them.  A repair that breaks off
    before that is simply done again.
    """
    touched = corrections.groupBy("site").agg(F.count("*").alias("n")).join(latest, "site").orderBy("site").collect()  # a row per site
    if not touched:
        return
    spark, first = warehouse.spark, warehouse.unused_batch()
    numbers = spark.createDataFrame([(r["site"], first + i) for i, r in enumerate(touched)], f"_site string, {BATCH_COLUMN} long")
    rows = corrections.join(F.broadcast(numbers), F.col("site") == F.col("_site"))
    warehouse.append_batches(FACT_TABLE, rows.withColumn(COUNT, F.col("correction")))
    recorded = [(r["site"], first + i, r["version"], {FACT_TABLE: r["n"]}) for i, r in enumerate(touched)]
    warehouse.append_ledger(rows_of_loads(spark, recorded).coalesce(1))


def repair_history(warehouse: StarWarehouse, lines: DataFrame, demonyms: DataFrame) -> DataFrame:
    """Load what the warehouse lacks, then correct its fact.

    Returns one row per ``site`` and key combination that was wrong: what was
    ``stored``, what is ``expected`` from the site's latest version alone, and the
    ``correction`` appended.  A second run finds nothing to correct.
    """
    load_archive_history(warehouse, lines, demonyms)
    latest = latest_archives(lines)
    names = latest.collect()  # a row per site
    records = parsed_records(lines.where(F.col("archive").isin([r["archive"] for r in names])))
    expected = fact_per_archive(records).withColumn("site", parent_path("archive"))
    stored = fact_by_load(warehouse).withColumnRenamed("feed", "site").where(F.col("site").isin([r["site"] for r in names]))
    path = new_work_dir(warehouse.spark, "corrections")
    found = fact_differences(stored, expected)
    found.write.parquet(path)
    found = warehouse.spark.read.schema(found.schema).parquet(path)
    append_corrections(warehouse, found, latest)
    return found.select("site", *FACT_KEYS, "stored", "expected", "correction")

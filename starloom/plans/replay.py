"""Replay of landed export versions, one after another.

Each step takes up the next version of every site, reads only the records that
it appends to what the ledger says was loaded, and moves the offsets on.  A replay
that stops half-way goes on at the first version the ledger lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import version_number
from starloom.plans.version_runs import RunTables
from starloom.sources.ledger import GROWN, growth_status
from starloom.sources.members import load_replayed_records, replay_versions

STEP = "site string, version string, table_name string, status string, n_loaded long, previous long, current long, archive string"


def replay_in_order(tables: RunTables, lines: DataFrame) -> DataFrame:
    """Load the versions in ``lines`` that ``tables`` lack; returns, for all versions loaded
    so far, each table's ``status`` and ``n_loaded``.

    An offset only moves when a table grew, so a table that shrank and grows back
    gives no record twice.
    """
    spark = tables.spark
    done = tables.ledger().select(F.col("feed").alias("_f"), F.col("version").alias("_v")).distinct()
    counts = replay_versions(lines).select("site", "version", "table_name", "current", "archive")
    counts = counts.join(done, (F.col("site") == F.col("_f")) & (F.col("version") == F.col("_v")), "left_anti")
    order = Window.partitionBy("site").orderBy(version_number("version"), "version")
    todo = spark.createDataFrame(counts.withColumn("step", F.dense_rank().over(order)).collect(), f"{counts.schema.simpleString()[7:-1]},step:int")
    for step in range(1, (todo.agg(F.max("step")).first()[0] or 0) + 1):
        run = tables.last_run() + 1
        offsets = tables.ledger().groupBy(F.col("feed").alias("_f"), F.col("table_name").alias("_t")).agg(F.max("n_records").alias("offset"))
        now = todo.where(F.col("step") == step).join(offsets, (F.col("site") == F.col("_f")) & (F.col("table_name") == F.col("_t")), "left")
        now = now.withColumn("previous", F.coalesce("offset", F.lit(0)).cast("long"))
        now = now.withColumn("status", growth_status(F.col("previous"), F.col("current")))
        now = now.withColumn("n_loaded", F.when(F.col("status") == GROWN, F.col("current") - F.col("previous")).otherwise(0).cast("long"))
        # A few rows per archive; fixed before the ledger moves on.
        now = spark.createDataFrame(now.select(*[c.split()[0] for c in STEP.split(", ")]).collect(), STEP)
        load_replayed_records(lines, now, f"{tables.root}/records/run={run}")
        tables.write("steps", now, run)
        tables.append_ledger(now.select(
            F.col("site").alias("feed"), F.lit(run).cast("long").alias("seq"), "version", "table_name",
            F.greatest("previous", "current").alias("n_records"), F.current_timestamp().alias("loaded_at")))
    return tables.read("steps", STEP).select("site", "version", "table_name", "status", "n_loaded")

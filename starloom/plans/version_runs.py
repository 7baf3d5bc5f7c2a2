"""Export versions landed since the last run, for jobs that keep tables of their own.

A run takes up all new versions of all feeds at once.  What it writes counts from
the moment the ledger names the run, which is its last step; a run that broke
off leaves nothing that anyone reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import base_name, version_token
from starloom.plans.archive_loads import parsed_records
from starloom.plans.edits import readable_archives
from starloom.schemas import LEDGER_SCHEMA


@dataclass
class NewVersions:
    """``versions`` (``feed``, ``archive``, ``version``, ``n``, its number within the feed
    from 1, and ``offset``, the Results records known before it), and the parsed
    records of their members with ``feed``, ``version`` and ``n``."""

    versions: DataFrame
    records: DataFrame

    def new_results(self) -> DataFrame:
        """The Results records beyond the largest count of any earlier version."""
        return self.records.where((F.col("table_name") == "Results") & (F.col("record_no") > F.col("offset")))

    def first_competitions(self, columns: list[str]) -> DataFrame:
        """``feed``, ``version``, ``n``, ``id`` and ``columns`` of each version's competitions;
        where an id repeats, its first record counts."""
        rows = self.records.where((F.col("table_name") == "Competitions") & F.col("id").isNotNull())
        first = F.min_by(F.struct(*columns), "record_no").alias("c")
        return rows.groupBy("feed", "version", "n", "id").agg(first).select("feed", "version", "n", "id", "c.*")


class RunTables:
    """Tables under ``root``, written run by run, and their ledger."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(f"{self.root}/ledger")

    def ledger(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.root}/ledger")

    def last_run(self) -> int:
        """The number of the last finished run, 0 before the first."""
        return self.ledger().agg(F.max("seq")).first()[0] or 0

    def write(self, table: str, rows: DataFrame, run: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/run={run}")

    def read(self, table: str, schema: str, run: int | None = None) -> DataFrame:
        """Rows of all finished runs, or of one run only; none before the first."""
        last = self.last_run()
        if not last or run == 0:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, run long").parquet(f"{self.root}/{table}")
        return rows.where(F.col("run") <= last if run is None else F.col("run") == run).drop("run")

    def new_versions(self, files: DataFrame) -> NewVersions | None:
        """The readable archives in ``files`` (``feed``, ``url``, ``content``) whose version the
        ledger lacks, in order of file name; None if there are none."""
        known = self.ledger().groupBy(F.col("feed").alias("_f")).agg(F.count("*").alias("_n"), F.max("n_records").alias("_offset"))
        seen = self.ledger().select(F.col("feed").alias("_f"), F.col("version").alias("_v"))
        landed = files.join(seen, (F.col("feed") == F.col("_f")) & (version_token("url") == F.col("_v")), "left_anti")
        archives, lines = readable_archives(landed)
        if archives.isEmpty():
            return None
        records = parsed_records(lines.where(F.col("table_name").isin("Results", "Competitions")).drop("table_name"))
        counts = records.where(F.col("table_name") == "Results").groupBy(F.col("archive").alias("_a")).agg(F.count("*").alias("results"))
        order = Window.partitionBy("feed").orderBy(base_name("archive"), "archive")
        largest = F.max("results").over(order.rowsBetween(Window.unboundedPreceding, -1))
        rows = archives.join(counts, F.col("archive") == F.col("_a"), "left").join(known, F.col("feed") == F.col("_f"), "left")
        rows = rows.select(
            "feed", "archive", "version", (F.row_number().over(order) + F.coalesce("_n", F.lit(0))).alias("n"),
            F.greatest(F.coalesce(largest, F.lit(0)), F.coalesce("_offset", F.lit(0))).alias("offset"),
            F.coalesce("results", F.lit(0)).alias("results"))
        # One row per archive.
        versions = self.spark.createDataFrame(rows.collect(), rows.schema)
        named = versions.select("feed", F.col("archive").alias("_a"), "version", "n", "offset")
        return NewVersions(versions, records.join(F.broadcast(named), F.col("archive") == F.col("_a")).drop("_a"))

    def finish(self, versions: DataFrame, run: int) -> None:
        """Record the versions, from when on what ``run`` wrote counts."""
        rows = versions.select("feed", F.lit(run).cast("long").alias("seq"), "version", F.lit("Results").alias("table_name"),
                               F.col("results").alias("n_records"), F.current_timestamp().alias("loaded_at"))
        self.append_ledger(rows)

    def append_ledger(self, rows: DataFrame) -> None:
        """Append ledger rows as one file, so that they count all at once."""
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")

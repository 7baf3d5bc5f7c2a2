"""Landed export tables: one Parquet dataset per export table under a root."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Export table name to the name of its landed dataset.
LANDED_NAMES = {
    "Competitions": "competitions",
    "Events": "puzzle_events",
    "Countries": "countries",
    "Continents": "continents",
    "Results": "round_results",
    "Persons": "persons",
}


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the landed dataset ``name`` (``competitions``, ``round_results`` ...)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_export_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read an export table by its export name (``Results``, ``Events`` ...)."""
    return read_landed(spark, root, LANDED_NAMES[table])


def read_export(spark: SparkSession, root: str, columns: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Lazy scans of every export table, keeping only ``columns[table]`` when given."""
    out = {}
    for table in LANDED_NAMES:
        df = read_export_table(spark, root, table)
        if columns and table in columns:
            df = df.select(*columns[table])
        out[table] = df
    return out


def stored_order(df: DataFrame) -> Column:
    """A sortable key that follows the stored row order of a file scan.

    Files are ordered by path, splits by their start offset, and rows within a
    split by ``monotonically_increasing_id``, which increases in read order
    inside each task.  Must be evaluated directly over a file scan.
    """
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )

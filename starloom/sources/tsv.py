"""Delimited export files on storage: line counts and header-bound reads.

Used when the export's members were extracted to files rather than stored
as lines.  Spark's CSV source reads each file with its own header; files of
one table may order or extend their columns differently, so every file is
read on its own and the results are unioned by column name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.joins import lookup_side
from starloom.session import new_work_dir
from starloom.sources.members import NA_TOKENS, typed_field, unquote


def count_file_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Physical lines of each file, header included: ``path``, ``n_lines``.

    Files are read as text in parallel splits and counted per file; a file
    with no lines still gets a row, with 0.
    """
    counts = (
        spark.read.text(paths)
        .groupBy(F.col("_metadata.file_path").alias("_file"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    # The file source reports qualified, percent-encoded addresses.
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def address(path: str) -> str:
        p = hadoop.Path(path)
        return p.getFileSystem(conf).makeQualified(p).toUri().toString()

    listed = spark.createDataFrame([(p, address(p)) for p in paths], "path string, _address string")
    plain = lambda c: F.regexp_replace(c, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?", "")
    joined = listed.join(counts, plain("_address") == plain("_file"), "left")
    return joined.select("path", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))


def _raw_tsv(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )


def with_record_positions(raw: DataFrame, name: str = "_pos") -> DataFrame:
    """Add each record's zero-based position in its file, read in parallel.

    Must be applied directly to a file scan.  The scan is stored once in the
    shared folder, each row tagged with its file, split start and
    ``monotonically_increasing_id`` (which grows in read order within a task).
    Rows and split counts both come from that table, so it does not matter
    how another scan would have split the files.  A running sum over the
    splits of a file (one row per split) gives each split's first position.
    """
    spark = raw.sparkSession
    folder = new_work_dir(spark, "tsv-records")
    raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    ).write.parquet(folder)
    tagged = spark.read.parquet(folder)
    blocks = tagged.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first_row")
    )
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        F.col("_file").alias("_bf"), F.col("_block").alias("_bb"), "_first_row",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
    )
    joined = tagged.join(
        lookup_side(starts), (F.col("_file") == F.col("_bf")) & (F.col("_block") == F.col("_bb")), "inner"
    )
    pos = F.col("_start") + F.col("_row") - F.col("_first_row")
    return joined.withColumn(name, pos).drop("_file", "_block", "_row", "_bf", "_bb", "_first_row", "_start")


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    na_tokens: list[str] = NA_TOKENS,
    skip_records: int | None = None,
) -> DataFrame:
    """One tab-separated file with a header, columns bound by header name.

    Every field is read as text (so ``007`` stays text), doubled quotes
    inside a quoted field become one quote, a missing-value token becomes
    NULL, a column the header lacks is NULL, and integer columns take only
    whole numbers.  With ``skip_records`` only records after the first
    ``skip_records`` are returned, with their zero-based ``_pos``: the
    records appended since a load that read that many.
    """
    raw = _raw_tsv(spark, path)
    extra = []
    if skip_records is not None:
        raw = with_record_positions(raw).where(F.col("_pos") >= F.lit(int(skip_records)))
        extra = ["_pos"]
    cols = []
    for field in schema.fields:
        if field.name in raw.columns:
            text = unquote(F.col(f"`{field.name}`"))
            text = F.when(text.isin(na_tokens), F.lit(None).cast("string")).otherwise(text)
            cols.append(typed_field(text, field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols, *extra)


def read_tsv_files(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Several files of one table, each bound by its own header, unioned by
    name, with the source ``path`` of every row."""
    frames = [read_tsv(spark, p, schema).withColumn("path", F.lit(p)) for p in paths]
    return reduce(lambda a, b: a.unionByName(b), frames)

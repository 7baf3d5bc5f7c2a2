"""Landed archives checked before a load takes them up.

Each archive is checked on its own: are all tables there, are required fields filled,
do records repeat, and do references lead anywhere?  An archive that lacks a table is
held back, since a load from it would drop records without a word; other problems are
only reported.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.joins import lookup_side
from starloom.plans.edits import readable_archives, with_cells
from starloom.schemas import EXPORT_TABLES
from starloom.session import kept
from starloom.sources.members import parse_records

log = logging.getLogger(__name__)

REQUIRED_FIELDS = {
    "Competitions": ["id", "name", "cityName", "countryId", "year", "month", "day"],
    "Events": ["id", "name"],
    "Countries": ["id", "name", "continentId"],
    "Continents": ["id", "name"],
    "Results": ["competitionId", "eventId", "personCountryId"],
    "Persons": ["id"],
}
# Fields that name a record of another table.
REFERENCES = {
    "competitionId": "Competitions", "eventId": "Events", "countryId": "Countries",
    "personCountryId": "Countries", "continentId": "Continents",
}
MISSING, INCOMPLETE, REPEATED, UNKNOWN = "missing_table", "incomplete", "repeated", "unknown_reference"
_TABLE = ["archive", "table_name"]


def missing_tables(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Tables that an archive in ``files`` has no ``lines`` of, not even a header."""
    wanted = files.select(F.col("url").alias("archive")).distinct().withColumn("table_name", F.explode(F.lit(EXPORT_TABLES)))
    return wanted.join(lines.select(*_TABLE).distinct(), _TABLE, "left_anti").withColumn("n_records", F.lit(0).cast("long"))


def incomplete_records(records: DataFrame) -> DataFrame:
    """Number of records per archive and table that lack a required field."""
    lacks = reduce(lambda a, b: a | b, [
        (F.col("table_name") == table) & reduce(lambda a, b: a | b, [F.col(c).isNull() for c in fields])
        for table, fields in REQUIRED_FIELDS.items()])
    return records.where(lacks).groupBy(*_TABLE).agg(F.count("*").alias("n_records"))


def repeated_records(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Number of records per archive and table whose key an earlier record has: the id, for
    people with its ``subid``, and for results all fields, by a 128-bit digest."""
    subid = F.when(F.col("table_name") == "Persons", F.col("subid")).otherwise(F.lit(""))
    named = records.where((F.col("table_name") != "Results") & F.col("id").isNotNull() & subid.isNotNull())
    named = named.select(*_TABLE, F.col("id").alias("key"), subid.alias("more"))
    results = with_cells(lines.where(F.col("table_name") == "Results"))
    # A field without a value and one that the header lacks are the same.
    filled = F.to_json(F.filter("cells", lambda c: c["value"].isNotNull()))
    results = results.select(*_TABLE, F.md5(filled).alias("key"), F.lit("").alias("more"))
    copies = named.union(results).groupBy(*_TABLE, "key", "more").agg((F.count("*") - 1).alias("n")).where("n > 0")
    return copies.groupBy(*_TABLE).agg(F.sum("n").alias("n_records"))


def unknown_references(records: DataFrame) -> DataFrame:
    """Number of records per archive and table with a reference to an id that the archive lacks.

    Records are counted per combination of references first, so that few rows are joined."""
    combined = kept(records.groupBy(*_TABLE, *REFERENCES).agg(F.count("*").alias("n")), "references")
    named = F.explode(F.array(*[F.struct(F.lit(table).alias("table_name"), F.col(field).alias("id")) for field, table in REFERENCES.items()]))
    used = combined.select("archive", named.alias("r")).select("archive", "r.*").where("id IS NOT NULL").distinct()
    unknown = lookup_side(kept(used.join(records.select(*_TABLE, "id"), [*_TABLE, "id"], "left_anti"), "unknown-references"))
    for field, table in REFERENCES.items():
        side = unknown.where(F.col("table_name") == table).select(F.col("archive").alias("_a"), F.col("id").alias(f"_{field}"))
        combined = combined.join(side, (F.col("archive") == F.col("_a")) & (F.col(field) == F.col(f"_{field}")), "left").drop("_a")
    return combined.where(F.coalesce(*[f"_{field}" for field in REFERENCES]).isNotNull()).groupBy(*_TABLE).agg(F.sum("n").alias("n_records"))


def archive_problems(files: DataFrame) -> DataFrame:
    """What is wrong with the archives in ``files`` (``feed``, ``url``, ``content``): ``url``,
    ``table_name``, ``problem`` and ``n_records``, the number of records concerned.

    Rows with one url are copies.  Fields are found by header name and compared as text.
    An archive that is no readable ZIP file lacks all tables.  A record counts once per problem.
    """
    _, lines = readable_archives(files)
    fields = sorted({"id", "subid", *REFERENCES, *(f for fs in REQUIRED_FIELDS.values() for f in fs)})
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    records = kept(parse_records(lines, schema, keep=_TABLE), "checked-records")
    found = {
        MISSING: missing_tables(files, lines), INCOMPLETE: incomplete_records(records),
        REPEATED: repeated_records(records, lines), UNKNOWN: unknown_references(records),
    }
    rows = [df.select(F.col("archive").alias("url"), "table_name", F.lit(p).alias("problem"), "n_records") for p, df in found.items()]
    return reduce(DataFrame.union, rows)


def check_landed_archives(files: DataFrame, folder: str) -> DataFrame:
    """``archive_problems`` of ``files``, stored in the new ``folder`` as ``problems``, beside
    ``cleared``: the ``url`` of every archive that a load may take up.  Those held back are logged."""
    spark = files.sparkSession
    problems = archive_problems(files)
    problems.write.parquet(f"{folder}/problems")
    problems = spark.read.schema(problems.schema).parquet(f"{folder}/problems")
    held = problems.where(F.col("problem") == MISSING).select("url").distinct()
    files.select("url").distinct().join(held, "url", "left_anti").write.parquet(f"{folder}/cleared")
    for r in held.collect():  # one row per archive held back
        log.warning("%s is held back: it lacks a table", r["url"])
    return problems

"""Loads from export archives into one lasting star warehouse.

The archives still to load are parsed once, into a table under the shared
work folder.  A site's whole history is loaded from it in one go.  The
ledger's feed is the archive's site, or the feed whose page offers it, so a
run finds there what earlier runs have done.
"""

from __future__ import annotations

import logging
from hashlib import md5

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import parent_path, version_number, version_token
from starloom.operators.aggregates import keep_first
from starloom.operators.joins import join_lines_to_lookup
from starloom.plans.loads import Export, load_export
from starloom.plans.version_loads import load_versions
from starloom.plans.warehouse import StarWarehouse
from starloom.schemas import BATCH_COLUMN, EXPORT_TABLES, FACT_COLUMNS, FACT_TABLE, SOURCE_SCHEMAS
from starloom.session import new_work_dir
from starloom.sources.archives import unpack_contents
from starloom.sources.members import TSV_EXTENSION, member_record_counts, parse_members
from starloom.sources.pages import check_export_version, discover_export_archive

log = logging.getLogger(__name__)


def parsed_records(lines: DataFrame, *folders: str) -> DataFrame:
    """The wanted members of all archives in ``lines``, parsed and written once, in
    folders by table and by the columns ``folders``.

    Several members of one table form one list, in order of member name;
    ``record_no`` counts it from 1.
    """
    spark = lines.sparkSession
    before = Window.partitionBy("archive", "table_name").orderBy("member").rowsBetween(Window.unboundedPreceding, -1)
    starts = member_record_counts(lines).select(
        F.col("archive").alias("_sa"),
        F.col("member").alias("_sm"),
        F.coalesce(F.sum("n_records").over(before), F.lit(0)).alias("_start"),
    )
    parsed = join_lines_to_lookup(parse_members(lines), starts, ["archive", "member"], ["_sa", "_sm"], "inner")
    parsed = parsed.withColumn("record_no", (F.col("_start") + F.col("line_no") - 1).cast("long"))
    # A digest, since an archive's address may be too long for a folder name.
    parsed = parsed.withColumn("archive_key", F.md5("archive")).drop("_sa", "_sm", "_start", "member", "line_no")
    path = new_work_dir(spark, "parsed-archives")
    parsed.write.partitionBy("table_name", *folders).parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


class ParsedArchives:
    """Parsed archives that are loaded one by one, each from folders of its own."""

    def __init__(self, lines: DataFrame, demonyms: DataFrame | None = None):
        self.records = parsed_records(lines, "archive_key")
        self.demonyms = demonyms
        counted = self.records.groupBy("archive_key", "table_name").count().collect()  # one row per archive and table
        self._counts = {(r["archive_key"], r["table_name"]): r["count"] for r in counted}

    def counts(self, archive: str) -> dict[str, int]:
        """Records of each export table in ``archive``, repeats included."""
        return {t: self._counts.get((md5(archive.encode()).hexdigest(), t), 0) for t in EXPORT_TABLES}

    def export(self, archive: str) -> Export:
        """The export in ``archive``.  Where a lookup table repeats an id, its first record counts."""
        mine = self.records.where(F.col("archive_key") == md5(archive.encode()).hexdigest())
        tables = {}
        for table, schema in SOURCE_SCHEMAS.items():
            columns = schema.fieldNames()
            rows = mine.where(F.col("table_name") == table)
            if table == "Results":
                tables[table] = rows.select(F.col("record_no").alias("line_no"), *columns)
            elif table == "Persons":
                tables[table] = rows.select(*columns)
            else:
                tables[table] = keep_first(rows, ["id"], "record_no", [*columns, "record_no"])
        tables["Competitions"] = tables["Competitions"].withColumnRenamed("record_no", "_order")
        return Export(tables, self.demonyms)


def fact_by_load(warehouse: StarWarehouse) -> DataFrame:
    """The stored attendance fact with the ``feed`` and ``version`` of the load that added each row."""
    loads = warehouse.ledger().select("feed", "version", F.col("seq").alias("_seq")).distinct()
    fact = warehouse.read_table(FACT_TABLE)
    return fact.join(loads, F.col(BATCH_COLUMN) == F.col("_seq")).select("feed", "version", BATCH_COLUMN, *FACT_COLUMNS)


def load_archive_history(warehouse: StarWarehouse, lines: DataFrame, demonyms: DataFrame) -> DataFrame:
    """Load the versions of every site that the warehouse lacks, in order.

    A site is the archive path up to its last slash.  Each version adds the
    Results records beyond the largest count loaded before, joined to all of
    its own competitions.  Returns the stored fact of these sites, one row per
    ``site``, ``version`` and key combination.
    """
    token = version_token("archive")
    found = lines.select("archive").distinct().select(
        "archive", parent_path("archive").alias("site"), token.alias("version"), version_number(token).alias("number")
    ).orderBy("site", "number", "version").collect()  # one row per archive
    ledger = warehouse.snapshot()
    missing = [a for a in found if a["version"] not in ledger.versions(a["site"])]
    if missing:
        records = parsed_records(lines.where(F.col("archive").isin([a["archive"] for a in missing])))
        load_versions(warehouse, records, [(a["archive"], a["site"], a["version"]) for a in missing], demonyms)
    fact = fact_by_load(warehouse).where(F.col("feed").isin(sorted({a["site"] for a in found})))
    return fact.withColumnRenamed("feed", "site").drop(BATCH_COLUMN)


def refresh_from_pages(warehouse: StarWarehouse, pages: DataFrame, files: DataFrame, demonyms: DataFrame) -> DataFrame:
    """Load the archive that each feed's latest page offers, if it is new.

    ``files`` holds the landed archives (``url``, ``content``).  An archive
    that is missing there or can't be read is logged and left for a later run.
    Returns the facts loaded now, with their ``feed``.
    """
    offers = check_export_version(pages, warehouse.ledger()).where("is_new").select("feed", "offered").join(
        discover_export_archive(pages).select("feed", "archive_url"), "feed"
    ).orderBy("feed").collect()  # one row per feed
    landed = files.where(F.col("url").isin([o["archive_url"] for o in offers])).dropDuplicates(["url"])
    path = new_work_dir(warehouse.spark, "unpacked")
    unpacked = unpack_contents(
        landed.select(F.col("url").alias("archive"), "content"), lambda name: name.endswith(f".{TSV_EXTENSION}")
    )
    unpacked.write.parquet(path)
    lines = warehouse.spark.read.schema(unpacked.schema).parquet(path)
    present = {r["url"] for r in landed.select("url").collect()}
    broken = {r["archive"] for r in lines.where("member is null").select("archive").distinct().collect()}
    parsed, loaded = None, []
    for o in offers:
        archive = o["archive_url"]
        if archive not in present or archive in broken:
            log.warning("%s: %s is %s", o["feed"], archive, "unreadable" if archive in broken else "missing")
            continue
        parsed = parsed or ParsedArchives(lines.where("member is not null"), demonyms)
        report = load_export(warehouse, parsed.export(archive), o["feed"], o["offered"], counts=parsed.counts(archive))
        loaded.append(report.seq)
    return fact_by_load(warehouse).where(F.col(BATCH_COLUMN).isin(loaded)).drop("version", BATCH_COLUMN)

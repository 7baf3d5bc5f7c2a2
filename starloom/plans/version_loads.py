"""Loading many export versions at once, each as a batch of its own.

What a version adds depends on the versions before it only through record counts
and through the keys that they brought.  The counts are known before anything is
loaded, and of a dimension key's rows those of its first version count, so all
versions of all sites are built in one job per table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import all_present, continent_adjective, date_key, place_key
from starloom.operators.aggregates import keep_first
from starloom.operators.constraints import audit_foreign_keys
from starloom.operators.joins import map_values
from starloom.plans.dimensions import COMPETITION_FIELDS
from starloom.plans.facts import COUNT
from starloom.plans.loads import RESULTS
from starloom.plans.warehouse import StarWarehouse, in_batches, run_together
from starloom.schemas import BATCH_COLUMN, EXPORT_TABLES, FACT_COLUMNS, FACT_FOREIGN_KEYS, FACT_TABLE, TARGET_SCHEMAS
from starloom.sources.ledger import rows_of_loads

log = logging.getLogger(__name__)


def fact_per_archive(records: DataFrame) -> DataFrame:
    """The attendance fact of every archive in parsed ``records``: ``archive`` and
    the fact's columns.

    A competition id repeated in an archive counts through its first record.
    Results are counted before they meet the competitions, so a large
    competition costs one row per puzzle and nationality.
    """
    lines = records.where(F.col("table_name") == "Results").select(
        F.col("archive"), F.col("competitionId").alias("Competition_id"), F.col("eventId").alias("Puzzle_id"),
        F.col("personCountryId").alias("Nationality_id")).where(all_present("Competition_id", "Puzzle_id", "Nationality_id"))
    counted = lines.groupBy("archive", "Competition_id", "Puzzle_id", "Nationality_id").agg(F.count("*").alias(COUNT))
    place = ["cityName", "countryId", "day", "month", "year"]
    firsts = keep_first(records.where(F.col("table_name") == "Competitions"), ["archive", "id"], "record_no", ["archive", "id", *place])
    keys = firsts.select(
        F.col("archive").alias("_a"), F.col("id").alias("_cid"), place_key("cityName", "countryId").alias("Localization_id"),
        date_key("day", "month", "year").alias("Time_id")).where(all_present("_cid", "Localization_id", "Time_id"))
    joined = counted.join(keys, (F.col("archive") == F.col("_a")) & (F.col("Competition_id") == F.col("_cid")))
    return joined.select("archive", *FACT_COLUMNS)


def dimensions_per_batch(records: DataFrame, demonyms: DataFrame) -> dict[str, DataFrame]:
    """The five dimensions of every export in ``records``, with its ``batch``, by target table.

    The rules are those of ``starloom.plans.dimensions``; ids are looked up within
    one export.  Where a lookup table repeats an id, its first record counts.
    """
    def firsts(table: str, columns: list[str]) -> DataFrame:
        return keep_first(records.where(F.col("table_name") == table), [BATCH_COLUMN, "id"], "record_no", [BATCH_COLUMN, *columns])

    competitions = firsts("Competitions", [*COMPETITION_FIELDS, "record_no"])
    named = lambda rows: rows.select(BATCH_COLUMN, F.col("id").alias("Id"), F.col("name").alias("Name"))
    dates = competitions.select(BATCH_COLUMN, *[F.col(c).cast("int").alias(f"Date_{c}") for c in ("day", "month", "year")])
    dates = dates.where(all_present("Date_day", "Date_month", "Date_year")).distinct()
    continents = firsts("Continents", ["id", "name"]).toDF("_kb", "_kid", "Continent")
    countries = firsts("Countries", ["id", "name", "continentId"]).toDF("_cb", "_cid", "Country", "_cont")
    countries = countries.join(continents, (F.col("_cb") == F.col("_kb")) & (F.col("_cont") == F.col("_kid")))
    countries = countries.where(all_present("Country", "Continent")).select("_cb", "_cid", "Country", "Continent")
    hosts = competitions.where("cityName IS NOT NULL").join(countries, (F.col(BATCH_COLUMN) == F.col("_cb")) & (F.col("countryId") == F.col("_cid")))
    places = hosts.withColumnRenamed("cityName", "City").withColumn("Id", place_key("City", "Country"))
    nations = map_values(countries, "Country", demonyms, "country", "demonym", "Name")
    return {
        "Competitions": named(competitions.where(all_present(*COMPETITION_FIELDS))),
        "Puzzle": named(firsts("Events", ["id", "name"]).where(all_present("id", "name"))),
        "Time": dates.withColumn("Id", date_key("Date_day", "Date_month", "Date_year")),
        "Localization": keep_first(places, [BATCH_COLUMN, "Id"], "record_no", [BATCH_COLUMN, "Id", "City", "Country", "Continent"]),
        "Nationality": nations.select(
            F.col("_cb").alias(BATCH_COLUMN), F.col("Country").alias("Id"), "Name", continent_adjective("Continent").alias("Continent")),
    }


def load_versions(warehouse: StarWarehouse, records: DataFrame, versions: list[tuple[str, str, str]], demonyms: DataFrame) -> None:
    """Load ``versions`` (archive, feed and version, each feed's in order) from parsed ``records``.

    Each version adds the Results records beyond the largest count before it and
    the dimension keys that neither the warehouse nor an earlier version has.
    The batches are numbered past all that were ever written and count once the
    ledger names them, which is the last step; a load that breaks off is done again.
    """
    spark, first = warehouse.spark, warehouse.unused_batch()
    ledger = warehouse.snapshot()
    counted = {(r["archive"], r["table_name"]): r["count"] for r in records.groupBy("archive", "table_name").count().collect()}
    held: dict[str, dict[str, int]] = {}
    loads, batches, done = [], [], set()
    for archive, feed, version in versions:
        if (feed, version) in done:
            continue
        done.add((feed, version))
        before = held.setdefault(feed, ledger.offsets(feed))
        batches.append((archive, first + len(loads), before.get(RESULTS, 0)))
        held[feed] = {t: max(counted.get((archive, t), 0), before.get(t, 0)) for t in EXPORT_TABLES}
        loads.append((feed, first + len(loads), version, held[feed]))
    numbers = F.broadcast(spark.createDataFrame(batches, f"_archive string, {BATCH_COLUMN} long, _offset long"))
    records = records.join(numbers, F.col("archive") == F.col("_archive"))

    writes = []
    for table, rows in dimensions_per_batch(records, demonyms).items():
        accepted = rows.where(all_present(*[f.name for f in TARGET_SCHEMAS[table].fields if not f.nullable]))
        # A key's rows are few: at most some per version.
        earliest = accepted.withColumn("_first", F.min(BATCH_COLUMN).over(Window.partitionBy("Id"))).where(F.col(BATCH_COLUMN) == F.col("_first"))
        stored = warehouse.read_table(table).select(F.col("Id").alias("_stored_key"))
        fresh = earliest.join(stored, F.col("Id") == F.col("_stored_key"), "left_anti")
        writes.append(lambda t=table, f=fresh: warehouse.append_batches(t, f))
    new = records.where((F.col("table_name") != RESULTS) | (F.col("record_no") > F.col("_offset")))
    fact = fact_per_archive(new).join(numbers, F.col("archive") == F.col("_archive"))
    run_together([*writes, lambda: warehouse.append_batches(FACT_TABLE, fact)])

    added = [batch for _, batch, _ in batches]
    dims = {key: warehouse.read_table(dim, extra_batches=added).select("Id") for key, dim in FACT_FOREIGN_KEYS.items()}
    written = warehouse.read_table(FACT_TABLE, committed_only=False).where(in_batches(added))
    orphans = {r["key"]: r["rows"] for r in audit_foreign_keys(written, dims).collect()}
    log.info("%d versions loaded; fact rows without a dimension row: %s", len(loads), orphans)
    warehouse.append_ledger(rows_of_loads(spark, loads).coalesce(1))

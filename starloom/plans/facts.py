"""Attendance fact builders.

A fact row counts result lines per key combination.  Keys that come from the
competition (place and date) are derived once per competition, never per
result line, and the line side is reduced before anything is shuffled:

* when the competition lookup is proven small it is broadcast and the lines
  are counted by the final keys in one shuffle, with a partial count on every
  task, so a hot competition or country costs one row per task;
* otherwise the lines are first counted per (competition, line keys), which
  bounds every competition to a few rows, and only those counts are joined
  to the competitions by a shuffle join and summed.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import all_present, date_key, place_key
from starloom.functions.keys import SLUG_SQL
from starloom.operators.joins import BROADCAST_MAX_ROWS, has_at_most, lookup_sides
from starloom.plans.snapshots import BatchedTable
from starloom.schemas import FACT_COLUMNS, FACT_KEYS, HOST_FACT_KEYS
from starloom.sources.members import member_records_sql, parse_members, parsed_table

COUNT = "Number_of_participants"


def competition_keys(competitions: DataFrame, country_names: DataFrame | None = None) -> DataFrame:
    """One row per competition with the keys the fact takes from it.

    Columns: ``_cid`` (the competition id), ``Localization_id``,
    ``Country_id`` (host country id) and ``Time_id``.  The place key uses the
    host country id, or the host country's name when ``country_names``
    (``id``, ``name``) is given.
    """
    comp = competitions.select("id", "cityName", "countryId", "year", "month", "day")
    if country_names is None:
        country = F.col("countryId")
    else:
        names = country_names.select(F.col("id").alias("_hid"), F.col("name").alias("_host_name"))
        comp = comp.join(names, comp["countryId"] == F.col("_hid"), "left")
        country = F.col("_host_name")
    return comp.select(
        F.col("id").alias("_cid"),
        place_key("cityName", country).alias("Localization_id"),
        F.col("countryId").alias("Country_id"),
        date_key("day", "month", "year").alias("Time_id"),
    )


def count_lines_per_keys(
    lines: DataFrame,
    comp_keys: DataFrame,
    line_keys: list[str],
    key_order: list[str],
    count_name: str = COUNT,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Count ``lines`` per ``key_order`` after an inner join on competition id.

    ``lines`` holds ``Competition_id`` plus ``line_keys`` (all non-NULL);
    ``comp_keys`` holds ``_cid`` plus the competition-side keys (all
    non-NULL).  Returns ``count_name`` followed by ``key_order``.
    """
    if has_at_most(comp_keys, max_broadcast_rows):
        joined = lines.join(F.broadcast(comp_keys), lines["Competition_id"] == comp_keys["_cid"], "inner")
        counted = joined.groupBy(*key_order).agg(F.count(F.lit(1)).alias(count_name))
    else:
        partial = lines.groupBy("Competition_id", *line_keys).agg(F.count(F.lit(1)).alias("_n"))
        joined = partial.join(comp_keys, partial["Competition_id"] == comp_keys["_cid"], "inner")
        counted = joined.groupBy(*key_order).agg(F.sum("_n").alias(count_name))
    return counted.select(count_name, *key_order)


def fact_attendance(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Result lines per competition, place, puzzle, nationality and date.

    ``Nationality_id`` is the line's ``personCountryId`` and the place key
    uses the host country *id*.  A line whose competition is unknown, or with
    any key NULL, is dropped.  The count is of lines, not people: repeated
    lines, several rounds and NULL person ids all count.
    """
    lines = results.select(
        F.col("competitionId").alias("Competition_id"),
        F.col("eventId").alias("Puzzle_id"),
        F.col("personCountryId").alias("Nationality_id"),
    ).where(all_present("Competition_id", "Puzzle_id", "Nationality_id"))
    comp = competition_keys(competitions).select("_cid", "Localization_id", "Time_id")
    comp = comp.where(all_present("_cid", "Localization_id", "Time_id"))
    return count_lines_per_keys(lines, comp, ["Puzzle_id", "Nationality_id"], FACT_KEYS)


def monthly_attendance(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """``fact_attendance`` over the lines of each calendar month of ``posted_at``,
    joined to all competitions, with the month as ``batch`` (``yyyy-MM``)."""
    lines = results.select(
        F.date_format("posted_at", "yyyy-MM").alias("batch"), F.col("competitionId").alias("Competition_id"),
        F.col("eventId").alias("Puzzle_id"), F.col("personCountryId").alias("Nationality_id"))
    lines = lines.where(all_present("batch", "Competition_id", "Puzzle_id", "Nationality_id"))
    comp = competition_keys(competitions).select("_cid", "Localization_id", "Time_id")
    comp = comp.where(all_present("_cid", "Localization_id", "Time_id"))
    return count_lines_per_keys(lines, comp, ["batch", "Puzzle_id", "Nationality_id"], ["batch", *FACT_KEYS])


def summed_by_keys(fact: DataFrame) -> DataFrame:
    """Several batches of the fact as one: counts summed by the keys."""
    return fact.groupBy(*FACT_KEYS).agg(F.sum(COUNT).alias(COUNT)).select(*FACT_COLUMNS)


def compact_monthly_batches(table: BatchedTable, latest: str) -> DataFrame:
    """Merge all monthly batches before ``latest``, which may still grow, into one
    snapshot; returns the stored fact, whose ``batch`` is ``snapshot`` or ``latest``."""
    if table.merge((date.fromisoformat(f"{latest}-01") - timedelta(days=1)).strftime("%Y-%m"), summed_by_keys):
        table.remove_merged()
    batch = F.when(F.col("batch") >= latest, F.col("batch")).otherwise("snapshot")
    return table.rows().select(batch.alias("batch"), *FACT_COLUMNS)


def fact_attendance_by_host(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """As ``fact_attendance`` with the host ``Country_id`` in place of the
    nationality; a NULL ``personCountryId`` no longer drops a line."""
    lines = results.select(
        F.col("competitionId").alias("Competition_id"), F.col("eventId").alias("Puzzle_id")
    ).where(all_present("Competition_id", "Puzzle_id"))
    comp = competition_keys(competitions).select("_cid", "Localization_id", "Country_id", "Time_id")
    comp = comp.where(all_present("_cid", "Localization_id", "Country_id", "Time_id"))
    return count_lines_per_keys(lines, comp, ["Puzzle_id"], HOST_FACT_KEYS)


def fact_attendance_conformed(
    results: DataFrame, competitions: DataFrame, countries: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Attendance fact whose keys match the place and nationality dimensions.

    The place key uses the host country's *name*, and ``Nationality_id`` is
    the name of the country whose id is the line's ``personCountryId``.  A key
    that finds no country is NULL and drops the line.  Two ids sharing one
    name fall into one row.  When both lookups are proven small the lines
    meet both in broadcast joins and are counted in one shuffle; otherwise
    they are counted by country id first and named afterwards.
    """
    names = countries.select(F.col("id").alias("_nid"), F.col("name").alias("_nname")).where(
        F.col("_nname").isNotNull()
    )
    lines = results.select(
        F.col("competitionId").alias("Competition_id"),
        F.col("eventId").alias("Puzzle_id"),
        F.col("personCountryId").alias("_nat"),
    ).where(all_present("Competition_id", "Puzzle_id", "_nat"))
    comp = competition_keys(competitions, countries).select("_cid", "Localization_id", "Time_id")
    comp = comp.where(all_present("_cid", "Localization_id", "Time_id"))
    (comp_side, comp_small), (names_side, names_small) = lookup_sides([comp, names], max_broadcast_rows)
    if comp_small and names_small:
        joined = lines.join(comp_side, lines["Competition_id"] == comp_side["_cid"], "inner").join(
            names_side, F.col("_nat") == names_side["_nid"], "inner"
        )
        counted = joined.groupBy(
            "Competition_id", "Localization_id", "Puzzle_id", F.col("_nname").alias("Nationality_id"), "Time_id"
        ).agg(F.count(F.lit(1)).alias(COUNT))
        return counted.select(*FACT_COLUMNS)
    by_id = count_lines_per_keys(
        lines, comp, ["Puzzle_id", "_nat"], ["Competition_id", "Localization_id", "Puzzle_id", "_nat", "Time_id"],
        max_broadcast_rows=max_broadcast_rows,
    )
    named = by_id.join(names, by_id["_nat"] == F.col("_nid"), "inner")
    summed = named.groupBy(
        "Competition_id", "Localization_id", "Puzzle_id", F.col("_nname").alias("Nationality_id"), "Time_id"
    ).agg(F.sum(COUNT).alias(COUNT))
    return summed.select(*FACT_COLUMNS)


def fact_attendance_per_archive(lines: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The attendance fact of every landed export version at once, from the
    Results and Competitions members of each archive: ``archive`` followed
    by the fact's columns.  A line meets only its own archive's competitions.
    Lines are counted first unless the competitions are few enough to broadcast.
    """
    parsed = parse_members(lines)
    results = parsed_table(parsed, "Results").select(
        "archive",
        F.col("competitionId").alias("Competition_id"),
        F.col("eventId").alias("Puzzle_id"),
        F.col("personCountryId").alias("Nationality_id"),
    ).where(all_present("Competition_id", "Puzzle_id", "Nationality_id"))
    comps = parsed_table(parsed, "Competitions")
    keys = comps.select(
        F.col("archive").alias("_carchive"),
        F.col("id").alias("_cid"),
        place_key("cityName", "countryId").alias("Localization_id"),
        date_key("day", "month", "year").alias("Time_id"),
    ).where(all_present("_cid", "Localization_id", "Time_id"))
    results = results.withColumn("_n", F.lit(1).cast("long"))
    if has_at_most(keys, max_broadcast_rows):
        keys = F.broadcast(keys)
    else:
        results = results.groupBy("archive", "Competition_id", "Puzzle_id", "Nationality_id").agg(F.sum("_n").alias("_n"))
    joined = results.join(keys, (F.col("archive") == F.col("_carchive")) & (F.col("Competition_id") == F.col("_cid")), "inner")
    counted = joined.groupBy("archive", *FACT_KEYS).agg(F.sum("_n").alias(COUNT))
    return counted.select("archive", *FACT_COLUMNS)


# Reference SQL of the facts over tables named round_results, competitions
# and countries (DuckDB dialect).


def _slug_sql(x: str) -> str:
    return SLUG_SQL.format(x=x)


FACT_ATTENDANCE_SQL = f"""
SELECT count(*)::BIGINT AS Number_of_participants, r.competitionId AS Competition_id,
       {_slug_sql("lower(c.cityName) || '_' || lower(c.countryId)")} AS Localization_id,
       r.eventId AS Puzzle_id, r.personCountryId AS Nationality_id,
       c.day::VARCHAR || '_' || c.month::VARCHAR || '_' || c.year::VARCHAR AS Time_id
FROM round_results r JOIN competitions c ON c.id = r.competitionId
WHERE r.eventId IS NOT NULL AND r.personCountryId IS NOT NULL AND c.cityName IS NOT NULL
  AND c.countryId IS NOT NULL AND c.day IS NOT NULL AND c.month IS NOT NULL AND c.year IS NOT NULL
GROUP BY ALL
"""

FACT_ATTENDANCE_BY_HOST_SQL = f"""
SELECT count(*)::BIGINT AS Number_of_participants, r.competitionId AS Competition_id,
       {_slug_sql("lower(c.cityName) || '_' || lower(c.countryId)")} AS Localization_id,
       r.eventId AS Puzzle_id, c.countryId AS Country_id,
       c.day::VARCHAR || '_' || c.month::VARCHAR || '_' || c.year::VARCHAR AS Time_id
FROM round_results r JOIN competitions c ON c.id = r.competitionId
WHERE r.eventId IS NOT NULL AND c.cityName IS NOT NULL
  AND c.countryId IS NOT NULL AND c.day IS NOT NULL AND c.month IS NOT NULL AND c.year IS NOT NULL
GROUP BY ALL
"""

FACT_ATTENDANCE_CONFORMED_SQL = f"""
SELECT count(*)::BIGINT AS Number_of_participants, r.competitionId AS Competition_id,
       {_slug_sql("lower(c.cityName) || '_' || lower(h.name)")} AS Localization_id,
       r.eventId AS Puzzle_id, n.name AS Nationality_id,
       c.day::VARCHAR || '_' || c.month::VARCHAR || '_' || c.year::VARCHAR AS Time_id
FROM round_results r JOIN competitions c ON c.id = r.competitionId
JOIN countries h ON h.id = c.countryId
JOIN countries n ON n.id = r.personCountryId
WHERE r.eventId IS NOT NULL AND c.cityName IS NOT NULL AND h.name IS NOT NULL AND n.name IS NOT NULL
  AND c.day IS NOT NULL AND c.month IS NOT NULL AND c.year IS NOT NULL
GROUP BY ALL
"""

FACT_ATTENDANCE_PER_ARCHIVE_SQL = f"""
SELECT r.archive, count(*)::BIGINT AS Number_of_participants, r.competitionId AS Competition_id,
       {_slug_sql("lower(c.cityName) || '_' || lower(c.countryId)")} AS Localization_id,
       r.eventId AS Puzzle_id, r.personCountryId AS Nationality_id,
       c.day::VARCHAR || '_' || c.month::VARCHAR || '_' || c.year::VARCHAR AS Time_id
FROM ({member_records_sql("Results")}) r JOIN ({member_records_sql("Competitions")}) c
  ON c.archive = r.archive AND c.id = r.competitionId
WHERE r.eventId IS NOT NULL AND r.personCountryId IS NOT NULL AND c.cityName IS NOT NULL
  AND c.countryId IS NOT NULL AND c.day IS NOT NULL AND c.month IS NOT NULL AND c.year IS NOT NULL
GROUP BY ALL
"""

_MONTHLY_FACT_SQL = FACT_ATTENDANCE_SQL.replace("SELECT count(*)", "SELECT strftime(r.posted_at, '%Y-%m') AS batch, count(*)", 1)

COMPACT_ATTENDANCE_BATCHES_SQL = f"""
WITH m AS ({_MONTHLY_FACT_SQL}), l AS (SELECT strftime(max(posted_at), '%Y-%m') AS latest FROM round_results)
SELECT CASE WHEN batch = latest THEN batch ELSE 'snapshot' END AS batch, sum(Number_of_participants)::BIGINT AS Number_of_participants,
       Competition_id, Localization_id, Puzzle_id, Nationality_id, Time_id
FROM m CROSS JOIN l GROUP BY ALL
"""

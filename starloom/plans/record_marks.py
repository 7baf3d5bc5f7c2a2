"""Record marks worked out anew from the results, to find exported marks that are wrong.

A value is a record when no value of the same puzzle and kind, dated the same day or
earlier, is smaller.  Whoever beats the world also beats their country, so lines are
first reduced to each country's best per day, then to the days on which a country's
record fell or was equalled; only these few are compared across continents and the world.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import all_present
from starloom.operators.joins import join_lines_to_lookup
from starloom.plans.reports import competition_start
from starloom.session import kept

# Kind of record: the column with its value and the one with its exported mark.
RECORD_TYPES = {"single": ("best", "regionalSingleRecord"), "average": ("average", "regionalAverageRecord")}
_LINE_KEYS = ["competitionId", "eventId", "personCountryId"]


def dated_bests(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """The smallest positive value per ``record_type``, competition, puzzle and country,
    with the competition's ``day``.  A repeated competition id counts with its first date."""
    smallest = [F.min(F.when(F.col(value) > 0, F.col(value))).alias(kind) for kind, (value, _) in RECORD_TYPES.items()]
    bests = results.where(all_present(*_LINE_KEYS)).groupBy(*_LINE_KEYS).agg(*smallest)
    days = competition_start(competitions).groupBy("_cid").agg(F.min("start").alias("day"))
    kinds = F.array(*[F.struct(F.lit(kind).alias("record_type"), F.col(kind).alias("value")) for kind in RECORD_TYPES])
    dated = bests.join(days, F.col("competitionId") == F.col("_cid")).select(*_LINE_KEYS, "day", F.explode(kinds).alias("k"))
    return dated.select(*_LINE_KEYS, "day", "k.*").where("value IS NOT NULL")


def _is_best_so_far(*scope: str) -> Column:
    """Whether no value of ``scope`` up to the end of the row's day is smaller."""
    until_then = Window.partitionBy("record_type", "eventId", *scope).orderBy("day").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return F.col("value") == F.min("value").over(until_then)


def records_set(bests: DataFrame, countries: DataFrame) -> DataFrame:
    """``record_type``, ``eventId``, ``personCountryId``, ``day`` and ``value`` of every record with
    its widest ``mark``: ``WR`` (world), ``CR`` (continent) or ``NR`` (country)."""
    daily = bests.groupBy("record_type", "eventId", "personCountryId", "day").agg(F.min("value").alias("value"))
    national = daily.withColumn("_nr", _is_best_so_far("personCountryId")).where("_nr").drop("_nr")
    continents = countries.groupBy(F.col("id").alias("_c")).agg(F.min("continentId").alias("_continent"))
    placed = national.join(continents, F.col("personCountryId") == F.col("_c"), "left")
    mark = F.when(_is_best_so_far(), "WR").when(F.col("_continent").isNotNull() & _is_best_so_far("_continent"), "CR")
    return placed.withColumn("mark", mark.otherwise("NR")).drop("_c", "_continent")


def audit_record_marks(results: DataFrame, competitions: DataFrame, countries: DataFrame) -> DataFrame:
    """Lines whose exported record mark differs from the one their values earn: ``line_no``,
    ``record_type``, ``exported`` and ``expected``.

    A value takes part if it is positive and its line has a puzzle, a country and a competition
    with a valid date; any other earns no mark.
    """
    bests = kept(dated_bests(results, competitions), "dated-bests")
    by_competition = bests.join(records_set(bests, countries), ["record_type", "eventId", "personCountryId", "day", "value"])
    # One row for both kinds, so that each line meets its records in one join.
    earned = [F.max(F.when(F.col("record_type") == kind, F.struct("value", "mark"))).alias(f"_{kind}") for kind in RECORD_TYPES]
    earned = kept(by_competition.groupBy(*[F.col(k).alias(f"_{k}") for k in _LINE_KEYS]).agg(*earned), "records-set")
    columns = [c for pair in RECORD_TYPES.values() for c in pair]
    lines = join_lines_to_lookup(results.select("line_no", *_LINE_KEYS, *columns), earned, _LINE_KEYS, [f"_{k}" for k in _LINE_KEYS])
    marks = F.array(*[
        F.struct(F.lit(kind).alias("record_type"), F.col(exported).alias("exported"),
                 F.when(F.col(value) == F.col(f"_{kind}.value"), F.col(f"_{kind}.mark")).alias("expected"))
        for kind, (value, exported) in RECORD_TYPES.items()])
    wrong = F.filter(marks, lambda m: ~m["exported"].eqNullSafe(m["expected"]))
    return lines.select("line_no", F.explode(wrong).alias("m")).select("line_no", "m.*")


# Reference SQL over the landed tables (DuckDB dialect).
AUDIT_RECORD_MARKS_SQL = """
WITH c AS (SELECT id, min(start) AS day FROM (
  SELECT id, try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d')::DATE AS start
  FROM competitions WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL) WHERE start IS NOT NULL GROUP BY id),
k AS (SELECT id, min(continentId) AS continent FROM countries GROUP BY id),
v AS (SELECT line_no, 'single' AS record_type, regionalSingleRecord AS exported, best AS value, competitionId, eventId, personCountryId
      FROM round_results
      UNION ALL SELECT line_no, 'average', regionalAverageRecord, average, competitionId, eventId, personCountryId FROM round_results),
p AS (SELECT v.*, c.day, k.continent,
             coalesce(value > 0 AND eventId IS NOT NULL AND personCountryId IS NOT NULL AND c.day IS NOT NULL, false) AS counts
      FROM v LEFT JOIN c ON c.id = v.competitionId LEFT JOIN k ON k.id = v.personCountryId),
w AS (SELECT *, min(value) FILTER (WHERE counts) OVER (PARTITION BY record_type, eventId ORDER BY day) AS world,
             min(value) FILTER (WHERE counts) OVER (PARTITION BY record_type, eventId, continent ORDER BY day) AS near,
             min(value) FILTER (WHERE counts) OVER (PARTITION BY record_type, eventId, personCountryId ORDER BY day) AS home FROM p),
e AS (SELECT line_no, record_type, exported,
             CASE WHEN NOT counts THEN NULL WHEN value = world THEN 'WR' WHEN continent IS NOT NULL AND value = near THEN 'CR'
                  WHEN value = home THEN 'NR' END AS expected FROM w)
SELECT * FROM e WHERE exported IS DISTINCT FROM expected
"""

"""Rank tables: every competitor's best results, ranked in the world, on their continent and in their country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ranking import with_rank
from starloom.session import new_work_dir

RANK_TYPES = {"single": "best", "average": "average"}


def best_results(results: DataFrame) -> DataFrame:
    """``rank_type``, ``personId``, ``eventId`` and ``result``, the smallest positive
    value: of attempts as ``single``, of averages as ``average``."""
    kinds = F.array(*[F.struct(F.lit(t).alias("rank_type"), F.col(c).alias("result")) for t, c in RANK_TYPES.items()])
    values = results.where("personId IS NOT NULL AND eventId IS NOT NULL").select("personId", "eventId", F.explode(kinds).alias("k"))
    return values.where("k.result > 0").groupBy("k.rank_type", "personId", "eventId").agg(F.min("k.result").alias("result"))


def home_of_persons(persons: DataFrame, countries: DataFrame) -> DataFrame:
    """``_pid``, ``_country`` and ``_continent``: a person's country is that of their
    first record, whose ``subid`` is 1."""
    homes = persons.where("subid = 1").groupBy(F.col("id").alias("_pid")).agg(F.min("countryId").alias("_country"))
    places = countries.groupBy(F.col("id").alias("_c")).agg(F.min("continentId").alias("_continent"))
    return homes.join(places, F.col("_country") == F.col("_c"), "left").drop("_c")


def build_rank_tables(results: DataFrame, persons: DataFrame, countries: DataFrame) -> DataFrame:
    """Rank every competitor's best single and average per puzzle.

    People with equal results share a rank, and the ranks after them are
    skipped.  Where the country or continent is unknown, that rank is NULL; the
    person still counts in the others.
    """
    homes = home_of_persons(persons, countries)
    best = best_results(results).join(homes, F.col("personId") == F.col("_pid"), "left").drop("_pid")
    # Ranks need it twice each.
    path = new_work_dir(best.sparkSession, "best-results")
    best.write.parquet(path)
    ranked = best.sparkSession.read.schema(best.schema).parquet(path)
    for name, place in (("world_rank", []), ("continent_rank", ["_continent"]), ("country_rank", ["_country"])):
        ranked = with_rank(ranked, ["rank_type", "eventId", *place], "result", name)
    return ranked.select("rank_type", "personId", "eventId", "result", "world_rank", "continent_rank", "country_rank")


# Reference SQL over the landed tables (DuckDB dialect).
BUILD_RANK_TABLES_SQL = """
WITH v AS (SELECT 'single' AS rank_type, personId, eventId, best AS result FROM round_results
           UNION ALL SELECT 'average', personId, eventId, average FROM round_results),
b AS (SELECT rank_type, personId, eventId, min(result) AS result FROM v
      WHERE result > 0 AND personId IS NOT NULL AND eventId IS NOT NULL GROUP BY ALL),
h AS (SELECT DISTINCT p.id, p.countryId AS country, c.continentId AS continent
      FROM persons p LEFT JOIN (SELECT DISTINCT id, continentId FROM countries) c ON c.id = p.countryId WHERE p.subid = 1),
r AS (SELECT b.*, country, continent FROM b LEFT JOIN h ON h.id = b.personId)
SELECT rank_type, personId, eventId, result, rank() OVER (PARTITION BY rank_type, eventId ORDER BY result) AS world_rank,
       CASE WHEN continent IS NOT NULL THEN rank() OVER (PARTITION BY rank_type, eventId, continent ORDER BY result) END AS continent_rank,
       CASE WHEN country IS NOT NULL THEN rank() OVER (PARTITION BY rank_type, eventId, country ORDER BY result) END AS country_rank
FROM r
"""

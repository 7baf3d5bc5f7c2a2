"""Place spellings that the exact place key keeps apart.

The place key only lower-cases and drops punctuation, so ``São Paulo`` and
``Sao Paulo``, or a name with stray or no-break spaces, get different keys.
Clusters group a host country's city spellings by a looser key: every run
of characters other than letters, accents and numbers becomes one space, the
ends are trimmed (a name with nothing else keeps its own spelling), and the rest is compared under Spark's accent- and
case-insensitive Unicode collation.  Grouping by that key is one
aggregation with partial combining: no pair of spellings is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import all_present, as_column, place_key

# Collation under which two spellings of one place compare equal.
LOOSE_COLLATION = "UNICODE_CI_AI"


def loose_city(city: Column | str) -> Column:
    """Letters and numbers of a city name, runs of anything else as one
    space, trimmed, under an accent- and case-insensitive collation."""
    words = F.trim(F.regexp_replace(as_column(city), r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.collate(F.when(words != "", words).otherwise(as_column(city)), LOOSE_COLLATION)


def city_alias_clusters(competitions: DataFrame) -> DataFrame:
    """One row per host country and loose city key.

    Columns: ``countryId``, ``cluster`` (a representative: the most used
    spelling, ties to the smallest), ``spellings`` and ``place_keys`` (sorted
    distinct values merged into the cluster), ``n_spellings`` and
    ``n_competitions``.  A cluster with several place keys names one place
    that the exact key splits.
    """
    comp = competitions.where(all_present("cityName", "countryId")).select(
        "countryId", "cityName", loose_city("cityName").alias("_loose"),
        place_key("cityName", "countryId").alias("_pk"),
    )
    per_spelling = comp.groupBy("countryId", "_loose", "cityName", "_pk").agg(F.count(F.lit(1)).alias("_n"))
    clusters = per_spelling.groupBy("countryId", "_loose").agg(
        F.array_sort(F.collect_list(F.struct((F.lit(0) - F.col("_n")).alias("o"), "cityName")))[0]["cityName"].alias(
            "cluster"
        ),
        F.array_sort(F.collect_set("cityName")).alias("spellings"),
        F.array_sort(F.collect_set("_pk")).alias("place_keys"),
        F.sum("_n").alias("n_competitions"),
    )
    return clusters.select(
        "countryId", "cluster", "spellings", "place_keys",
        F.size("spellings").cast("long").alias("n_spellings"), "n_competitions",
    )

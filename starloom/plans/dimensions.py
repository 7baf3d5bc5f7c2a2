"""Dimension builders of the attendance star schema.

Each builder takes the export tables as DataFrames and returns the rows of
one dimension, in the target schema's column names.  Step order matters: it
decides which NULLs remove a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import all_present, continent_adjective, date_key, place_key
from starloom.functions.keys import SLUG_SQL
from starloom.operators.columns import drop_incomplete
from starloom.operators.joins import enrich, map_values

COMPETITION_FIELDS = ["id", "name", "cityName", "countryId", "year", "month", "day"]


def complete_competitions(competitions: DataFrame) -> DataFrame:
    """Competitions whose seven loaded fields are all present, those seven
    columns only.  Empty strings, blanks and ``NA`` are values."""
    return drop_incomplete(competitions.select(*COMPETITION_FIELDS), COMPETITION_FIELDS)


def dim_competition(competitions: DataFrame) -> DataFrame:
    """``(Id, Name)`` of every competition with all seven fields present.

    A NULL in any of the seven drops the row although only two are kept.  No
    deduplication; cancelled competitions stay.
    """
    return complete_competitions(competitions).select(F.col("id").alias("Id"), F.col("name").alias("Name"))


def dim_puzzle(events: DataFrame) -> DataFrame:
    """``(Id, Name)`` of every puzzle type with both present; ids stay text."""
    return events.where(all_present("id", "name")).select(F.col("id").alias("Id"), F.col("name").alias("Name"))


def dim_time(competitions: DataFrame) -> DataFrame:
    """Distinct complete start dates, keyed by unpadded ``day_month_year``.

    Dates are not validated.  The distinct runs on three integers, after a
    partial aggregation on every task.
    """
    parts = competitions.select(
        F.col("day").cast("int").alias("Date_day"),
        F.col("month").cast("int").alias("Date_month"),
        F.col("year").cast("int").alias("Date_year"),
    ).where(all_present("Date_day", "Date_month", "Date_year"))
    return parts.distinct().select(
        date_key("Date_day", "Date_month", "Date_year").alias("Id"), "Date_day", "Date_month", "Date_year"
    )


def country_continent(countries: DataFrame, continents: DataFrame) -> DataFrame:
    """Countries with their continent's name, by a left join on continent id.
    Columns: ``country_id``, ``country_name``, ``continent_name``."""
    c = countries.select(
        F.col("id").alias("country_id"), F.col("name").alias("country_name"), F.col("continentId").alias("_cont")
    )
    k = continents.select(F.col("id").alias("_kid"), F.col("name").alias("continent_name"))
    return enrich(c, k, "_cont", "_kid").select("country_id", "country_name", "continent_name")


def competition_places(competitions: DataFrame, countries: DataFrame, continents: DataFrame) -> DataFrame:
    """Every competition with its host country's name and continent name,
    by chained left joins on exact ids.  Unmatched fields are NULL."""
    places = country_continent(countries, continents)
    return enrich(competitions, places, "countryId", "country_id").drop("country_id")


def localization_rows(
    competitions: DataFrame, countries: DataFrame, continents: DataFrame, order_col: str | None = None
) -> DataFrame:
    """Place rows before deduplication: ``Id, City, Country, Continent`` (and
    ``order_col`` when given), rows with a NULL City, Country or Continent
    dropped."""
    extra = [order_col] if order_col else []
    comp = competitions.select("cityName", "countryId", *extra)
    rows = competition_places(comp, countries, continents).select(
        F.col("cityName").alias("City"),
        F.col("country_name").alias("Country"),
        F.col("continent_name").alias("Continent"),
        *extra,
    )
    rows = rows.where(all_present("City", "Country", "Continent"))
    return rows.select(place_key("City", "Country").alias("Id"), "City", "Country", "Continent", *extra)


def dim_localization(
    competitions: DataFrame, countries: DataFrame, continents: DataFrame, order_col: str = "_order"
) -> DataFrame:
    """One row per place key of city and host country *name*.

    ``competitions`` must carry ``order_col``, a sortable stored-row-order key
    (see ``starloom.sources.tables.stored_order``): the first competition of a
    place decides its City, Country and Continent, so the first spelling wins.
    """
    rows = localization_rows(competitions, countries, continents, order_col)
    payload = F.struct("Id", "City", "Country", "Continent")
    firsts = rows.groupBy("Id").agg(F.min_by(payload, F.col(order_col)).alias("_p"))
    return firsts.select("_p.*")


def dim_nationality(countries: DataFrame, continents: DataFrame, demonyms: DataFrame) -> DataFrame:
    """Each country by *name*, with its demonym and continent adjective.

    Rows whose country name or continent name is NULL are dropped; no dedup.
    The demonym is looked up by the name, exactly, so it is NULL whenever the
    name differs from the lookup's key (which is the country id).
    """
    named = country_continent(countries, continents).where(all_present("country_name", "continent_name"))
    looked = map_values(named, "country_name", demonyms, "country", "demonym", "Name")
    return looked.select(
        F.col("country_name").alias("Id"), "Name", continent_adjective("continent_name").alias("Continent")
    )


# Reference SQL over tables named as the landed datasets (DuckDB dialect);
# stored row order is the scan order of the table.

COMPLETE_COMPETITIONS_SQL = """
SELECT id, name, cityName, countryId, year, month, day FROM competitions
WHERE id IS NOT NULL AND name IS NOT NULL AND cityName IS NOT NULL AND countryId IS NOT NULL
  AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
"""

DIM_COMPETITION_SQL = f"SELECT id AS Id, name AS Name FROM ({COMPLETE_COMPETITIONS_SQL})"

DIM_PUZZLE_SQL = "SELECT id AS Id, name AS Name FROM puzzle_events WHERE id IS NOT NULL AND name IS NOT NULL"

DIM_TIME_SQL = """
SELECT DISTINCT day::VARCHAR || '_' || month::VARCHAR || '_' || year::VARCHAR AS Id,
       day::INTEGER AS Date_day, month::INTEGER AS Date_month, year::INTEGER AS Date_year
FROM competitions WHERE day IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL
"""

DIM_LOCALIZATION_SQL = f"""
SELECT Id, City, Country, Continent FROM (
  SELECT *, row_number() OVER (PARTITION BY Id ORDER BY pos) AS rn FROM (
    SELECT {SLUG_SQL.format(x="lower(c.cityName) || '_' || lower(k.name)")} AS Id,
           c.cityName AS City, k.name AS Country, t.name AS Continent, c.pos
    FROM (SELECT *, row_number() OVER () AS pos FROM competitions) c
    LEFT JOIN countries k ON k.id = c.countryId
    LEFT JOIN continents t ON t.id = k.continentId
    WHERE c.cityName IS NOT NULL AND k.name IS NOT NULL AND t.name IS NOT NULL))
WHERE rn = 1
"""

DIM_NATIONALITY_SQL = """
SELECT k.name AS Id, d.demonym AS Name,
       CASE WHEN t.name = 'Multiple Continents' THEN 'Multiple' ELSE t.name || 'n' END AS Continent
FROM countries k LEFT JOIN continents t ON t.id = k.continentId
LEFT JOIN demonyms d ON d.country = k.name
WHERE k.name IS NOT NULL AND t.name IS NOT NULL
"""

COMPETITION_PLACES_SQL = """
SELECT c.id, c.cityName, c.countryId, k.name AS country_name, t.name AS continent_name
FROM competitions c LEFT JOIN countries k ON k.id = c.countryId
LEFT JOIN continents t ON t.id = k.continentId
"""

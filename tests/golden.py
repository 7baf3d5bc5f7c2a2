"""A small invented export, its expected star tables, and helpers to load it.

All rows are made up for the tests: names of places, people and competitions
are invented, and the dirty rows (NULLs, unknown ids, two spellings of one
city) are deliberate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONTINENTS = [
    ("_Europe", "Europe"),
    ("_North America", "North America"),
    ("_South America", "South America"),
    ("_Multiple Continents", "Multiple Continents"),
]
COUNTRIES = [
    ("Poland", "_Europe", "Poland"),
    ("USA", "_North America", "United States"),
    ("Brazil", "_South America", "Brazil"),
    ("XW", "_Multiple Continents", "Multiple Countries (World)"),
    ("Atlantis", "_Nowhere", "Atlantis"),
]
EVENTS = [("333", "3x3x3 Cube"), ("333mbf", "3x3x3 Multi-Blind"), ("222", "2x2x2 Cube"), ("magic", None)]
COMPETITIONS = [
    ("Krakow23", "Kraków Open", "Kraków", "Poland", 2023, 6, 3),
    ("StLouis23", "St. Louis Open", "St. Louis, Missouri", "USA", 2023, 6, 3),
    ("StLouisFall23", "St Louis Fall", "St Louis Missouri", "USA", 2023, 10, 14),
    ("SaoPaulo22", "São Paulo Open", "São Paulo", "Brazil", 2022, 12, 1),
    ("Unnamed22", None, "Kraków", "Poland", 2022, 1, 9),
    ("Lost21", "Lost Open", "Poseidonia", "Atlantis", 2021, 5, 5),
    ("NoCity21", "No City Open", None, "Poland", 2021, 7, 7),
]
RESULTS = [
    ("Krakow23", "333", "P1", "Poland"),
    ("Krakow23", "333", "P1", "Poland"),
    ("Krakow23", "333", "P2", "Poland"),
    ("Krakow23", "333", "P3", "USA"),
    ("Krakow23", "333mbf", "P1", "Poland"),
    ("StLouis23", "333", "P3", "USA"),
    ("SaoPaulo22", "222", None, "Brazil"),
    ("SaoPaulo22", "222", "P4", None),
    ("Unnamed22", "333", "P2", "Poland"),
]
PERSONS = [("P1", 1, "Poland", "f"), ("P2", 1, "Poland", "m"), ("P3", 1, "USA", None), ("P4", 1, "Brazil", "o")]
DEMONYMS = [("Poland", "Polish"), ("USA", "American"), ("Brazil", "Brazilian"), ("XW", "XW")]

EXPECTED = {
    "Competitions": {
        ("Krakow23", "Kraków Open"),
        ("StLouis23", "St. Louis Open"),
        ("StLouisFall23", "St Louis Fall"),
        ("SaoPaulo22", "São Paulo Open"),
        ("Lost21", "Lost Open"),
    },
    "Puzzle": {("333", "3x3x3 Cube"), ("333mbf", "3x3x3 Multi-Blind"), ("222", "2x2x2 Cube")},
    "Time": {
        ("3_6_2023", 3, 6, 2023),
        ("14_10_2023", 14, 10, 2023),
        ("1_12_2022", 1, 12, 2022),
        ("9_1_2022", 9, 1, 2022),
        ("5_5_2021", 5, 5, 2021),
        ("7_7_2021", 7, 7, 2021),
    },
    "Localization": {
        ("kraków_poland", "Kraków", "Poland", "Europe"),
        ("st_louis_missouri_united_states", "St. Louis, Missouri", "United States", "North America"),
        ("são_paulo_brazil", "São Paulo", "Brazil", "South America"),
    },
    "Nationality": {
        ("Poland", "Polish", "Europen"),
        ("United States", None, "North American"),
        ("Brazil", "Brazilian", "South American"),
        ("Multiple Countries (World)", None, "Multiple"),
    },
    "Attendance": {
        (3, "Krakow23", "kraków_poland", "333", "Poland", "3_6_2023"),
        (1, "Krakow23", "kraków_poland", "333", "USA", "3_6_2023"),
        (1, "Krakow23", "kraków_poland", "333mbf", "Poland", "3_6_2023"),
        (1, "StLouis23", "st_louis_missouri_usa", "333", "USA", "3_6_2023"),
        (1, "SaoPaulo22", "são_paulo_brazil", "222", "Brazil", "1_12_2022"),
        (1, "Unnamed22", "kraków_poland", "333", "Poland", "9_1_2022"),
    },
    "ByHost": {
        (4, "Krakow23", "kraków_poland", "333", "Poland", "3_6_2023"),
        (1, "Krakow23", "kraków_poland", "333mbf", "Poland", "3_6_2023"),
        (1, "StLouis23", "st_louis_missouri_usa", "333", "USA", "3_6_2023"),
        (2, "SaoPaulo22", "são_paulo_brazil", "222", "Brazil", "1_12_2022"),
        (1, "Unnamed22", "kraków_poland", "333", "Poland", "9_1_2022"),
    },
    "Orphans": {
        ("Competition_id", 1),
        ("Nationality_id", 2),
        ("Time_id", 0),
        ("Localization_id", 1),
        ("Puzzle_id", 0),
    },
}


def golden_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The invented export as DataFrames, by landed table name.  Results
    carry line numbers in file order."""
    return {
        "continents": spark.createDataFrame(CONTINENTS, "id string, name string"),
        "countries": spark.createDataFrame(COUNTRIES, "id string, continentId string, name string"),
        "puzzle_events": spark.createDataFrame(EVENTS, "id string, name string"),
        "competitions": spark.createDataFrame(
            COMPETITIONS, "id string, name string, cityName string, countryId string, year int, month int, day int"
        ),
        "round_results": spark.createDataFrame(
            [(i + 1, *r) for i, r in enumerate(RESULTS)],
            "line_no long, competitionId string, eventId string, personId string, personCountryId string",
        ),
        "persons": spark.createDataFrame(PERSONS, "id string, subid int, countryId string, gender string"),
        "demonyms": spark.createDataFrame(DEMONYMS, "country string, demonym string"),
    }


def write_golden(spark: SparkSession, folder: str, ledger_rows: list[tuple] | None = None) -> str:
    """Land the invented export as Parquet tables under ``folder``; the
    competitions file keeps the order above."""
    for name, df in golden_tables(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(
        ledger_rows or [], "feed string, seq long, version string, table_name string, n_records long, loaded_at timestamp"
    ).coalesce(1).write.mode("overwrite").parquet(f"{folder}/load_ledger.parquet")
    return folder

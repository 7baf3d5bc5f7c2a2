"""Declared schemas: the export's source tables and the target star schema."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Columns the load reads from each export table, with their declared types.
# Every source column is nullable; text columns stay text (an id such as 007
# is never read as a number).
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "Competitions": _struct(
        ("id", S, True), ("name", S, True), ("cityName", S, True), ("countryId", S, True),
        ("year", I, True), ("month", I, True), ("day", I, True),
    ),
    "Events": _struct(("id", S, True), ("name", S, True)),
    "Countries": _struct(("id", S, True), ("continentId", S, True), ("name", S, True)),
    "Continents": _struct(("id", S, True), ("name", S, True)),
    "Results": _struct(
        ("competitionId", S, True), ("eventId", S, True), ("personId", S, True),
        ("personCountryId", S, True),
    ),
    "Persons": _struct(("id", S, True), ("subid", I, True), ("countryId", S, True), ("gender", S, True)),
}

# The export tables a load reads, in load order.
EXPORT_TABLES = ["Competitions", "Events", "Countries", "Continents", "Results", "Persons"]

# Target star schema.  ``nullable=False`` marks the NOT NULL columns; Spark's
# file tables do not enforce them, so the load checks them itself.
TARGET_SCHEMAS: dict[str, T.StructType] = {
    "Competitions": _struct(("Id", S, False), ("Name", S, True)),
    "Localization": _struct(("Id", S, False), ("City", S, False), ("Country", S, True), ("Continent", S, True)),
    "Time": _struct(("Id", S, False), ("Date_day", I, False), ("Date_month", I, False), ("Date_year", I, False)),
    "Nationality": _struct(("Id", S, False), ("Name", S, True), ("Continent", S, False)),
    "Puzzle": _struct(("Id", S, True), ("Name", S, True)),
    "Attendance": _struct(
        ("Number_of_participants", L, False), ("Competition_id", S, False), ("Nationality_id", S, False),
        ("Time_id", S, False), ("Localization_id", S, False), ("Puzzle_id", S, False),
    ),
}

# Dimensions in load order, and the fact's foreign keys with their dimension.
DIMENSION_TABLES = ["Competitions", "Puzzle", "Time", "Localization", "Nationality"]
FACT_TABLE = "Attendance"
STAR_TABLES = DIMENSION_TABLES + [FACT_TABLE]
FACT_FOREIGN_KEYS = {
    "Competition_id": "Competitions",
    "Localization_id": "Localization",
    "Puzzle_id": "Puzzle",
    "Nationality_id": "Nationality",
    "Time_id": "Time",
}

# Output column order of the attendance facts.
FACT_KEYS = ["Competition_id", "Localization_id", "Puzzle_id", "Nationality_id", "Time_id"]
FACT_COLUMNS = ["Number_of_participants"] + FACT_KEYS
HOST_FACT_KEYS = ["Competition_id", "Localization_id", "Puzzle_id", "Country_id", "Time_id"]

LEDGER_SCHEMA = _struct(
    ("feed", S, True), ("seq", L, True), ("version", S, True), ("table_name", S, True),
    ("n_records", L, True), ("loaded_at", T.TimestampType(), True),
)

# Partition column of every stored star table: the ledger sequence number of
# the load that wrote the rows.
BATCH_COLUMN = "batch"


def ddl_columns(schema: T.StructType) -> str:
    """Column list of a CREATE TABLE statement for ``schema``."""
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString().upper()}{'' if f.nullable else ' NOT NULL'}"
        for f in schema.fields
    )

"""Results that wait until an export version completes their competition.

A results record counts in the attendance fact only with a competition that has a
place and a date.  Records without one are kept in quarantine with the reason, and
enter the fact with the first later version whose competitions complete them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import all_present, date_key, place_key
from starloom.operators.joins import join_lines_to_lookup
from starloom.plans.facts import COUNT
from starloom.plans.version_runs import RunTables
from starloom.schemas import FACT_COLUMNS, FACT_KEYS

FACT = ("feed string, version string, is_late boolean, Number_of_participants long, Competition_id string, Localization_id string, "
        "Puzzle_id string, Nationality_id string, Time_id string")
# A waiting record: the version that brought it and its number within the feed, the record as first exported, and why it waits.
WAITING = "feed string, version string, n long, record_no long, competitionId string, eventId string, personId string, personCountryId string, reason string"
INCOMPLETE = "incomplete competition"


def _columns(schema: str) -> list[str]:
    return [f.split()[0] for f in schema.split(", ")]


def waiting_reason(known: Column) -> Column:
    """Why a record can't enter: a field it lacks itself, or its competition, which
    is ``known`` if any version up to now has it."""
    own = [F.when(F.col(c).isNull(), f"no {c}") for c in ("competitionId", "eventId", "personCountryId")]
    return F.coalesce(*own, F.when(known, INCOMPLETE).otherwise("unknown competition"))


def admit_late_results(tables: RunTables, files: DataFrame) -> DataFrame:
    """Take up the new versions in ``files`` and return the stored fact.

    ``version`` is the one at which the records entered, ``is_late`` whether an
    earlier one had brought them.
    """
    new = tables.new_versions(files)
    if new is not None:
        last = tables.last_run()
        run = last + 1
        fields = _columns(WAITING)[:-1]
        arrived = new.new_results().select(*fields, F.lit(None).cast("string").alias("reason"))
        records = tables.read("waiting", WAITING, last).unionByName(arrived)
        competitions = new.first_competitions(["cityName", "countryId", "day", "month", "year"]).select(
            F.col("feed").alias("_f"), F.col("version").alias("_v"), F.col("n").alias("_n"), F.col("id").alias("_id"),
            place_key("cityName", "countryId").alias("Localization_id"), date_key("day", "month", "year").alias("Time_id"))
        # Which version completes a competition is found once for all records that one version brought.
        asked = records.where("competitionId IS NOT NULL").select("feed", "n", "competitionId").distinct()
        met = asked.join(competitions, (F.col("feed") == F.col("_f")) & (F.col("competitionId") == F.col("_id")) & (F.col("_n") >= F.col("n")))
        whole = F.when(all_present("Localization_id", "Time_id"), F.struct("_n", "_v", "Localization_id", "Time_id"))
        entry = met.groupBy(F.col("feed").alias("_f"), F.col("n").alias("_b"), F.col("competitionId").alias("_id")).agg(F.min(whole).alias("entry"))
        rows = join_lines_to_lookup(records, entry, ["feed", "n", "competitionId"], ["_f", "_b", "_id"])
        enters = F.col("entry").isNotNull() & all_present("eventId", "personCountryId")
        known = F.col("_id").isNotNull() | F.coalesce(F.col("reason") == INCOMPLETE, F.lit(False))
        rows = rows.withColumns({"enters": enters, "reason": waiting_reason(known)})
        entered = rows.where("enters").select(
            "feed", F.col("entry._v").alias("version"), (F.col("entry._n") > F.col("n")).alias("is_late"), F.col("competitionId").alias("Competition_id"),
            "entry.Localization_id", F.col("eventId").alias("Puzzle_id"), F.col("personCountryId").alias("Nationality_id"), "entry.Time_id")
        fact = entered.groupBy("feed", "version", "is_late", *FACT_KEYS).agg(F.count("*").alias(COUNT))
        tables.write("fact", fact.where("NOT is_late").select(*_columns(FACT)), run)
        tables.write("late_fact", fact.where("is_late").select(*_columns(FACT)), run)
        tables.write("waiting", rows.where("NOT enters").select(*_columns(WAITING)), run)
        tables.finish(new.versions, run)
    stored = tables.read("fact", FACT).unionByName(tables.read("late_fact", FACT))
    return stored.select("feed", "version", "is_late", *FACT_COLUMNS)


def waiting_results(tables: RunTables) -> DataFrame:
    """The records in quarantine after the last run."""
    return tables.read("waiting", WAITING, tables.last_run())

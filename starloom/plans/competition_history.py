"""The states a competition had across export versions.

A dimension keeps a competition as it was first loaded.  Here each state has a row
of its own with the versions it was valid for, so that a renamed competition keeps
both names.  Rows that have ended are written once and never touched again; the
others are carried on from run to run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans.version_runs import RunTables

STATE = ["name", "cityName", "countryId", "year", "month", "day"]
HISTORY = ("feed string, id string, valid_from string, valid_to string, name string, cityName string, countryId string, "
           "year int, month int, day int, n_results long")
# Rows still valid also carry the version they were last seen in, and its number.
OPEN = f"{HISTORY}, last_version string, n long"


def joined_runs(rows: DataFrame) -> DataFrame:
    """One row per feed, id and unbroken run of equal states.  ``rows`` has one per
    version, with its number ``n`` and ``version``, or an earlier run up to there."""
    order = Window.partitionBy("feed", "id").orderBy("n")
    state = F.struct(*STATE)
    goes_on = (F.lag("n").over(order) == F.col("n") - 1) & F.lag(state).over(order).eqNullSafe(state)
    rows = rows.withColumn("_opens", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    rows = rows.withColumn("_run", F.sum("_opens").over(order))
    return rows.groupBy("feed", "id", "_run").agg(
        F.min_by("valid_from", "n").alias("valid_from"), *[F.min_by(c, "n").alias(c) for c in STATE], F.sum("n_results").cast("long").alias("n_results"),
        F.max_by("version", "n").alias("last_version"), F.max("n").alias("n"))


def track_competition_changes(tables: RunTables, files: DataFrame) -> DataFrame:
    """Take up the new versions in ``files`` and return the whole history.

    One row per feed, competition and unbroken run of versions in which its
    fields stay the same: ``valid_from`` and ``valid_to`` (NULL while it is valid),
    the fields, and ``n_results``, the new results that these versions brought.
    """
    new = tables.new_versions(files)
    if new is not None:
        last = tables.last_run()
        arrived = new.new_results().groupBy(F.col("feed").alias("_f"), F.col("n").alias("_n"), F.col("competitionId").alias("_id")).agg(
            F.count("*").alias("n_results"))
        seen = new.first_competitions(STATE).join(
            arrived, (F.col("feed") == F.col("_f")) & (F.col("n") == F.col("_n")) & (F.col("id") == F.col("_id")), "left")
        columns = ["feed", "id", "n", "version", "valid_from", *STATE, "n_results"]
        seen = seen.withColumns({"valid_from": F.col("version"), "n_results": F.coalesce("n_results", F.lit(0))}).select(*columns)
        # Feeds without a new version stay as they are.
        before = tables.read("open", OPEN, last).withColumnRenamed("last_version", "version")
        latest = F.broadcast(new.versions.groupBy(F.col("feed").alias("_f")).agg(F.max("n").alias("_last")))
        runs = joined_runs(before.select(*columns).unionByName(seen)).join(latest, F.col("feed") == F.col("_f"), "left")
        ended = F.coalesce(F.col("n") < F.col("_last"), F.lit(False))
        runs = runs.withColumn("valid_to", F.when(ended, F.col("last_version")))
        names = lambda schema: [f.split()[0] for f in schema.split(", ")]
        tables.write("ended", runs.where("valid_to IS NOT NULL").select(*names(HISTORY)), last + 1)
        tables.write("open", runs.where("valid_to IS NULL").select(*names(OPEN)), last + 1)
        tables.finish(new.versions, last + 1)
    still = tables.read("open", OPEN, tables.last_run()).drop("last_version", "n")
    return tables.read("ended", HISTORY).unionByName(still)

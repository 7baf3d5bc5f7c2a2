"""Loading an export into the star schema: full, incremental and reruns.

A load reads the export tables, builds the five dimensions and the
attendance fact, writes each as one batch partition (dimensions only with
keys not stored yet), audits the fact's foreign keys and, only after every
write, appends its ledger rows.  The ledger's ``seq`` is the batch number,
so a load that stops part-way leaves batches nobody reads, and running it
again replaces them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.functions import all_present
from starloom.operators.constraints import audit_foreign_keys
from starloom.plans.dimensions import dim_competition, dim_localization, dim_nationality, dim_puzzle, dim_time
from starloom.plans.facts import fact_attendance
from starloom.plans.warehouse import StarWarehouse, run_together
from starloom.schemas import (
    DIMENSION_TABLES,
    FACT_COLUMNS,
    FACT_FOREIGN_KEYS,
    FACT_KEYS,
    FACT_TABLE,
    SOURCE_SCHEMAS,
    TARGET_SCHEMAS,
)
from starloom.sources.ledger import export_counts, ledger_rows
from starloom.sources.members import parse_members, parsed_table
from starloom.sources.tables import stored_order

RESULTS = "Results"


@dataclass
class Export:
    """The export tables a load reads, by export name, plus the demonym
    lookup.  ``Competitions`` should carry ``_order`` (stored row order) or
    be a plain file scan, from which it is derived."""

    tables: dict[str, DataFrame]
    demonyms: DataFrame

    def competitions_in_order(self) -> DataFrame:
        comp = self.tables["Competitions"]
        return comp if "_order" in comp.columns else comp.withColumn("_order", stored_order(comp))


@dataclass
class LoadReport:
    """What a load did.  ``skipped`` is true when the version was already
    loaded and nothing was written; ``fact_batch`` then has no rows.  ``refused`` counts the rows of
    each dimension refused for a NULL in a NOT NULL column, ``orphans`` the batch's
    fact rows per foreign key that match no dimension row, and ``held`` the
    rows each table holds afterwards."""

    feed: str
    version: str
    seq: int | None
    skipped: bool
    growth: DataFrame | None = None
    refused: dict[str, int] = field(default_factory=dict)
    held: dict[str, int] = field(default_factory=dict)
    orphans: dict[str, int] = field(default_factory=dict)
    fact_batch: DataFrame | None = None


def export_from_members(lines: DataFrame, demonyms: DataFrame, archive: str | None = None) -> Export:
    """The export held in archive member lines (``archive, member, line_no,
    line``), ready to load: each wanted member is parsed by header name.

    ``archive`` picks one landed archive; by default ``lines`` must hold one
    export.  Results get ``line_no`` as their record number (1 for the first
    record after the header), so incremental offsets count records, and
    Competitions carry their line position as stored order.
    """
    if archive is not None:
        lines = lines.where(F.col("archive") == archive)
    parsed = parse_members(lines)
    tables = {}
    for table in SOURCE_SCHEMAS:
        rows = parsed_table(parsed, table)
        if table == "Results":
            rows = rows.withColumn("line_no", (F.col("line_no") - 1).cast("long"))
        if table == "Competitions":
            rows = rows.withColumn("_order", F.struct("archive", "member", "line_no")).drop("line_no")
        tables[table] = rows.drop("archive", "member")
    return Export(tables, demonyms)


def build_dimensions(export: Export) -> dict[str, DataFrame]:
    """The five dimensions over the whole export, by target table name."""
    t = export.tables
    return {
        "Competitions": dim_competition(t["Competitions"]),
        "Puzzle": dim_puzzle(t["Events"]),
        "Time": dim_time(t["Competitions"]),
        "Localization": dim_localization(export.competitions_in_order(), t["Countries"], t["Continents"]),
        "Nationality": dim_nationality(t["Countries"], t["Continents"], export.demonyms),
    }


def refuse_nulls(rows: DataFrame, required: list[str]) -> tuple[DataFrame, Observation]:
    """Rows with every ``required`` column present, and an observation that
    counts the refused rows once an action has run the returned frame."""
    obs = Observation()
    observed = rows.observe(obs, F.count_if(~all_present(*required)).alias("refused"))
    return observed.where(all_present(*required)), obs


def load_export(
    warehouse: StarWarehouse,
    export: Export,
    feed: str,
    version: str,
    incremental: bool = False,
    stop_after: list[str] | None = None,
    counts: dict[str, int] | None = None,
) -> LoadReport:
    """Load ``export`` into ``warehouse`` as one batch.

    * An unchanged version (the feed's latest in the ledger) is skipped
      before any data is read.
    * ``incremental`` reads only result lines after the feed's recorded
      Results count and joins them to the full lookup tables; the ledger
      then keeps the larger of the stored and current counts, so a table
      that shrank keeps its offset.
    * Dimensions gain only keys not stored by a finished load; rows missing
      a NOT NULL column are refused.
    * The dimension merges and the fact write are independent Spark jobs
      and run together; the ledger rows are appended after all of them.

    ``stop_after`` names tables after whose write the load stops without
    recording itself, as when a job is interrupted.  ``counts`` gives the export's
    record counts where they are known already.
    """
    ledger = warehouse.snapshot()
    if ledger.latest_version(feed) == version:
        nothing = warehouse.spark.createDataFrame([], TARGET_SCHEMAS[FACT_TABLE]).select(*FACT_COLUMNS)
        return LoadReport(feed, version, None, True, held=warehouse.table_counts(), fact_batch=nothing)
    seq = ledger.next_seq()
    offsets = ledger.offsets(feed)
    counts = counts or export_counts(export.tables)
    report = LoadReport(feed, version, seq, False, growth=ledger.growth(warehouse.spark, feed, counts))

    results = export.tables["Results"]
    if incremental:
        results = results.where(F.col("line_no") > F.lit(offsets.get(RESULTS, 0)))
    writes: list[tuple[str, Callable[[], None]]] = []
    observed: dict[str, Observation] = {}
    for table, rows in build_dimensions(export).items():
        required = [f.name for f in TARGET_SCHEMAS[table].fields if not f.nullable]
        accepted, observed[table] = refuse_nulls(rows, required)
        writes.append((table, lambda t=table, a=accepted: warehouse.merge_new_keys(t, a, seq)))
    fact = fact_attendance(results, export.tables["Competitions"])
    writes.append((FACT_TABLE, lambda: warehouse.write_batch(FACT_TABLE, fact, seq)))

    if stop_after:
        # An interrupted load: tables are written one by one in load order.
        for table, write in writes:
            write()
            if table in observed:
                report.refused[table] = int(observed[table].get["refused"])
            if table in stop_after:
                report.fact_batch = warehouse.read_batch(FACT_TABLE, seq).select(*FACT_COLUMNS)
                return report
    else:
        run_together([write for _, write in writes])
        report.refused = {t: int(o.get["refused"]) for t, o in observed.items()}
    report.fact_batch = warehouse.read_batch(FACT_TABLE, seq).select(*FACT_COLUMNS)

    dims = {
        key: warehouse.read_table(dim, extra_batches=[seq]).select("Id") for key, dim in FACT_FOREIGN_KEYS.items()
    }
    report.orphans = {r["key"]: int(r["rows"]) for r in audit_foreign_keys(report.fact_batch, dims).collect()}

    recorded = {t: max(n, offsets.get(t, 0)) for t, n in counts.items()} if incremental else dict(counts)
    warehouse.append_ledger(ledger_rows(warehouse.spark, feed, seq, version, recorded))
    report.held = warehouse.table_counts()
    return report


def held_rows(spark: SparkSession, report: LoadReport) -> DataFrame:
    """``table_name, n_rows``: rows each star table holds after the load."""
    return spark.createDataFrame(
        [(t, int(report.held[t])) for t in DIMENSION_TABLES + [FACT_TABLE]], "table_name string, n_rows long"
    )


def summed_fact(warehouse: StarWarehouse) -> DataFrame:
    """The stored attendance fact of finished loads, summed by its keys: a
    key combination may occur in several batches."""
    stored = warehouse.read_table(FACT_TABLE)
    summed = stored.groupBy(*FACT_KEYS).agg(F.sum("Number_of_participants").alias("Number_of_participants"))
    return summed.select(*FACT_COLUMNS)

"""The load ledger: one row per table per finished load.

Columns: ``feed, seq, version, table_name, n_records, loaded_at``.  ``seq``
grows with time and is shared by every row of one load.  The current state
of a feed is its rows with the highest ``seq`` per table; rows written twice
by a retry are identical and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import EXPORT_TABLES, LEDGER_SCHEMA

GROWN, UNCHANGED, SHRUNK = "grown", "unchanged", "shrunk"


def current_load_state(ledger: DataFrame) -> DataFrame:
    """Per (feed, table_name): seq, version and n_records of the latest row."""
    latest = F.max_by(F.struct("seq", "version", "n_records"), F.struct("seq", "version", "n_records"))
    return ledger.groupBy("feed", "table_name").agg(latest.alias("_l")).select(
        "feed", "table_name", "_l.seq", "_l.version", "_l.n_records"
    )


def latest_feed_version(ledger: DataFrame) -> DataFrame:
    """Per feed, the version of its row with the highest seq: ``feed``, ``stored``."""
    return ledger.groupBy("feed").agg(F.max_by("version", F.struct("seq", "version")).alias("stored"))


def stored_offset(ledger: DataFrame, feed: str, table: str) -> int:
    """Records of ``table`` loaded so far for ``feed`` (0 when none)."""
    return stored_offsets(ledger, feed).get(table, 0)


def stored_offsets(ledger: DataFrame, feed: str) -> dict[str, int]:
    """Records loaded so far for ``feed``, per table (one small query)."""
    state = current_load_state(ledger.where(F.col("feed") == feed)).collect()
    return {r["table_name"]: int(r["n_records"]) for r in state if r["n_records"] is not None}


def next_seq(ledger: DataFrame) -> int:
    """One more than the highest stored seq over all feeds (1 when empty)."""
    row = ledger.agg(F.max("seq").alias("m")).first()
    return int(row["m"]) + 1 if row and row["m"] is not None else 1


def growth_status(previous, current):
    """``grown``, ``unchanged`` or ``shrunk`` for two count columns."""
    return (
        F.when(current > previous, F.lit(GROWN))
        .when(current == previous, F.lit(UNCHANGED))
        .otherwise(F.lit(SHRUNK))
    )


def classify_growth(ledger: DataFrame, current_counts: dict[str, int], feeds: DataFrame | None = None) -> DataFrame:
    """Per feed and table: the last recorded count (0 when none), the current
    count, the status and the difference.

    ``current_counts`` maps each export table to its present record count;
    the tables become one literal array exploded per feed, so no join of
    feeds against tables is needed.
    """
    feeds = feeds if feeds is not None else ledger.select("feed").distinct()
    current = F.array(
        *[
            F.struct(F.lit(t).alias("table_name"), F.lit(int(n)).cast("long").alias("current"))
            for t, n in current_counts.items()
        ]
    )
    grid = feeds.select("feed", F.explode(current).alias("_t")).select("feed", "_t.table_name", "_t.current")
    state = current_load_state(ledger).select(
        F.col("feed").alias("_f"), F.col("table_name").alias("_tn"), F.col("n_records").alias("_prev")
    )
    joined = grid.join(
        state, (grid["feed"] == F.col("_f")) & (grid["table_name"] == F.col("_tn")), "left"
    )
    previous = F.coalesce(F.col("_prev"), F.lit(0)).cast("long")
    return joined.select(
        "feed",
        "table_name",
        previous.alias("previous"),
        F.col("current"),
        growth_status(previous, F.col("current")).alias("status"),
        (F.col("current") - previous).alias("difference"),
    )


def ledger_rows(
    spark: SparkSession, feed: str, seq: int, version: str, counts: dict[str, int], loaded_at=None
) -> DataFrame:
    """The ledger rows recording one load: one per table, sharing ``seq``."""
    return rows_of_loads(spark, [(feed, seq, version, counts)], loaded_at)


def rows_of_loads(spark: SparkSession, loads: list[tuple[str, int, str, dict[str, int]]], loaded_at=None) -> DataFrame:
    """The ledger rows of several loads, each given by feed, seq, version and record counts."""
    rows = spark.createDataFrame(
        [(feed, int(seq), version, t, int(n)) for feed, seq, version, counts in loads for t, n in counts.items()],
        "feed string, seq long, version string, table_name string, n_records long",
    )
    stamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    return rows.withColumn("loaded_at", stamp).select(*LEDGER_SCHEMA.fieldNames())


def count_tables(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row count of every table, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n") for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    got = {r["t"]: int(r["n"]) for r in union.collect()}
    return {name: got[name] for name in tables}


def export_counts(export: dict[str, DataFrame]) -> dict[str, int]:
    """Record count of each export table, in load order."""
    return count_tables({t: export[t] for t in EXPORT_TABLES})


class LedgerSnapshot:
    """The ledger's rows, collected once (one row per table per load, so
    small), answering every question a load asks of it without more jobs."""

    def __init__(self, ledger: DataFrame):
        self.rows = ledger.select("feed", "seq", "version", "table_name", "n_records").collect()

    def seqs(self) -> list[int]:
        return sorted({int(r["seq"]) for r in self.rows if r["seq"] is not None})

    def next_seq(self) -> int:
        seqs = self.seqs()
        return seqs[-1] + 1 if seqs else 1

    def _latest(self, feed: str) -> dict[str, tuple]:
        out: dict[str, tuple] = {}
        for r in self.rows:
            if r["feed"] != feed or r["seq"] is None:
                continue
            key = (int(r["seq"]), r["version"] or "", r["n_records"] or 0)
            if r["table_name"] not in out or key > out[r["table_name"]]:
                out[r["table_name"]] = key
        return out

    def latest_version(self, feed: str) -> str | None:
        rows = [r for r in self.rows if r["feed"] == feed and r["seq"] is not None]
        if not rows:
            return None
        return max(rows, key=lambda r: (int(r["seq"]), r["version"] or ""))["version"]

    def versions(self, feed: str) -> set[str]:
        """Every version loaded for ``feed``."""
        return {r["version"] for r in self.rows if r["feed"] == feed}

    def offsets(self, feed: str) -> dict[str, int]:
        """Records loaded so far for ``feed``, per table."""
        return {t: int(v[2]) for t, v in self._latest(feed).items()}

    def growth(self, spark: SparkSession, feed: str, counts: dict[str, int]) -> DataFrame:
        """``classify_growth`` for one feed, from the snapshot."""
        offsets = self.offsets(feed)
        rows = []
        for t, current in counts.items():
            previous = offsets.get(t, 0)
            status = GROWN if current > previous else UNCHANGED if current == previous else SHRUNK
            rows.append((feed, t, previous, int(current), status, int(current) - previous))
        return spark.createDataFrame(
            rows,
            "feed string, table_name string, previous long, current long, status string, difference long",
        )

"""Storage of the star schema: batch-partitioned Parquet tables and a ledger.

Layout under a warehouse root:

* ``tables/<Table>/batch=<seq>/`` -- the rows one load wrote to a table;
* ``ledger/`` -- append-only ledger rows, written last by every load.

A batch becomes visible only once the ledger holds its ``seq``.  Readers and
the primary-key anti join therefore skip batches of a load that stopped
part-way, and a retry of that load overwrites its own batch directories, so a
load is never counted twice.  The design assumes one writer per warehouse.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.constraints import new_keys_only
from starloom.schemas import BATCH_COLUMN, LEDGER_SCHEMA, STAR_TABLES, TARGET_SCHEMAS, ddl_columns
from starloom.sources.ledger import LedgerSnapshot, count_tables


def run_together(actions: list[Callable[[], object]], max_jobs: int = 8) -> list[object]:
    """Run independent Spark actions from a few driver threads, so their jobs
    share the cluster instead of queueing one after another.  Returns their
    results in order; the first failure is raised after all have ended."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        wait(futures)
    return [f.result() for f in futures]


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType(), True)])


def in_batches(batches: list[int]) -> Column:
    """Whether a row is of one of ``batches``: one condition per run of consecutive numbers,
    so that it stays short however many loads there were."""
    runs: list[list[int]] = []
    for b in sorted(set(batches)):
        if runs and b == runs[-1][1] + 1:
            runs[-1][1] = b
        else:
            runs.append([b, b])
    return reduce(lambda a, b: a | b, [F.col(BATCH_COLUMN).between(*run) for run in runs], F.lit(False))


class StarWarehouse:
    """The star tables and ledger under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._created = False
        self._committed: list[int] | None = None

    # -- locations -----------------------------------------------------------
    def table_path(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    # -- creation ------------------------------------------------------------
    def create_star_tables(self, tables: list[str] = STAR_TABLES) -> DataFrame:
        """Create each target table, and the ledger, if absent.

        Creation appends an empty frame with the declared schema, which makes
        the table's folder when it is missing and changes nothing when it is
        there, so it is safe to repeat.  Returns one row per table:
        ``table_name``, ``location`` and the ``ddl`` declaring it for a SQL
        catalog.
        """
        def create(table: str) -> None:
            empty = self.spark.createDataFrame([], _with_batch(TARGET_SCHEMAS[table]))
            empty.write.mode("append").partitionBy(BATCH_COLUMN).parquet(self.table_path(table))

        def create_ledger() -> None:
            self.spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(self.ledger_path)

        run_together([lambda t=t: create(t) for t in tables] + [create_ledger])
        rows = []
        for t in tables:
            path = self.table_path(t)
            ddl = (
                f"CREATE TABLE IF NOT EXISTS `{t}` ({ddl_columns(TARGET_SCHEMAS[t])}, `{BATCH_COLUMN}` BIGINT) "
                f"USING parquet PARTITIONED BY (`{BATCH_COLUMN}`) LOCATION '{path}'"
            )
            rows.append((t, path, ddl))
        self._created = True
        return self.spark.createDataFrame(rows, "table_name string, location string, ddl string")

    def declare_tables(self, database: str, tables: list[str] = STAR_TABLES) -> None:
        """Declare the tables, with the batches written so far, in ``database``
        of the session's catalog, so that SQL can read them."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for row in self.create_star_tables(tables).collect():
            name = f"`{database}`.`{row['table_name']}`"
            self.spark.sql(row["ddl"].replace(f"`{row['table_name']}`", name, 1))
            self.spark.sql(f"MSCK REPAIR TABLE {name}")

    def _ensure(self) -> None:
        if not self._created:
            self.create_star_tables()

    # -- ledger --------------------------------------------------------------
    def ledger(self) -> DataFrame:
        """Every ledger row (empty before the first load)."""
        self._ensure()
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)

    def seed_ledger(self, history: DataFrame) -> None:
        """Start the ledger from existing ledger rows, unless it already has rows."""
        if self.ledger().limit(1).count():
            return
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields]
        history.select(*cols).write.mode("append").parquet(self.ledger_path)
        self._committed = None

    def append_ledger(self, rows: DataFrame) -> None:
        """Append ledger rows.  Called last by a load, after every table write."""
        rows.select(*LEDGER_SCHEMA.fieldNames()).write.mode("append").parquet(self.ledger_path)
        self._committed = None

    def snapshot(self) -> LedgerSnapshot:
        """The ledger's rows as of now; also refreshes the finished batches."""
        snap = LedgerSnapshot(self.ledger())
        self._committed = snap.seqs()
        return snap

    def committed_batches(self) -> list[int]:
        """Sequence numbers of finished loads (small: one per load)."""
        if self._committed is None:
            self.snapshot()
        return self._committed

    # -- tables --------------------------------------------------------------
    def read_table(self, table: str, committed_only: bool = True, extra_batches: list[int] = ()) -> DataFrame:
        """Rows of ``table`` with their ``batch``; by default only batches of
        finished loads (plus ``extra_batches``), pruned by partition."""
        self._ensure()
        schema = _with_batch(TARGET_SCHEMAS[table])
        df = self.spark.read.schema(schema).parquet(self.table_path(table))
        if committed_only:
            df = df.where(in_batches([*self.committed_batches(), *extra_batches]))
        return df

    def write_batch(self, table: str, rows: DataFrame, batch: int, columns: list[str] | None = None) -> None:
        """Write ``rows`` as batch ``batch`` of ``table``, by column name.

        The batch's folder is overwritten as a whole, so writing the same
        batch again (a retry) replaces it rather than adding to it, even when
        the new rows are empty.
        """
        self._ensure()
        columns = columns or TARGET_SCHEMAS[table].fieldNames()
        rows.select(*columns).write.mode("overwrite").parquet(f"{self.table_path(table)}/{BATCH_COLUMN}={int(batch)}")

    def unused_batch(self, tables: list[str] = STAR_TABLES) -> int:
        """A number past every batch ever written, finished or not."""
        written = [self.read_table(t, committed_only=False).agg(F.max(BATCH_COLUMN).alias("m")) for t in tables]
        highest = reduce(DataFrame.union, written).agg(F.max("m")).first()[0] or 0
        return max(highest + 1, self.snapshot().next_seq())

    def append_batches(self, table: str, rows: DataFrame) -> None:
        """Write several new batches at once; each row names its own in the
        ``batch`` column.  The numbers must be unused."""
        self._ensure()
        columns = [*TARGET_SCHEMAS[table].fieldNames(), BATCH_COLUMN]
        rows.select(*columns).hint("rebalance", BATCH_COLUMN).write.mode("append").partitionBy(BATCH_COLUMN).parquet(self.table_path(table))

    def read_batch(self, table: str, batch: int) -> DataFrame:
        """The rows of one batch, finished or not."""
        return self.read_table(table, committed_only=False).where(F.col(BATCH_COLUMN) == int(batch)).drop(BATCH_COLUMN)

    def merge_new_keys(
        self,
        table: str,
        rows: DataFrame,
        batch: int,
        key: str = "Id",
        one_per_key: bool = False,
        on_conflict: str = "skip",
    ) -> DataFrame:
        """Write as batch ``batch`` only the rows whose ``key`` no finished
        load has stored; stored rows are left untouched.

        ``on_conflict="skip"`` inserts the new keys and skips the stored
        ones; ``"reject"`` writes nothing at all when any key is already
        stored.  With ``one_per_key`` the batch is first reduced to one row
        per key.  Returns the rows written (read back from the batch).
        """
        if on_conflict not in ("skip", "reject"):
            raise ValueError("on_conflict must be 'skip' or 'reject'")
        stored = self.read_table(table).where(F.col(BATCH_COLUMN) != int(batch)).drop(BATCH_COLUMN)
        ids = stored.select(F.col(key).alias("_stored_key"))
        if one_per_key:
            fresh = new_keys_only(rows, stored, key)
        else:
            fresh = rows.join(ids, rows[key] == F.col("_stored_key"), "left_anti")
        if on_conflict == "reject" and rows.join(ids, rows[key] == F.col("_stored_key"), "left_semi").limit(1).count():
            fresh = fresh.limit(0)
        self.write_batch(table, fresh, batch, rows.columns)
        return self.read_batch(table, batch)

    def merge_with_report(
        self, table: str, rows: DataFrame, batch: int, key: str = "Id", one_per_key: bool = True
    ) -> tuple[DataFrame, int]:
        """``merge_new_keys`` (skipping stored keys), also counting the
        distinct keys of ``rows`` that were skipped because already stored."""
        skipped = self.skipped_keys(table, rows, batch, key).count()
        return self.merge_new_keys(table, rows, batch, key, one_per_key=one_per_key), skipped

    def skipped_keys(self, table: str, rows: DataFrame, batch: int, key: str = "Id") -> DataFrame:
        """Distinct keys of ``rows`` that finished loads other than ``batch``
        already hold: the keys a merge skips."""
        stored = self.read_table(table).where(F.col(BATCH_COLUMN) != int(batch))
        ids = stored.select(F.col(key).alias("_stored_key"))
        return rows.select(key).distinct().join(ids, F.col(key) == F.col("_stored_key"), "left_semi")

    def table_counts(self, tables: list[str] = STAR_TABLES, extra_batches: list[int] = ()) -> dict[str, int]:
        """Rows each table holds in finished loads (plus ``extra_batches``)."""
        return count_tables({t: self.read_table(t, extra_batches=extra_batches) for t in tables})

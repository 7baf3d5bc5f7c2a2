"""An idempotent table sink for streams.

Each micro-batch's rows are written to ``epoch=<batch id>`` of a Parquet table with
overwrite, so a micro-batch replayed after a failure replaces its own output
instead of adding to it.  Reading the table keeps, per key, the row of the latest
epoch: the current value of an aggregation in update mode.  Every few epochs the
finished ones are merged into a snapshot of such current values, so that reads
don't slow down as epochs pile up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.snapshots import BatchedTable

EPOCH = "epoch"
# Epochs after which the finished ones are merged.
MERGE_EVERY = 50


def epoch_writer(
    spark: SparkSession,
    path: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    keys: list[str] | None = None,
    merge_every: int = MERGE_EVERY,
):
    """A ``foreachBatch`` function writing each micro-batch to its epoch
    partition of ``path``, after ``transform`` when given.

    With ``keys`` the epochs before every ``merge_every``-th one are merged.  They are
    finished by then, and never replayed.  Their folders go one merge later, when
    no reader that began before the merge should need them.
    """
    table = BatchedTable(spark, path, EPOCH)

    def write(batch: DataFrame, epoch_id: int) -> None:
        table.write(transform(batch) if transform else batch, int(epoch_id))
        if keys and epoch_id and epoch_id % merge_every == 0:
            table.remove_merged()
            table.merge(int(epoch_id) - 1, lambda rows: _latest(rows, keys))

    return write


def run_to_end(
    updates: DataFrame,
    path: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    output_mode: str = "update",
    keys: list[str] | None = None,
    merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Process everything available now, then stop.  Rerunning with the
    same checkpoint resumes after the last committed micro-batch.  With ``keys``,
    which the table is read by, old epochs are merged."""
    query = (
        updates.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(epoch_writer(updates.sparkSession, path, transform, keys, merge_every))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _latest(table: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in table.columns if c not in keys and c != EPOCH]
    latest = table.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per key, the columns of the row written in the latest epoch.

    NULL is a key value like any other."""
    return _latest(BatchedTable(spark, path, EPOCH).rows(), keys)

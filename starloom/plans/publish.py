"""Publishing the star tables to an external relational database.

Rows of finished loads are appended over JDBC, by column name (Spark names
every column in its INSERT statements), one table after another in load
order, so the fact is published after the dimensions it references.
"""

from __future__ import annotations

from starloom.plans.warehouse import StarWarehouse
from starloom.schemas import BATCH_COLUMN, STAR_TABLES, TARGET_SCHEMAS


def publish_star(
    warehouse: StarWarehouse,
    url: str,
    properties: dict[str, str],
    batches: list[int] | None = None,
    tables: list[str] = STAR_TABLES,
    max_connections: int = 8,
    rows_per_insert_batch: int = 10_000,
) -> dict[str, int]:
    """Append the rows of ``batches`` (default: every finished load) of each
    table to the database table of the same name.

    ``max_connections`` caps the concurrent JDBC writers (the frame is
    coalesced to that many partitions), so a large cluster does not open
    one connection per task.  Returns the rows published per table.
    """
    published = {}
    for table in tables:
        rows = warehouse.read_table(table)
        if batches is not None:
            rows = rows.where(rows[BATCH_COLUMN].isin(list(batches)))
        rows = rows.select(*TARGET_SCHEMAS[table].fieldNames())
        n = rows.count()
        (
            rows.coalesce(max_connections)
            .write.option("batchsize", str(rows_per_insert_batch))
            .jdbc(url, table, mode="append", properties=properties)
        )
        published[table] = n
    return published

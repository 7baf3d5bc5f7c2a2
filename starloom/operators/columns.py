"""Column-shaping operators: rename, select, order, drop incomplete rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import all_present


def conform_columns(
    df: DataFrame,
    renames: dict[str, str],
    order: list[str],
    types: dict[str, T.DataType] | None = None,
) -> DataFrame:
    """Rename by mapping (absent names ignored), then keep exactly ``order``.

    A column of ``order`` that the frame lacks is added as NULL of
    ``types[name]`` (string by default).  All other columns are dropped.
    """
    types = types or {}
    present = {k: v for k, v in renames.items() if k in df.columns}
    renamed = df.withColumnsRenamed(present)
    cols = []
    for name in order:
        if name in renamed.columns:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).cast(types.get(name, T.StringType())).alias(name))
    return renamed.select(*cols)


def drop_incomplete(df: DataFrame, subset: list[str]) -> DataFrame:
    """Keep rows with no NULL in ``subset``.  Empty strings are values."""
    return df.where(all_present(*subset))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Every distinct row once; NULLs compare equal."""
    return df.distinct()

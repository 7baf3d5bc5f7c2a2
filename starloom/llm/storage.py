"""Tables that an operator keeps in the shared work folder between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Later steps then read one fixed result, also after an executor is lost,
    and its lineage ends there.  Spark removes a finished step's shuffle files
    only once the driver has collected that step's plan as garbage, so a
    collection is asked for here; otherwise every step's files pile up.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)

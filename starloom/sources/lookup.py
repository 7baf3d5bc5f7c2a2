"""Flat JSON lookups: one JSON object of string keys to string values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lookup_json(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Pairs of a flat JSON object stored as one document per file.

    Each file is read whole (an object cannot be split), parsed as
    ``map<string,string>`` and exploded into one row per key.  Empty strings
    stay empty; a JSON null becomes NULL.
    """
    docs = spark.read.text(path, wholetext=True)
    pairs = docs.select(F.explode(F.from_json("value", "map<string,string>")).alias(key, value))
    return pairs

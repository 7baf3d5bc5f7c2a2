"""Accuracy of the learned models on documents kept out of their training."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.llm import queries
from tests.conftest import table_dir


def test_language_accuracy(spark):
    root = table_dir("sf0.01")
    rows = queries.document_languages(spark, root).where("held_out").join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    assert rows.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98


def test_quality_accuracy(spark):
    root = table_dir("sf0.01")
    rows = queries.document_quality(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    assert rows.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95

"""Clean a corpus for language-model training, stage by stage.

Every stage is a function of the session, the documents that the stage before
it kept, and the folder of landed tables.  Its result is written as Parquet
and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontamination, near_copies, pieces, quality, repeated_text
from starloom.llm.queries import tokenizer_file
from starloom.llm.storage import stored
from starloom.sources.tables import read_landed


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the quality model accepts."""
    return quality.keep_good(docs, read_landed(spark, root, "labels"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def first_occurrences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out text that an earlier document has."""
    return repeated_text.without_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, read_landed(spark, root, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode what is left; ``ids`` are the documents' pieces."""
    model = pieces.read_model(tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", "lang", "source", pieces.piece_ids(model, "text").alias("ids"))


STAGES = [
    ("quality", good_documents),
    ("near copies", one_of_each_group),
    ("repeated text", first_occurrences),
    ("benchmark passages", unseen_by_benchmarks),
    ("pieces", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_landed(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

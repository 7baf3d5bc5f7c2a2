"""The language-model data jobs over a folder of landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    common_lines,
    decontamination,
    host_reputation,
    language,
    near_copies,
    phrases,
    pieces,
    quality,
    repeated_text,
    sharding,
    token_store,
)
from starloom.llm.storage import stored
from starloom.session import new_work_dir
from starloom.sources.tables import read_landed

# Allow or block, host, start of the path.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
SHARDS = 24


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _crc_class(key: str, n: int):
    """``crc32`` of the key as text, modulo ``n``: a fixed split into folds."""
    return F.crc32(F.col(key).cast("string")) % n


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into a token file; per document, what the file holds."""
    path = f"{new_work_dir(spark, 'tokens')}/ids.parquet"
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        token_store.write_tokens(read_landed(spark, root, "documents"), path, f.read())
    found = token_store.read_tokens(spark, path)
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by rules, else by its host's reputation."""
    pages = read_landed(spark, root, "pages").select("page_id", "url")
    out = host_reputation.judge_urls(pages, URL_RULES)
    return out.select("page_id", "host", "path", "rule", "verdict", "block_bound")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_landed(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("group"))
    out = sharding.balanced_shards(stored(docs, "shard-sizes"), SHARDS)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into pieces and decode them; digests of both."""
    model = pieces.read_model(tokenizer_file("piece_bpe_32k.model"))
    docs = read_landed(spark, root, "documents").select("doc_id", pieces.piece_ids(model, "text").alias("ids"))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(pieces.piece_text(model, "ids"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a third of them is held out from training."""
    docs = read_landed(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = _crc_class("doc_id", 3) == 1
    profiles = language.fit_languages(docs.where(~F.coalesce(held_out, F.lit(False))))
    out = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language.language_of(profiles, "text").alias("_l"))
    return out.select("doc_id", "held_out", F.col("_l.lang").alias("lang_pred"), F.col("_l.score").alias("score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality; a fifth of them is held out from training."""
    docs = read_landed(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(_crc_class("doc_id", 5) == 0, F.lit(False))
    model = quality.fit_quality(docs.where(~held_out), read_landed(spark, root, "labels"))
    out = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, "text").alias("score"))
    return out.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents with their near copies."""
    return near_copies.near_copies(read_landed(spark, root, "documents"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without text that an earlier one has."""
    out = repeated_text.remove_repeats(read_landed(spark, root, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold passages of benchmark items."""
    return decontamination.benchmark_overlaps(read_landed(spark, root, "documents"), read_landed(spark, root, "benchmark"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_landed(spark, root, "documents"))


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that ten or more have."""
    text = F.coalesce("text", F.lit(""))
    docs = read_landed(spark, root, "documents").select("doc_id", text.alias("text"), (F.regexp_count(text, F.lit("\n")) + 1).cast("long").alias("n_lines"))
    return common_lines.drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

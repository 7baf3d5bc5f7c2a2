"""Streaming jobs over arriving result lines and fetched pages.

Each job reads its source folder as a file stream, joins static lookups
(broadcast only when proven small), keeps its aggregation state in the
checkpoint, and writes updated rows through the idempotent epoch sink.
No watermark drops late data: lines posted years after their competition
count like any other, so state grows with the number of keys, never with
the number of lines.  On a cluster the RocksDB state store provider keeps
that state off the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import all_present
from starloom.operators.joins import BROADCAST_MAX_ROWS, lookup_side, lookup_sides
from starloom.plans.facts import COUNT, competition_keys
from starloom.plans.reports import RESULT_CONTENT
from starloom.schemas import FACT_COLUMNS, FACT_KEYS
from starloom.session import new_work_dir
from starloom.sources.ledger import latest_feed_version
from starloom.sources.pages import first_suffix_link, anchor_hrefs_udf, is_new_version, offered_version
from starloom.sources.tables import read_landed
from starloom.streaming.sinks import EPOCH, latest_per_key, run_to_end


def stream_source(spark: SparkSession, path: str, schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over the dataset at ``path`` (a folder of
    files, or a single file, whose folder is then watched for that name).
    The schema is fixed, by default that of the files there now."""
    path = path.rstrip("/")
    schema = schema if schema is not None else spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.split(":", 1)[-1]):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def attendance_updates(lines: DataFrame, competitions: DataFrame) -> DataFrame:
    """Running attendance counts of a stream of result lines, joined to the
    static competitions, under the attendance fact's rules.

    Lines are counted before the join, so only changed counts ever meet the
    competitions, however many there are."""
    kept = lines.select(
        F.col("competitionId").alias("Competition_id"),
        F.col("eventId").alias("Puzzle_id"),
        F.col("personCountryId").alias("Nationality_id"),
    ).where(all_present("Competition_id", "Puzzle_id", "Nationality_id"))
    comp = competition_keys(competitions).select("_cid", "Localization_id", "Time_id")
    comp = comp.where(all_present("_cid", "Localization_id", "Time_id"))
    # A competition stored twice counts its lines twice, as in any join.
    comp = lookup_side(comp.groupBy("_cid", "Localization_id", "Time_id").agg(F.count(F.lit(1)).alias("_times")))
    counts = kept.groupBy("Competition_id", "Puzzle_id", "Nationality_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = counts.join(comp, F.col("Competition_id") == F.col("_cid"), "inner")
    return joined.select(*FACT_KEYS, (F.col("_n") * F.col("_times")).alias(COUNT))


def daily_posting_updates(lines: DataFrame) -> DataFrame:
    """Running line counts per posting day and puzzle.  No line is dropped for
    being late, so state keeps one row per day and puzzle."""
    return lines.groupBy(F.to_date("posted_at").alias("posted_day"), "eventId").agg(F.count(F.lit(1)).alias("n_lines"))


def orphan_updates(lines: DataFrame, competitions: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Running counts per posting day and competition id of lines whose
    competition does not exist (or is NULL).

    With few competitions only orphans are counted.  Otherwise all lines are, and
    the counts are joined, so that no stream of raw lines is shuffled."""
    (ids, small), = lookup_sides([competitions.select(F.col("id").alias("_cid")).distinct()], max_broadcast_rows)
    unknown = lambda rows: rows.join(ids, F.col("competitionId") == F.col("_cid"), "left").where("_cid IS NULL").drop("_cid")
    per_day = lambda rows: rows.groupBy("posted_day", "competitionId").agg(F.count(F.lit(1)).alias("n_lines"))
    days = lines.select(F.to_date("posted_at").alias("posted_day"), "competitionId")
    return per_day(unknown(days)) if small else unknown(per_day(days))


def first_content_updates(lines: DataFrame) -> DataFrame:
    """Each distinct content once, carried by its first line.

    State holds one row per content, under a strong hash of it.  All lines of one
    micro-batch have the same arrival time, also when it is replayed; a
    content that arrived before has an earlier one and gives no row.
    """
    content = F.sha2(F.to_json(F.struct(*RESULT_CONTENT)), 256)
    kept = F.struct("line_no", "competitionId", "eventId", "roundTypeId", "personId", "posted_at")
    arrived = lines.select(F.unhex(content).alias("content"), kept.alias("kept"), F.current_timestamp().alias("at"))
    seen = arrived.groupBy("content").agg(
        F.min_by("kept", "kept.line_no").alias("first"), F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    return seen.where("first_at = last_at").select("first.*")


def latest_page_updates(pages: DataFrame) -> DataFrame:
    """Per feed, the latest page seen so far (ties to the larger page id)."""
    chosen = F.max_by(F.struct("page_id", "url", "html", "fetched_at"), F.struct("fetched_at", "page_id"))
    return pages.groupBy("feed").agg(chosen.alias("_p")).select(
        "feed", "_p.page_id", "_p.url", "_p.html", "_p.fetched_at"
    )


def _work(spark: SparkSession, label: str) -> tuple[str, str]:
    base = new_work_dir(spark, label)
    return f"{base}/table", f"{base}/checkpoint"


# Files per micro-batch: a backlog is worked off in bounded micro-batches,
# also under the available-now trigger.
FILES_PER_BATCH = 1000


def _results_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_source(spark, f"{root.rstrip('/')}/round_results.parquet", max_files_per_trigger=FILES_PER_BATCH)


def stream_fact_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Keep the attendance fact current as result lines arrive; returns the
    maintained table."""
    table, checkpoint = _work(spark, "stream-attendance")
    updates = attendance_updates(_results_stream(spark, root), read_landed(spark, root, "competitions"))
    run_to_end(updates, table, checkpoint, keys=FACT_KEYS)
    return latest_per_key(spark, table, FACT_KEYS).select(*FACT_COLUMNS)


def stream_daily_postings(spark: SparkSession, root: str) -> DataFrame:
    """Keep line counts per posting day and puzzle current."""
    table, checkpoint = _work(spark, "stream-postings")
    run_to_end(daily_posting_updates(_results_stream(spark, root)), table, checkpoint, keys=["posted_day", "eventId"])
    return latest_per_key(spark, table, ["posted_day", "eventId"])


def stream_orphan_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Alert table of lines naming unknown competitions, per day."""
    table, checkpoint = _work(spark, "stream-orphans")
    updates = orphan_updates(_results_stream(spark, root), read_landed(spark, root, "competitions"))
    run_to_end(updates, table, checkpoint, keys=["posted_day", "competitionId"])
    return latest_per_key(spark, table, ["posted_day", "competitionId"])


def stream_dedupe_result_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct result content once, carried by its first line."""
    table, checkpoint = _work(spark, "stream-dedupe")
    run_to_end(first_content_updates(_results_stream(spark, root)), table, checkpoint)
    return spark.read.parquet(table).drop(EPOCH)


def stream_export_watch(spark: SparkSession, root: str) -> DataFrame:
    """Per feed with pages: the version its latest page offers, the stored
    version and whether the offer is new, kept current as pages arrive."""
    table, checkpoint = _work(spark, "stream-pages")
    pages = stream_source(spark, f"{root.rstrip('/')}/export_pages.parquet", max_files_per_trigger=FILES_PER_BATCH)
    stored = latest_feed_version(read_landed(spark, root, "load_ledger")).withColumnRenamed("feed", "_sf")

    def offer(batch: DataFrame) -> DataFrame:
        href = first_suffix_link(anchor_hrefs_udf("html"))
        offered = batch.select("feed", offered_version(href).alias("offered"))
        joined = offered.join(stored, offered["feed"] == F.col("_sf"), "left")
        return joined.select("feed", "offered", "stored", is_new_version("offered", "stored"))

    run_to_end(latest_page_updates(pages), table, checkpoint, transform=offer, keys=["feed"])
    return latest_per_key(spark, table, ["feed"])


# Reference SQL of the final tables over the whole landed tables (DuckDB dialect).
STREAM_DAILY_POSTINGS_SQL = """
SELECT posted_at::DATE AS posted_day, eventId, count(*)::BIGINT AS n_lines FROM round_results GROUP BY ALL
"""

STREAM_ORPHAN_MONITOR_SQL = """
SELECT r.posted_at::DATE AS posted_day, r.competitionId, count(*)::BIGINT AS n_lines
FROM round_results r WHERE NOT EXISTS (SELECT 1 FROM competitions c WHERE c.id = r.competitionId)
GROUP BY ALL
"""

STREAM_DEDUPE_RESULT_LINES_SQL = f"""
SELECT line_no, competitionId, eventId, roundTypeId, personId, posted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(RESULT_CONTENT)} ORDER BY line_no) AS rn FROM round_results)
WHERE rn = 1
"""

"""Records are neither lost nor counted twice on their way from files to tables."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import jobs
from starloom.plans.loads import load_export
from starloom.plans.places import city_alias_clusters
from starloom.plans.warehouse import StarWarehouse
from starloom.sources.archives import unpack_contents
from starloom.sources.members import replay_versions, replayed_records
from starloom.sources.tsv import count_file_lines, read_tsv
from tests.conftest import table_dir
from tests.golden import write_golden


def test_appended_records_survive_other_file_splits(spark, tmp_path):
    path = tmp_path / "r.tsv"
    path.write_text("id\n" + "".join(f"row{i}\n" for i in range(20_000)))
    schema = T.StructType([T.StructField("id", T.StringType())])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_tsv(spark, str(path), schema, skip_records=5)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        got = {r["_pos"]: r["id"] for r in rows.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i: f"row{i}" for i in range(5, 20_000)}


def test_line_count_of_a_file_with_a_blank_in_its_path(spark, tmp_path):
    path = tmp_path / "two words+50%.tsv"
    path.write_text("a\nb\nc\n")
    assert [tuple(r) for r in count_file_lines(spark, [str(path)]).collect()] == [(str(path), 3)]


def test_unreadable_archive_is_reported(spark):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("a.tsv", "x\r\ny")
    # The second archive is broken on purpose.
    files = spark.createDataFrame([("good", data.getvalue()), ("bad", data.getvalue()[:20])], "archive string, content binary")
    got = {tuple(r) for r in unpack_contents(files).collect()}
    assert got == {("good", "a.tsv", 1, "x"), ("good", "a.tsv", 2, "y"), ("bad", None, 0, None)}


def test_members_of_one_table_form_one_list(spark):
    rows = []
    for version, old, new in (("EXP_export1_x", 2, 1), ("EXP_export2_x", 2, 3)):
        for member, n in (("E_OldResults.tsv", old), ("E_Results.tsv", new)):
            rows += [(f"s/{version}.zip", member, i, "id" if i == 1 else f"r{i}") for i in range(1, n + 2)]
    lines = spark.createDataFrame(rows, "archive string, member string, line_no int, line string")
    plan = replay_versions(lines, ["Results"])
    assert {(r.version, r.status, r.n_loaded) for r in plan.collect()} == {("EXP_export1_x", "grown", 3), ("EXP_export2_x", "grown", 2)}
    second = replayed_records(lines, plan).where("version = 'EXP_export2_x'").select("member", "line_no")
    assert sorted(tuple(r) for r in second.collect()) == [("E_Results.tsv", 3), ("E_Results.tsv", 4)]


def test_loading_a_version_again_reports_what_is_held(spark, tmp_path):
    landed = write_golden(spark, str(tmp_path / "landed"))
    wh = StarWarehouse(spark, str(tmp_path / "wh"))
    first = load_export(wh, jobs.export_of(spark, landed), "main_tsv", "V1")
    again = load_export(wh, jobs.export_of(spark, landed), "main_tsv", "V1")
    assert again.skipped and again.held == first.held
    assert again.fact_batch.count() == 0 and again.fact_batch.columns == first.fact_batch.columns


def test_recorded_load_counts_every_source_row(spark):
    root = table_dir("sf0.001")
    rows = {r["table_name"]: r for r in jobs.record_load(spark, root).collect()}
    counts = {t: spark.read.parquet(f"{root}/{n}.parquet").count() for t, n in jobs.LANDED_NAMES.items()}
    assert {t: r["n_records"] for t, r in rows.items()} == counts
    last = spark.read.parquet(f"{root}/load_ledger.parquet").agg(F.max("seq")).first()[0]
    assert {r["seq"] for r in rows.values()} == {last + 1}


def test_star_tables_are_in_the_catalog(spark):
    rows = jobs.create_star_tables(spark, table_dir("sf0.001")).collect()
    puzzle = {(r["column_name"], r["data_type"]) for r in rows if r["table_name"] == "Puzzle"}
    assert puzzle == {("Id", "string"), ("Name", "string"), ("batch", "bigint")}
    assert spark.table(f"{rows[0]['database']}.Puzzle").count() > 0


def test_city_spellings_with_combining_accents(spark):
    rows = [("BR", "São Paulo"), ("BR", "São Paulo"), ("BR", "--"), ("BR", "??")]
    got = city_alias_clusters(spark.createDataFrame(rows, "countryId string, cityName string")).collect()
    assert sorted(r["n_spellings"] for r in got) == [1, 1, 2]

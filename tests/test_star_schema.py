"""Dimension and fact builders, and the foreign-key audit, on the golden export."""

from __future__ import annotations

import pytest

from starloom import jobs
from starloom.operators.constraints import audit_foreign_keys
from starloom.plans import dimensions as dims
from starloom.plans import facts
from starloom.sources.tables import read_landed, stored_order
from tests.golden import EXPECTED, golden_tables, write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_dimensions(spark, golden):
    assert as_set(jobs.dim_competition(spark, golden)) == EXPECTED["Competitions"]
    assert as_set(jobs.dim_puzzle(spark, golden)) == EXPECTED["Puzzle"]
    assert as_set(jobs.dim_time(spark, golden)) == EXPECTED["Time"]
    assert as_set(jobs.dim_localization(spark, golden)) == EXPECTED["Localization"]
    assert as_set(jobs.dim_nationality(spark, golden)) == EXPECTED["Nationality"]


def test_facts(spark, golden):
    fact = jobs.fact_attendance(spark, golden)
    assert fact.columns == [
        "Number_of_participants", "Competition_id", "Localization_id", "Puzzle_id", "Nationality_id", "Time_id",
    ]
    assert as_set(fact) == EXPECTED["Attendance"]
    assert as_set(jobs.fact_attendance_by_host(spark, golden)) == EXPECTED["ByHost"]


def test_fact_without_broadcast_gives_same_rows(spark, golden):
    results, comp = read_landed(spark, golden, "round_results"), read_landed(spark, golden, "competitions")
    lines = results.selectExpr(
        "competitionId AS Competition_id", "eventId AS Puzzle_id", "personCountryId AS Nationality_id"
    ).where("Competition_id IS NOT NULL AND Puzzle_id IS NOT NULL AND Nationality_id IS NOT NULL")
    keys = facts.competition_keys(comp).select("_cid", "Localization_id", "Time_id").where(
        "Localization_id IS NOT NULL AND Time_id IS NOT NULL"
    )
    shuffled = facts.count_lines_per_keys(
        lines, keys, ["Puzzle_id", "Nationality_id"], facts.FACT_KEYS, max_broadcast_rows=0
    )
    assert as_set(shuffled) == EXPECTED["Attendance"]


def test_conformed_fact_matches_dimensions(spark, golden):
    rows = jobs.fact_attendance_conformed(spark, golden).collect()
    # Every line with a known competition, puzzle and competitor country counts.
    assert sum(r[0] for r in rows) == 8
    assert {r[2] for r in rows} <= {r[0] for r in EXPECTED["Localization"]}
    assert {r[4] for r in rows} <= {r[0] for r in EXPECTED["Nationality"]}


def test_foreign_key_audit(spark, golden):
    assert as_set(jobs.audit_foreign_keys(spark, golden)) == EXPECTED["Orphans"]


def test_first_spelling_wins_in_stored_order(spark, tmp_path):
    t = golden_tables(spark)
    reordered = t["competitions"].orderBy("id", ascending=False)
    path = str(tmp_path / "competitions.parquet")
    reordered.coalesce(1).write.parquet(path)
    comp = spark.read.parquet(path)
    loc = dims.dim_localization(comp.withColumn("_order", stored_order(comp)), t["countries"], t["continents"])
    row = {r["Id"]: r for r in loc.collect()}["st_louis_missouri_united_states"]
    assert row["City"] == "St Louis Missouri"


def test_plans_use_no_python_udf(spark, golden):
    for job in (jobs.fact_attendance, jobs.dim_localization, jobs.dim_nationality, jobs.fact_attendance_by_host):
        plan = job(spark, golden)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_audit_of_unknown_key(spark):
    fact = spark.createDataFrame([(1, "a"), (2, "b")], "Number_of_participants long, k string")
    dim = spark.createDataFrame([("a",), ("a",)], "Id string")
    assert as_set(audit_foreign_keys(fact, {"k": dim})) == {("k", 1)}


def test_plans_have_no_single_partition_stage(spark, golden):
    for job in (jobs.fact_attendance, jobs.dim_localization, jobs.dim_time, jobs.dim_nationality):
        plan = job(spark, golden)._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan


def test_fact_does_not_depend_on_partitioning(spark):
    from tests.conftest import table_dir

    root = table_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = as_set(jobs.fact_attendance(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = as_set(jobs.fact_attendance(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and sum(r[0] for r in one) > 0


def test_conformed_fact_same_without_broadcast(spark, golden):
    args = [read_landed(spark, golden, n) for n in ("round_results", "competitions", "countries")]
    assert as_set(facts.fact_attendance_conformed(*args, max_broadcast_rows=0)) == as_set(
        facts.fact_attendance_conformed(*args)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_line_is_counted_or_rejected(spark, scale):
    from tests.conftest import table_dir

    root = table_dir(scale)
    counted = jobs.fact_attendance(spark, root).agg({"Number_of_participants": "sum"}).first()[0]
    rejected = jobs.rejected_results(spark, root).count()
    total = spark.read.parquet(f"{root}/round_results.parquet").count()
    assert counted + rejected == total
    by_host = jobs.fact_attendance_by_host(spark, root).agg({"Number_of_participants": "sum"}).first()[0]
    assert by_host >= counted


def test_duplicate_lines_with_nulls(spark):
    import datetime as dt

    from starloom.plans.reports import RESULT_CONTENT, duplicate_result_lines

    ints = {"pos", "best", "average", "value1", "value2", "value3", "value4", "value5"}
    schema = "line_no long, " + ", ".join(f"{c} {'int' if c in ints else 'string'}" for c in RESULT_CONTENT)
    schema += ", posted_at timestamp"

    def line(n, posted_day, **kw):
        row = {c: (1 if c in ints else "x") for c in RESULT_CONTENT}
        row.update(kw)
        return (n, *[row[c] for c in RESULT_CONTENT], dt.datetime(2026, 1, posted_day))

    # Invented lines: 1, 4 and 6 repeat one content (posted on different days),
    # 2 and 5 repeat a content with a NULL, 3 is unique.
    rows = [
        line(1, 1), line(2, 1, personId=None), line(3, 2, best=7), line(4, 3), line(5, 4, personId=None), line(6, 9),
    ]
    got = {tuple(r) for r in duplicate_result_lines(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(1, 6, 3), (2, 5, 2)}

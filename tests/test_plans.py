"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from starloom import jobs
from tests.conftest import table_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_offset_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.read_appended_results(spark, table_dir("sf0.01")))
    assert "GreaterThan(line_no," in plan


def test_top_k_limits_each_task_before_the_shuffle(spark):
    plan = plan_of(jobs.top_competitions_per_year(spark, table_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_fact_reads_three_columns_and_counts_before_the_shuffle(spark):
    plan = plan_of(jobs.fact_attendance(spark, table_dir("sf0.01")))
    assert "ReadSchema: struct<competitionId:string,eventId:string,personCountryId:string>" in plan
    assert "partial_count" in plan and "BroadcastHashJoin" in plan


def test_audit_scans_the_lines_once(spark):
    df = jobs.audit_foreign_keys(spark, table_dir("sf0.01"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("round_results.parquet") == 1

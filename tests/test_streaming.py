"""Streaming jobs resume from their checkpoint without losing or repeating lines."""

from __future__ import annotations

import datetime as dt

from starloom.plans.facts import fact_attendance
from starloom.schemas import FACT_COLUMNS, FACT_KEYS
from starloom.streaming.jobs import attendance_updates, stream_source
from starloom.streaming.sinks import latest_per_key, run_to_end
from tests.golden import golden_tables


def _lines_with_time(spark):
    lines = golden_tables(spark)["round_results"]
    return lines.selectExpr("*", "timestamp'2026-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, line_no) AS posted_at")


def test_fact_stream_restarts_from_checkpoint(spark, tmp_path):
    lines = _lines_with_time(spark)
    comp = golden_tables(spark)["competitions"]
    src, table, ck = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ck")
    lines.where("line_no <= 4").coalesce(1).write.parquet(f"{src}/part=1")
    schema = lines.schema
    run_to_end(attendance_updates(stream_source(spark, src, schema, 1), comp), table, ck)
    lines.where("line_no > 4").coalesce(1).write.parquet(f"{src}/part=2")
    # The same batch replayed after a crash must replace, not add.
    run_to_end(attendance_updates(stream_source(spark, src, schema, 1), comp), table, ck)
    got = {tuple(r) for r in latest_per_key(spark, table, FACT_KEYS).select(*FACT_COLUMNS).collect()}
    expected = {tuple(r) for r in fact_attendance(lines, comp).collect()}
    assert got == expected


def test_first_content_stream_across_restarts(spark, tmp_path):
    from starloom.plans.reports import RESULT_CONTENT
    from starloom.streaming.jobs import first_content_updates, orphan_updates

    t = dt.datetime(2026, 1, 1)
    base = {c: None for c in RESULT_CONTENT}

    def line(n, **kw):
        row = dict(base, competitionId="Krakow23", eventId="333", roundTypeId="1", personId="P1", pos=1, best=900,
                   average=1000, formatId="a", value1=1, value2=2, value3=3, value4=4, value5=5,
                   personCountryId="Poland")
        row.update(kw)
        return (n, *[row[c] for c in RESULT_CONTENT], t + dt.timedelta(days=n))

    schema = "line_no long, " + ", ".join(
        f"{c} {'int' if c in ('pos', 'best', 'average', 'value1', 'value2', 'value3', 'value4', 'value5') else 'string'}"
        for c in RESULT_CONTENT
    ) + ", posted_at timestamp"
    # Invented lines: 3 repeats 1, 4 differs only by a NULL, 5 names an unknown competition.
    first = [line(1), line(2, personId="P2"), line(4, personCountryId=None)]
    later = [line(3), line(5, competitionId="GhostCup"), line(6, personCountryId=None)]
    src = str(tmp_path / "src")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{src}/part=1")
    sch = spark.createDataFrame([], schema).schema
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    run_to_end(first_content_updates(stream_source(spark, src, sch)), table, ck)
    spark.createDataFrame(later, schema).coalesce(1).write.parquet(f"{src}/part=2")
    run_to_end(first_content_updates(stream_source(spark, src, sch)), table, ck)
    # Line 3 repeats line 1, and 6 repeats 4: they write nothing.
    written = sorted((r["epoch"], r["line_no"]) for r in spark.read.parquet(table).collect())
    assert written == [(0, 1), (0, 2), (0, 4), (1, 5)]

    comp = golden_tables(spark)["competitions"]
    for most in (0, 1000):
        otable, ock = str(tmp_path / f"o{most}"), str(tmp_path / f"ock{most}")
        run_to_end(orphan_updates(stream_source(spark, src, sch), comp, most), otable, ock)
        orphans = {tuple(r) for r in latest_per_key(spark, otable, ["posted_day", "competitionId"]).collect()}
        assert orphans == {(dt.date(2026, 1, 6), "GhostCup", 1)}


def test_a_competition_stored_twice_counts_its_lines_twice(spark, tmp_path):
    lines = _lines_with_time(spark)
    comp = golden_tables(spark)["competitions"]
    comp = comp.union(comp)
    lines.write.parquet(str(tmp_path / "src"))
    run_to_end(attendance_updates(stream_source(spark, str(tmp_path / "src")), comp), str(tmp_path / "t"), str(tmp_path / "ck"))
    got = {tuple(r) for r in latest_per_key(spark, str(tmp_path / "t"), FACT_KEYS).select(*FACT_COLUMNS).collect()}
    assert got == {tuple(r) for r in fact_attendance(lines, comp).collect()}

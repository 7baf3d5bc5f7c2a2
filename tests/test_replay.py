"""Replayed versions load in order, and go on where an earlier replay stopped."""

from __future__ import annotations

import pytest

from starloom.plans.replay import replay_in_order
from starloom.plans.version_runs import RunTables


def lines(spark, versions):
    rows = [(f"{site}/EXP_export{n}_x.tsv.zip", "E_Events.tsv", i, "id" if i == 1 else f"{i}") for site, n, size in versions for i in range(1, size + 2)]
    return spark.createDataFrame(rows, "archive string, member string, line_no int, line string")


def test_a_stopped_replay_goes_on_at_the_right_version(spark, tmp_path, monkeypatch):
    landed = lines(spark, [("a", 9, 3), ("a", 10, 1), ("a", 11, 5), ("b", 2, 4)])
    path = str(tmp_path / "w")
    append, calls = RunTables.append_ledger, []

    def stops(self, rows):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("made up for the test")
        append(self, rows)

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(RunTables, "append_ledger", stops)
        replay_in_order(RunTables(spark, path), landed)
    assert {r.version for r in RunTables(spark, path).ledger().collect()} == {"EXP_export9_x", "EXP_export2_x"}
    for _ in range(2):
        got = replay_in_order(RunTables(spark, path), landed).where("table_name = 'Events'").collect()
        assert {(r.site, r.version[10:-2], r.status, r.n_loaded) for r in got} == {
            ("a", "9", "grown", 3), ("a", "10", "shrunk", 0), ("a", "11", "grown", 2), ("b", "2", "grown", 4)}
    records = spark.read.option("basePath", f"{path}/records").parquet(f"{path}/records/run=*")
    assert sorted((r.site, r.id) for r in records.collect()) == [("a", str(i)) for i in range(2, 7)] + [("b", str(i)) for i in range(2, 6)]

"""The command-line runner and the JDBC publisher's row selection."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from starloom.__main__ import available_jobs, main
from starloom.plans.publish import publish_star
from starloom.plans.warehouse import StarWarehouse
from tests.conftest import table_dir


def test_cli_lists_jobs_and_refuses_an_existing_output(spark, tmp_path, capsys):
    jobs = available_jobs()
    assert "fact_attendance" in jobs and "stream_fact_attendance" in jobs and "export_of" not in jobs
    out = tmp_path / "out"
    main(["dim_puzzle", "--tables", table_dir("sf0.001"), "--out", str(out)])
    assert spark.read.parquet(str(out)).count() > 0
    with pytest.raises(Exception):
        main(["dim_puzzle", "--tables", table_dir("sf0.001"), "--out", str(out)])


def test_publish_appends_finished_batches_by_column_name(spark, tmp_path, monkeypatch):
    wh = StarWarehouse(spark, str(tmp_path / "wh"))
    rows = spark.createDataFrame([("333", "Cube"), ("222", "Small cube")], "Id string, Name string")
    wh.write_batch("Puzzle", rows, 1)
    wh.write_batch("Puzzle", spark.createDataFrame([("x", "unfinished")], "Id string, Name string"), 2)
    wh.append_ledger(
        spark.createDataFrame(
            [("f", 1, "v1", "Events", 2, dt.datetime(2026, 1, 1))],
            "feed string, seq long, version string, table_name string, n_records long, loaded_at timestamp",
        )
    )
    sent = {}

    # Stands in for a database connection: records what would be appended.
    def capture(self, url, table, mode=None, properties=None):
        sent[table] = (url, mode, self._df.columns, sorted(tuple(r) for r in self._df.collect()))

    monkeypatch.setattr(DataFrameWriter, "jdbc", capture)
    published = publish_star(wh, "jdbc:made-up://db", {"user": "test"}, tables=["Puzzle"])
    assert published == {"Puzzle": 2}
    assert sent["Puzzle"] == ("jdbc:made-up://db", "append", ["Id", "Name"], [("222", "Small cube"), ("333", "Cube")])

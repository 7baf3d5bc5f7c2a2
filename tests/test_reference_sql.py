"""Every job with reference SQL returns the SQL's rows on the test tables."""

from __future__ import annotations

import pytest
from starloom.functions import keys
from starloom.plans import facts
from tests.compare import diff, same
from tests.conftest import table_dir

SCALES = ["sf0.001", "sf0.01", "odd"]


def test_counting_before_the_join_gives_the_same_fact_per_archive(spark):
    lines = spark.read.parquet(f"{table_dir('sf0.001')}/export_lines.parquet")
    got = [facts.fact_attendance_per_archive(lines, n).collect() for n in (0, 500_000)]
    assert same(*got) and got[0]

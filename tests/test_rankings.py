"""Rank tables: ties, unknown countries, and one puzzle with most lines."""

from __future__ import annotations

import random

import pytest

from starloom import jobs
from starloom.operators.ranking import with_rank
from starloom.plans.rankings import BUILD_RANK_TABLES_SQL, build_rank_tables
from tests.compare import diff, duck, same
from tests.conftest import table_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_rank_tables_match_reference_sql(spark, scale):
    got = jobs.build_rank_tables(spark, table_dir(scale)).collect()
    expected = duck(table_dir(scale)).execute(BUILD_RANK_TABLES_SQL).fetchall()
    assert same(got, expected), diff(got, expected)


def test_ties_unknown_places_and_repeats(spark):
    lines = [("A", "c", 10, 0), ("A", "c", 9, -1), ("B", "c", 9, 20), ("C", "c", 11, 15), ("D", "c", 70_000, None), ("D", None, 1, 1), (None, "c", 1, 1)]
    results = spark.createDataFrame(lines * 2, "personId string, eventId string, best int, average int")
    people = [("A", 1, "N"), ("A", 2, "X"), ("B", 1, "N"), ("C", 1, None), ("D", 1, "X"), ("D", 1, "X")]
    persons = spark.createDataFrame(people, "id string, subid int, countryId string")
    countries = spark.createDataFrame([("N", "E")], "id string, continentId string")
    got = {tuple(r) for r in build_rank_tables(results, persons, countries).collect()}
    assert got == {
        ("single", "A", "c", 9, 1, 1, 1), ("single", "B", "c", 9, 1, 1, 1), ("single", "C", "c", 11, 3, None, None),
        ("single", "D", "c", 70_000, 4, None, 1), ("average", "B", "c", 20, 2, 1, 1), ("average", "C", "c", 15, 1, None, None),
    }


def test_ranks_across_ranges(spark):
    rng = random.Random(1)
    rows = [("most" if i % 10 else "few", rng.choice([rng.randrange(-(2**31), 2**31), rng.randrange(100)])) for i in range(3000)]
    got = with_rank(spark.createDataFrame(rows, "g string, v int"), ["g"], "v", "place").collect()
    values = {g: sorted(v for h, v in rows if h == g) for g in ("most", "few")}
    assert all(r.place == values[r.g].index(r.v) + 1 for r in got) and len(got) == 3000

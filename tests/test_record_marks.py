"""Record marks worked out from the results."""

from __future__ import annotations

import pytest

from starloom import jobs
from starloom.plans.record_marks import AUDIT_RECORD_MARKS_SQL, audit_record_marks
from tests.compare import diff, duck, same
from tests.conftest import table_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_marks_match_reference_sql(spark, scale):
    got = jobs.audit_record_marks(spark, table_dir(scale)).collect()
    expected = duck(table_dir(scale)).execute(AUDIT_RECORD_MARKS_SQL).fetchall()
    assert same(got, expected), diff(got, expected)


def test_ties_days_and_unknown_places(spark):
    competitions = spark.createDataFrame(
        [("May", 2020, 5, 1), ("Same", 2020, 5, 1), ("June", 2020, 6, 1), ("Never", 2020, 2, 30)], "id string, year int, month int, day int")
    countries = spark.createDataFrame([("N", "E"), ("S", "E"), ("J", "A"), ("X", None)], "id string, continentId string")
    rows = [
        (1, "May", "N", 20, None, None), (2, "Same", "N", 10, "WR", None),  # the better one of the same day counts
        (3, "June", "S", 10, "WR", None), (4, "June", "S", 12, "NR", None),
        (5, "June", "J", 11, None, "CR"), (6, "June", "X", 15, "NR", "NR"),
        (7, "Never", "N", 1, "WR", None), (8, "Gone", "N", 1, None, None), (9, "June", None, 1, None, None), (10, "June", "N", -1, None, None),
    ]
    results = spark.createDataFrame(
        [(n, c, "3", p, best, 0, single, average) for n, c, p, best, single, average in rows],
        "line_no long, competitionId string, eventId string, personCountryId string, best int, average int, regionalSingleRecord string, "
        "regionalAverageRecord string")
    got = {tuple(r) for r in audit_record_marks(results, competitions, countries).collect()}
    assert got == {(4, "single", "NR", None), (5, "single", None, "CR"), (5, "average", "CR", None), (6, "average", "NR", None),
                   (7, "single", "WR", None)}
    assert audit_record_marks(results.limit(0), competitions, countries).count() == 0

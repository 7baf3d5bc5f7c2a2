"""Late results and competition history over export versions, in one run and in several."""

from __future__ import annotations

from starloom.plans.competition_history import track_competition_changes
from starloom.plans.late_results import admit_late_results, waiting_results
from starloom.plans.version_runs import RunTables
from tests.test_edits import archive

COMPETITIONS = "id\tname\tcityName\tcountryId\tday\tmonth\tyear"
RESULTS = "competitionId\teventId\tpersonCountryId"


def version(competitions: list[str], results: list[str]) -> bytes:
    return archive({"E_Competitions.tsv": [COMPETITIONS, *competitions], "E_Results.tsv": [RESULTS, *results]})


# Made up for the test: A loses its city and gets it back; B is announced late, and C never; D comes back under its old name.
A, NO_CITY, B = "A\tA open\tOslo\tN\t1\t2\t2020", "A\tA open\tNA\tN\t1\t2\t2020", "B\tB open\tRome\tI\t3\t4\t2021"
D = "D\tD open\tBonn\tG\t5\t6\t2022"
FIRST = ["A\t3\tN", "A\t3\tN", "B\t3\tN", "C\t3\tN", "A\tNA\tN"]
VERSIONS = {
    "e1.tsv.zip": version([NO_CITY, A, D], FIRST),
    "e2.tsv.zip": version([A, D.replace("open", "cup")], [*FIRST, "B\t4\tI"]),
    "e3.tsv.zip": version([A, B], FIRST[:2]),
    "e4.tsv.zip": version([A, B, D], [*FIRST, "B\t4\tI", "B\t4\tI", "A\t3\tN"]),
}
FACT = {
    ("e2", True, 2, "A", "3"), ("e3", True, 1, "B", "3"), ("e3", True, 1, "B", "4"), ("e4", False, 1, "B", "4"), ("e4", False, 1, "A", "3"),
}
HISTORY = {
    ("A", "e1", "e1", None, 3), ("A", "e2", None, "Oslo", 1), ("B", "e3", None, "Rome", 1),
    ("D", "e1", "e1", "Bonn", 0), ("D", "e2", "e2", "Bonn", 0), ("D", "e4", None, "Bonn", 0),
}


def landed(spark, names):
    rows = [("f", f"https://x.org/{n}", VERSIONS[n]) for n in names] + [("f", "https://x.org/e0.tsv.zip", b"cut off")]
    return spark.createDataFrame(rows, "feed string, url string, content binary")


RUNS = [[list(VERSIONS)] * 2, [["e1.tsv.zip"], ["e1.tsv.zip", "e2.tsv.zip"], ["e3.tsv.zip"], list(VERSIONS), list(VERSIONS)]]


def test_results_enter_with_the_version_that_completes_their_competition(spark, tmp_path):
    for i, runs in enumerate(RUNS):
        for names in runs:
            tables = RunTables(spark, str(tmp_path / f"late{i}"))
            fact = admit_late_results(tables, landed(spark, names)).collect()
        assert {(r.version, r.is_late, r.Number_of_participants, r.Competition_id, r.Puzzle_id) for r in fact} == FACT
        waiting = {(r.version, r.record_no, r.reason) for r in waiting_results(tables).collect()}
        assert waiting == {("e1", 4, "unknown competition"), ("e1", 5, "no eventId")}
        assert sum(r.Number_of_participants for r in fact) + len(waiting) == 8


def test_competitions_keep_every_state(spark, tmp_path):
    for i, runs in enumerate(RUNS):
        for names in runs:
            got = track_competition_changes(RunTables(spark, str(tmp_path / f"history{i}")), landed(spark, names)).collect()
        assert {(r.id, r.valid_from, r.valid_to, r.cityName, r.n_results) for r in got} == HISTORY and len(got) == len(HISTORY)


def test_a_run_that_broke_off_leaves_nothing(spark, tmp_path, monkeypatch):
    files = landed(spark, VERSIONS)

    def breaks(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(RunTables, "finish", breaks)
        try:
            admit_late_results(RunTables(spark, str(tmp_path / "w")), files)
        except RuntimeError:
            pass
    assert RunTables(spark, str(tmp_path / "w")).read("fact", "feed string").count() == 0
    fact = admit_late_results(RunTables(spark, str(tmp_path / "w")), files).collect()
    assert len(fact) == len(FACT)

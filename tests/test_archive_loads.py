"""Archives load into one lasting warehouse, each record once."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from starloom.plans.archive_loads import load_archive_history, parsed_records, refresh_from_pages
from starloom.plans.corrections import repair_history
from starloom.plans.warehouse import StarWarehouse

COMPETITIONS = "id\tname\tcityName\tcountryId\tday\tmonth\tyear"
RESULTS = "competitionId\teventId\tpersonCountryId"
FIRST = {
    "E_Competitions.tsv": [COMPETITIONS, "A\tA open\tOslo\tNorway\t1\t2\t2020", "A\tcopy\tBergen\tNorway\t1\t2\t2020"],
    "E_Results.tsv": [RESULTS, "A\t333\tNorway", "A\t333\tNorway", "B\t333\tNorway"],
}
# B is announced only now, A's line is gone from the competitions, and an earlier member holds two records.
SECOND = {
    "E_Competitions.tsv": [COMPETITIONS, "B\tB open\tRome\tItaly\t3\t4\t2021"],
    "E_OldResults.tsv": [RESULTS, "A\t333\tNorway", "A\t333\tNorway"],
    "E_Results.tsv": [RESULTS, "B\t333\tNorway", "B\t333\tItaly", "B\t333\tItaly", "A\t333\tItaly"],
}
LINES = "archive string, member string, line_no int, line string"


def _lines(spark, versions):
    rows = [
        (f"site/EXP_export{n}_x.tsv.zip", member, i, line)
        for n, members in versions.items()
        for member, lines in members.items()
        for i, line in enumerate(lines, start=1)
    ]
    return spark.createDataFrame(rows, LINES)


def _demonyms(spark):
    return spark.createDataFrame([("Norway", "Norwegian")], "country string, demonym string")


def _short(df):
    return {(r.version, r.Competition_id, r.Localization_id, r.Nationality_id, r.Number_of_participants) for r in df.collect()}


def test_history_adds_only_new_records_over_several_runs(spark, tmp_path):
    names = _demonyms(spark)
    first = load_archive_history(StarWarehouse(spark, str(tmp_path / "w")), _lines(spark, {9: FIRST}), names)
    expected = {("EXP_export9_x", "A", "oslo_norway", "Norway", 2)}
    assert _short(first) == expected
    both = _lines(spark, {10: SECOND, 9: FIRST})
    # Record 3 was read with version 9, whose competitions lacked B; it isn't tried again.
    expected.add(("EXP_export10_x", "B", "rome_italy", "Italy", 2))
    for _ in range(2):
        warehouse = StarWarehouse(spark, str(tmp_path / "w"))
        assert _short(load_archive_history(warehouse, both, names)) == expected
    assert warehouse.ledger().select("seq").distinct().count() == 2
    assert {r.Id for r in warehouse.read_table("Competitions").collect()} == {"A", "B"}


def test_refresh_loads_new_readable_archives_once(spark, tmp_path):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        for member, lines in FIRST.items():
            z.writestr(member, "\n".join(lines) + "\n")
    # Made up for the test: one feed's archive is cut off, another's never landed.
    feeds = ("good", "broken", "absent")
    pages = spark.createDataFrame(
        [(i, f, f"https://{f}.example.org/x", dt.datetime(2024, 1, 1), f'<a href="/EXP_export1_{f}_Z.tsv.zip">x</a>') for i, f in enumerate(feeds)],
        "page_id long, feed string, url string, fetched_at timestamp, html string")
    content = {"good": data.getvalue(), "broken": data.getvalue()[:50]}
    files = spark.createDataFrame(
        [(f"https://{f}.example.org/EXP_export1_{f}_Z.tsv.zip", c) for f, c in content.items() for _ in range(2)],
        "url string, content binary")
    warehouse = StarWarehouse(spark, str(tmp_path / "w"))
    got = refresh_from_pages(warehouse, pages, files, _demonyms(spark)).collect()
    assert [(r.feed, r.Competition_id, r.Number_of_participants) for r in got] == [("good", "A", 2)]
    ledger = {(r.feed, r.version, r.table_name): r.n_records for r in warehouse.ledger().collect()}
    assert {k[:2] for k in ledger} == {("good", "EXP_export1_good_Z")}
    assert ledger["good", "EXP_export1_good_Z", "Results"] == 3
    assert ledger["good", "EXP_export1_good_Z", "Competitions"] == 2
    assert refresh_from_pages(warehouse, pages, files, _demonyms(spark)).count() == 0


def test_repair_makes_the_stored_fact_equal_a_full_load(spark, tmp_path):
    names, both = _demonyms(spark), _lines(spark, {9: FIRST, 10: SECOND})
    open_warehouse = lambda: StarWarehouse(spark, str(tmp_path / "w"))
    # Made up for the test: a load that broke off has left a batch that no ledger row names.
    open_warehouse().write_batch("Competitions", spark.createDataFrame([("Z", "left over")], "Id string, Name string"), 3)
    load_archive_history(open_warehouse(), both, names)
    short = lambda df: {(r.Competition_id, r.Nationality_id, r.stored, r.expected, r.correction) for r in df.collect()}
    # A has left the export; B came after its first record, which version 10 holds as its third.
    assert short(repair_history(open_warehouse(), both, names)) == {("A", "Norway", 2, 0, -2), ("B", "Norway", 0, 1, 1)}
    assert repair_history(open_warehouse(), both, names).count() == 0
    fact = open_warehouse().read_table("Attendance").groupBy("Competition_id", "Nationality_id").sum("Number_of_participants").collect()
    assert {tuple(r) for r in fact if r[2]} == {("B", "Norway", 1), ("B", "Italy", 2)}
    assert {r.Id for r in open_warehouse().read_table("Competitions").collect()} == {"A", "B"}
    # A later version corrects everything once more.
    third = {9: FIRST, 10: SECOND, 11: {**SECOND, "E_Competitions.tsv": FIRST["E_Competitions.tsv"]}}
    later = short(repair_history(open_warehouse(), _lines(spark, third), names))
    assert later == {("A", "Norway", 0, 2, 2), ("A", "Italy", 0, 1, 1), ("B", "Norway", 1, 0, -1), ("B", "Italy", 2, 0, -2)}


def test_all_versions_are_written_together(spark, tmp_path, monkeypatch):
    written, original = [], StarWarehouse.append_batches
    monkeypatch.setattr(StarWarehouse, "append_batches", lambda self, table, rows: (written.append(table), original(self, table, rows)))
    lines = _lines(spark, {8: FIRST, 9: FIRST, 10: SECOND})
    warehouse = StarWarehouse(spark, str(tmp_path / "w"))
    load_archive_history(warehouse, lines, _demonyms(spark))
    assert sorted(written) == ["Attendance", "Competitions", "Localization", "Nationality", "Puzzle", "Time"]
    # Each competition lies in the batch of the version that brought it.
    assert {(r.Id, r.batch) for r in warehouse.read_table("Competitions").collect()} == {("A", 1), ("B", 3)}


def test_parsed_records_take_one_folder_per_table(spark):
    records = parsed_records(_lines(spark, {n: FIRST for n in range(5)}))
    assert len({f.rsplit("/", 1)[0] for f in records.inputFiles()}) == 2
    assert records.count() == 25


def test_corrections_of_many_sites_are_recorded_together(spark, tmp_path):
    both = _lines(spark, {9: FIRST, 10: SECOND})
    sites = both.unionByName(both.selectExpr("'other' || archive AS archive", "member", "line_no", "line"))
    warehouse = StarWarehouse(spark, str(tmp_path / "w"))
    assert repair_history(warehouse, sites, _demonyms(spark)).count() == 4
    assert warehouse.ledger().select("seq").distinct().count() == 6

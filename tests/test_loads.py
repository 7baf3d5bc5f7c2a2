"""Loading into the warehouse: batches, reruns, interrupted loads, key merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans.loads import load_export, summed_fact
from starloom.plans.warehouse import StarWarehouse, in_batches
from tests.golden import EXPECTED, RESULTS, golden_tables, write_golden

FEED = "main_tsv"


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_two_batches_sum_to_one_load(spark, tmp_path):
    landed = str(tmp_path / "landed")
    tables = golden_tables(spark)
    write_golden(spark, landed)
    # First export: only the first two result lines exist.
    tables["round_results"].where("line_no <= 2").coalesce(1).write.mode("overwrite").parquet(f"{landed}/round_results.parquet")
    wh = StarWarehouse(spark, str(tmp_path / "wh"))
    first = load_export(wh, jobs.export_of(spark, landed), FEED, "V1", incremental=True)
    assert not first.skipped and first.held["Attendance"] == 1
    tables["round_results"].coalesce(1).write.mode("overwrite").parquet(f"{landed}/round_results.parquet")
    second = load_export(wh, jobs.export_of(spark, landed), FEED, "V2", incremental=True)
    # Lines 3 to 9 hold six of the eight lines the fact keeps.
    assert sum(r["Number_of_participants"] for r in second.fact_batch.collect()) == 6
    assert as_set(summed_fact(wh)) == EXPECTED["Attendance"]
    assert {r["n_records"] for r in wh.ledger().where("seq = 2 AND table_name = 'Results'").collect()} == {len(RESULTS)}
    # The dimensions hold each key once, although both loads built them whole.
    for table in ("Competitions", "Localization", "Time"):
        ids = [r["Id"] for r in wh.read_table(table).collect()]
        assert len(ids) == len(set(ids))
    growth = {r["table_name"]: r["status"] for r in second.growth.collect()}
    assert growth["Results"] == "grown" and growth["Events"] == "unchanged"
    assert second.orphans == {"Competition_id": 1, "Localization_id": 1, "Puzzle_id": 0, "Nationality_id": 2, "Time_id": 0}


def test_rerun_changes_nothing(spark, tmp_path):
    landed = write_golden(spark, str(tmp_path / "landed"))
    wh = StarWarehouse(spark, str(tmp_path / "wh"))
    load_export(wh, jobs.export_of(spark, landed), FEED, "V1")
    before = {t: wh.read_table(t, committed_only=False).count() for t in ("Attendance", "Localization")}
    ledger_rows = wh.ledger().count()
    again = load_export(wh, jobs.export_of(spark, landed), FEED, "V1")
    assert again.skipped
    assert {t: wh.read_table(t, committed_only=False).count() for t in before} == before
    assert wh.ledger().count() == ledger_rows


def test_interrupted_load_is_replaced_on_retry(spark, tmp_path):
    landed = write_golden(spark, str(tmp_path / "landed"))
    wh = StarWarehouse(spark, str(tmp_path / "wh"))
    export = jobs.export_of(spark, landed)
    stopped = load_export(wh, export, FEED, "V1", stop_after=["Attendance"])
    assert wh.ledger().count() == 0 and wh.read_table("Attendance").count() == 0
    # A part-written batch with a wrong row must not survive the retry.
    bad = spark.createDataFrame([(99, "Krakow23", "x", "y", "z", "w")], "Number_of_participants long, Competition_id string, "
                                "Localization_id string, Puzzle_id string, Nationality_id string, Time_id string")
    wh.write_batch("Attendance", bad, stopped.seq)
    done = load_export(wh, export, FEED, "V1")
    assert done.seq == stopped.seq
    assert as_set(summed_fact(wh)) == EXPECTED["Attendance"]
    assert wh.ledger().select("seq").distinct().count() == 1


def test_merge_skip_and_reject(spark, tmp_path):
    wh = StarWarehouse(spark, str(tmp_path / "wh"))
    rows = spark.createDataFrame([("a", "A")], "Id string, Name string")
    wh.write_batch("Competitions", rows, 1)
    wh.append_ledger(_ledger_row(spark, 1))
    batch = spark.createDataFrame([("a", "changed"), ("b", "B")], "Id string, Name string")
    assert as_set(wh.merge_new_keys("Competitions", batch, 2, on_conflict="reject")) == set()
    assert as_set(wh.merge_new_keys("Competitions", batch, 2)) == {("b", "B")}
    assert as_set(wh.skipped_keys("Competitions", batch, 2)) == {("a",)}
    wh.append_ledger(_ledger_row(spark, 2))
    stored = {r["Id"]: r["Name"] for r in wh.read_table("Competitions").collect()}
    assert stored == {"a": "A", "b": "B"}
    assert as_set(wh.merge_new_keys("Competitions", batch, 3)) == set()


def _ledger_row(spark, seq):
    return spark.createDataFrame(
        [("test", seq, f"v{seq}", "Competitions", 1, dt.datetime(2026, 1, 1))],
        "feed string, seq long, version string, table_name string, n_records long, loaded_at timestamp",
    )


def test_create_tables_is_idempotent(spark, tmp_path):
    wh = StarWarehouse(spark, str(tmp_path / "wh"))
    first = wh.create_star_tables().collect()
    wh.write_batch("Puzzle", spark.createDataFrame([("333", "Cube")], "Id string, Name string"), 5)
    wh.create_star_tables()
    assert len(first) == 6
    assert wh.read_table("Puzzle", committed_only=False).where(F.col("batch") == 5).count() == 1


def test_shrunk_results_keep_their_offset(spark, tmp_path):
    # The ledger claims more result lines than the export now holds.
    ledger = [(FEED, 1, "V0", "Results", 100, dt.datetime(2026, 1, 1))]
    landed = write_golden(spark, str(tmp_path / "landed"), ledger_rows=ledger)
    wh = StarWarehouse(spark, str(tmp_path / "wh"))
    wh.seed_ledger(spark.read.parquet(f"{landed}/load_ledger.parquet"))
    report = load_export(wh, jobs.export_of(spark, landed), FEED, "V1", incremental=True)
    assert report.fact_batch.count() == 0
    growth = {r["table_name"]: (r["status"], r["previous"], r["current"]) for r in report.growth.collect()}
    assert growth["Results"] == ("shrunk", 100, len(RESULTS))
    kept = wh.ledger().where("seq = 2 AND table_name = 'Results'").first()
    assert kept["n_records"] == 100


def test_load_from_a_zip_of_tsv_members(spark, tmp_path):
    import zipfile

    from starloom.plans.loads import export_from_members
    from starloom.sources.archives import unpack_archives
    from tests.golden import COMPETITIONS, CONTINENTS, COUNTRIES, EVENTS, PERSONS

    def tsv(header, rows):
        def cell(v):
            return "" if v is None else str(v)

        return "\n".join(["\t".join(header)] + ["\t".join(cell(v) for v in r) for r in rows]) + "\n"

    # The invented export, written as the members of one made-up archive,
    # with the Competitions columns in another order than the other tables.
    members = {
        "EX_Continents.tsv": tsv(["id", "name"], CONTINENTS),
        "EX_Countries.tsv": tsv(["id", "continentId", "name"], COUNTRIES),
        "EX_Events.tsv": tsv(["id", "name"], EVENTS),
        "EX_Competitions.tsv": tsv(
            ["name", "id", "cityName", "countryId", "year", "month", "day"],
            [(c[1], c[0], *c[2:]) for c in COMPETITIONS],
        ),
        "EX_Results.tsv": tsv(["competitionId", "eventId", "personId", "personCountryId"], RESULTS),
        "EX_Persons.tsv": tsv(["id", "subid", "countryId", "gender"], PERSONS),
        "EX_Scrambles.tsv": tsv(["id", "scramble"], [("1", "R U R'")]),
    }
    site = tmp_path / "landing" / "site"
    site.mkdir(parents=True)
    with zipfile.ZipFile(site / "EX_export1_x.tsv.zip", "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    lines = unpack_archives(spark, str(tmp_path / "landing"))
    export = export_from_members(lines, golden_tables(spark)["demonyms"])
    wh = StarWarehouse(spark, str(tmp_path / "wh"))
    report = load_export(wh, export, FEED, "EX_export1_x", incremental=True)
    assert as_set(summed_fact(wh)) == EXPECTED["Attendance"]
    assert as_set(wh.read_table("Localization").drop("batch")) == EXPECTED["Localization"]
    assert as_set(wh.read_table("Nationality").drop("batch")) == EXPECTED["Nationality"]
    assert {r["table_name"]: r["current"] for r in report.growth.collect()}["Results"] == len(RESULTS)


def test_finished_batches_are_found_by_runs_of_numbers(spark):
    rows = spark.range(20).withColumnRenamed("id", "batch")
    for batches in ([], [3], [5, 1, 2, 3, 9, 10, 19, 2]):
        assert {r.batch for r in rows.where(in_batches(batches)).collect()} == set(batches)

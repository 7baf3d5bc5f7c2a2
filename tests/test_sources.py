"""Member parsing, archive unpacking, page links, lookups and the ledger."""

from __future__ import annotations

import datetime as dt
import zipfile

from starloom.sources import ledger as L
from starloom.sources import members as M
from starloom.sources.archives import unpack_archives
from starloom.sources.lookup import read_lookup_json
from starloom.schemas import SOURCE_SCHEMAS

LINES_SCHEMA = "archive string, member string, line_no int, line string"


def member_lines(spark, archive, member, lines):
    return spark.createDataFrame([(archive, member, i + 1, t) for i, t in enumerate(lines)], LINES_SCHEMA)


def test_tsv_fields_bound_by_header(spark):
    # Invented records: a quoted field with doubled quotes, NA tokens, an id
    # that looks numeric, a short line and a non-integer year.
    lines = member_lines(spark, "a.zip", "X_Competitions.tsv", [
        "name\tid\tyear\tmonth\tday\tcityName",
        '"A ""B"" C"\t007\t2020\t1\t2\tNA',
        "Plain\tc2\t2021\tnull\t#N/A",
        "Bad\tc3\t20x1\t1\t1\t",
    ])
    got = M.parse_records(lines, SOURCE_SCHEMAS["Competitions"], keep=["line_no"]).orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [
        (2, "007", 'A "B" C', None, None, 2020, 1, 2),
        (3, "c2", "Plain", None, None, 2021, None, None),
        (4, "c3", "Bad", None, None, None, 1, 1),
    ]


def test_parse_members_counts_and_tables(spark):
    lines = member_lines(spark, "s/EXP_export1_x.tsv.zip", "E_Events.tsv", ["id\tname", "333\tCube", "222\tNA"]).unionByName(
        member_lines(spark, "s/EXP_export1_x.tsv.zip", "E_Scrambles.tsv", ["id\tscramble", "1\tR U"])
    )
    counts = {(r["table_name"], r["n_records"]) for r in M.member_record_counts(lines).collect()}
    assert counts == {("Events", 2)}
    events = M.parsed_table(M.parse_members(lines), "Events").collect()
    assert sorted((r["id"], r["name"]) for r in events) == [("222", None), ("333", "Cube")]


def test_replay_offsets_keep_running_maximum(spark):
    rows = []
    for version, n in [(1, 3), (2, 5), (3, 4), (4, 6)]:
        archive = f"site/EXP_export{version}_x.tsv.zip"
        rows += [(archive, "E_Results.tsv", i + 1, "h" if i == 0 else f"r{i}") for i in range(n + 1)]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    plan = M.replay_versions(lines, ["Results"]).orderBy("version").collect()
    assert [(r["status"], r["n_loaded"], r["previous"]) for r in plan] == [
        ("grown", 3, 0), ("grown", 2, 3), ("shrunk", 0, 5), ("grown", 1, 5),
    ]
    appended = M.replayed_records(lines, M.replay_versions(lines, ["Results"])).collect()
    assert sorted((r["version"], r["line_no"]) for r in appended) == [
        ("EXP_export1_x", 2), ("EXP_export1_x", 3), ("EXP_export1_x", 4),
        ("EXP_export2_x", 5), ("EXP_export2_x", 6), ("EXP_export4_x", 7),
    ]


def test_unpack_round_trip(spark, tmp_path):
    members = {"EXPORT_Results.tsv": ["a\tb", "1\t2", "", "3\t4"], "README.md": ["# made-up notes"]}
    site = tmp_path / "landing" / "site1"
    site.mkdir(parents=True)
    with zipfile.ZipFile(site / "EXP_export7_x.tsv.zip", "w") as zf:
        for name, lines in members.items():
            zf.writestr(name, "".join(line + "\n" for line in lines))
    (site / "notes.txt").write_text("not an archive")
    got = unpack_archives(spark, str(tmp_path)).collect()
    expected = {
        ("landing/site1/EXP_export7_x.tsv.zip", m, i + 1, t) for m, ls in members.items() for i, t in enumerate(ls)
    }
    assert {tuple(r) for r in got} == expected
    only_tsv = unpack_archives(spark, str(tmp_path), member_filter=lambda m: m.endswith(".tsv")).collect()
    assert {r["member"] for r in only_tsv} == {"EXPORT_Results.tsv"}


def test_ledger_state_and_growth(spark):
    t = dt.datetime(2026, 1, 1)
    ledger = spark.createDataFrame(
        [("f", 1, "v1", "Results", 5, t), ("f", 2, "v2", "Results", 7, t), ("f", 2, "v2", "Results", 7, t),
         ("f", 2, "v2", "Events", 5, t), ("g", 3, "v9", "Scrambles", 1, t)],
        "feed string, seq long, version string, table_name string, n_records long, loaded_at timestamp",
    )
    state = {(r["feed"], r["table_name"]): (r["seq"], r["n_records"]) for r in L.current_load_state(ledger).collect()}
    assert state == {("f", "Results"): (2, 7), ("f", "Events"): (2, 5), ("g", "Scrambles"): (3, 1)}
    growth = L.classify_growth(ledger, {"Results": 7, "Events": 4, "Persons": 2})
    got = {(r["feed"], r["table_name"]): (r["previous"], r["status"], r["difference"]) for r in growth.collect()}
    assert got[("f", "Results")] == (7, "unchanged", 0)
    assert got[("f", "Events")] == (5, "shrunk", -1)
    assert got[("f", "Persons")] == (0, "grown", 2)
    assert got[("g", "Results")] == (0, "grown", 7)
    snap = L.LedgerSnapshot(ledger)
    assert snap.next_seq() == 4 and snap.latest_version("f") == "v2" and snap.offsets("f")["Results"] == 7
    assert L.stored_offset(ledger, "nobody", "Results") == 0


def test_read_lookup_json(spark, tmp_path):
    (tmp_path / "d.json").write_text('{"Poland": "Polish", "Côte d\'Ivoire": "Ivorian", "XA": "", "Q \\"x\\"": "y"}')
    got = {tuple(r) for r in read_lookup_json(spark, str(tmp_path / "d.json"), "country", "demonym").collect()}
    assert got == {("Poland", "Polish"), ("Côte d'Ivoire", "Ivorian"), ("XA", ""), ('Q "x"', "y")}


def test_tsv_files_read_by_header_and_counted(spark, tmp_path):
    from starloom.sources.tsv import count_file_lines, read_tsv_files

    # Invented rows: an id that looks numeric, doubled quotes, NA tokens, and
    # two files whose headers order the columns differently.
    a = tmp_path / "x_Competitions.tsv"
    a.write_text('id\tname\tyear\n007\t"A ""B"" C"\t2020\nc2\tNA\t\n')
    b = tmp_path / "y_Competitions.tsv"
    b.write_text("name\tid\textra\tyear\nOpen\tc3\tz\t20x1\n")
    empty = tmp_path / "z_Competitions.tsv"
    empty.write_text("")
    schema = SOURCE_SCHEMAS["Competitions"]
    rows = read_tsv_files(spark, [str(a), str(b)], schema).collect()
    got = sorted((r["id"], r["name"], r["year"], r["cityName"]) for r in rows)
    assert got == [("007", 'A "B" C', 2020, None), ("c2", None, None, None), ("c3", "Open", None, None)]
    counts = {r["path"]: r["n_lines"] for r in count_file_lines(spark, [str(a), str(b), str(empty)]).collect()}
    assert counts == {str(a): 3, str(b): 2, str(empty): 0}


def test_replayed_records_load_each_record_once(spark, tmp_path):
    rows = []
    for version, n in [(1, 2), (2, 4), (3, 3)]:
        archive = f"site/EXP_export{version}_x.tsv.zip"
        header = "id\tname"
        rows += [(archive, "E_Events.tsv", i + 1, header if i == 0 else f"e{i}\tEvent {i}") for i in range(n + 1)]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    out = M.load_replayed_records(lines, M.replay_versions(lines, ["Events"]), str(tmp_path / "loaded"))
    loaded = spark.read.parquet(out).where("table_name = 'Events'").collect()
    assert sorted(r["id"] for r in loaded) == ["e1", "e2", "e3", "e4"]
    assert sorted({r["version"] for r in loaded}) == ["EXP_export1_x", "EXP_export2_x"]


def test_appended_records_of_a_split_file(spark, tmp_path):
    from starloom.sources.tsv import read_tsv

    # Invented results file large enough to be read in several splits.
    path = tmp_path / "x_Results.tsv"
    n = 20000
    with open(path, "w") as fh:
        fh.write("competitionId\teventId\tpersonId\tpersonCountryId\n")
        for i in range(n):
            fh.write(f"C{i % 7}\t333\tP{i}\tX{i % 5}\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        schema = SOURCE_SCHEMAS["Results"]
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 3
        delta = read_tsv(spark, str(path), schema, skip_records=n - 7).collect()
        everything = read_tsv(spark, str(path), schema, skip_records=0).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["_pos"], r["personId"]) for r in delta) == [(i, f"P{i}") for i in range(n - 7, n)]
    assert all(r["personId"] == f"P{r['_pos']}" for r in everything) and len(everything) == n

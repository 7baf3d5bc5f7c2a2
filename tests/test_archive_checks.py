"""Landed archives checked before a load."""

from __future__ import annotations

import io
import zipfile
from collections import Counter

import pytest
import pyarrow.parquet as pq

from starloom import jobs
from starloom.plans.archive_checks import REFERENCES, REQUIRED_FIELDS, check_landed_archives
from starloom.sources.members import NA_TOKENS
from tests.conftest import table_dir
from tests.test_edits import archive


def plain_check(url: str, content: bytes) -> set[tuple]:
    """The problems of one archive, record by record."""
    tables: dict[str, list[dict]] = {}
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as z:
            for name in z.namelist():
                table = next((t for t in REQUIRED_FIELDS if name.endswith(".tsv") and name[:-4].endswith(t)), None)
                if table:
                    header, *lines = [line.removesuffix("\r") for line in z.read(name).decode().removesuffix("\n").split("\n")]
                    clean = lambda f: f[1:-1].replace('""', '"') if len(f) > 1 and f[0] == f[-1] == '"' else f
                    read = lambda f: None if clean(f) in NA_TOKENS else clean(f)
                    tables.setdefault(table, []).extend(dict(zip(header.split("\t"), map(read, line.split("\t")))) for line in lines)
    except zipfile.BadZipFile:
        tables = {}
    found: Counter = Counter()
    ids = {t: {r.get("id") for r in tables.get(t, [])} for t in REQUIRED_FIELDS}
    for table, records in tables.items():
        seen = set()
        for r in records:
            found[table, "incomplete"] += any(r.get(f) is None for f in REQUIRED_FIELDS[table])
            found[table, "unknown_reference"] += any(r.get(f) is not None and r[f] not in ids[t] for f, t in REFERENCES.items())
            key = tuple(sorted((k, v) for k, v in r.items() if v is not None)) if table == "Results" else (r.get("id"), r.get("subid") if table == "Persons" else "")
            found[table, "repeated"] += key in seen
            if table == "Results" or None not in key:
                seen.add(key)
    missing = {(url, t, "missing_table", 0) for t in REQUIRED_FIELDS if t not in tables}
    return missing | {(url, *k, n) for k, n in found.items() if n}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_problems_match_a_plain_check(spark, scale):
    files = pq.read_table(f"{table_dir(scale)}/archive_files.parquet").to_pylist()
    want = set().union(*(plain_check(f["url"], f["content"]) for f in files))
    got = [tuple(r) for r in jobs.check_landed_archives(spark, table_dir(scale)).collect()]
    assert set(got) == want and len(got) == len(want)


def test_archives_without_a_table_are_held_back(spark, tmp_path, caplog):
    # Made up for the test: the second archive has no continents, the third is cut off.
    whole = {
        "E_Competitions.tsv": ["id\tname\tcityName\tcountryId\tyear\tmonth\tday", "A\tA\tOslo\tN\t2020\t1\t1", "A\tA\tNA\tZ\t2020\t1\t1"],
        "E_Events.tsv": ["name\tid", "Cube\t3"], "E_Countries.tsv": ["id\tname\tcontinentId", "N\tN\t_E"],
        "E_Continents.tsv": ["id\tname", "_E\tE"], "E_Persons.tsv": ["id\tsubid\tcountryId", "P\t1\tN", "P\t2\tN", "P\t2\t"],
        "E_OldResults.tsv": ["eventId\tcompetitionId\tpersonCountryId", "3\tA\tN"],
        "E_Results.tsv": ["competitionId\teventId\tpersonCountryId", "A\t3\tN", "B\t4\tN", "\t3\tN"],
    }
    partial = {k: v for k, v in whole.items() if "Continents" not in k}
    contents = {"u/1": archive(whole), "u/2": archive(partial), "u/3": archive(whole)[:60]}
    files = spark.createDataFrame([("f", u, c) for u, c in contents.items() for _ in range(2)], "feed string, url string, content binary")
    got = {tuple(r) for r in check_landed_archives(files, str(tmp_path)).collect()}
    assert got == set().union(*(plain_check(u, c) for u, c in contents.items()))
    assert {r for r in got if r[0] == "u/1"} == {
        ("u/1", "Competitions", "incomplete", 1), ("u/1", "Competitions", "repeated", 1), ("u/1", "Competitions", "unknown_reference", 1),
        ("u/1", "Persons", "repeated", 1), ("u/1", "Results", "repeated", 1), ("u/1", "Results", "unknown_reference", 1), ("u/1", "Results", "incomplete", 1)}
    assert [r.url for r in spark.read.parquet(f"{tmp_path}/cleared").collect()] == ["u/1"]
    assert "u/2 is held back" in caplog.text and "u/3 is held back" in caplog.text

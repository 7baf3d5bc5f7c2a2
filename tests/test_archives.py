"""Archives opened where they lie, also large and damaged ones."""

from __future__ import annotations

from starloom.sources.archives import unpack_archives
from tests.test_edits import archive


def test_an_archive_above_two_gigabytes_loads_member_by_member(spark, tmp_path):
    data = archive({f"E_{n}.tsv": ["id", *(f"{n}{i}" for i in range(3))] for n in "abc"} | {"notes.md": ["skipped"]})
    (tmp_path / "in").mkdir()
    # Made up for the test: a hole of 3 GB before the members, which takes no room on disk.
    with open(tmp_path / "in" / "large file.zip", "wb") as f:
        f.seek(3 << 30)
        f.write(data)
    (tmp_path / "in" / "broken.zip").write_bytes(data[:60])
    lines = unpack_archives(spark, str(tmp_path / "in"), member_filter=lambda name: name.endswith(".tsv"))
    got = sorted((r.archive, r.member or "", r.line_no, r.line) for r in lines.collect())
    want = [("large file.zip", f"E_{n}.tsv", i + 1, line) for n in "abc" for i, line in enumerate(["id", f"{n}0", f"{n}1", f"{n}2"])]
    assert got == [("broken.zip", "", 0, None), *want]
    assert lines.rdd.getNumPartitions() == 4

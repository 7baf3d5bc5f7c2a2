"""Fields changed in place between export versions."""

from __future__ import annotations

import io
import zipfile

from starloom.plans import edits


def archive(members: dict[str, list[str]]) -> bytes:
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        for name, lines in members.items():
            z.writestr(name, "\r\n".join(lines) + "\r\n")
    return data.getvalue()


def files(spark, versions: dict[str, bytes]):
    rows = [("f", f"https://x.org/{name}", data) for name, data in versions.items()]
    return spark.createDataFrame([*rows, rows[0], ("g", "https://x.org/alone_2.tsv.zip", rows[0][2])], "feed string, url string, content binary")


# Made up for the test: versions 1 to 3 of one feed, the second of which is cut off.
FIRST = {
    "E_Events.tsv": ["id\tname\trank", "3\tCube\t1", "4\tNA\t2", '5\t"say ""a"""\t3', "6\tSix\t4"],
    "E_Scrambles.tsv": ["id", "1"],
    "E_Persons.tsv": ["id\tname", "P\tAda"],
}
THIRD = {
    "E_Events.tsv": ["extra\tname\tid", "x\tcube\t3", "x\t\t4", 'x\tsay "a"\t5', "x\tSix \t6", "x\tnew\t7"],
    "E_Scrambles.tsv": ["id", "2"],
    "E_Countries.tsv": ["id", "N"],
}


def test_fields_changed_in_place(spark, caplog):
    landed = files(spark, {"e1.tsv.zip": archive(FIRST), "e2.tsv.zip": archive(FIRST)[:40], "e3.tsv.zip": archive(THIRD)})
    got = {tuple(r) for r in edits.edited_export_fields(landed).collect()}
    assert got == {("f", "e3", "Events", 2, "name", "Cube", "cube"), ("f", "e3", "Events", 5, "name", "Six", "Six ")}
    assert "e2.tsv.zip is unreadable" in caplog.text


def test_equal_blocks_are_skipped(spark, monkeypatch):
    old = ["id\tname", *(f"{i}\tevent {i}" for i in range(3500))]
    new = ["name\tid", *(f"event {i}\t{i}" for i in range(3500)), "added\t9999"]
    new[2102] = "other\t2101"
    landed = files(spark, {"e1.tsv.zip": archive({"E_Events.tsv": old}), "e2.tsv.zip": archive({"E_Events.tsv": new})})
    archives, lines = edits.readable_archives(landed)
    blocks = edits.changed_blocks(edits.with_cells(lines), edits.previous_versions(archives)).collect()
    assert sorted(b["_block"] for b in blocks) == [2, 3]
    assert [tuple(r)[3:] for r in edits.edited_export_fields(landed).collect()] == [(2103, "name", "event 2101", "other")]

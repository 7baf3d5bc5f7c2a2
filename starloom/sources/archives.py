"""Landed ZIP archives expanded into member lines.

Archives on storage are opened where they lie: one pass reads their directories,
and then every member is inflated by a task of its own, which reads only that
member's bytes.  So neither the size of an archive nor that of its members has to
fit in memory.  Archives that come as rows of bytes are unpacked a row at a time.
Member names only ever become column values, never output paths.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import new_work_dir

LINES_SCHEMA = "archive string, member string, line_no int, line string"

# Lines emitted per Arrow batch while inflating one archive.
BATCH_LINES = 50_000
# Most tasks that members are dealt to.
MOST_TASKS = 10_000


def _lines_of(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[tuple[str, int, str]]:
    """``(member, line_no, line)`` of one member, lines split on LF only (a CR
    before it is dropped), numbered from 1.  A final line end does not start
    another line.  Text that is not UTF-8 is an error, never altered."""
    with zf.open(info) as fh:
        text = io.TextIOWrapper(fh, encoding="utf-8", newline="\n")
        for n, raw in enumerate(text, start=1):
            yield info.filename, n, raw[:-1].removesuffix("\r") if raw.endswith("\n") else raw


def _members(zf: zipfile.ZipFile, wanted=None) -> list[tuple[int, zipfile.ZipInfo]]:
    """Wanted members with their place in the archive's directory; others are never inflated."""
    return [(i, m) for i, m in enumerate(zf.infolist()) if not m.is_dir() and (wanted is None or wanted(m.filename))]


def _member_lines(data: bytes, wanted=None) -> Iterator[tuple[str, int, str]]:
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        for _, info in _members(zf, wanted):
            yield from _lines_of(zf, info)


def _unpack_batches(batches: Iterator[pd.DataFrame], wanted) -> Iterator[pd.DataFrame]:
    cols = ["archive", "member", "line_no", "line"]
    for pdf in batches:
        for archive, content in zip(pdf["archive"], pdf["content"]):
            rows: list[tuple[str, str | None, int, str | None]] = []
            if not zipfile.is_zipfile(io.BytesIO(content or b"")):
                yield pd.DataFrame([(archive, None, 0, None)], columns=cols)
                continue
            try:
                for member, n, line in _member_lines(content, wanted):
                    rows.append((archive, member, n, line))
                    if len(rows) >= BATCH_LINES:
                        yield pd.DataFrame(rows, columns=cols)
                        rows = []
            except (zipfile.BadZipFile, zlib.error, EOFError):
                rows.append((archive, None, 0, None))
            if rows:
                yield pd.DataFrame(rows, columns=cols)


def unpack_contents(files: DataFrame, member_filter=None) -> DataFrame:
    """Member lines of archives given as rows of ``archive`` (a name) and
    ``content`` (the ZIP file's bytes).  An archive that is no readable ZIP
    file gives one row, with line number 0 and no member; one that is damaged
    further in gives it after the lines before the damage."""
    return files.select("archive", "content").mapInPandas(lambda it: _unpack_batches(it, member_filter), LINES_SCHEMA)


def _open(path: str) -> pa.NativeFile:
    """A file on any storage that Arrow knows, open for reading anywhere in it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    storage, place = fs.FileSystem.from_uri(path)
    return storage.open_input_file(place)


def _directories(wanted):
    """``path`` and ``place`` of every wanted member; a null place for an unreadable archive."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows: list[tuple[str, int | None]] = []
            for path in pdf["path"]:
                try:
                    with _open(path) as file, zipfile.ZipFile(file) as zf:
                        rows += [(path, i) for i, _ in _members(zf, wanted)]
                except zipfile.BadZipFile:
                    rows.append((path, None))
            yield pd.DataFrame(rows, columns=["path", "place"]).astype({"place": "Int64"})

    return run


def _inflated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["archive", "member", "line_no", "line"]
    for pdf in batches:
        for path, place in zip(pdf["path"], pdf["place"]):
            rows: list[tuple[str, str | None, int, str | None]] = []
            try:
                if pd.isna(place):
                    raise zipfile.BadZipFile(path)
                with _open(path) as file, zipfile.ZipFile(file) as zf:
                    for line in _lines_of(zf, zf.infolist()[int(place)]):
                        rows.append((path, *line))
                        if len(rows) >= BATCH_LINES:
                            yield pd.DataFrame(rows, columns=columns)
                            rows = []
            except (zipfile.BadZipFile, zlib.error, EOFError):
                rows.append((path, None, 0, None))
            yield pd.DataFrame(rows, columns=columns)


def unpack_archives(
    spark: SparkSession, root: str, pattern: str = "*.zip", member_filter=None
) -> DataFrame:
    """Member lines of every archive under ``root`` matching ``pattern``.

    ``archive`` is the archive's path relative to ``root``.  ``member_filter``
    (a Python predicate on member names) skips unwanted members.  Archives may
    be of any size.  One that is no readable ZIP file gives one row, with line
    number 0 and no member; so does each member that is damaged, after the
    lines before the damage.
    """
    prefix = root.rstrip("/").split(":", 1)[-1] + "/"
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path")
    )
    folder = new_work_dir(spark, "zip-members")
    files.mapInPandas(_directories(member_filter), "path string, place long").write.parquet(folder)
    found = spark.read.schema("path string, place long").parquet(folder)
    # A fixed number of tasks: these rows are tiny, but the members behind them aren't.
    tasks = min(max(found.count(), 1), MOST_TASKS)
    lines = found.repartition(tasks, "path", "place").mapInPandas(_inflated, LINES_SCHEMA)
    at = F.instr("archive", prefix)
    relative = F.when(at > 0, F.substring("archive", at + len(prefix), F.length("archive"))).otherwise(F.col("archive"))
    return lines.withColumn("archive", relative)

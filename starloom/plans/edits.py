"""Records that a later export version changed in place.

Incremental loads read only what a version appends, so a record corrected in
place never reaches them.  Here each version is compared with the one before it,
line by line.  Lines are first compared in blocks, by one digest per block that
doesn't depend on the order of columns; only the lines of blocks that differ are
joined and compared field by field.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import base_name, version_token
from starloom.operators.joins import join_lines_to_lookup
from starloom.session import new_work_dir
from starloom.sources.archives import unpack_contents
from starloom.sources.members import TSV_EXTENSION, clean_field, member_headers, split_fields, wanted_member_lines

log = logging.getLogger(__name__)

# Lines per block.
BLOCK = 1000


def readable_archives(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The landed archives (``feed``, ``url``, ``content``) that can be read: their
    ``feed``, ``archive`` (the url) and ``version``, and the lines of their wanted
    members, unpacked once.  The others are logged and left out."""
    landed = files.dropDuplicates(["url"])
    path = new_work_dir(files.sparkSession, "unpacked")
    unpacked = unpack_contents(landed.select(F.col("url").alias("archive"), "content"), lambda name: name.endswith(f".{TSV_EXTENSION}"))
    unpacked.write.parquet(path)
    lines = files.sparkSession.read.schema(unpacked.schema).parquet(path)
    broken = lines.where("member IS NULL").select(F.col("archive").alias("_broken")).distinct()
    for r in broken.collect():  # one row per unreadable archive
        log.warning("%s is unreadable", r["_broken"])
    whole = landed.select("feed", F.col("url").alias("archive"), version_token("url").alias("version"))
    whole = whole.join(broken, F.col("archive") == F.col("_broken"), "left_anti")
    return whole, wanted_member_lines(lines.join(broken, F.col("archive") == F.col("_broken"), "left_anti"))


def previous_versions(archives: DataFrame) -> DataFrame:
    """Each archive with its feed's one before it, in order of file name: ``older``."""
    order = Window.partitionBy("feed").orderBy(base_name("archive"), "archive")
    return archives.withColumn("older", F.lag("archive").over(order)).where("older IS NOT NULL")


def with_cells(lines: DataFrame) -> DataFrame:
    """Records with ``block`` and ``cells``: ``name`` and ``value`` of every field, in order of name."""
    headers = member_headers(lines)
    records = join_lines_to_lookup(lines.where("line_no > 1"), headers, ["archive", "member"], ["_ha", "_hm"], "inner")
    fields = F.transform(split_fields("line"), lambda f: clean_field(f))
    cells = F.transform(F.arrays_zip(F.col("_header").alias("name"), fields.alias("value")), lambda c: F.struct(c["name"].alias("name"), c["value"].alias("value")))
    block = F.floor((F.col("line_no") - 2) / BLOCK).cast("int")
    return records.select(
        "archive", "member", "table_name", "line_no", block.alias("block"), F.array_sort(F.filter(cells, lambda c: c["name"].isNotNull())).alias("cells"))


def changed_blocks(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """``newer``, ``older``, ``_member`` and ``_block`` of the blocks that both versions of a
    pair have and that differ."""
    digests = records.groupBy("archive", "member", "block").agg(F.bit_xor(F.xxhash64("line_no", "cells")).alias("digest"))
    path = new_work_dir(records.sparkSession, "block-digests")
    digests.write.parquet(path)
    digests = records.sparkSession.read.schema(digests.schema).parquet(path)
    newer = digests.join(pairs.select(F.col("archive").alias("newer"), "older"), F.col("archive") == F.col("newer"))
    before = digests.toDF("_archive", "_member", "_block", "_digest")
    same = (F.col("older") == F.col("_archive")) & (F.col("member") == F.col("_member")) & (F.col("block") == F.col("_block"))
    return newer.join(before, same & (F.col("digest") != F.col("_digest"))).select("newer", "older", "_member", "_block")


def field_changes(new: Column, old: Column) -> Column:
    """The fields that both records have with different values."""
    matched = F.transform(new, lambda n: F.struct(
        n["name"].alias("name"), F.get(F.filter(old, lambda o: o["name"] == n["name"]), 0).alias("old"), n["value"].alias("value")))
    return F.filter(matched, lambda m: m["old"].isNotNull() & ~m["old"]["value"].eqNullSafe(m["value"]))


def edited_export_fields(files: DataFrame) -> DataFrame:
    """Every field that differs from the same line of the version before: ``feed``,
    ``version``, ``table_name``, ``line_no`` (the header is 1), ``column_name``,
    ``old_value`` and ``new_value``.

    Fields are matched by header name; a column that only one version has isn't
    compared.  Missing-value tokens are NULL, and NULLs are equal.  Records that
    were appended or removed give no rows, archives that can't be read are logged
    and passed over.
    """
    archives, lines = readable_archives(files)
    pairs = previous_versions(archives)
    records = with_cells(lines)
    blocks = changed_blocks(records, pairs)
    in_block = (F.col("member") == F.col("_member")) & (F.col("block") == F.col("_block"))
    new = records.join(blocks, (F.col("archive") == F.col("newer")) & in_block).select("newer", "table_name", "member", "line_no", "cells")
    old = records.join(blocks, (F.col("archive") == F.col("older")) & in_block).select(
        F.col("newer").alias("_newer"), F.col("member").alias("_m"), F.col("line_no").alias("_line"), F.col("cells").alias("old_cells"))
    both = new.join(old, (F.col("newer") == F.col("_newer")) & (F.col("member") == F.col("_m")) & (F.col("line_no") == F.col("_line")))
    found = both.select("newer", "table_name", "line_no", F.explode(field_changes(F.col("cells"), F.col("old_cells"))).alias("c"))
    named = found.join(pairs.select("feed", "version", F.col("archive").alias("_a")), F.col("newer") == F.col("_a"))
    return named.select(
        "feed", "version", "table_name", "line_no", F.col("c.name").alias("column_name"), F.col("c.old.value").alias("old_value"), F.col("c.value").alias("new_value"))

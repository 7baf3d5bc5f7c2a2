"""Members of unpacked export archives, stored as lines.

Input rows are ``archive, member, line_no, line``: line 1 of a ``.tsv``
member is its header, every later line one tab-separated record.  Headers
may order columns differently between members, so fields are bound by
header name.  Parsing is built-in column expressions: split, a header
lookup per member, unquoting and missing-value tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import (
    as_column,
    base_name,
    extension,
    parent_path,
    stem,
    version_number,
    version_token,
)
from starloom.operators.joins import join_lines_to_lookup
from starloom.schemas import EXPORT_TABLES, SOURCE_SCHEMAS

# Field texts read as missing values: the default missing-value tokens of the
# pandas CSV reader.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

TSV_EXTENSION = "tsv"


def member_extension(member: Column | str) -> Column:
    """Text after the member name's last dot; empty when it has none."""
    name = base_name(member)
    return F.when(name.contains("."), F.substring_index(name, ".", -1)).otherwise(F.lit(""))


def member_stem(member: Column | str) -> Column:
    """Member name without its last extension."""
    name = base_name(member)
    ext = member_extension(member)
    return F.when(
        name.contains("."), F.substring(name, F.lit(1), F.length(name) - F.length(ext) - F.lit(1))
    ).otherwise(name)


def member_table(member: Column | str, tables: list[str] = EXPORT_TABLES) -> Column:
    """The export table a ``.tsv`` member holds: the first of ``tables`` its
    stem ends with (case-sensitive; ``x_OldResults`` is Results).  NULL for
    other members."""
    stem = member_stem(member)
    is_tsv = member_extension(member) == F.lit(TSV_EXTENSION)
    out = F.lit(None).cast("string")
    for t in reversed(tables):
        out = F.when(is_tsv & stem.endswith(t), F.lit(t)).otherwise(out)
    return out


def is_kept_member(member: Column | str, tables: list[str] = EXPORT_TABLES) -> Column:
    """A ``.tsv`` member is kept only when it holds a wanted table; members
    with any other extension are never removed."""
    return (member_extension(member) != F.lit(TSV_EXTENSION)) | member_table(member, tables).isNotNull()


def select_members(lines: DataFrame, tables: list[str] = EXPORT_TABLES) -> DataFrame:
    """Distinct ``archive, member`` pairs the load reads."""
    return lines.select("archive", "member").distinct().where(is_kept_member("member", tables))


def count_member_lines(lines: DataFrame) -> DataFrame:
    """Physical lines per member, header and blank lines included."""
    return lines.groupBy("archive", "member").agg(F.count(F.lit(1)).alias("n_lines"))


def file_parts(lines: DataFrame) -> DataFrame:
    """Every archive path and every archive/member path, split into base
    name, stem and extension (dot included)."""
    both = F.array(F.col("archive"), F.concat("archive", F.lit("/"), "member"))
    paths = lines.select(F.explode(both).alias("path")).distinct()
    return paths.select(
        "path", base_name("path").alias("base"), stem("path").alias("stem"), extension("path").alias("ext")
    )


def archive_versions(lines: DataFrame) -> DataFrame:
    """Per distinct archive: file name, version token and version number."""
    return lines.select("archive").distinct().select(
        "archive",
        base_name("archive").alias("file_name"),
        version_token("archive").alias("token"),
        version_number(version_token("archive")).alias("version_number"),
    )


def unquote(field: Column) -> Column:
    """A field wholly inside double quotes loses them, and each doubled
    quote inside becomes one."""
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    quoted = field.rlike(r'(?s)^".*"$') & (F.length(field) >= 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def clean_field(field: Column, na_tokens: list[str] = NA_TOKENS) -> Column:
    """Unquote, then turn a missing-value token into NULL."""
    v = unquote(field)
    return F.when(v.isin(na_tokens), F.lit(None).cast("string")).otherwise(v)


def typed_field(text: Column, data_type: T.DataType) -> Column:
    """Text stays text; an integer column takes only whole numbers, other
    text becoming NULL."""
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(data_type))
    return text.cast(data_type)


def split_fields(line: Column | str) -> Column:
    """Tab-separated fields, trailing empty fields kept."""
    return F.split(as_column(line), "\t", -1)


def member_headers(lines: DataFrame) -> DataFrame:
    """Header fields of each member: ``_ha``, ``_hm``, ``_header``."""
    return lines.where(F.col("line_no") == 1).select(
        F.col("archive").alias("_ha"),
        F.col("member").alias("_hm"),
        F.transform(split_fields("line"), lambda h: unquote(h)).alias("_header"),
    )


def parse_records(
    lines: DataFrame,
    schema: T.StructType,
    keep: list[str] = ("archive", "member", "line_no"),
    na_tokens: list[str] = NA_TOKENS,
) -> DataFrame:
    """Records of the members in ``lines``, fields bound by header name.

    One row per line after the header, with ``keep`` and one column per
    field of ``schema``: a column the member's header lacks, or a field the
    line lacks, is NULL.  The headers (one row per member) are joined to
    the record lines, broadcast when proven few, and otherwise with the
    members holding a large share of the lines split off.
    """
    records = lines.where(F.col("line_no") > 1)
    joined = join_lines_to_lookup(
        records, member_headers(lines), ["archive", "member"], ["_ha", "_hm"], "inner"
    ).withColumn("_f", F.transform(split_fields("line"), lambda f: clean_field(f, na_tokens)))
    cols = []
    for field in schema.fields:
        pos = F.array_position("_header", field.name)
        text = F.when(pos > 0, F.get(F.col("_f"), (pos - 1).cast("int")))
        cols.append(typed_field(text, field.dataType).alias(field.name))
    return joined.select(*keep, *cols)


def wanted_member_lines(lines: DataFrame, tables: list[str] = EXPORT_TABLES) -> DataFrame:
    """Lines of wanted members with their ``table_name``; other members'
    lines are filtered out before their text is touched."""
    return lines.withColumn("table_name", member_table("member", tables)).where(F.col("table_name").isNotNull())


def union_schema(schemas: dict[str, T.StructType]) -> T.StructType:
    """Every column of the given tables once.  A name shared by several
    tables must have one type."""
    fields: dict[str, T.StructField] = {}
    for schema in schemas.values():
        for f in schema.fields:
            if f.name in fields and fields[f.name].dataType != f.dataType:
                raise ValueError(f"column {f.name} has two types")
            fields.setdefault(f.name, f)
    return T.StructType(list(fields.values()))


def parse_members(lines: DataFrame, schemas: dict[str, T.StructType] = SOURCE_SCHEMAS) -> DataFrame:
    """All wanted members parsed in one pass: ``archive, member, line_no,
    table_name`` and the union of the tables' columns (a column another
    table's header lacks is NULL).  ``parsed_table`` selects one table."""
    wanted = wanted_member_lines(lines, list(schemas))
    return parse_records(wanted, union_schema(schemas), keep=("archive", "member", "line_no", "table_name"))


def parsed_table(parsed: DataFrame, table: str, schemas: dict[str, T.StructType] = SOURCE_SCHEMAS) -> DataFrame:
    """One export table's records out of ``parse_members``' output."""
    return parsed.where(F.col("table_name") == table).select(
        "archive", "member", "line_no", *schemas[table].fieldNames()
    )


def member_record_counts(lines: DataFrame, tables: list[str] = EXPORT_TABLES) -> DataFrame:
    """Per archive and wanted member: ``table_name`` and ``n_records``,
    the lines after the header."""
    wanted = wanted_member_lines(lines, tables)
    return wanted.groupBy("archive", "member", "table_name").agg(
        F.count(F.when(F.col("line_no") > 1, F.lit(1))).alias("n_records")
    )


def write_parsed_members(parsed: DataFrame, out_dir: str) -> str:
    """Write the parsed members as one table per export table and member:
    partitions ``table_name=<table>/archive=<archive>/member=<member>`` of
    one dataset (partition values are escaped, never used as raw paths).
    One job for all members; ``out_dir`` must not exist yet."""
    parsed.write.mode("errorifexists").partitionBy("table_name", "archive", "member").parquet(out_dir)
    return out_dir


def load_replayed_records(lines: DataFrame, plan: DataFrame, out_dir: str) -> str:
    """Load what each version appends: the records of grown members after
    the offset kept from the earlier versions, parsed by header name and
    written as partitions ``site/version/table_name`` in one job, in place
    of what an earlier attempt left in ``out_dir``.  Versions of a site never
    overlap, so the partitions add up to every record loaded once."""
    appended = replayed_records(lines, plan)
    headers = wanted_member_lines(lines).where(F.col("line_no") == 1).select(
        *appended.drop("previous", "site", "version").columns,
        F.lit(None).cast("string").alias("site"),
        F.lit(None).cast("string").alias("version"),
    )
    both = appended.drop("previous").unionByName(headers)
    keep = ("archive", "member", "line_no", "table_name", "site", "version")
    parsed = parse_records(both, union_schema(SOURCE_SCHEMAS), keep=keep)
    writer = parsed.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("site", "version", "table_name").parquet(out_dir)
    return out_dir


def replay_versions(lines: DataFrame, tables: list[str] = EXPORT_TABLES) -> DataFrame:
    """Load each site's archive versions in version order, table by table.

    A site is the archive path up to its last slash; versions are ordered by
    the number after ``export``.  ``previous`` is the offset kept from the
    earlier versions: it only moves to a version's record count when that
    count grew, so it is the running maximum of the earlier counts.
    ``n_loaded`` is the number of records appended by the version.
    """
    counts = member_record_counts(lines, tables).groupBy(
        F.col("archive").alias("_ca"), F.col("table_name").alias("_ct")
    ).agg(F.sum("n_records").alias("n_records"))
    archives = lines.select("archive").distinct().select(
        "archive",
        parent_path("archive").alias("site"),
        version_token("archive").alias("version"),
        version_number(version_token("archive")).alias("_vnum"),
    )
    grid = archives.select("*", F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"))
    joined = grid.join(
        counts, (grid["archive"] == counts["_ca"]) & (grid["table_name"] == counts["_ct"]), "left"
    ).withColumn("current", F.coalesce("n_records", F.lit(0)).cast("long"))
    before = (
        Window.partitionBy("site", "table_name")
        .orderBy("_vnum", "version")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous = F.coalesce(F.max("current").over(before), F.lit(0)).cast("long")
    out = joined.withColumn("previous", previous)
    status = (
        F.when(F.col("current") > F.col("previous"), F.lit("grown"))
        .when(F.col("current") == F.col("previous"), F.lit("unchanged"))
        .otherwise(F.lit("shrunk"))
    )
    n_loaded = F.when(F.col("current") > F.col("previous"), F.col("current") - F.col("previous")).otherwise(
        F.lit(0)
    )
    return out.select(
        "site", "version", "table_name", status.alias("status"), n_loaded.cast("long").alias("n_loaded"),
        "previous", "current", "archive",
    )


def replayed_records(lines: DataFrame, plan: DataFrame) -> DataFrame:
    """Lines each version appends: record lines of grown tables whose record
    number exceeds the offset kept before the version.  Several members of one
    table form one list, in order of member name."""
    wanted = wanted_member_lines(lines).where(F.col("line_no") > 1)
    grown = plan.where(F.col("status") == "grown").select("archive", "table_name", "previous", "site", "version")
    order = Window.partitionBy("archive", "table_name").orderBy("member").rowsBetween(Window.unboundedPreceding, -1)
    starts = member_record_counts(lines).withColumn("_start", F.coalesce(F.sum("n_records").over(order), F.lit(0)))
    # One row per member, so a member with most of the lines is no hot key of a large join.
    offsets = starts.join(grown, ["archive", "table_name"]).select(
        F.col("archive").alias("_pa"), F.col("member").alias("_pm"), "_start", "previous", "site", "version"
    )
    joined = join_lines_to_lookup(wanted, offsets, ["archive", "member"], ["_pa", "_pm"], "inner")
    return joined.where(F.col("_start") + F.col("line_no") - 1 > F.col("previous")).drop("_pa", "_pm", "_start")


# Reference SQL over export_lines (DuckDB dialect).
def _member_table_sql(member: str = "member", tables: list[str] = EXPORT_TABLES) -> str:
    ext = f"CASE WHEN contains({member}, '.') THEN split_part({member}, '.', -1) ELSE '' END"
    stem = f"{member}[1:length({member}) - length({ext}) - 1]"
    whens = " ".join(f"WHEN {stem} LIKE '%{t}' THEN '{t}'" for t in tables)
    return f"CASE WHEN {ext} = 'tsv' THEN CASE {whens} END END"


def _na_tokens_sql() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def _clean_sql(raw: str) -> str:
    unq = (
        f"CASE WHEN length({raw}) >= 2 AND starts_with({raw}, '\"') AND ends_with({raw}, '\"') "
        f"THEN replace({raw}[2:length({raw}) - 1], '\"\"', '\"') ELSE {raw} END"
    )
    return f"CASE WHEN ({unq}) IN ({_na_tokens_sql()}) THEN NULL ELSE ({unq}) END"


def _field_sql(name: str, data_type: T.DataType) -> str:
    text = _clean_sql(f"f[list_position(hdr, '{name}')]")
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END AS {name}"
    return f"{text} AS {name}"


SELECT_EXPORT_MEMBERS_SQL = f"""
SELECT DISTINCT archive, member FROM export_lines
WHERE (CASE WHEN contains(member, '.') THEN split_part(member, '.', -1) ELSE '' END) <> 'tsv'
   OR ({_member_table_sql()}) IS NOT NULL
"""

COUNT_MEMBER_LINES_SQL = "SELECT archive, member, count(*)::BIGINT AS n_lines FROM export_lines GROUP BY ALL"

FILE_PARTS_SQL = r"""
SELECT path, base, base[1:length(base) - length(ext)] AS stem, ext FROM (
  SELECT path, base, coalesce(regexp_extract(base, '^.+(\.[^.]*)$', 1), '') AS ext FROM (
    SELECT path, regexp_replace(path, '^.*/', '') AS base FROM (
      SELECT archive AS path FROM export_lines UNION SELECT archive || '/' || member FROM export_lines)))
"""

VERSION_TOKEN_SQL = r"""
SELECT archive, file_name, split_part(file_name, '.', 1) AS token,
       TRY_CAST(nullif(regexp_extract(split_part(file_name, '.', 1), 'export([0-9]+)', 1), '') AS INTEGER)
         AS version_number
FROM (SELECT DISTINCT archive, regexp_replace(archive, '^.*/', '') AS file_name FROM export_lines)
"""

def member_records_sql(table: str) -> str:
    """SQL of the records of every ``table`` member, bound by header name:
    ``archive``, ``line_no`` and the table's columns."""
    return f"""
WITH m AS (SELECT * FROM export_lines WHERE ({_member_table_sql(tables=[table])}) IS NOT NULL),
h AS (SELECT archive, member, string_split(line, chr(9)) AS hdr FROM m WHERE line_no = 1),
r AS (SELECT m.archive, m.line_no, string_split(m.line, chr(9)) AS f, h.hdr
      FROM m JOIN h ON h.archive = m.archive AND h.member = m.member WHERE m.line_no > 1)
SELECT archive, line_no::INTEGER AS line_no,
       {", ".join(_field_sql(f.name, f.dataType) for f in SOURCE_SCHEMAS[table].fields)}
FROM r
"""


READ_TSV_MEMBER_SQL = member_records_sql("Competitions")

PARSE_EXPORT_MEMBERS_SQL = f"""
SELECT archive, table_name, count(*) FILTER (WHERE line_no > 1)::BIGINT AS n_records FROM (
  SELECT archive, line_no, {_member_table_sql()} AS table_name FROM export_lines)
WHERE table_name IS NOT NULL GROUP BY ALL
"""

REPLAY_EXPORT_VERSIONS_SQL = f"""
WITH a AS (SELECT DISTINCT archive, regexp_replace(archive, '/[^/]*$', '') AS site,
                  split_part(regexp_replace(archive, '^.*/', ''), '.', 1) AS version FROM export_lines),
t AS (SELECT unnest([{", ".join("'" + t + "'" for t in EXPORT_TABLES)}]) AS table_name),
c AS (SELECT archive, {_member_table_sql()} AS table_name, count(*) FILTER (WHERE line_no > 1) AS n
      FROM export_lines GROUP BY ALL),
g AS (SELECT a.site, a.version, t.table_name, coalesce(c.n, 0) AS current,
             TRY_CAST(regexp_extract(a.version, 'export([0-9]+)', 1) AS INTEGER) AS vnum
      FROM a CROSS JOIN t LEFT JOIN c ON c.archive = a.archive AND c.table_name = t.table_name),
p AS (SELECT *, coalesce(max(current) OVER (PARTITION BY site, table_name ORDER BY vnum, version
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS previous FROM g)
SELECT site, version, table_name,
       CASE WHEN current > previous THEN 'grown' WHEN current = previous THEN 'unchanged' ELSE 'shrunk' END AS status,
       (CASE WHEN current > previous THEN current - previous ELSE 0 END)::BIGINT AS n_loaded
FROM p
"""

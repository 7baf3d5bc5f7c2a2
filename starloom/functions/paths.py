"""Column expressions over file paths, archive names and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import as_column


def base_name(path: Column | str) -> Column:
    """Text after the last '/', or the whole path when it has none."""
    return F.substring_index(as_column(path), "/", -1)


def parent_path(path: Column | str) -> Column:
    """Text before the last '/'; empty when the path has none."""
    p = as_column(path)
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def extension(path: Column | str) -> Column:
    """Last extension of the base name, dot included (``.zip``); empty when the
    base name has no dot after its first character."""
    return F.regexp_extract(base_name(path), r"(?s)^.+(\.[^.]*)$", 1)


def stem(path: Column | str) -> Column:
    """Base name without its last extension."""
    base = base_name(path)
    return F.substring(base, F.lit(1), F.length(base) - F.length(extension(path)))


def version_token(path: Column | str) -> Column:
    """Archive version: the file name up to, not including, its first dot
    (``EXP_export171_20260413T180007Z.tsv.zip`` gives
    ``EXP_export171_20260413T180007Z``).  The whole name when it has no dot."""
    return F.substring_index(base_name(path), ".", 1)


def version_number(token: Column | str) -> Column:
    """The integer formed by the digits directly after ``export``; NULL if none."""
    digits = F.regexp_extract(as_column(token), r"export([0-9]+)", 1)
    return F.when(digits != F.lit(""), digits.try_cast("int"))


def url_origin(url: Column | str) -> Column:
    """Scheme and host of a URL: the text before its third '/'."""
    return F.substring_index(as_column(url), "/", 3)

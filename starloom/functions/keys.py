"""Column expressions that derive the star schema's text keys.

Every function here takes and returns a ``Column``; all of them compile to
built-in Catalyst expressions, so they stay inside whole-stage codegen and run
on the executors without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import as_column

# Characters a slug keeps: Unicode letters and numbers, '_', Unicode space
# separators, the control characters U+0009-U+000D, U+001C-U+001F and U+0085
# (the whitespace controls of Python's Unicode-aware \s), and '-'.  Everything
# else is removed.  Written for Java regular expressions.
SLUG_DROP_PATTERN = r"[^\p{L}\p{N}_\p{Z}\x09-\x0D\x1C-\x1F\x85-]"

# The continent whose adjective is not formed by appending "n", and that adjective.
MULTIPLE_CONTINENTS = "Multiple Continents"
MULTIPLE_ADJECTIVE = "Multiple"


def slug(text: Column | str) -> Column:
    """Identifier-safe text: ASCII spaces become '_', then every character
    outside ``SLUG_DROP_PATTERN``'s kept set is removed.

    Case and precomposed accents are kept, combining marks are dropped, and
    nothing is trimmed or collapsed.  NULL stays NULL.  Idempotent.
    """
    return F.regexp_replace(F.translate(as_column(text), " ", "_"), SLUG_DROP_PATTERN, "")


def place_key(city: Column | str, country: Column | str) -> Column:
    """Place key: slug of lower-cased city, '_', lower-cased country.

    ``lower`` is full Unicode lower-casing, so 'İ' becomes 'i' plus a
    combining dot that the slug then removes.  NULL when either part is NULL.
    """
    return slug(F.concat(F.lower(as_column(city)), F.lit("_"), F.lower(as_column(country))))


def date_key(day: Column | str, month: Column | str, year: Column | str) -> Column:
    """Unpadded ``day_month_year`` text such as ``3_6_2023``.

    Dates are not validated (``30_2_2023`` is a key).  NULL when any part is
    NULL: ``concat`` is used rather than ``concat_ws``, which would skip NULLs.
    """
    parts = [as_column(c).cast("int").cast("string") for c in (day, month, year)]
    return F.concat(parts[0], F.lit("_"), parts[1], F.lit("_"), parts[2])


def year_of_date_key(key: Column | str) -> Column:
    """The year of a ``day_month_year`` key: the integer after its last '_'."""
    return F.element_at(F.split(as_column(key), "_"), -1).try_cast("int")


def continent_adjective(name: Column | str) -> Column:
    """Adjective of a continent name: ``Multiple`` for ``Multiple Continents``,
    otherwise the name followed by ``n`` (``Europe`` gives ``Europen``).
    NULL for a NULL name."""
    name = as_column(name)
    return F.when(name == F.lit(MULTIPLE_CONTINENTS), F.lit(MULTIPLE_ADJECTIVE)).otherwise(
        F.concat(name, F.lit("n"))
    )


# Reference SQL of the key functions over the competitions and continents
# tables (DuckDB dialect).  SLUG_SQL is the slug of an expression ``x``.
SLUG_SQL = r"regexp_replace(replace({x}, ' ', '_'), '[^\p{{L}}\p{{N}}_\p{{Z}}\x09-\x0D\x1C-\x1F\x85-]', '', 'g')"

SLUG_TEXT_SQL = f"SELECT id, {SLUG_SQL.format(x='name')} AS name_slug FROM competitions"

PLACE_KEY_SQL = f"""
SELECT id, {SLUG_SQL.format(x="lower(cityName) || '_' || lower(countryId)")} AS place_key FROM competitions
"""

DATE_KEY_SQL = "SELECT id, day::VARCHAR || '_' || month::VARCHAR || '_' || year::VARCHAR AS date_key FROM competitions"

CONTINENT_ADJECTIVE_SQL = """
SELECT id, CASE WHEN name = 'Multiple Continents' THEN 'Multiple' ELSE name || 'n' END AS adjective FROM continents
"""

"""Column expressions: keys, paths, NULL tests."""

from starloom.functions.columns import all_present, as_column, null_names
from starloom.functions.keys import (
    continent_adjective,
    date_key,
    place_key,
    slug,
    year_of_date_key,
)
from starloom.functions.paths import (
    base_name,
    extension,
    parent_path,
    stem,
    url_origin,
    version_number,
    version_token,
)

__all__ = [
    "all_present",
    "as_column",
    "base_name",
    "continent_adjective",
    "date_key",
    "extension",
    "null_names",
    "parent_path",
    "place_key",
    "slug",
    "stem",
    "url_origin",
    "version_number",
    "version_token",
    "year_of_date_key",
]

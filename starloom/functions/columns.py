"""Small helpers shared by the column-expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    """Accept a column name or a ``Column``."""
    return c if isinstance(c, Column) else F.col(c)


def all_present(*cols: Column | str) -> Column:
    """True when none of the columns is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & as_column(c).isNotNull()
    return cond


def null_names(cols: list[str]) -> Column:
    """Array of the names, in the given order, of the columns that are NULL."""
    flagged = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return F.filter(flagged, lambda x: x.isNotNull())

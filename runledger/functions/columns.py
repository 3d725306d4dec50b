"""Column-level helpers shared by the operators.

Job names, results and datasource types compare ignoring case, while the
original spelling is kept for display. ``key`` gives the comparison form;
``smallest`` picks a stable display spelling for a group of spellings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space by the Unicode White_Space property.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key(c) -> Column:
    """Case-insensitive comparison key of a name column."""
    return F.lower(col(c))


def smallest(c) -> Column:
    """Aggregate: the smallest spelling by code point (Spark orders UTF-8 bytes)."""
    return F.min(col(c))


def utrim(c) -> Column:
    """Trim Unicode white space from both ends (``trim`` removes ASCII spaces only)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def is_blank(c) -> Column:
    """True for null, empty or all-white-space text."""
    return F.coalesce(utrim(c) == F.lit(""), F.lit(True))


def equals_ci(c, value: str) -> Column:
    """Null-safe ``lower(c) = lower(value)``, false for null."""
    return F.coalesce(key(c) == F.lit(value.lower()), F.lit(False))


def nonempty(c) -> Column:
    """The value, with an empty string read as missing."""
    return F.nullif(col(c), F.lit(""))

"""Lenient casts that never fail a job, whatever the ANSI setting.

Feeds send numbers as text with padding, fractions and junk.  These casts
turn anything that is not a valid value into NULL instead of raising, and
give the same answer with ``spark.sql.ansi.enabled`` on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional spaces, an optional sign, digits, an optional dot followed by digits,
# optional spaces.  Group 1 is the signed integer part.  (The pattern ends in \z:
# $ would also match before a closing line break.)
INT_TEXT_PATTERN = r"^ *([+-]?[0-9]+)(?:[.][0-9]+)? *\z"


def parse_int_text(col: str | Column, target: T.DataType = T.IntegerType()) -> Column:
    """Integer part of a number written as text, else NULL.

    ``' 2010 '`` and ``'2010.7'`` give 2010; ``'n/a'``, ``''``, ``'1e3'``,
    ``'.5'`` and values that overflow the target type give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    # No match extracts '', which try_cast turns into NULL like any invalid text.
    return F.regexp_extract(c, INT_TEXT_PATTERN, 1).try_cast(target)


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def lenient_cast(col: str | Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast ``col`` from ``source`` to ``target``; invalid values become NULL.

    Text going to an integer type uses :func:`parse_int_text`, so a fraction
    after the digits is dropped rather than rejecting the value.  Every other
    pair uses ``try_cast``.
    """
    c = F.col(col) if isinstance(col, str) else col
    if source == target:
        return c
    if isinstance(source, T.StringType) and isinstance(target, _INTEGRAL):
        return parse_int_text(c, target)
    return c.try_cast(target)


def lenient_cast_sql(name: str, source: T.DataType, target: T.DataType) -> str:
    """The SQL text of :func:`lenient_cast` applied to column ``name``."""
    quoted = f"`{name}`"
    if source == target:
        return quoted
    if isinstance(source, T.StringType) and isinstance(target, _INTEGRAL):
        return f"try_cast(regexp_extract({quoted}, r'{INT_TEXT_PATTERN}', 1) AS {target.simpleString()})"
    return f"try_cast({quoted} AS {target.simpleString()})"

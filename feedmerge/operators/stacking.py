"""Stacking tables by column name and full outer joins of table parts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates; absent columns are NULL."""
    if not dfs:
        raise ValueError("union_by_name needs at least one table")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def tag_priority(df: DataFrame, priority: int, name: str = "priority") -> DataFrame:
    """Stamp every row with its feed's priority (lower wins)."""
    return df.withColumn(name, F.lit(priority).cast("int"))


def outer_join_parts(parts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join of several tables on ``keys``, left to right.

    Keys are compared exactly and a NULL key part never matches, so such rows
    stay on their own.  A key repeated on several sides yields one row per
    combination, as a relational full join does; the output keeps a single
    copy of each key column, taken from whichever side is present.
    """
    if not parts:
        raise ValueError("outer_join_parts needs at least one table")
    # A result row starts in the first table that has its key and takes what later tables add.  Rows are
    # tested against the keys of earlier tables, not against joined results, so no join runs twice.
    keys, joined = list(keys), []
    for i, part in enumerate(parts):
        for earlier in parts[:i]:
            part = part.join(earlier.select(*keys), keys, "left_anti")
        for later in parts[i + 1:]:
            part = part.join(later, keys, "left")
        joined.append(part)
    columns = keys + [c for part in parts for c in part.columns if c not in keys]
    return union_by_name(joined).select(*columns)

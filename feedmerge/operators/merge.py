"""Priority merge: many feeds describing the same entities become one row each.

Every feed carries a priority (lower wins).  For each entity and each field
separately the merge keeps the non-NULL value of the best-priority feed that
has one; ties inside a feed go to the smallest value, so the result never
depends on row order or partitioning.  A row of the output can therefore mix
fields from several feeds.

The plan is a single hash shuffle on the entity key.  Each field becomes, per
priority level, a plain ``min`` over that level's values, and the levels are
combined with ``coalesce`` in priority order.  ``min`` is decomposable, so
Spark runs a partial aggregate on every map task before the shuffle: an
entity that holds a third of all rows is reduced to one row per map task
before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.operators.conform import conform_schema
from feedmerge.operators.stacking import tag_priority, union_by_name

PRIORITY = "priority"


def best_value(col: str, priorities: Sequence[int], priority_col: str = PRIORITY) -> Column:
    """Aggregate: the smallest non-NULL value of ``col`` at the best priority having one.

    Written as one SQL expression, ``coalesce(min(CASE WHEN priority = p0 THEN
    col END), min(CASE WHEN priority = p1 ...), ...)``, so building it costs
    one call into the JVM however many priority levels there are.
    """
    levels = [f"min(CASE WHEN `{priority_col}` = {int(p)} THEN `{col}` END)" for p in sorted(set(priorities))]
    return F.expr(levels[0] if len(levels) == 1 else f"coalesce({', '.join(levels)})")


def best_source(col: str, priority_col: str = PRIORITY) -> Column:
    """Aggregate: the best priority level that has a non-NULL value of ``col``."""
    return F.min(F.when(F.col(col).isNotNull(), F.col(priority_col)))


def resolve_by_priority(
    stacked: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    priorities: Sequence[int],
    priority_col: str = PRIORITY,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Group ``stacked`` by ``key_cols`` and resolve each value column by priority.

    ``extra_aggs`` are further aggregate columns computed in the same pass
    (for example per-feed row counts), so a report pays for one shuffle only.
    """
    aggs = [best_value(c, priorities, priority_col).alias(c) for c in value_cols]
    return stacked.groupBy(*key_cols).agg(*aggs, *extra_aggs)


def stack_feeds(
    feeds: Sequence[tuple[int, DataFrame]],
    schema: T.StructType,
    priority_col: str = PRIORITY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Conform every feed to ``schema``, tag it with its priority and stack them."""
    if not feeds:
        raise ValueError("at least one feed is needed to merge")
    tagged = [tag_priority(conform_schema(df, schema, keep), p, priority_col) for p, df in feeds]
    return union_by_name(tagged)


def merge_by_priority(
    feeds: Sequence[tuple[int, DataFrame]],
    schema: T.StructType,
    keys: Mapping[str, Column],
    priority_col: str = PRIORITY,
    extra_aggs: Sequence[Column] = (),
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Merge prioritised feeds into one row per entity.

    ``keys`` maps output key names to expressions over the model columns (for
    example a normalised title and the year).  A model column that is also a
    key name is output as the key; every other model column is resolved by
    priority.  The key columns come first, then the resolved columns in model
    order.

    ``first_by`` names the model columns that the keys are made of.  Rows that
    agree in them are then merged first, so keys are worked out and texts
    compared once for all of these.  That pays on large tables; ``extra_aggs``
    see the merged rows and must not count.
    """
    stacked = stack_feeds(feeds, schema, priority_col)
    if first_by:
        others = [name for name in schema.fieldNames() if name not in first_by]
        stacked = stacked.groupBy(*first_by, priority_col).agg(*[F.min(name).alias(name) for name in others])
    stacked = stacked.withColumns(dict(keys))
    priorities = [p for p, _ in feeds]
    values = [name for name in schema.fieldNames() if name not in keys]
    return resolve_by_priority(stacked, list(keys), values, priorities, priority_col, extra_aggs)

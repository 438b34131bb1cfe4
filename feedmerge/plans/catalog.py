"""The unified film catalogue: one row per film, each field from the most
trusted feed that has it, plus worldwide gross and ROI.

A film (entity) is its normalised title and its release year; NULL titles and
NULL years group together as values of their own.  The catalogue columns are
the eleven model columns and the two derived metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmerge.functions.metrics import add_derived_metrics
from feedmerge.functions.titles import normalise_title
from feedmerge.operators.merge import PRIORITY, merge_by_priority, stack_feeds
from feedmerge.plans.feeds import FilmTables, default_feeds
from feedmerge.plans.schemas import CATALOG_COLUMNS, CORRECTIONS_PRIORITY, MODEL

NORM_TITLE = "norm_title"


def entity_keys() -> dict[str, Column]:
    """Grouping expressions of a film: normalised title and year."""
    return {NORM_TITLE: normalise_title("title"), "year": F.col("year")}


def resolve_catalog(feeds: Sequence[tuple[int, DataFrame]], extra_aggs: Sequence[Column] = (),
                    spellings_first: bool = False) -> DataFrame:
    """Merge prioritised model feeds into catalogue rows keyed by ``norm_title``.

    Output: ``norm_title``, the 13 catalogue columns, then one column per
    extra aggregate, unordered.  Reports over the catalogue start here, so
    they do not pay for a sort, and add their per-film aggregates (feed
    coverage, row counts) to the same single shuffle.

    With ``spellings_first`` the rows of one spelling are merged before those
    of one film: cheaper on large tables, but extra aggregates can't count rows.
    """
    merged = merge_by_priority(feeds, MODEL, entity_keys(), extra_aggs=extra_aggs,
                               first_by=("title", "year") if spellings_first else ())
    extra = merged.columns[len(MODEL.fields) + 1:]
    return add_derived_metrics(merged).select(NORM_TITLE, *CATALOG_COLUMNS, *extra)


def order_catalog(df: DataFrame) -> DataFrame:
    """Catalogue order: year ascending with NULL first, then title."""
    return df.orderBy(F.col("year").asc_nulls_first(), F.col("title").asc_nulls_first())


def catalog_entities(tables: FilmTables, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """The default catalogue with its ``norm_title`` key, unordered."""
    return resolve_catalog(default_feeds(tables), extra_aggs)


def feed_rows(tables: FilmTables, keep: tuple[str, ...] = ()) -> DataFrame:
    """All merge input rows: the filtered, conformed feeds stacked with their
    priority and ``norm_title``.  Box office appears as its three parts."""
    return stack_feeds(default_feeds(tables, keep), MODEL, keep=keep).withColumn(
        NORM_TITLE, normalise_title("title"))


def rows_of(priority: int) -> Column:
    """Aggregate: number of stacked rows of one feed priority."""
    return F.count(F.when(F.col(PRIORITY) == priority, 1))


def has_rows_of(priority: int) -> Column:
    """Aggregate: whether any stacked row has this feed priority."""
    return F.max(F.col(PRIORITY) == priority)


def unified_catalog(tables: FilmTables) -> DataFrame:
    """The catalogue in default priority order (critic, audience, box office)."""
    return order_catalog(catalog_entities(tables).select(*CATALOG_COLUMNS))


def merge_feeds(feeds: Sequence[DataFrame]) -> DataFrame:
    """Merge model feeds given in priority order (first wins).

    Each element is one feed; to give several tables one priority, pass a
    list of (priority, table) pairs to :func:`resolve_catalog` instead.
    Every feed is conformed inside the merge.  An empty list is an error.
    """
    if not feeds:
        raise ValueError("merge_feeds needs at least one feed")
    resolved = resolve_catalog([(i, df) for i, df in enumerate(feeds)])
    return order_catalog(resolved.select(*CATALOG_COLUMNS))


def latest_value(col: str, time_col: str) -> Column:
    """Aggregate: the non-NULL value of ``col`` with the latest ``time_col``;
    ties go to the smallest value."""
    ranked = F.struct((-F.unix_micros(F.col(time_col))).alias("t"), F.col(col).alias("v"))
    return F.min(F.when(F.col(col).isNotNull(), ranked))["v"]


def corrections_feed(corrections: DataFrame) -> DataFrame:
    """Manual corrections as a model feed, one row per film.

    Each field takes the value of the film's latest correction that sets it;
    the title is the spelling of the latest correction.  Only the corrected
    columns are non-NULL; the id, note and time are not carried.
    """
    fields = ["title", "critic_score_pct", "production_budget_usd", "marketing_spend_usd"]
    keyed = corrections.withColumn(NORM_TITLE, normalise_title("title"))
    per_film = keyed.groupBy(NORM_TITLE, "year").agg(
        *[latest_value(c, "corrected_at").alias(c) for c in fields])
    return stack_feeds([(CORRECTIONS_PRIORITY, per_film)], MODEL).drop(PRIORITY)


def corrected_catalog(tables: FilmTables) -> DataFrame:
    """The catalogue with manual corrections as a feed above every provider."""
    feeds = [(CORRECTIONS_PRIORITY, corrections_feed(tables.corrections))] + default_feeds(tables)
    return order_catalog(resolve_catalog(feeds).select(*CATALOG_COLUMNS))

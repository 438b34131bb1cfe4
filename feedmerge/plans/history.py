"""Versioned history of every catalogue record, day by day.

Every feed row and every manual correction is an arrival on a UTC day.  For
each film the rows are first reduced to one row per arrival day, with each
field's day value per feed priority (smallest value for providers, newest
value for corrections).  A running window over the film's days then gives,
for every day, what each feed had delivered so far; resolving those by
priority gives the record as it stood at the end of that day.  A new version
starts whenever the record differs from the previous day's.

The window runs over one row per film and arrival day, so its size is
bounded by the calendar even for a film that holds a large share of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmerge.functions.dates import utc_date
from feedmerge.functions.metrics import roi, total_cost, worldwide_gross
from feedmerge.functions.titles import normalise_title
from feedmerge.operators.merge import PRIORITY, stack_feeds

from feedmerge.plans.catalog import NORM_TITLE
from feedmerge.plans.feeds import FilmTables, default_feeds
from feedmerge.plans.schemas import CATALOG_COLUMNS, CORRECTIONS_PRIORITY, MODEL

VALUES = [c for c in MODEL.fieldNames() if c != "year"]


def _col(c: str, p: int) -> str:
    return f"{c}__p{p - CORRECTIONS_PRIORITY}"


def catalog_history(tables: FilmTables) -> DataFrame:
    """One row per version of each film's catalogue record.

    Columns: ``norm_title``, ``year``, ``valid_from`` and ``valid_to`` (UTC
    days; ``valid_to`` is the next version's first day, NULL for the current
    version), ``is_current`` and the other 12 catalogue columns.  The current
    versions equal the corrected catalogue.
    """
    providers = default_feeds(tables, keep=("received_at",))
    corrections = tables.corrections.select(
        "title", "year", "critic_score_pct", "production_budget_usd", "marketing_spend_usd",
        F.col("corrected_at").alias("received_at"))
    feeds = [(CORRECTIONS_PRIORITY, corrections)] + providers
    rows = stack_feeds(feeds, MODEL, keep=("received_at",)).select(
        "*", normalise_title("title").alias(NORM_TITLE), utc_date("received_at").alias("day"))
    priorities = sorted({p for p, _ in feeds})

    def day_value(c: str, p: int) -> Column:
        mine = F.col(PRIORITY) == p
        if p == CORRECTIONS_PRIORITY:
            stamped = F.struct((-F.unix_micros("received_at")).alias("t"), F.col(c).alias("v"))
            return F.min(F.when(mine & F.col(c).isNotNull(), stamped))["v"].alias(_col(c, p))
        return F.min(F.when(mine, F.col(c))).alias(_col(c, p))

    per_day = rows.groupBy(NORM_TITLE, "year", "day").agg(*[day_value(c, p) for c in VALUES for p in priorities])

    so_far = Window.partitionBy(NORM_TITLE, "year").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def running(c: str, p: int) -> Column:
        if p == CORRECTIONS_PRIORITY:
            return F.last(_col(c, p), ignorenulls=True).over(so_far)
        return F.min(_col(c, p)).over(so_far)

    resolved = per_day.select(NORM_TITLE, "year", "day", *[
        F.coalesce(*[running(c, p) for p in priorities]).alias(c) for c in VALUES])
    gross = worldwide_gross()
    resolved = resolved.withColumn("worldwide_gross_usd", gross).withColumn(
        "roi", roi("worldwide_gross_usd", total_cost()))

    by_day = Window.partitionBy(NORM_TITLE, "year").orderBy("day")
    record = F.struct(*[F.col(c) for c in CATALOG_COLUMNS if c != "year"])
    changed = resolved.withColumn("record", record).withColumn("previous", F.lag("record").over(by_day)) \
        .where(F.col("previous").isNull() | ~F.col("previous").eqNullSafe(F.col("record")))
    versions = changed.withColumn("valid_to", F.lead("day").over(by_day))
    return versions.select(NORM_TITLE, "year", F.col("day").alias("valid_from"), "valid_to",
                           F.col("valid_to").isNull().alias("is_current"), *[c for c in CATALOG_COLUMNS if c != "year"])



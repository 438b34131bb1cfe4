"""Time-aware jobs: deliveries, snapshots, revisions and the catalogue as of a moment.

Feed rows carry the period they describe (a critic file's date, an audience
snapshot date, a box-office report month) and the instant they arrived.
Per-film series are first reduced to one row per film and period with a
partial aggregate, so a film holding a large share of the rows is already
small when a window orders its periods.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmerge.functions.dates import days_between, period_from_file_name, utc_date
from feedmerge.functions.metrics import roi, total_cost, worldwide_gross
from feedmerge.functions.titles import normalise_title
from feedmerge.operators.merge import PRIORITY, stack_feeds
from feedmerge.operators.stacking import union_by_name
from feedmerge.plans.catalog import NORM_TITLE, entity_keys, order_catalog, resolve_catalog
from feedmerge.plans.feeds import FilmTables, audience_feed, critic_feed, default_feeds
from feedmerge.plans.schemas import CATALOG_COLUMNS, MODEL

# Rows arriving more than this many days after their period count as late.
LATE_AFTER_DAYS = 60


def period_of(name: str) -> Column | None:
    """The period date column of a feed table (NULL-free), None if it has none."""
    return {
        "critic_scores": period_from_file_name("file_name"),
        "audience_ratings": F.col("snapshot_date"),
        "domestic_gross": F.col("report_month"),
        "international_gross": F.col("report_month"),
    }.get(name)


def late_row_report(tables: FilmTables) -> DataFrame:
    """Rows, late rows and the largest lag per feed table and period month.

    The four tables are stacked as (table, period, arrival day) and counted
    in one aggregation, so the report costs a single shuffle of partial counts.
    """
    names = ["critic_scores", "audience_ratings", "domestic_gross", "international_gross"]
    stacked = union_by_name([
        tables.table(name).select(F.lit(name).alias("table_name"), period_of(name).alias("period"),
                                  utc_date("received_at").alias("day"))
        for name in names])
    lagged = stacked.withColumn("lag_days", days_between("period", "day"))
    return lagged.groupBy("table_name", F.trunc("period", "month").alias("period_month")).agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("lag_days") > LATE_AFTER_DAYS, 1)).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"))


# Feed table -> registry feed name.
REGISTRY_FEED = {
    "critic_scores": "critic",
    "audience_ratings": "audience",
    "domestic_gross": "domestic",
    "international_gross": "international",
    "film_financials": "financials",
}


def delivery_freshness(tables: FilmTables) -> DataFrame:
    """Latest delivery, rows on the latest delivery day and latest period, per feed table."""
    parts = []
    for name, feed in REGISTRY_FEED.items():
        period = period_of(name)
        # One row per delivery day first: the latest day's count then needs no second scan.
        per_day = tables.table(name).groupBy(utc_date("received_at").alias("day")).agg(
            F.max("received_at").alias("last"), F.count("*").alias("rows"),
            (F.max(period) if period is not None else F.lit(None).cast("date")).alias("period"))
        parts.append(per_day.agg(
            F.lit(name).alias("table_name"),
            F.lit(feed).alias("feed"),
            F.max("last").alias("last_received_at"),
            F.coalesce(F.max_by(F.when(F.col("day").isNotNull(), F.col("rows")), "day"), F.lit(0)).alias("last_day_rows"),
            F.max("period").alias("last_period"),
        ))
    stats = union_by_name(parts)
    # The registry holds one row per feed and does not grow, so broadcasting it is safe.
    registry = F.broadcast(tables.feed_registry.select("feed", "cadence_days"))
    return stats.join(registry, "feed", "left").select(
        "table_name", "last_received_at", "last_day_rows", "last_period", "cadence_days")


def _audience_entities(tables: FilmTables) -> DataFrame:
    """Filtered audience rows with their entity and delivery columns."""
    rows = audience_feed(tables.audience_ratings, keep=("snapshot_date", "received_at"))
    return rows.withColumn(NORM_TITLE, normalise_title("title"))


def audience_latest_snapshot(tables: FilmTables) -> DataFrame:
    """Each film's newest audience figures across the 15-day snapshots."""
    rows = _audience_entities(tables)

    def newest(col: str) -> Column:
        order = F.struct((-F.unix_date("snapshot_date")).alias("d"), (-F.unix_micros("received_at")).alias("t"),
                         F.col(col).alias("v"))
        return F.min(F.when(F.col(col).isNotNull(), order))["v"].alias(col)

    return rows.groupBy(NORM_TITLE, "year").agg(
        F.max("snapshot_date").alias("snapshot_date"),
        newest("audience_avg_score"), newest("total_audience_ratings"), newest("domestic_gross_usd"))


def _with_previous(per_period: DataFrame, period: str, value: str, prev: str, delta: str) -> DataFrame:
    """Add the value of the film's nearest earlier period and the change to it."""
    w = Window.partitionBy(NORM_TITLE, "year").orderBy(period)
    out = per_period.withColumn(prev, F.lag(value).over(w))
    return out.withColumn(delta, F.try_subtract(F.col(value), F.col(prev)))


def audience_rating_growth(tables: FilmTables) -> DataFrame:
    """Audience ratings per film from one snapshot to the next."""
    per_snap = _audience_entities(tables).groupBy(NORM_TITLE, "year", "snapshot_date").agg(
        F.max("total_audience_ratings").alias("ratings"))
    return _with_previous(per_snap, "snapshot_date", "ratings", "prev_ratings", "growth")


def _monthly_domestic(tables: FilmTables) -> DataFrame:
    df = tables.domestic_gross
    return df.groupBy(normalise_title("film_name").alias(NORM_TITLE), F.col("year_of_release").alias("year"),
                      "report_month").agg(F.max("box_office_gross_usd").alias("gross"))


def monthly_gross_increments(tables: FilmTables) -> DataFrame:
    """Per-month domestic takings from cumulative monthly reports."""
    return _with_previous(_monthly_domestic(tables), "report_month", "gross", "prev_gross", "increment")


def critic_weekly_trend(tables: FilmTables, window_days: int = 21) -> DataFrame:
    """Mean critic score per weekly delivery period with a 28-day moving mean.

    Periods are first reduced to sums and counts; the moving mean then sums
    those over a range window of dates, which is a mean over rows.
    """
    per_period = tables.critic_scores.groupBy(period_from_file_name("file_name").alias("period")).agg(
        F.count("*").alias("rows"),
        F.sum("critic_score_percentage").alias("s"),
        F.count("critic_score_percentage").alias("n"),
    )
    w = Window.orderBy(F.unix_date("period")).rangeBetween(-window_days, 0)
    return per_period.select(
        "period", "rows", F.try_divide(F.col("s"), F.col("n")).alias("avg_score"),
        F.try_divide(F.sum("s").over(w), F.sum("n").over(w)).alias("moving_avg_28d"))


def snapshot_gap_check(tables: FilmTables, cadence_days: int = 15) -> DataFrame:
    """Audience films whose snapshot series skips a delivery."""
    snaps = _audience_entities(tables).select(NORM_TITLE, "year", "snapshot_date").distinct()
    w = Window.partitionBy(NORM_TITLE, "year").orderBy("snapshot_date")
    steps = snaps.withColumn("step", days_between(F.lag("snapshot_date").over(w), "snapshot_date"))
    per_film = steps.groupBy(NORM_TITLE, "year").agg(
        F.count("*").alias("snapshots"),
        F.count(F.when(F.col("step") > cadence_days, 1)).alias("gaps"),
        F.max("step").cast("int").alias("largest_gap_days"))
    return per_film.where(F.col("gaps") > 0)


def _revisions(rows: DataFrame, value: str) -> DataFrame:
    """Per film: distinct values, the earliest-delivered and the latest-delivered value."""
    t = F.unix_micros("received_at")
    v = F.col(value)
    return rows.where(v.isNotNull()).groupBy(NORM_TITLE, "year").agg(
        F.count_distinct(v).alias("versions"),
        F.min(F.struct(t.alias("t"), v.alias("v")))["v"].alias("first"),
        F.max(F.struct(t.alias("t"), v.alias("v")))["v"].alias("latest"),
    ).where(F.col("versions") >= 2)


def critic_score_revisions(tables: FilmTables) -> DataFrame:
    """Critic films whose score changed between deliveries."""
    rows = critic_feed(tables.critic_scores, keep=("received_at",)).withColumn(NORM_TITLE, normalise_title("title"))
    revised = _revisions(rows, "critic_score_pct")
    return revised.select(NORM_TITLE, "year", "versions", F.col("first").alias("first_score"),
                          F.col("latest").alias("latest_score"))


def budget_revisions(tables: FilmTables) -> DataFrame:
    """Films whose production budget was restated in a later financials delivery."""
    df = tables.film_financials
    rows = df.select(normalise_title("film_name").alias(NORM_TITLE), F.col("year_of_release").alias("year"),
                     "production_budget_usd", "received_at")
    revised = _revisions(rows, "production_budget_usd")
    return revised.select(NORM_TITLE, "year", F.col("first").alias("first_budget"),
                          F.col("latest").alias("latest_budget"),
                          F.try_subtract("latest", "first").alias("change"))


def received_by(cutoff: datetime) -> Column:
    """Rows received at or before ``cutoff``; a plain comparison, so Parquet scans can skip data."""
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=timezone.utc)
    return F.col("received_at") <= F.lit(cutoff)


def as_of_catalog(tables: FilmTables, cutoff: datetime) -> DataFrame:
    """The catalogue computed only from feed rows received at or before ``cutoff``.

    The cutoff filter is on a scanned column, so it is pushed into every scan.
    """
    feeds = [(p, df.where(received_by(cutoff)).drop("received_at"))
             for p, df in default_feeds(tables, keep=("received_at",))]
    return order_catalog(resolve_catalog(feeds).select(*CATALOG_COLUMNS))


def _best_as_of(col: str, priorities: list[int], cond: Column) -> Column:
    """Aggregate: priority-resolved value of ``col`` over the rows meeting ``cond``."""
    levels = [F.min(F.when((F.col(PRIORITY) == p) & cond, F.col(col))) for p in priorities]
    return F.coalesce(*levels) if len(levels) > 1 else levels[0]


def catalog_change_report(tables: FilmTables, cutoff_a: datetime, cutoff_b: datetime) -> DataFrame:
    """Films added, removed or changed in the catalogue between two cutoffs.

    Both catalogues come out of one scan and one shuffle: the merge resolves
    every field twice per film, once over the rows received by each cutoff.
    ``changed_columns`` lists the differing columns in catalogue order; a
    NULL against a value differs, two NULLs do not.
    """
    feeds = default_feeds(tables, keep=("received_at",))
    stacked = stack_feeds(feeds, MODEL, keep=("received_at",)).withColumns(entity_keys())
    in_a, in_b = received_by(cutoff_a), received_by(cutoff_b)
    stacked = stacked.where(in_a | in_b)
    priorities = sorted({p for p, _ in feeds})
    values = [c for c in MODEL.fieldNames() if c != "year"]
    both = stacked.groupBy(NORM_TITLE, "year").agg(
        F.max(in_a).alias("at_a"), F.max(in_b).alias("at_b"),
        *[_best_as_of(c, priorities, in_a).alias(f"a_{c}") for c in values],
        *[_best_as_of(c, priorities, in_b).alias(f"b_{c}") for c in values],
    )

    def side(prefix: str) -> dict[str, Column]:
        cols = {c: F.col(f"{prefix}{c}") for c in values}
        gross = worldwide_gross(cols["domestic_gross_usd"], cols["international_gross_usd"])
        cost = total_cost(cols["production_budget_usd"], cols["marketing_spend_usd"])
        return {**cols, "worldwide_gross_usd": gross, "roi": roi(gross, cost)}

    a, b = side("a_"), side("b_")
    compared = [c for c in CATALOG_COLUMNS if c != "year"]
    differing = F.filter(F.array(*[F.when(~a[c].eqNullSafe(b[c]), F.lit(c)) for c in compared]),
                         lambda name: name.isNotNull())
    at_a, at_b = F.col("at_a"), F.col("at_b")
    change = F.when(at_b & ~at_a, "added").when(at_a & ~at_b, "removed") \
        .when(at_a & at_b & (F.size(differing) > 0), "changed")
    report = both.select(
        F.when(at_b, b["title"]).otherwise(a["title"]).alias("title"), "year",
        change.alias("change"),
        F.when(at_a & at_b, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return report.where(F.col("change").isNotNull())

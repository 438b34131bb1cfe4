"""Film records for data science: how a film developed, and what was known early."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmerge.functions.dates import period_from_file_name
from feedmerge.functions.metrics import add_derived_metrics, worldwide_gross
from feedmerge.operators.merge import PRIORITY, resolve_by_priority
from feedmerge.plans.catalog import NORM_TITLE, feed_rows, latest_value
from feedmerge.plans.feeds import FilmTables
from feedmerge.plans.schemas import AUDIENCE_PRIORITY, BOX_OFFICE_PRIORITY, CATALOG_COLUMNS, CRITIC_PRIORITY, MODEL

PRIORITIES = [CRITIC_PRIORITY, AUDIENCE_PRIORITY, BOX_OFFICE_PRIORITY]
VALUES = [name for name in MODEL.fieldNames() if name != "year"]

#: Histories of a film: the column that dates their elements, which only the rows of
#: one feed have, and the values of each element.
HISTORIES = {
    "critic_history": ("file_name", ["critic_score_pct", "top_critic_score", "total_critic_reviews"]),
    "audience_history": ("snapshot_date", ["audience_avg_score", "total_audience_ratings", "domestic_gross_usd"]),
    "gross_history": ("report_month", ["domestic_gross_usd", "international_gross_usd"]),
}


def film_dossier(tables: FilmTables, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each catalogue film with the history of its scores, ratings and grosses.

    Rows are first reduced to one per film, feed and delivery period.  Those
    give both the histories and, since the merge keeps smallest values, the
    catalogue columns, so a film with very many rows is small when its lists
    are built.  Of a period delivered several times the newest values count.

    ``keep`` adds key columns of the merge, such as ``norm_title``, in front.
    """
    periods = [period for period, _ in HISTORIES.values()]
    dated = sorted({name for _, names in HISTORIES.values() for name in names})
    per_period = feed_rows(tables, keep=("received_at", *periods)).groupBy(NORM_TITLE, "year", PRIORITY, *periods).agg(
        *[F.min(name).alias(name) for name in VALUES],
        *[latest_value(name, "received_at").alias(f"newest_{name}") for name in dated])
    # A film has few rows left.  Moving these costs less than moving the lists begun in each task.
    per_period = per_period.repartition(NORM_TITLE, "year")
    histories = [
        F.array_sort(F.collect_list(F.when(F.col(period).isNotNull(), F.struct(
            period, *[F.col(f"newest_{name}").alias(name) for name in names])))).alias(history)
        for history, (period, names) in HISTORIES.items()]
    films = resolve_by_priority(per_period, [NORM_TITLE, "year"], VALUES, PRIORITIES, extra_aggs=histories)
    return add_derived_metrics(films).select(*keep, *CATALOG_COLUMNS, *HISTORIES)


#: Tasks that share the rows of one film when they meet its cutoff.
SPREAD = 8


def early_film_features(tables: FilmTables, days: int = 60) -> DataFrame:
    """What was known of each film ``days`` after its first delivery, and its final gross.

    The catalogue columns are resolved only from rows that had arrived by
    ``cutoff_at``; within a feed the newest value counts.  Only
    ``final_worldwide_gross_usd`` looks at later rows.
    """
    rows = feed_rows(tables, keep=("received_at",)).where(F.col(NORM_TITLE).isNotNull() & F.col("year").isNotNull())
    wait = days * 24 * 3600 * 1_000_000
    cutoffs = rows.groupBy(NORM_TITLE, "year").agg(
        F.timestamp_micros(F.unix_micros(F.min("received_at")) + F.lit(wait)).alias("cutoff_at"))
    # One film may hold a large share of all rows; its rows meet the cutoff in several tasks.
    spread = cutoffs.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    placed = rows.withColumn("share", F.pmod(F.xxhash64("received_at"), F.lit(SPREAD)).cast("int")) \
        .join(spread, [NORM_TITLE, "year", "share"])
    finals = {"final_domestic": "domestic_gross_usd", "final_international": "international_gross_usd"}
    known = placed.withColumns({final: F.col(name) for final, name in finals.items()}) \
        .withColumns({name: F.when(F.col("received_at") <= F.col("cutoff_at"), F.col(name)) for name in VALUES})
    per_feed = known.groupBy(NORM_TITLE, "year", PRIORITY).agg(
        F.min("cutoff_at").alias("cutoff_at"),
        *[latest_value(name, "received_at").alias(name) for name in [*VALUES, *finals]])
    films = resolve_by_priority(per_feed, [NORM_TITLE, "year"], [*VALUES, *finals], PRIORITIES,
                                extra_aggs=[F.min("cutoff_at").alias("cutoff_at")])
    return add_derived_metrics(films).select(
        *CATALOG_COLUMNS, "cutoff_at", worldwide_gross(*finals).alias("final_worldwide_gross_usd"))


#: For each value of the weekly series, the history that it comes from.
SERIES = {
    "critic_score_pct": "critic_history", "top_critic_score": "critic_history", "total_critic_reviews": "critic_history",
    "audience_avg_score": "audience_history", "total_audience_ratings": "audience_history",
    "domestic_gross_usd": "gross_history", "international_gross_usd": "gross_history",
}


def weekly_film_series(dossiers: DataFrame) -> DataFrame:
    """The histories of each film on one weekly calendar, from its first delivery period to its last.

    Every value holds the newest known by the end of its week, so once it has
    come it never returns to NULL.  Weeks start on Monday.

    ``dossiers`` need their ``norm_title``: they are already laid out by it and
    the year, so with it in every key no step here moves rows again.
    """
    film = [NORM_TITLE, "title", "year"]
    dates = {"critic_history": lambda e: period_from_file_name(e["file_name"]),
             "audience_history": lambda e: e["snapshot_date"], "gross_history": lambda e: e["report_month"]}

    def dated(history: str) -> Column:
        """The elements of a history in one form: the values of the others are NULL."""
        return F.transform(F.coalesce(history, F.array()), lambda e: F.struct(dates[history](e).alias("day"), *[
            (e[name] if source == history else F.lit(None)).cast(MODEL[name].dataType).alias(name)
            for name, source in SERIES.items()]))

    elements = dossiers.where(F.col("title").isNotNull() & F.col("year").isNotNull()).select(
        *film, F.explode(F.concat(*[dated(history) for history in HISTORIES])).alias("e")) \
        .select(*film, "e.*").where(F.col("day").isNotNull())

    def newest(name: str) -> Column:
        ranked = F.struct((-F.unix_date("day")).alias("age"), F.col(name).alias("value"))
        return F.min(F.when(F.col(name).isNotNull(), ranked))["value"].alias(name)

    weeks = elements.groupBy(*film, F.trunc("day", "week").alias("week_start")).agg(*[newest(name) for name in SERIES])
    by_week = Window.partitionBy(*film).orderBy("week_start")
    upto = by_week.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Weeks without an element repeat the one before, up to the film's next week.
    known = weeks.select("title", "year", "week_start", F.date_sub(F.lead("week_start").over(by_week), 7).alias("until"),
                         *[F.last(name, ignorenulls=True).over(upto).alias(name) for name in SERIES])
    calendar = F.sequence("week_start", F.coalesce("until", "week_start"), F.expr("interval 7 days"))
    return known.select("title", "year", F.explode(calendar).alias("week_start"), *SERIES)

"""Films in cinemas: takings beside the scores known then, and films that ran at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmerge.functions.titles import normalise_title
from feedmerge.operators.asof import as_of_join
from feedmerge.plans.feeds import FilmTables
from feedmerge.sources.storage import checkpoint


def gross_reports_with_scores(tables: FilmTables) -> DataFrame:
    """Every domestic gross report with the critic score known when it arrived."""
    reports = tables.domestic_gross.select(
        normalise_title("film_name").alias("norm_title"), F.col("year_of_release").alias("year"), "report_month",
        "received_at", "box_office_gross_usd")
    scores = tables.critic_scores.where(F.col("critic_score_percentage").isNotNull()).select(
        normalise_title("movie_title").alias("norm_title"), F.col("release_year").alias("year"), "received_at",
        F.col("critic_score_percentage").alias("critic_score_pct"))
    known = as_of_join(reports, scores, ["norm_title", "year"], "received_at", ["critic_score_pct"])
    return known.select(*reports.columns, "known.critic_score_pct", F.col("known.at").alias("score_received_at"))


FILM = ["norm_title", "year", "gross"]


def _strongest_two(films: DataFrame, *by: str) -> DataFrame:
    """The two films of each group with the largest gross, with their ``place``."""
    order = Window.partitionBy(*by).orderBy(F.col("gross").desc(), "norm_title", "year")
    return films.withColumn("place", F.row_number().over(order)).where(F.col("place") <= 2)


def _months(first: Column, last: Column) -> Column:
    """The months that a period touches, as time bins."""
    return F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month")))


def cinema_rivals(tables: FilmTables) -> DataFrame:
    """Per film how many others ran at the same time, and the one with the largest gross.

    A film runs from its first to its last report month.  Rivals are counted
    from how many runs end before and start after, so no pairs are formed.
    The strongest rival either ran already when the film started, or started
    during its run; for both, two films per date are enough, since only the
    film itself has to be passed over.  What is joined by time grows with the
    calendar, not with the number of films.
    """
    films = checkpoint(tables.domestic_gross.where(F.col("film_name").isNotNull() & F.col("year_of_release").isNotNull())
                       .groupBy(normalise_title("film_name").alias("norm_title"), F.col("year_of_release").alias("year"))
                       .agg(F.min("report_month").alias("first_month"), F.max("report_month").alias("last_month"),
                            F.max("box_office_gross_usd").alias("gross")))

    # One row per date on which a run starts or ends.
    turns = films.select(F.explode(F.array(F.struct(F.col("first_month").alias("day"), F.lit(1).alias("starts")),
                                           F.struct(F.col("last_month").alias("day"), F.lit(0).alias("starts")))).alias("t")) \
        .groupBy("t.day").agg(F.sum("t.starts").alias("started"), F.sum(1 - F.col("t.starts")).alias("ended"))
    calendar = Window.orderBy("day")
    turns = turns.select("day", F.coalesce(F.sum("ended").over(calendar.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("over"),
                         F.sum("started").over(calendar.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("begun"))
    counted = films.join(F.broadcast(turns.select(F.col("day").alias("first_month"), "over")), "first_month") \
        .join(F.broadcast(turns.select(F.col("day").alias("last_month"), "begun")), "last_month") \
        .withColumn("rivals", F.col("begun") - F.col("over") - 1)

    runs = ["first_month", "last_month"]
    strong = _strongest_two(films.where(F.col("gross").isNotNull()), *runs).drop("place")
    periods = films.select(*runs).distinct().withColumn("month", _months(F.col("first_month"), F.col("last_month")))
    starts = films.select(F.col("first_month").alias("day")).distinct().withColumn("month", F.trunc("day", "month"))
    running = _strongest_two(strong.withColumn("month", _months(F.col("first_month"), F.col("last_month"))).join(starts, "month")
                             .where(F.col("day").between(F.col("first_month"), F.col("last_month"))), "day").select("day", *FILM)
    starting = _strongest_two(strong.withColumn("day", F.col("first_month")), "day") \
        .select("day", F.trunc("day", "month").alias("month"), *FILM)
    present = films.select(*runs).distinct().join(running, F.col("first_month") == F.col("day")).select(*runs, *FILM)
    joining = periods.join(starting, "month").where((F.col("day") > F.col("first_month")) & (F.col("day") <= F.col("last_month"))) \
        .select(*runs, *FILM)
    best = _strongest_two(present.unionByName(joining), *runs).groupBy(*runs).agg(*[
        F.max(F.when(F.col("place") == place, F.struct(*FILM))).alias(f"best_{place}") for place in (1, 2)])

    itself = (F.col("best_1.norm_title") == F.col("norm_title")) & (F.col("best_1.year") == F.col("year"))
    return counted.join(best, runs, "left").withColumn("top", F.when(itself, F.col("best_2")).otherwise(F.col("best_1"))).select(
        "norm_title", "year", *runs, "rivals", F.col("top.norm_title").alias("top_rival_title"),
        F.col("top.year").alias("top_rival_year"), F.col("top.gross").alias("top_rival_gross_usd"))

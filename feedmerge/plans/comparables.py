"""For each film, the films of its year that cost about the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmerge.plans.catalog import NORM_TITLE, catalog_entities
from feedmerge.plans.feeds import FilmTables
from feedmerge.sources.storage import checkpoint


def comparable_films(tables: FilmTables, count: int = 10) -> DataFrame:
    """The ``count`` films of the same year whose budgets are nearest, for every film with a budget.

    Ties go to the smaller budget, then to the smaller title.  Of films with the
    same budget only the first few by title can be anyone's choice, so each
    budget of a year is one short list, and its neighbours are the lists just
    below and above it.  No two films are ever paired to be thrown away.
    """
    films = checkpoint(catalog_entities(tables).where(
        F.col("title").isNotNull() & F.col("year").isNotNull() & (F.col("production_budget_usd") > 0)).select(
            NORM_TITLE, "year", F.col("production_budget_usd").alias("budget"), "roi"))
    by_title = Window.partitionBy("year", "budget").orderBy(NORM_TITLE)
    first = films.withColumn("place", F.row_number().over(by_title)).where(F.col("place") <= count + 1)
    budgets = first.groupBy("year", "budget").agg(F.array_sort(F.collect_list(F.struct(NORM_TITLE, "budget", "roi"))).alias("films"))

    order = Window.partitionBy("year").orderBy("budget")
    near = F.flatten(F.collect_list("films").over(order.rowsBetween(-count, count)))
    distance = F.transform(near, lambda f: F.struct(
        F.abs(f["budget"] - F.col("budget")).alias("apart"), f["budget"].alias("budget"), f[NORM_TITLE].alias("title"), f["roi"].alias("roi")))
    lists = budgets.select("year", "budget", F.slice(F.array_sort(distance), 1, count + 1).alias("nearest"))
    chosen = films.join(lists, ["year", "budget"]).select(NORM_TITLE, "year", F.posexplode(F.slice(
        F.filter("nearest", lambda f: f["title"] != F.col(NORM_TITLE)), 1, count)).alias("place", "f"))
    return chosen.select(NORM_TITLE, "year", (F.col("place") + 1).alias("rank"), F.col("f.title").alias("comparable_title"),
                         F.col("f.budget").alias("comparable_budget_usd"), F.col("f.roi").alias("comparable_roi"))

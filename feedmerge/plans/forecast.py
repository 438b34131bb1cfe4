"""Forecasts of a new film's worldwide gross from what is known early.

A film's final gross lies a typical factor above each figure known of it after
60 days: a little above its worldwide gross by then, further above its domestic
gross or its budget.  Older films teach these factors and how far films stray
from them.  A new film is forecast from the figure it has that strays least;
the plain median gross of older films competes as one more figure, so a film
of which nothing useful is known gets that.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.operators.quantiles import exact_median
from feedmerge.plans.feeds import FilmTables
from feedmerge.plans.film_records import early_film_features
from feedmerge.sources.storage import checkpoint

FINAL = "final_worldwide_gross_usd"
#: Early figures that a forecast can rest on.  ``any_film`` is 1 for every film, so its factor is their median gross.
FIGURES: dict[str, str] = {
    "worldwide_gross_usd": "worldwide_gross_usd", "domestic_gross_usd": "domestic_gross_usd",
    "international_gross_usd": "international_gross_usd", "production_budget_usd": "production_budget_usd",
    "marketing_spend_usd": "marketing_spend_usd", "any_film": "1"}


@dataclass(frozen=True)
class TablesBefore(FilmTables):
    """The feed tables as they stood just before a moment, given with its time zone."""

    tables: FilmTables = None
    moment: datetime = None

    def table(self, name: str) -> DataFrame:
        return self.tables.table(name).where(F.col("received_at") < F.lit(self.moment))


def learn_factors(films: DataFrame) -> dict[str, float]:
    """Logarithm of the median factor from each figure to the final gross, steadiest figure first.

    ``films`` holds early features with final grosses.  Films without a
    positive final gross, and figures that are not positive, teach nothing.
    """
    figures = F.array(*[F.struct(F.lit(name).alias("figure"), F.expr(value).cast("double").alias("early"))
                        for name, value in FIGURES.items()])
    factors = films.where(F.col(FINAL) > 0).select(FINAL, F.explode(figures).alias("f")).where(F.col("f.early") > 0)
    factors = checkpoint(factors.select("f.figure", (F.ln(FINAL) - F.ln("f.early")).alias("factor")))
    typical = {row["figure"]: row["median"] for row in exact_median(factors, ["figure"], "factor").collect()}
    if not typical:
        return {}
    middle = F.create_map(*[F.lit(x) for pair in typical.items() for x in pair])[F.col("figure")]
    strays = exact_median(factors.select("figure", F.abs(F.col("factor") - middle).alias("off")), ["figure"], "off")
    order = sorted((row["median"], row["figure"]) for row in strays.collect())
    return {figure: typical[figure] for _, figure in order}


def worldwide_gross_forecast(tables: FilmTables, today: datetime) -> DataFrame:
    """Forecast of every film whose first 60 days end at ``today`` or later, beside its final gross.

    The factors come only from rows received before ``today``; a film's own
    later rows count up to its cutoff.  Where no older film teaches anything,
    the first positive figure is the forecast itself.
    """
    past = TablesBefore(tables.spark, tables.folder, tables, today)
    factors = learn_factors(early_film_features(past).where(F.col("cutoff_at") < F.lit(today)))
    guesses = [F.when(F.expr(FIGURES[figure]) > 0, F.expr(FIGURES[figure]) * F.lit(math.exp(factor)))
               for figure, factor in (factors or dict.fromkeys(FIGURES, 0.0)).items()]
    return early_film_features(tables).where(F.col("cutoff_at") >= F.lit(today)).select(
        "title", "year", "cutoff_at", F.coalesce(*guesses).cast("double").alias("forecast_usd"), FINAL)

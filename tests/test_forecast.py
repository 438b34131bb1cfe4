"""The gross forecast: accuracy on films it has not learned from, and what it may look at."""

from __future__ import annotations

import math
import os
from collections import Counter
from dataclasses import dataclass
from statistics import median

import pytest
from pyspark.sql import functions as F

from feedmerge import jobs
from feedmerge.plans import film_records, forecast
from feedmerge.plans.feeds import FilmTables
from feedmerge.plans.schemas import CATALOG_COLUMNS


def errors(films, guess):
    return median(abs(math.log(guess(film) / film.final_worldwide_gross_usd)) for film in films)


def test_forecasts_halve_the_error_of_one_guess_for_all(spark, sf001):
    films = jobs.early_film_features(spark, sf001).where(F.col("final_worldwide_gross_usd") > 0)
    usual = median(film.final_worldwide_gross_usd for film in films.where(F.col("cutoff_at") < F.lit(jobs.FORECAST_FROM)).collect())
    found = jobs.worldwide_gross_forecast(spark, sf001).where(F.col("final_worldwide_gross_usd") > 0).collect()
    assert len(found) >= 100
    assert errors(found, lambda film: film.forecast_usd) <= errors(found, lambda film: usual) / 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_new_film_gets_a_positive_forecast(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    films = jobs.early_film_features(spark, folder).where(F.col("cutoff_at") >= F.lit(jobs.FORECAST_FROM))
    found = jobs.worldwide_gross_forecast(spark, folder).collect()
    key = ("title", "year", "cutoff_at", "final_worldwide_gross_usd")
    assert Counter(tuple(film[c] for c in key) for film in found) == Counter(map(tuple, films.select(*key).collect()))
    assert all(film.forecast_usd is not None and 0 < film.forecast_usd < math.inf for film in found)


@dataclass(frozen=True)
class InflatedLater(FilmTables):
    """Every international gross received from the forecast date on is a thousand times as large."""

    def table(self, name):
        rows = super().table(name)
        if name != "international_gross":
            return rows
        later = F.col("received_at") >= F.lit(jobs.FORECAST_FROM)
        return rows.withColumn("box_office_gross_usd", F.when(later, F.col("box_office_gross_usd") * 1000)
                               .otherwise(F.col("box_office_gross_usd")))


def test_later_deliveries_change_only_forecasts_of_films_that_had_them(spark, tiny):
    def films(tables):
        known = {(f.title, f.year): tuple(f[c] for c in CATALOG_COLUMNS) for f in film_records.early_film_features(tables).collect()}
        made = forecast.worldwide_gross_forecast(tables, jobs.FORECAST_FROM).collect()
        return {(f.title, f.year): (known[f.title, f.year], f.forecast_usd, f.final_worldwide_gross_usd) for f in made}

    plain, inflated = films(FilmTables(spark, tiny)), films(InflatedLater(spark, tiny))
    assert plain.keys() == inflated.keys()
    same = [film for film in plain if plain[film][0] == inflated[film][0]]
    assert any(plain[film][2] != inflated[film][2] for film in same)
    assert all(plain[film][1] == inflated[film][1] for film in same)


def test_factors_of_few_films(spark):
    """Median factors, steadiest figure first; figures and grosses that are not positive teach nothing."""
    columns = ["worldwide_gross_usd", "domestic_gross_usd", "international_gross_usd", "production_budget_usd",
               "marketing_spend_usd", "final_worldwide_gross_usd"]
    films = spark.createDataFrame([
        (100, 10, None, 0, None, 200), (50, 40, None, -5, None, 100), (10, 10, None, None, None, 20),
        (7, 7, 7, 7, 7, 0), (7, 7, 7, 7, 7, None)], ", ".join(f"{name} long" for name in columns))
    factors = forecast.learn_factors(films)
    assert list(factors) == ["worldwide_gross_usd", "domestic_gross_usd", "any_film"]
    assert factors["worldwide_gross_usd"] == pytest.approx(math.log(2))
    assert factors["any_film"] == pytest.approx(math.log(100))
    assert forecast.learn_factors(films.limit(0)) == {}

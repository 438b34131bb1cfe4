"""The three film providers, each conformed to the model.

* critic: weekly CSV deliveries; rows need a title and a year.
* audience: 15-day JSON snapshots; rows need a title and a year text, and the
  text year is parsed leniently after that check, so ``'n/a'`` passes the
  check and becomes a NULL year.
* box office: three monthly parts (domestic gross, international gross,
  financials).  As a feed of its own it is their full outer join on raw
  title and year; the merge instead stacks the parts as three feeds of the
  same priority, which resolves to exactly the same values without
  materialising the join's per-key products.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedmerge.operators.conform import conform_schema, rename_columns, require_keys
from feedmerge.operators.stacking import outer_join_parts
from feedmerge.plans.schemas import (
    AUDIENCE_PRIORITY,
    BOX_OFFICE_PRIORITY,
    CRITIC_PRIORITY,
    MODEL,
    TABLE_SCHEMAS,
)
from feedmerge.sources.tables import read_table

# Provider column name -> model column name, per provider.
CRITIC_RENAMES = {
    "movie_title": "title",
    "release_year": "year",
    "critic_score_percentage": "critic_score_pct",
    "total_critic_reviews_counted": "total_critic_reviews",
}
AUDIENCE_RENAMES = {
    "audience_average_score": "audience_avg_score",
    "domestic_box_office_gross": "domestic_gross_usd",
}
BOX_OFFICE_KEY_RENAMES = {"film_name": "title", "year_of_release": "year"}
BOX_OFFICE_KEYS = ["film_name", "year_of_release"]


@dataclass(frozen=True)
class FilmTables:
    """Lazy handles on the landed film tables of one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, TABLE_SCHEMAS[name])

    @property
    def critic_scores(self) -> DataFrame:
        return self.table("critic_scores")

    @property
    def audience_ratings(self) -> DataFrame:
        return self.table("audience_ratings")

    @property
    def domestic_gross(self) -> DataFrame:
        return self.table("domestic_gross")

    @property
    def international_gross(self) -> DataFrame:
        return self.table("international_gross")

    @property
    def film_financials(self) -> DataFrame:
        return self.table("film_financials")

    @property
    def corrections(self) -> DataFrame:
        return self.table("corrections")

    @property
    def feed_files(self) -> DataFrame:
        return self.table("feed_files")

    @property
    def feed_registry(self) -> DataFrame:
        return self.table("feed_registry")

    @property
    def film_listings(self) -> DataFrame:
        return self.table("film_listings")


def critic_feed(critic_scores: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Critic rows with a title and a year, as model rows."""
    kept = require_keys(critic_scores, ["movie_title", "release_year"])
    return conform_schema(rename_columns(kept, CRITIC_RENAMES), MODEL, keep)


def audience_feed(audience_ratings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Audience rows with a title and a year text, as model rows (year parsed)."""
    kept = require_keys(audience_ratings, ["title", "year"])
    return conform_schema(rename_columns(kept, AUDIENCE_RENAMES), MODEL, keep)


def domestic_part(domestic_gross: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    renames = {**BOX_OFFICE_KEY_RENAMES, "box_office_gross_usd": "domestic_gross_usd"}
    return conform_schema(rename_columns(domestic_gross, renames), MODEL, keep)


def international_part(international_gross: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    renames = {**BOX_OFFICE_KEY_RENAMES, "box_office_gross_usd": "international_gross_usd"}
    return conform_schema(rename_columns(international_gross, renames), MODEL, keep)


def financials_part(film_financials: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return conform_schema(rename_columns(film_financials, BOX_OFFICE_KEY_RENAMES), MODEL, keep)


def box_office_parts(domestic: DataFrame, international: DataFrame, financials: DataFrame,
                     keep: tuple[str, ...] = ()) -> list[DataFrame]:
    """The three box-office parts as separate model tables (no key filter)."""
    return [domestic_part(domestic, keep), international_part(international, keep),
            financials_part(financials, keep)]


def box_office_feed(domestic: DataFrame, international: DataFrame, financials: DataFrame) -> DataFrame:
    """The joined box-office feed: full outer joins on the raw title and year.

    A key with d, i and f rows in the three parts gives max(d,1)*max(i,1)*max(f,1)
    rows, one per combination; rows with a NULL key part stay on their own.
    """
    d = domestic.select(*BOX_OFFICE_KEYS, domestic["box_office_gross_usd"].alias("domestic_gross_usd"))
    i = international.select(*BOX_OFFICE_KEYS,
                             international["box_office_gross_usd"].alias("international_gross_usd"))
    f = financials.select(*BOX_OFFICE_KEYS, "production_budget_usd", "marketing_spend_usd")
    joined = outer_join_parts([d, i, f], BOX_OFFICE_KEYS)
    return conform_schema(rename_columns(joined, BOX_OFFICE_KEY_RENAMES), MODEL)


def default_feeds(tables: FilmTables, keep: tuple[str, ...] = ()) -> list[tuple[int, DataFrame]]:
    """The providers in default priority order, box office as three parts."""
    feeds = [(CRITIC_PRIORITY, critic_feed(tables.critic_scores, keep)),
             (AUDIENCE_PRIORITY, audience_feed(tables.audience_ratings, keep))]
    parts = box_office_parts(tables.domestic_gross, tables.international_gross, tables.film_financials, keep)
    return feeds + [(BOX_OFFICE_PRIORITY, part) for part in parts]

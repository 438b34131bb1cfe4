"""The catalogue from repaired feed rows.

Two faults of the providers spread into the catalogue: impossible values win
over good ones, and rows with a missing or wrong year split off from their
film.  Here impossible values are removed first, and such rows rejoin the film
whose title they carry if only one year can be meant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.functions.metrics import add_derived_metrics
from feedmerge.functions.titles import normalise_title
from feedmerge.operators.conform import rename_columns
from feedmerge.operators.merge import PRIORITY, resolve_by_priority, stack_feeds
from feedmerge.plans.catalog import NORM_TITLE, order_catalog
from feedmerge.plans.feeds import AUDIENCE_RENAMES, CRITIC_RENAMES, FilmTables, box_office_parts
from feedmerge.plans.profiles import VALUE_RULES, offends
from feedmerge.plans.schemas import AUDIENCE_PRIORITY, BOX_OFFICE_PRIORITY, CATALOG_COLUMNS, CRITIC_PRIORITY, MODEL
from feedmerge.sources.storage import checkpoint

VALUES = [name for name in MODEL.fieldNames() if name != "year"]


def plausible(tables: FilmTables, name: str) -> DataFrame:
    """A feed table with every value outside its plausible range set to NULL."""
    df = tables.table(name)
    bad = {}
    for table, column, rule, low, high in VALUE_RULES:
        if table == name:
            found = F.coalesce(offends(column, rule, low, high), F.lit(False))
            bad[column] = bad[column] | found if column in bad else found
    return df.withColumns({column: F.when(~found, F.col(column)) for column, found in bad.items()})


def cleaned_catalog(tables: FilmTables) -> DataFrame:
    """The catalogue after repairs, in catalogue order.

    The merge keeps the smallest value of the best feed, so rows can be reduced
    to one per film and feed first; years are then repaired on those few rows.
    Years are compared with those that the audience and box-office feeds give
    a title: a row without year takes the only one, a critic row with an
    unknown year takes the only one next to it.
    """
    critic = rename_columns(plausible(tables, "critic_scores"), CRITIC_RENAMES).where(F.col("title").isNotNull()) \
        .withColumn("needs_year", F.lit(True))
    audience = plausible(tables, "audience_ratings").where(F.col("title").isNotNull()) \
        .withColumn("needs_year", F.col("year").isNull())
    parts = box_office_parts(*[plausible(tables, name) for name in ("domestic_gross", "international_gross", "film_financials")])
    feeds = [(CRITIC_PRIORITY, critic), (AUDIENCE_PRIORITY, rename_columns(audience, AUDIENCE_RENAMES))] + \
        [(BOX_OFFICE_PRIORITY, part.withColumn("needs_year", F.lit(False))) for part in parts]
    stacked = stack_feeds(feeds, MODEL, keep=("needs_year",)).withColumn(NORM_TITLE, normalise_title("title"))
    per_feed = checkpoint(stacked.groupBy(NORM_TITLE, "year", PRIORITY, "needs_year").agg(
        *[F.min(name).alias(name) for name in VALUES]))

    known = per_feed.where((F.col(PRIORITY) != CRITIC_PRIORITY) & F.col(NORM_TITLE).isNotNull() & F.col("year").isNotNull()) \
        .groupBy(NORM_TITLE).agg(F.collect_set("year").alias("years"))
    year, years = F.col("year"), F.coalesce("years", F.array().cast("array<int>"))
    beside = F.filter(F.array(F.try_subtract(year, F.lit(1)), F.try_add(year, F.lit(1))),
                      lambda one: F.array_contains(years, one))
    repaired = F.when(year.isNull() & (F.size(years) == 1), years[0]) \
        .when((F.col(PRIORITY) == CRITIC_PRIORITY) & ~F.array_contains(years, year) & (F.size(beside) == 1), F.get(beside, F.lit(0))) \
        .otherwise(year)
    rows = per_feed.join(known, NORM_TITLE, "left").withColumn("year", repaired) \
        .where(F.col("year").isNotNull() | ~F.col("needs_year"))
    films = resolve_by_priority(rows, [NORM_TITLE, "year"], VALUES, [priority for priority, _ in feeds])
    return order_catalog(add_derived_metrics(films).select(*CATALOG_COLUMNS))

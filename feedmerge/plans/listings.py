"""Industry-wide film ids from the providers' own film lists.

The feeds hold no film id, so films are matched by title and year.  The lists
do hold one, which lets it be attached to the catalogue and shows how good the
matching is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.functions.titles import normalise_title
from feedmerge.plans.catalog import NORM_TITLE, feed_rows
from feedmerge.plans.feeds import FilmTables
from feedmerge.sources.storage import checkpoint


def film_id_crosswalk(tables: FilmTables) -> DataFrame:
    """Each catalogue film with the ids listed for its title and year.

    ``film_id`` is set only where the lists agree on one id.  Feed rows and
    listings are stacked and grouped once instead of being joined; only films
    that a feed knows are returned.
    """
    films = feed_rows(tables).select(NORM_TITLE, "year", F.lit(True).alias("known"), F.lit(None).cast("long").alias("film_id"))
    listed = tables.film_listings.select(normalise_title("title").alias(NORM_TITLE), "year", F.lit(False).alias("known"), "film_id")
    grouped = films.unionByName(listed).where(F.col(NORM_TITLE).isNotNull() & F.col("year").isNotNull()) \
        .groupBy(NORM_TITLE, "year").agg(F.max("known").alias("known"), F.sort_array(F.collect_set("film_id")).alias("candidate_ids"))
    return grouped.where("known").select(
        NORM_TITLE, "year", F.when(F.size("candidate_ids") == 1, F.col("candidate_ids")[0]).alias("film_id"), "candidate_ids")


def match_quality(tables: FilmTables) -> DataFrame:
    """Precision and recall of matching by title and year, for every two feeds.

    Pairs of listings are counted, never built: a group with ``m`` listings of
    one feed and ``n`` of another holds ``m * n`` pairs.
    """
    listings = checkpoint(
        tables.film_listings.where(F.col("feed").isNotNull() & F.col("film_id").isNotNull())
        .groupBy("feed", "film_id", normalise_title("title").alias(NORM_TITLE), "year").agg(F.count("*").alias("n")))

    def pairs(keys: list[str], name: str) -> DataFrame:
        sizes = listings.dropna(subset=keys).groupBy(*keys, "feed").agg(F.sum("n").alias("n"))
        a = sizes.select(*keys, F.col("feed").alias("feed_a"), F.col("n").alias("n_a"))
        b = sizes.select(*keys, F.col("feed").alias("feed_b"), F.col("n").alias("n_b"))
        return a.join(b, keys).where(F.col("feed_a") < F.col("feed_b")) \
            .groupBy("feed_a", "feed_b").agg(F.sum(F.col("n_a") * F.col("n_b")).alias(name))

    # There are a handful of feeds, so the set of their names is small.
    feeds = listings.agg(F.collect_set("feed").alias("feeds"))
    compared = feeds.select("feeds", F.explode("feeds").alias("feed_a")).select(
        "feed_a", F.explode(F.filter("feeds", lambda feed: feed > F.col("feed_a"))).alias("feed_b"))
    counts = {"same_film_pairs": ["film_id"], "matched_pairs": [NORM_TITLE, "year"],
              "correct_pairs": ["film_id", NORM_TITLE, "year"]}
    for name, keys in counts.items():
        compared = compared.join(pairs(keys, name), ["feed_a", "feed_b"], "left").fillna(0, [name])
    return compared.select("feed_a", "feed_b", *counts,
                           F.try_divide("correct_pairs", "matched_pairs").alias("precision"),
                           F.try_divide("correct_pairs", "same_film_pairs").alias("recall"))

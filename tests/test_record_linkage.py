"""Linked listings against known film ids and against all pairs of titles."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedmerge import jobs
from feedmerge.functions.titles import normalise_text
from feedmerge.plans import record_linkage
from feedmerge.plans.feeds import FilmTables


def _quality(rows: list[tuple]) -> tuple[int, int, int]:
    """Pairs of different feeds that are one film, that share a group, and both; rows are ``(feed, film, group)``."""
    def pairs(keys: list) -> int:
        groups = defaultdict(Counter)
        for (feed, *_), key in zip(rows, keys):
            if None not in key:
                groups[key][feed] += 1
        return sum((sum(feeds.values()) ** 2 - sum(n * n for n in feeds.values())) // 2 for feeds in groups.values())

    return pairs([(film,) for _, film, _ in rows]), pairs([(g,) for *_, g in rows]), pairs([(film, g) for _, film, g in rows])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_linking_finds_what_exact_matching_misses(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    listings = FilmTables(spark, folder).film_listings
    groups = {row.listing_id: row.group_id for row in jobs.link_film_listings(spark, folder).collect()}
    rows = listings.collect()
    assert set(groups) == {row.listing_id for row in rows}
    known = [row for row in rows if row.film_id is not None and row.feed is not None]
    exact = _quality([(r.feed, r.film_id, None if r.title is None or r.year is None else (normalise_text(r.title), r.year)) for r in known])
    linked = _quality([(r.feed, r.film_id, groups[r.listing_id]) for r in known])
    assert linked[0] - linked[2] <= (exact[0] - exact[2]) / 2
    assert linked[2] / linked[1] >= exact[2] / exact[1] - 0.01


def test_groups_ignore_ids_case_and_spaces(spark, tiny):
    listings = FilmTables(spark, tiny).film_listings
    changed = listings.withColumn("film_id", F.lit(1).cast("long")).withColumn("title", F.concat(F.lit(" \t"), F.upper(F.lower("title"))))
    plain, other = (sorted(map(tuple, record_linkage.link_film_listings(df).collect())) for df in (listings, changed))
    assert plain == other
    members = defaultdict(list)
    for listing_id, group_id in plain:
        members[group_id].append(listing_id)
    assert all(min(ids) == group_id for group_id, ids in members.items())


def test_missing_characters_equal_all_pairs(spark):
    titles = ["a", "ab", "b", "aab", "aaab", "abc", "acb", "", "été", "ét", "river stone", "river ston", "iver stone"]
    found = record_linkage.missing_character_pairs(spark.createDataFrame([(t,) for t in titles], "title string"))
    expected = {(t, s) for t in titles for s in titles if len(s) > 1 and any(t[:i] + t[i + 1:] == s for i in range(len(t)))}
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(expected) and set(rows) == expected


def test_an_empty_table_has_no_groups(spark):
    empty = spark.createDataFrame([], "listing_id long, feed string, title string, year int, film_id long")
    assert record_linkage.link_film_listings(empty).count() == 0

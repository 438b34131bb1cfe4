"""The three-film sample deliveries, from in-memory rows and from files on disk."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from feedmerge.plans import catalog
from feedmerge.plans.feeds import audience_feed, box_office_parts, critic_feed
from feedmerge.plans.schemas import AUDIENCE_FILE, CRITIC_FILE, FINANCIALS_FILE, GROSS_FILE
from feedmerge.sources.files import read_csv_files, read_json_array_files

CRITIC = [("The Dark Knight", 2008, 94.0, 8.6, 350), ("Inception", 2010, 87.0, 8.1, 450),
          ("Parasite", 2019, 99.0, 9.5, 475), (None, 2021, 50.0, 6.0, 10)]
AUDIENCE = [("The Dark Knight", "2008", 9.4, 2200000, 533345358), ("Inception", "2010", 9.1, 1500000, 292576195),
            ("Parasite", "2019", 9.0, 800000, 53369749)]
DOMESTIC = [("The Dark Knight", 2008, 533345358), ("Inception", 2010, 292576195)]
INTERNATIONAL = [("The Dark Knight", 2008, 469700000), ("Inception", 2010, 535700000)]
FINANCIALS = [("The Dark Knight", 2008, 185000000, 150000000), ("Inception", 2010, 160000000, 100000000)]

EXPECTED = [
    ("The Dark Knight", 2008, 94.0, 8.6, 350, 9.4, 2200000, 533345358, 469700000, 185000000, 150000000,
     1003045358, 1.9942),
    ("Inception", 2010, 87.0, 8.1, 450, 9.1, 1500000, 292576195, 535700000, 160000000, 100000000,
     828276195, 2.1857),
    ("Parasite", 2019, 99.0, 9.5, 475, 9.0, 800000, 53369749, None, None, None, None, None),
]


def merged(critic, audience, domestic, international, financials):
    feeds = [(0, critic_feed(critic)), (1, audience_feed(audience))] + \
        [(2, part) for part in box_office_parts(domestic, international, financials)]
    return catalog.order_catalog(catalog.resolve_catalog(feeds).select(*catalog.CATALOG_COLUMNS))


def test_three_films_from_rows(spark):
    out = merged(spark.createDataFrame(CRITIC, CRITIC_FILE), spark.createDataFrame(AUDIENCE, AUDIENCE_FILE),
                 spark.createDataFrame(DOMESTIC, GROSS_FILE), spark.createDataFrame(INTERNATIONAL, GROSS_FILE),
                 spark.createDataFrame(FINANCIALS, FINANCIALS_FILE))
    assert [tuple(r) for r in out.collect()] == EXPECTED


def _write_csv(folder, name, header, rows):
    os.makedirs(os.path.join(folder, name))
    with open(os.path.join(folder, name, "part.csv"), "w") as f:
        f.write(header + "\n")
        for row in rows:
            f.write(",".join("" if v is None else str(v) for v in row) + "\n")


@pytest.fixture
def delivered():
    folder = tempfile.mkdtemp(prefix="deliveries-")
    _write_csv(folder, "critic", "movie_title,release_year,critic_score_percentage,top_critic_score,"
                                 "total_critic_reviews_counted", CRITIC)
    _write_csv(folder, "domestic", "film_name,year_of_release,box_office_gross_usd", DOMESTIC)
    _write_csv(folder, "international", "film_name,year_of_release,box_office_gross_usd", INTERNATIONAL)
    _write_csv(folder, "financials", "film_name,year_of_release,production_budget_usd,marketing_spend_usd", FINANCIALS)
    os.makedirs(os.path.join(folder, "audience"))
    names = [f.name for f in AUDIENCE_FILE.fields]
    with open(os.path.join(folder, "audience", "part.json"), "w") as f:
        json.dump([dict(zip(names, row)) for row in AUDIENCE], f, indent=1)
    return folder


def test_three_films_from_files(spark, delivered):
    def path(name):
        return os.path.join(delivered, name)

    out = merged(read_csv_files(spark, path("critic"), CRITIC_FILE),
                 read_json_array_files(spark, path("audience"), AUDIENCE_FILE),
                 read_csv_files(spark, path("domestic"), GROSS_FILE),
                 read_csv_files(spark, path("international"), GROSS_FILE),
                 read_csv_files(spark, path("financials"), FINANCIALS_FILE))
    assert [tuple(r) for r in out.collect()] == EXPECTED
    assert read_csv_files(spark, path("critic"), CRITIC_FILE).count() == 4

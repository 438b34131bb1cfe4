"""The catalogue built from folders of delivered files and left where later sessions read it."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from feedmerge import jobs
from feedmerge.plans.schemas import CATALOG_COLUMNS
from tests.compare import diff_rows


@pytest.fixture
def delivered():
    """Made-up deliveries of two films, one folder per feed."""
    root = tempfile.mkdtemp(prefix="delivered-")
    gross = "film_name,year_of_release,box_office_gross_usd\nNorth Pier,2001,{}\nGlass Hour,2002,{}\n"
    files = {
        "critic": "movie_title,release_year,critic_score_percentage,top_critic_score,total_critic_reviews_counted\n"
                  "North Pier,2001,81,7.5,40\n",
        "audience": json.dumps([{"title": "north  pier", "year": "2001", "audience_average_score": 7.9,
                                 "total_audience_ratings": 1200, "domestic_box_office_gross": 50}]),
        "domestic": gross.format(60, 70), "international": gross.format(5, 6),
        "financials": "film_name,year_of_release,production_budget_usd,marketing_spend_usd\nGlass Hour,2002,30,8\n"}
    for feed, body in files.items():
        os.mkdir(os.path.join(root, feed))
        with open(os.path.join(root, feed, "first"), "w") as file:
            file.write(body)
    return {feed: os.path.join(root, feed) for feed in files}


def test_another_session_reads_one_catalogue_after_two_runs(spark, delivered):
    output = os.path.join(tempfile.mkdtemp(prefix="catalogue-"), "films")
    first = jobs.catalog_from_folders(spark, **delivered, output=output).collect()
    again = jobs.catalog_from_folders(spark, **delivered, output=output).collect()
    found = spark.newSession().read.parquet(output)
    assert found.columns == CATALOG_COLUMNS and sorted(row.title for row in found.collect()) == ["Glass Hour", "North Pier"]
    assert diff_rows(found.collect(), first) == [] and diff_rows(again, first) == []


def test_a_location_that_holds_something_else_is_refused_and_kept(spark, delivered):
    output = os.path.join(tempfile.mkdtemp(prefix="catalogue-"), "films")
    first = jobs.catalog_from_folders(spark, **delivered, output=output).collect()
    with open(os.path.join(delivered["critic"], "second"), "w") as file:
        file.write("movie_title,release_year,critic_score_percentage,top_critic_score,total_critic_reviews_counted\n"
                   "Low Tide,2003,12,2.5,9\n")
    with pytest.raises(FileExistsError):
        jobs.catalog_from_folders(spark, **delivered, output=output)
    assert diff_rows(spark.read.parquet(output).collect(), first) == []
    with pytest.raises(FileExistsError):
        jobs.catalog_from_folders(spark, **delivered, output=tempfile.mkdtemp(prefix="empty-"))

"""Weekly series and recalls against plain computations and their laws."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from feedmerge import jobs
from feedmerge.plans import film_records, recalls
from feedmerge.plans.feeds import FilmTables
from tests.compare import diff_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weekly_series_equals_following_each_dossier(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = []
    for film in jobs.film_dossier(spark, folder).collect():
        if film.title is None or film.year is None:
            continue
        seen = []
        for history, column in (("critic_history", "file_name"), ("audience_history", "snapshot_date"), ("gross_history", "report_month")):
            for element in film[history]:
                day = element[column]
                if column == "file_name":
                    text = re.search(r"(\d{4}-\d{2}-\d{2})\.[A-Za-z]+$", day)
                    day = dt.date.fromisoformat(text[1]) if text else None
                if day is not None:
                    seen.append((day, {name: element[name] for name, source in film_records.SERIES.items() if source == history}))
        if not seen:
            continue
        days = [day for day, _ in seen]
        week = min(days) - dt.timedelta(min(days).weekday())
        while week <= max(days):
            row = []
            for name in film_records.SERIES:
                known = [(day, values[name]) for day, values in seen
                         if values.get(name) is not None and day < week + dt.timedelta(7)]
                newest = max((day for day, _ in known), default=None)
                row.append(min((value for day, value in known if day == newest), default=None))
            expected.append((film.title, film.year, week, *row))
            week += dt.timedelta(7)
    assert expected and diff_rows(jobs.weekly_film_series(spark, folder).collect(), expected) == []


def test_weeks_without_an_element_repeat_the_one_before(spark):
    day = dt.date.fromisoformat
    critic = [("scores_2025-01-01.csv", 50.0, None, 3), ("scores_2025-01-03.csv", 60.0, None, None), ("no date", 99.0, 99.0, 99)]
    audience = [(day("2025-01-22"), None, None, 5)]
    gross = [(day("2025-01-01"), 7, None), (day("2025-02-01"), None, 8)]
    films = [("a", "A", 2020, critic, audience, gross), ("b", "B", 2020, critic[2:], [], []), ("c", "C", 2020, [], [], []),
             (None, None, 2020, critic, [], []), ("d", "D", None, critic, [], []), ("a", "A", 2021, [], audience, [])]
    dossiers = spark.createDataFrame(films, """norm_title string, title string, year int,
        critic_history array<struct<file_name: string, critic_score_pct: double, top_critic_score: double, total_critic_reviews: bigint>>,
        audience_history array<struct<snapshot_date: date, audience_avg_score: double, total_audience_ratings: bigint, domestic_gross_usd: bigint>>,
        gross_history array<struct<report_month: date, domestic_gross_usd: bigint, international_gross_usd: bigint>>""")
    known = (60.0, None, 3, None, None, 7)
    expected = [("A", 2020, day(week), *known, None) for week in ("2024-12-30", "2025-01-06", "2025-01-13", "2025-01-20")] + [
        ("A", 2020, day("2025-01-27"), *known, 8), ("A", 2021, day("2025-01-20"), *[None] * 7)]
    assert diff_rows(film_records.weekly_film_series(dossiers).collect(), expected) == []


def test_weekly_series_moves_rows_no_more_often_than_the_dossiers(spark, tiny):
    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")

    assert shuffles(jobs.weekly_film_series(spark, tiny)) == shuffles(jobs.film_dossier(spark, tiny)) == 2


def test_recalls_touch_only_films_with_recalled_rows(spark, tiny):
    root, tables = tempfile.mkdtemp(prefix="recalls-"), FilmTables(spark, tiny)
    recalls.store_catalog(tables, root)
    before = recalls.stored_catalog(spark, root).collect()
    recalls.recall_audience_rows(tables, root, F.col("snapshot_date") == "1990-01-01")
    assert diff_rows(recalls.stored_catalog(spark, root).collect(), before) == []
    once = jobs.recall_faulty_deliveries(spark, tiny, root).collect()
    again = jobs.recall_faulty_deliveries(spark, tiny, root).collect()
    assert diff_rows(again, once) == [] and diff_rows(once, before) != []
    rewritten = spark.read.parquet(f"{root}/films/batch_id=2").count()
    recalled = tables.audience_ratings.where("snapshot_date between '2025-03-01' and '2025-03-31'").count()
    assert 0 < rewritten <= recalled and rewritten < len(before)


def test_a_recall_merges_films_before_their_rows_come_together(spark, tiny, monkeypatch):
    root, tables, written = tempfile.mkdtemp(prefix="recalls-"), FilmTables(spark, tiny), []
    recalls.store_catalog(tables, root)
    monkeypatch.setattr(recalls, "write_batch", lambda rows, *_: written.append(rows))
    recalls.recall_audience_rows(tables, root, F.col("snapshot_date") < "2025-01-01")
    # A join would bring all rows of a film into one task.
    assert written[0].count() and "Join" not in written[0]._jdf.queryExecution().optimizedPlan().toString()

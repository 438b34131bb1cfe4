"""Streams with event-time state: restarts, brute force, and what stays in the state."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from feedmerge import jobs
from feedmerge.functions.titles import normalise_text
from feedmerge.plans.feeds import FilmTables, audience_feed
from feedmerge.streaming import watermarked
from feedmerge.streaming.watermarked import FILM_GROUPS

TIMES = {"events": "ts", "critic_scores": "received_at", "audience_ratings": "received_at"}
STREAMS = {"user_sessions_stream": ["events"], "critic_audience_stream_pairs": ["critic_scores", "audience_ratings"],
           "score_move_alerts": ["audience_ratings"]}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name", STREAMS)
def test_a_stream_that_stops_and_resumes_gives_the_same_rows(spark, tiny, name):
    """The tables arrive in three parts in time order; the stream runs to the end of each."""
    landed = tempfile.mkdtemp(prefix="arriving-")
    state = tempfile.mkdtemp(prefix="resumed-")
    tables = {table: FilmTables(spark, tiny).table(table) for table in STREAMS[name]}
    first = next(iter(tables))
    cuts = tables[first].agg(F.percentile_approx(F.unix_micros(TIMES[first]), [0.4, 0.7])).first()[0]
    bounds = [None, *cuts, None]
    for low, high in zip(bounds, bounds[1:]):
        for table, df in tables.items():
            at = F.unix_micros(TIMES[table])
            part = df.where((at > low if low is not None else F.lit(True)) & (at <= high if high is not None else F.lit(True)))
            part.coalesce(1).write.mode("append").parquet(f"{landed}/{table}.parquet")
        found = getattr(jobs, name)(spark, landed, state)
    expected = rows(getattr(jobs, name)(spark, tiny))
    assert expected and rows(found) == expected


def test_only_titles_that_were_delivered_form_pairs(spark):
    landed, state, at = tempfile.mkdtemp(prefix="titles-"), tempfile.mkdtemp(prefix="state-"), datetime(2025, 1, 6)
    titles = [None, None, "", " \t", "\u039f\u0394\u039f\u03a3 ", "A  b"]
    critic = [(title, 2020, 50.0, at) for title in titles]
    spelt = [None, None, " ", "\u03bf\u03b4\u03bf\u03c3", "a B", "a b"]
    audience = [(title, year, 5.0, at) for title, year in zip(spelt, ["2020"] * 5 + [None])]
    for name, rows_in, schema in (
            ("critic_scores", critic, "movie_title string, release_year int, critic_score_percentage double, received_at timestamp"),
            ("audience_ratings", audience, "title string, year string, audience_average_score double, received_at timestamp")):
        spark.createDataFrame(rows_in, schema).write.parquet(f"{landed}/{name}.parquet")
    found = jobs.critic_audience_stream_pairs(spark, landed, state).select("norm_title", "year")
    assert rows(found) == [(title, 2020) for title in ("", "", "a b", "\u03bf\u03b4\u03bf\u03c3")]


def test_each_side_of_the_pairs_normalises_its_titles_once(spark, tiny, monkeypatch, capsys):
    monkeypatch.setattr(watermarked, "_run", lambda pairs, *_: pairs)
    watermarked.run_score_pairs(spark, tiny, "not started").explain()
    assert capsys.readouterr().out.count("regexp_replace(") == 2


def _alerts(scores: dict) -> list[tuple]:
    found = []
    for (title, year), seen in scores.items():
        reference = last = None
        for at in sorted(seen):
            score = min(seen[at])
            if last is None or (at - last).total_seconds() > 90 * 86400:
                reference = score
            elif abs(score - reference) >= Decimal("0.5"):
                found.append((title, year, at, float(reference), float(score)))
                reference = score
            last = at
    return sorted(found, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_equal_following_each_film_in_python(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    feed = audience_feed(FilmTables(spark, folder).audience_ratings, keep=("received_at",))
    scores: dict = defaultdict(lambda: defaultdict(list))
    for row in feed.where("year is not null and audience_avg_score between 0 and 10").collect():
        tenth = Decimal(repr(row["audience_avg_score"])).quantize(Decimal("0.1"), ROUND_HALF_UP)
        scores[normalise_text(row["title"]), row["year"]][row["received_at"]].append(tenth)
    assert rows(jobs.score_move_alerts(spark, folder)) == _alerts(scores)


def test_the_state_forgets_what_can_no_longer_change(spark, tiny):
    sessions, pairs, alerts = (tempfile.mkdtemp(prefix="state-") for _ in range(3))
    every = jobs.user_sessions_stream(spark, tiny, sessions).count()
    assert 0 < spark.read.format("statestore").load(f"{sessions}/checkpoint").count() < every / 2
    jobs.critic_audience_stream_pairs(spark, tiny, pairs)
    kept = spark.read.format("statestore").option("joinSide", "left").load(f"{pairs}/checkpoint")
    assert kept.count() < FilmTables(spark, tiny).critic_scores.count() / 2
    jobs.score_move_alerts(spark, tiny, alerts)
    films = FilmTables(spark, tiny).audience_ratings.select("title", "year").distinct().count()
    assert spark.read.format("statestore").load(f"{alerts}/checkpoint").count() < films


def test_films_are_followed_in_groups_that_forget_silent_ones(spark):
    """More films than groups share the state; the first hundred fall silent."""
    folder, state = tempfile.mkdtemp(prefix="groups-"), tempfile.mkdtemp(prefix="state-")
    films, silent = FILM_GROUPS * 2, 100
    day = F.when(F.col("id") < silent, "2024-01-01").otherwise("2025-01-01").cast("date")
    spark.range(films).select(
        F.concat(F.lit("Film "), "id").alias("title"), F.lit("2020").alias("year"), F.lit(5.0).alias("audience_average_score"),
        F.lit(1).cast("long").alias("total_audience_ratings"), F.lit(1).cast("long").alias("domestic_box_office_gross"),
        day.alias("snapshot_date"), day.cast("timestamp").alias("received_at")).write.parquet(f"{folder}/audience_ratings.parquet")
    jobs.score_move_alerts(spark, folder, state)
    held = spark.read.format("statestore").load(f"{state}/checkpoint")
    assert held.count() <= FILM_GROUPS
    kept = held.select(F.explode("value.groupState.titles").alias("title"))
    assert kept.count() == kept.distinct().count() == films - silent

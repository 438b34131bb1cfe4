"""Archives read in blocks, differences of tables and stored sketches, against plain computations."""

from __future__ import annotations

import json
import os
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedmerge import jobs
from feedmerge.functions.titles import normalise_text
from feedmerge.operators.difference import table_difference
from feedmerge.plans import coverage
from feedmerge.plans.feeds import FilmTables, audience_feed
from feedmerge.plans.schemas import AUDIENCE_FILE
from feedmerge.sources.archive import read_json_archive

FIELDS = AUDIENCE_FILE.fieldNames()


def _archive(text: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="archive-"), "ratings.json")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def _read(spark, path: str, block: int) -> list[tuple]:
    settings = {"spark.sql.files.maxPartitionBytes": str(block), "spark.sql.files.openCostInBytes": "0",
                "spark.sql.files.minPartitionNum": "1"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return [tuple(row) for row in read_json_archive(spark, path, AUDIENCE_FILE).collect()]
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("block", [97, 1000, 1 << 20])
def test_elements_survive_any_block_borders(spark, block):
    # Made-up titles full of what structures JSON.
    pick = random.Random(block)
    parts = ['"', "\\", "}", "{", "[", "]", ",", "\n", '},{"title":"x"', "é", " ", "\\\\\"", "a", "\t", "}}}", '":']
    wanted, texts = [], []
    for i in range(300):
        row = {"title": "".join(pick.choices(parts, k=pick.randint(0, 12))), "year": str(i), "audience_average_score": i / 8,
               "total_audience_ratings": i, "domestic_box_office_gross": None}
        wanted.append(tuple(row[name] for name in FIELDS))
        if i % 3 == 0:
            row["extra"] = {"nested": {"deep": "}"}, "list": [{}, {"a": 1}]}
        if i % 2:
            del row["domestic_box_office_gross"]
        names = pick.sample(list(row), len(row))
        texts.append(json.dumps({name: row[name] for name in names}, ensure_ascii=i % 5 == 0, indent=pick.choice([None, 1])))
    path = _archive(" [\n" + pick.choice([",", " ,\r\n"]).join(texts) + "\n]\n")
    assert sorted(_read(spark, path, block), key=repr) == sorted(wanted, key=repr)


def test_empty_and_broken_archives(spark):
    assert _read(spark, _archive("[]"), 1000) == _read(spark, _archive(" [ \n ] "), 1000) == []
    whole = '[{"title": "a", "year": "1"}, {"title": "b", "year": '
    assert sorted(_read(spark, _archive(whole), 1000), key=repr) == [("a", "1", None, None, None), (None,) * 5]


def test_differences_are_counted_and_mirrored(spark):
    pick = random.Random(2)
    rows = [(pick.choice([None, "a", "A ", "b"]), pick.choice([None, 1, 2]), pick.choice([None, 5, 6, 7])) for _ in range(500)]
    other = [row for i, row in enumerate(rows) if i % 90] + rows[:3] + [("new", None, None)]
    one, two = (spark.createDataFrame(some, "name string, day int, n long") for some in (rows, other))
    counts = [Counter(rows), Counter(other)]
    expected = sorted(((*row, counts[0][row], counts[1][row]) for row in set(rows + other) if counts[0][row] != counts[1][row]), key=repr)
    assert sorted(map(tuple, table_difference(one, two, "day").collect()), key=repr) == expected
    mirrored = table_difference(two, one, "day").collect()
    assert sorted(((*row[:3], row[4], row[3]) for row in mirrored), key=repr) == expected
    assert table_difference(one, one.repartition(3), "day").count() == 0


def test_films_seen_are_close_to_exact_counts(spark, sf001):
    feed = audience_feed(FilmTables(spark, sf001).audience_ratings, keep=("snapshot_date",)).where("year is not null")
    seen = defaultdict(set)
    for row in feed.select("title", "year", F.trunc("snapshot_date", "month").alias("month")).distinct().collect():
        seen[row.month].add((normalise_text(row.title), row.year))
    months = sorted(seen)
    found = {(row.first_month, row.last_month): row.films for row in jobs.films_seen_by_period(spark, sf001).collect()}
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), films in found.items():
        exact = len(set().union(*[seen[month] for month in months if first <= month <= last]))
        assert abs(films - exact) <= max(2, 0.05 * exact)


def test_stored_days_are_not_read_again(spark, tiny):
    root = tempfile.mkdtemp(prefix="summaries-")
    ratings = FilmTables(spark, tiny).audience_ratings
    coverage.add_days(ratings, root, upto="2025-01-31")
    coverage.add_days(ratings, root)
    coverage.add_days(ratings, root)
    days = coverage.daily_summaries(spark, root).groupBy("snapshot_date").count().collect()
    assert len(days) == audience_feed(ratings, keep=("snapshot_date",)).where("year is not null").select("snapshot_date").distinct().count()
    assert {row["count"] for row in days} == {1}

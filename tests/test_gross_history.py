"""The stored gross history: equal to one built at once, and what a run writes."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from feedmerge.plans import gross_history
from feedmerge.plans.feeds import FilmTables
from tests.compare import diff_rows

REPORT = "film_name string, year_of_release int, report_month date, box_office_gross_usd long, received_at timestamp"


def new_root() -> str:
    return tempfile.mkdtemp(prefix="gross-history-")


def at_once(reports):
    return gross_history.gross_versions(gross_history.film_months(reports)).collect()


def report(film, month, gross, day):
    return (film, 2000, month and dt.date(2024, month, 1), gross, day and dt.datetime(2024, 1, 1) + dt.timedelta(day))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_in_steps_equals_one_built_at_once(spark, folder):
    reports = FilmTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).domestic_gross
    root = new_root()
    for until in (dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1), None):
        gross_history.fold_reports(reports, root, until)
    assert diff_rows(gross_history.stored_history(spark, root).collect(), at_once(reports)) == []


def test_reports_in_any_order_give_the_same_history(spark):
    """Months that come late, twice, revised, without a gross, month, time or title."""
    rng = random.Random(7)
    rows = [report(rng.choice(["a", "B ", "b", None]), rng.choice([None, *range(1, 13)]), rng.choice([None, 1, 2, 3]),
                   rng.choice([None, *range(1, 40)])) for _ in range(150)]
    reports, root = spark.createDataFrame(rows, REPORT).coalesce(1), new_root()
    for day in (10, 20, 30):
        until = dt.datetime(2024, 1, 1) + dt.timedelta(day)
        gross_history.fold_reports(reports, root, until)
        arrived = reports.where(F.col("received_at").isNull() | (F.col("received_at") <= F.lit(until)))
        assert diff_rows(gross_history.stored_history(spark, root).collect(), at_once(arrived)) == []


def test_closed_versions_are_written_once(spark):
    first = [report("a", 1, 5, 1), report("a", 2, 6, 2), report("b", 1, 5, 1), report("b", 3, 7, 3), report("c", 1, 1, 1)]
    # a goes on, b repeats a known month and gets one it had skipped, c only repeats.
    later = [report("a", 3, 8, 9), report("a", 1, 5, 9), report("b", 1, 5, 9), report("b", 2, 6, 9), report("c", 1, 1, 9)]
    root = new_root()
    gross_history.fold_reports(spark.createDataFrame(first, REPORT), root)
    reports = spark.createDataFrame(first + later, REPORT)
    gross_history.fold_reports(reports, root)
    written = spark.read.parquet(f"{root}/versions/batch_id=1")
    assert sorted((row.norm_title, row.valid_from.month) for row in written.collect()) == \
        [("a", 2), ("a", 3), ("b", 1), ("b", 2), ("b", 3)]
    assert diff_rows(gross_history.stored_history(spark, root).collect(), at_once(reports)) == []
    gross_history.fold_reports(reports, root)
    assert spark.read.parquet(f"{root}/versions/batch_id=2").count() == 0


def test_a_run_that_stopped_before_its_progress_is_done_again(spark):
    root = new_root()
    gross_history.fold_reports(spark.createDataFrame([report("a", 1, 5, 1)], REPORT), root)
    both = spark.createDataFrame([report("a", 1, 5, 1), report("a", 2, 6, 2)], REPORT)
    half_way = gross_history.gross_versions(gross_history.film_months(both)).select(
        "*", F.lit(dt.date(2024, 2, 1)).alias("last_month"), F.lit(0).cast("long").alias("since"))
    gross_history.write_batch(half_way, root, "versions", 1)
    assert gross_history.stored_history(spark, root).count() == 1
    gross_history.fold_reports(both, root)
    assert diff_rows(gross_history.stored_history(spark, root).collect(), at_once(both)) == []


def test_no_reports_give_an_empty_history(spark):
    root = new_root()
    gross_history.fold_reports(spark.createDataFrame([], REPORT), root)
    assert gross_history.stored_history(spark, root).count() == 0

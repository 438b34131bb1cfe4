"""Incremental refresh, streams, published tables and history: restart and
replay behaviour, and agreement with the batch jobs."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from feedmerge import jobs
from feedmerge.plans import catalog, feeds, history, incremental
from feedmerge.plans.feeds import FilmTables
from feedmerge.sources import storage
from feedmerge.streaming import catalog as stream_catalog
from feedmerge.streaming import counts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_day_by_day_equals_one_batch_and_resumes(spark, tiny):
    t = FilmTables(spark, tiny)
    with_time = feeds.default_feeds(t, keep=("received_at",))
    daily_root = tempfile.mkdtemp(prefix="refresh-daily-")
    daily = incremental.CatalogRefresh(spark, with_time, daily_root)
    days = daily.pending_days()
    stop = days[min(6, len(days) - 1)]
    daily.run(until=stop, days_per_step=1)
    assert daily.last_day() == stop
    daily.compact()
    resumed = incremental.CatalogRefresh(spark, with_time, daily_root)
    assert resumed.pending_days()[0] == stop  # more rows may have come since
    resumed.run(days_per_step=120)
    once_root = tempfile.mkdtemp(prefix="refresh-once-")
    once = incremental.CatalogRefresh(spark, with_time, once_root)
    once.run(days_per_step=10_000)
    assert rows(resumed.catalog()) == rows(once.catalog())
    # Re-applying a finished day changes nothing, before or after another compaction.
    before = rows(resumed.catalog())
    resumed.step([days[0]])
    assert rows(resumed.catalog()) == before
    resumed.compact()
    assert rows(resumed.catalog()) == before


def test_streaming_catalog_in_small_batches_equals_one_batch(spark, tiny):
    """Tables landed as several files each, streamed one file per trigger, give the one-batch result."""
    landed = tempfile.mkdtemp(prefix="landed-")
    t = FilmTables(spark, tiny)
    for name in ["critic_scores", "audience_ratings", "domestic_gross", "international_gross", "film_financials"]:
        t.table(name).repartition(3).write.parquet(f"{landed}/{name}.parquet")
    small = tempfile.mkdtemp(prefix="stream-small-")
    whole = tempfile.mkdtemp(prefix="stream-whole-")
    stream_catalog.run_streaming_catalog(spark, landed, small, max_files_per_trigger=1).awaitTermination()
    stream_catalog.run_streaming_catalog(spark, tiny, whole).awaitTermination()
    batches = spark.read.parquet(f"{small}/state").select("batch_id").distinct().count()
    assert batches >= 3
    assert rows(stream_catalog.streamed_catalog(spark, small)) == rows(stream_catalog.streamed_catalog(spark, whole))


def test_streaming_catalog_restart_reads_nothing_twice(spark, tiny):
    root = tempfile.mkdtemp(prefix="stream-catalog-")
    stream_catalog.run_streaming_catalog(spark, tiny, root).awaitTermination()
    first = rows(stream_catalog.streamed_catalog(spark, root))
    late = {r["table_name"]: r["late_rows"] for r in stream_catalog.late_row_counts(spark, root).collect()}
    stream_catalog.compact_state(spark, root)
    assert rows(stream_catalog.streamed_catalog(spark, root)) == first
    stream_catalog.run_streaming_catalog(spark, tiny, root).awaitTermination()
    assert rows(stream_catalog.streamed_catalog(spark, root)) == first
    stream_catalog.compact_state(spark, root)
    assert rows(stream_catalog.streamed_catalog(spark, root)) == first
    assert {r["table_name"]: r["late_rows"] for r in stream_catalog.late_row_counts(spark, root).collect()} == late
    assert late


def test_counters_restart(spark, tiny):
    root = tempfile.mkdtemp(prefix="stream-counts-")
    counts.run_feed_rows_per_day(spark, tiny, root).awaitTermination()
    first = rows(counts.feed_rows_per_day(spark, root))
    counts.run_feed_rows_per_day(spark, tiny, root).awaitTermination()
    assert rows(counts.feed_rows_per_day(spark, root)) == first
    total = sum(r[2] for r in first)
    t = FilmTables(spark, tiny)
    assert total == sum(t.table(n).count() for n in ["critic_scores", "audience_ratings", "domestic_gross",
                                                     "international_gross", "film_financials"])


def test_publish_round_trip_and_replace(spark, tiny):
    first = jobs.publish_catalog(spark, tiny)
    expected = rows(catalog.unified_catalog(FilmTables(spark, tiny)))
    assert rows(first) == expected
    again = jobs.publish_catalog(spark, tiny)
    assert rows(spark.table("film_catalog")) == expected == rows(again)


def test_history_current_versions_equal_corrected_catalogue(spark, sf001):
    t = FilmTables(spark, sf001)
    versions = history.catalog_history(t)
    current = versions.where("is_current").drop("norm_title", "valid_from", "valid_to", "is_current")
    corrected = catalog.corrected_catalog(t)
    assert rows(current.select(*corrected.columns)) == rows(corrected)
    overlaps = versions.alias("a").join(versions.alias("b"), ["norm_title", "year"]) \
        .where((F.col("a.valid_from") < F.col("b.valid_from")) & (F.col("a.valid_to") > F.col("b.valid_from"))
               | (F.col("a.valid_from") == F.col("b.valid_from")) & (F.col("a.title") != F.col("b.title")))
    assert overlaps.count() == 0


class WithoutCorrections(FilmTables):
    @property
    def corrections(self):
        return self.table("corrections").where(F.lit(False))


def test_history_at_a_day_equals_the_point_in_time_catalogue(spark, tiny):
    """Without corrections, the version valid on a day is the catalogue as of that day's end."""
    from feedmerge.plans import timeline

    t = WithoutCorrections(spark, tiny)
    day = dt.date(2025, 6, 30)
    cutoff = dt.datetime(2025, 6, 30, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    versions = history.catalog_history(t).where(
        (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
    assert rows(versions.select(*catalog.CATALOG_COLUMNS)) == rows(timeline.as_of_catalog(t, cutoff))


def test_storage_folders_are_fresh(spark):
    a = storage.new_run_dir(spark, "x")
    b = storage.new_run_dir(spark, "x")
    assert a != b and a.startswith(storage.shared_dir(spark).rstrip("/"))


def test_rows_that_arrive_later_on_a_recorded_day_are_folded_in(spark):
    import datetime as dt

    def feed(*films):
        found = [(title, 2001, dt.datetime(2025, 3, 1, hour)) for title, hour in films]
        return [(0, spark.createDataFrame(found, "title string, year int, received_at timestamp"))]

    root = tempfile.mkdtemp(prefix="refresh-same-day-")
    incremental.CatalogRefresh(spark, feed(("A", 9)), root).run()
    incremental.CatalogRefresh(spark, feed(("A", 9)), root).compact()
    refresh = incremental.CatalogRefresh(spark, feed(("A", 9), ("B", 18)), root)
    refresh.run()
    assert [row["title"] for row in refresh.catalog().collect()] == ["A", "B"]


def test_late_rows_without_a_key_are_counted(spark, sf001):
    from feedmerge.streaming.catalog import LATE_AFTER_DAYS, late_flag

    root = tempfile.mkdtemp(prefix="late-")
    stream_catalog.run_streaming_catalog(spark, sf001, root).awaitTermination()
    counted = {r["table_name"]: r["late_rows"] for r in stream_catalog.late_row_counts(spark, root).collect()}
    ratings = FilmTables(spark, sf001).audience_ratings
    assert counted["audience_ratings"] == ratings.where(late_flag(F.col("snapshot_date"), LATE_AFTER_DAYS)).count()

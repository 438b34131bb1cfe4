"""Streaming counters over the feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.functions.casts import parse_int_text
from feedmerge.functions.dates import MICROS_PER_DAY, utc_date, utc_midnight_micros
from feedmerge.functions.titles import normalise_title
from feedmerge.plans.schemas import FEED_TABLES, TABLE_SCHEMAS
from feedmerge.streaming.ledger import newest_batch, read_batches, shuffles_sized_for, write_batch
from feedmerge.streaming.sources import stream_table

DAY_COUNTS = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("day", T.DateType()),
                           T.StructField("rows", T.LongType())])


def run_feed_rows_per_day(spark: SparkSession, folder: str, root: str, available_now: bool = True):
    """Rows arriving per feed table and UTC day, as a running streaming aggregation.

    The counts live in Spark's checkpointed state store (one entry per table
    and day, so state grows with the calendar, not with the data); every
    trigger hands the complete, small result to the sink, which stores it as
    that batch's version.
    """
    root = root.rstrip("/")
    streams = [stream_table(spark, folder, name, TABLE_SCHEMAS[name])
               .select(F.lit(name).alias("table_name"), utc_date("received_at").alias("day"))
               for name in FEED_TABLES]
    arrivals = streams[0]
    for s in streams[1:]:
        arrivals = arrivals.unionByName(s)
    counts = arrivals.groupBy("table_name", "day").agg(F.count("*").alias("rows"))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, "day_counts", batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(store) \
        .option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def feed_rows_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The sink table: the counts of the newest batch."""
    return newest_batch(read_batches(spark, root.rstrip("/"), "day_counts", DAY_COUNTS))


SNAPSHOT_PARTIALS = T.StructType([
    T.StructField("snapshot_date", T.DateType()), T.StructField("rows", T.LongType()),
    T.StructField("score_sum", T.DoubleType()), T.StructField("score_n", T.LongType()),
    T.StructField("late_rows", T.LongType()),
])
SNAPSHOT_FILMS = T.StructType([
    T.StructField("snapshot_date", T.DateType()), T.StructField("norm_title", T.StringType()),
    T.StructField("year", T.IntegerType()),
])


def run_audience_snapshots(spark: SparkSession, folder: str, root: str, late_after_days: int = 30,
                           available_now: bool = True):
    """Per-snapshot audience aggregates from the audience stream, late rows dropped and counted.

    A row is late when it arrives more than ``late_after_days`` days after
    00:00 UTC of its snapshot date.  Each batch stores its partial sums and
    its distinct films per snapshot; the result adds the partials up and
    counts distinct films over all batches, so nothing is recomputed from raw
    rows and every batch counts once.
    """
    root = root.rstrip("/")
    rows = stream_table(spark, folder, "audience_ratings", TABLE_SCHEMAS["audience_ratings"])
    limit = utc_midnight_micros("snapshot_date") + F.lit(late_after_days * MICROS_PER_DAY)
    rows = rows.withColumn("is_late", F.unix_micros("received_at") > limit)

    def store(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(~F.col("is_late"))
        partial = batch.groupBy("snapshot_date").agg(
            F.count(F.when(~F.col("is_late"), 1)).alias("rows"),
            F.sum(F.when(~F.col("is_late"), F.col("audience_average_score"))).alias("score_sum"),
            F.count(F.when(~F.col("is_late"), F.col("audience_average_score"))).alias("score_n"),
            F.count(F.when(F.col("is_late"), 1)).alias("late_rows"))
        films = kept.where(F.col("title").isNotNull() & F.col("year").isNotNull()).select(
            "snapshot_date", normalise_title("title").alias("norm_title"),
            parse_int_text("year").alias("year")).distinct()
        write_batch(partial, root, "partials", batch_id)
        with shuffles_sized_for(batch):
            write_batch(films, root, "films", batch_id)

    writer = rows.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def audience_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One row per snapshot date with kept rows: rows, films, mean score, late rows."""
    root = root.rstrip("/")
    partials = read_batches(spark, root, "partials", SNAPSHOT_PARTIALS).groupBy("snapshot_date").agg(
        F.sum("rows").alias("rows"), F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n"),
        F.sum("late_rows").alias("late_rows"))
    films = read_batches(spark, root, "films", SNAPSHOT_FILMS).drop("batch_id").distinct() \
        .groupBy("snapshot_date").agg(F.count("*").alias("films"))
    joined = partials.where(F.col("rows") > 0).join(films, "snapshot_date", "left")
    return joined.select("snapshot_date", F.col("rows").cast("long").alias("rows"),
                         F.coalesce("films", F.lit(0)).cast("long").alias("films"),
                         F.try_divide(F.col("score_sum"), F.col("score_n")).alias("avg_score"),
                         F.col("late_rows").cast("long").alias("late_rows"))

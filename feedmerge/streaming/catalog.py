"""The catalogue maintained from the three feeds read as streams.

Rows arriving more than ``late_after_days`` after the period they describe
are dropped and counted per feed as a side output.  Each micro-batch reduces
its kept rows to the per-feed "newest value" state of
:mod:`feedmerge.plans.incremental` and appends that delta to the stored
state.  Because folding states is associative and idempotent, the stored
catalogue is the merge of all deltas resolved by feed priority, which equals
the incremental refresh over the kept rows; a batch never rewrites what
earlier batches stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.functions.dates import MICROS_PER_DAY, period_from_file_name, utc_midnight_micros
from feedmerge.operators.merge import stack_feeds
from feedmerge.plans.catalog import order_catalog
from feedmerge.plans.feeds import audience_feed, critic_feed, domestic_part, financials_part, international_part
from feedmerge.plans.incremental import merge_states, stacked_to_state, state_to_catalog
from feedmerge.plans.schemas import (
    AUDIENCE_PRIORITY,
    AUDIENCE_TABLE,
    BOX_OFFICE_PRIORITY,
    CATALOG_COLUMNS,
    CRITIC_PRIORITY,
    CRITIC_TABLE,
    FINANCIALS_TABLE,
    GROSS_TABLE,
    MODEL,
)
from feedmerge.streaming.ledger import read_batches, shuffles_sized_for, write_batch
from feedmerge.streaming.sources import stream_table

LATE_AFTER_DAYS = 60
# The columns without which a feed drops a row.
KEY_COLUMNS = {"critic_scores": [("movie_title", "string"), ("release_year", "int")],
               "audience_ratings": [("title", "string"), ("year", "string")]}


def late_flag(period: Column | None, days: int) -> Column:
    """True when ``received_at`` is more than ``days`` days after 00:00 UTC of ``period``."""
    if period is None:
        return F.lit(False)
    limit = utc_midnight_micros(period) + F.lit(days * MICROS_PER_DAY)
    return F.coalesce(F.unix_micros("received_at") > limit, F.lit(False))


def _feed_streams(spark: SparkSession, folder: str, late_after_days: int,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The five feed tables as one stream of model rows with priority, arrival, table and lateness."""
    parts = [
        ("critic_scores", CRITIC_PRIORITY, critic_feed,
         stream_table(spark, folder, "critic_scores", CRITIC_TABLE, max_files_per_trigger), period_from_file_name("file_name")),
        ("audience_ratings", AUDIENCE_PRIORITY, audience_feed,
         stream_table(spark, folder, "audience_ratings", AUDIENCE_TABLE, max_files_per_trigger), F.col("snapshot_date")),
        ("domestic_gross", BOX_OFFICE_PRIORITY, domestic_part,
         stream_table(spark, folder, "domestic_gross", GROSS_TABLE, max_files_per_trigger), F.col("report_month")),
        ("international_gross", BOX_OFFICE_PRIORITY, international_part,
         stream_table(spark, folder, "international_gross", GROSS_TABLE, max_files_per_trigger), F.col("report_month")),
        ("film_financials", BOX_OFFICE_PRIORITY, financials_part,
         stream_table(spark, folder, "film_financials", FINANCIALS_TABLE, max_files_per_trigger), None),
    ]
    feeds = []
    for name, priority, conform, stream, period in parts:
        flagged = stream.withColumn("is_late", late_flag(period, late_after_days)) \
            .withColumn("table_name", F.lit(name))
        # Late rows stay in the stream with their flag so they can be counted.  They never reach the
        # state, so a missing key is filled in: the feed would drop the row before it is counted.
        for key, kind in KEY_COLUMNS.get(name, []):
            flagged = flagged.withColumn(key, F.when(F.col("is_late"), F.coalesce(key, F.lit("0").cast(kind))).otherwise(F.col(key)))
        feeds.append((priority, conform(flagged, keep=("received_at", "is_late", "table_name"))))
    return stack_feeds(feeds, MODEL, keep=("received_at", "is_late", "table_name"))


STATE = "state"
LATE = "late_rows"
LATE_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


def run_streaming_catalog(spark: SparkSession, folder: str, root: str,
                          late_after_days: int = LATE_AFTER_DAYS, available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    """Start (or resume) the stream; with ``available_now`` it stops once the input is consumed.

    ``max_files_per_trigger`` bounds each micro-batch, so a backlog is folded
    in pieces of known size rather than in one batch.
    """
    root = root.rstrip("/")
    rows = _feed_streams(spark, folder, late_after_days, max_files_per_trigger)

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.where("is_late").groupBy("table_name").agg(F.count("*").alias("rows")), root, LATE, batch_id)
        with shuffles_sized_for(batch):
            write_batch(stacked_to_state(batch.where(~F.col("is_late"))), root, STATE, batch_id)
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(fold).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _states(spark: SparkSession, root: str) -> DataFrame:
    from feedmerge.plans.incremental import KEYS, STATE_VALUES

    stamped = T.StructType([T.StructField("t", T.LongType())])
    fields = [T.StructField(k, t) for k, t in zip(KEYS, [T.StringType(), T.IntegerType(), T.IntegerType()])]
    for c in STATE_VALUES:
        value_type = MODEL[c].dataType
        fields.append(T.StructField(c, T.StructType(stamped.fields + [T.StructField("v", value_type)])))
    return read_batches(spark, root, STATE, T.StructType(fields))


SNAPSHOT = "snapshot"


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """The newest compacted snapshot merged with the deltas of later batches."""
    root = root.rstrip("/")
    deltas = _states(spark, root)
    snapshots = read_batches(spark, root, SNAPSHOT, deltas.drop("batch_id").schema)
    covered = snapshots.agg(F.max("batch_id")).first()[0]
    if covered is None:
        return merge_states(deltas.drop("batch_id"))
    base = snapshots.where(F.col("batch_id") == covered).drop("batch_id")
    return merge_states(base, deltas.where(F.col("batch_id") > covered).drop("batch_id"))


def compact_state(spark: SparkSession, root: str) -> None:
    """Fold every stored delta into one snapshot, recorded under the last batch id it covers.

    Readers then merge the snapshot with newer deltas only; the deltas
    themselves are kept, so compaction can run while the stream runs.
    """
    root = root.rstrip("/")
    upto = _states(spark, root).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return
    deltas = _states(spark, root)
    snapshots = read_batches(spark, root, SNAPSHOT, deltas.drop("batch_id").schema)
    covered = snapshots.agg(F.max("batch_id")).first()[0]
    if covered is not None and covered >= upto:
        return
    base = snapshots.where(F.col("batch_id") == covered).drop("batch_id") if covered is not None else None
    newer = deltas.where((F.col("batch_id") <= upto) & (F.col("batch_id") > (covered if covered is not None else -1)))
    parts = ([base] if base is not None else []) + [newer.drop("batch_id")]
    write_batch(merge_states(*parts), root, SNAPSHOT, upto)


def streamed_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The stored catalogue: the state (snapshot plus later deltas) resolved by feed priority."""
    state = current_state(spark, root)
    priorities = [CRITIC_PRIORITY, AUDIENCE_PRIORITY, BOX_OFFICE_PRIORITY]
    return order_catalog(state_to_catalog(state, priorities).select(*CATALOG_COLUMNS))


def late_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Dropped late rows per feed table over all batches (the side output)."""
    late = read_batches(spark, root.rstrip("/"), LATE, LATE_SCHEMA)
    return late.groupBy("table_name").agg(F.sum("rows").alias("late_rows"))



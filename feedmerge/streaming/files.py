"""Delivered files loaded as they arrive, each file exactly once.

``feed_files`` is read as a stream.  Every micro-batch parses its files with
the batch parsers of :mod:`feedmerge.plans.ingest` and appends the rows to
three landing tables (critic, audience, box office) under the batch's id.
Files whose ``file_id`` occurs again in the batch or in a previous one are skipped, so a
file is never loaded twice even when the source replays input after a
restart; the same file delivered again under a new ``file_id`` loads again.
Batches follow the order in which files arrive; inside a batch the rows
are not sorted, since no landing table depends on their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.operators.stacking import union_by_name
from feedmerge.plans.ingest import BOX_OFFICE_LANDING, ingest_audience_files, ingest_box_office_files, ingest_critic_files
from feedmerge.plans.schemas import AUDIENCE_FILE, CRITIC_FILE, FEED_FILES_TABLE
from feedmerge.streaming.ledger import read_batches, write_batch
from feedmerge.streaming.sources import stream_table

LANDING = {
    "critic": T.StructType([T.StructField("file_id", T.LongType())] + CRITIC_FILE.fields),
    "audience": T.StructType([T.StructField("file_id", T.LongType())] + AUDIENCE_FILE.fields),
    "box_office": BOX_OFFICE_LANDING,
}
LOADED = T.StructType([T.StructField("file_id", T.LongType())])


def run_file_ingest(spark: SparkSession, folder: str, root: str, available_now: bool = True):
    """Start (or resume) loading ``feed_files`` into the landing tables under ``root``."""
    root = root.rstrip("/")
    files = stream_table(spark, folder, "feed_files", FEED_FILES_TABLE)

    def land(batch: DataFrame, batch_id: int) -> None:
        done = read_batches(spark, root, "loaded", LOADED).select("file_id")
        fresh = batch.dropDuplicates(["file_id"]).join(done, "file_id", "left_anti").persist()
        write_batch(ingest_critic_files(fresh), root, "critic", batch_id)
        write_batch(ingest_audience_files(fresh), root, "audience", batch_id)
        write_batch(ingest_box_office_files(fresh), root, "box_office", batch_id)
        write_batch(fresh.select("file_id"), root, "loaded", batch_id)
        fresh.unpersist()

    writer = files.writeStream.foreachBatch(land).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """The three landing tables as one table with common column names."""
    root = root.rstrip("/")
    critic = read_batches(spark, root, "critic", LANDING["critic"]).select(
        "file_id", F.lit("critic").alias("feed"), F.col("movie_title").alias("title"),
        F.col("release_year").alias("year"), "critic_score_percentage", "top_critic_score",
        "total_critic_reviews_counted")
    audience = read_batches(spark, root, "audience", LANDING["audience"]).select(
        "file_id", F.lit("audience").alias("feed"), "title", F.col("year").alias("year_text"),
        "audience_average_score", "total_audience_ratings", "domestic_box_office_gross")
    box = read_batches(spark, root, "box_office", LANDING["box_office"]).select(
        "file_id", "feed", F.col("film_name").alias("title"), F.col("year_of_release").alias("year"),
        "box_office_gross_usd", "production_budget_usd", "marketing_spend_usd")
    out = union_by_name([critic, audience, box])
    columns = [("file_id", "bigint"), ("feed", "string"), ("title", "string"), ("year", "int"),
               ("year_text", "string"), ("critic_score_percentage", "double"), ("top_critic_score", "double"),
               ("total_critic_reviews_counted", "bigint"), ("audience_average_score", "double"),
               ("total_audience_ratings", "bigint"), ("domestic_box_office_gross", "bigint"),
               ("box_office_gross_usd", "bigint"), ("production_budget_usd", "bigint"),
               ("marketing_spend_usd", "bigint")]
    return out.select(*[F.col(n).cast(t).alias(n) for n, t in columns])

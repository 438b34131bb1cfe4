"""How many films the audience feed covered in any period, from stored daily sketches.

Each snapshot day is summarised once, as a sketch of its distinct films.
Sketches of any days combine into that of their union, so questions about a
period never go back to the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.functions.titles import normalise_title
from feedmerge.plans.feeds import audience_feed
from feedmerge.streaming.ledger import read_batches, write_batch

#: Bits that choose a sketch's register: a standard error of 0.6 %, in 16 kB at most.
REGISTER_BITS = 15
SUMMARIES = T.StructType([T.StructField("snapshot_date", T.DateType()), T.StructField("films", T.BinaryType())])


def daily_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The stored summaries: ``snapshot_date`` and the sketch ``films``."""
    return read_batches(spark, root, "days", SUMMARIES).drop("batch_id")


def add_days(ratings: DataFrame, root: str, upto: str | None = None) -> None:
    """Summarise the snapshot days of ``ratings`` after the last stored one, and by ``upto`` if given.

    The last stored day is pushed down to the scan, so earlier days are not read again.
    """
    spark = ratings.sparkSession
    last, step = read_batches(spark, root, "days", SUMMARIES).agg(F.max("snapshot_date"), F.max("batch_id")).first()
    if last is not None:
        ratings = ratings.where(F.col("snapshot_date") > F.lit(last))
    if upto is not None:
        ratings = ratings.where(F.col("snapshot_date") <= F.lit(upto).cast("date"))
    films = audience_feed(ratings, keep=("snapshot_date",)).where(F.col("year").isNotNull())
    # Both parts have a length or a fixed form, so different films never share a text.
    film = F.concat_ws(" ", F.col("year").cast("string"), normalise_title("title"))
    write_batch(films.groupBy("snapshot_date").agg(F.hll_sketch_agg(film, REGISTER_BITS).alias("films")),
                root, "days", 0 if step is None else step + 1)


def films_seen_by_period(summaries: DataFrame) -> DataFrame:
    """``first_month, last_month, films`` for every pair of months that have summaries."""
    months = summaries.groupBy(F.trunc("snapshot_date", "month").alias("month")).agg(F.hll_union_agg("films").alias("films"))
    # The months are few, so each can carry the list of all.
    every = F.collect_list("month").over(Window.partitionBy())
    known = months.select("month", "films", F.array_sort(every).alias("months"))
    begins = known.withColumn("first_month", F.explode(F.filter("months", lambda m: m <= F.col("month"))))
    periods = begins.withColumn("last_month", F.explode(F.filter("months", lambda m: m >= F.col("month"))))
    return periods.groupBy("first_month", "last_month").agg(F.hll_sketch_estimate(F.hll_union_agg("films")).alias("films"))

"""A stored type-2 history of each film's reported domestic gross.

The history is a table of versions that only grows.  A run takes the reports
received since the last one.  A film's later months continue its open version,
which is all that needs to be read of it: versions that the new months close
are added, with the version now open, and closed ones stay as they were
written.  Only a report about a month already passed can change closed versions;
that film's versions are built again from all its reports and replace the
earlier ones from that run on.

Each run is one batch.  It counts once its progress is recorded, so a run that
stops half-way is simply done again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.functions.titles import normalise_title
from feedmerge.operators.stacking import union_by_name
from feedmerge.plans.catalog import NORM_TITLE
from feedmerge.streaming.ledger import read_batches, write_batch

FILM = [NORM_TITLE, "year"]
MONTH = [*FILM, "report_month", "gross"]
VERSION = [*FILM, "valid_from", "valid_to", "gross", "is_current"]
#: ``last_month`` is the newest month of the film, ``since`` the batch from which its versions count.
STORED = T.StructType([
    T.StructField(NORM_TITLE, T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType()),
    T.StructField("gross", T.LongType()), T.StructField("is_current", T.BooleanType()),
    T.StructField("last_month", T.DateType()), T.StructField("since", T.LongType())])
PROGRESS = T.StructType([T.StructField("upto", T.TimestampType())])


def film_months(reports: DataFrame) -> DataFrame:
    """The largest gross reported per film and month; months without one are skipped."""
    film = normalise_title("film_name").alias(NORM_TITLE), F.col("year_of_release").alias("year")
    return reports.where(F.col("box_office_gross_usd").isNotNull()).groupBy(*film, "report_month").agg(
        F.max("box_office_gross_usd").alias("gross"))


def gross_versions(months: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Versions of a film's months: one opens at its first month and wherever the gross changes.

    ``keep`` names further columns to carry along.
    """
    by_month = Window.partitionBy(*FILM).orderBy("report_month")
    opened = months.withColumn("prev", F.lag("gross").over(by_month)).where(
        F.col("prev").isNull() | (F.col("prev") != F.col("gross")))
    return opened.withColumn("valid_to", F.lead("report_month").over(by_month)).select(
        *FILM, F.col("report_month").alias("valid_from"), "valid_to", "gross",
        F.col("valid_to").isNull().alias("is_current"), *keep)


def _stored(spark: SparkSession, root: str) -> tuple[DataFrame, int, datetime | None]:
    """The versions that count, the last finished batch (-1: none) and the moment up to which reports are folded in."""
    progress = read_batches(spark, root, "progress", PROGRESS).agg(F.max("batch_id"), F.max("upto")).first()
    done = -1 if progress[0] is None else progress[0]
    film = Window.partitionBy(*FILM)
    rows = read_batches(spark, root, "versions", STORED).where(F.col("batch_id") <= done) \
        .withColumn("newest", F.max("batch_id").over(film)).withColumn("from_batch", F.max("since").over(film))
    valid = F.when(F.col("is_current"), F.col("batch_id") == F.col("newest")).otherwise(F.col("batch_id") >= F.col("from_batch"))
    return rows.where(valid), done, progress[1]


def stored_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per version of each film's gross, as stored under ``root``."""
    return _stored(spark, root)[0].select(*VERSION)


def fold_reports(reports: DataFrame, root: str, until: datetime | None = None) -> None:
    """Fold the ``domestic_gross`` rows received since the last run, up to ``until``, into the history under ``root``.

    Rows of the last recorded moment, and rows without a time, are looked at
    again, in case more of them came; those already known change nothing.
    """
    spark = reports.sparkSession
    stored, done, upto = _stored(spark, root)
    undated = F.col("received_at").isNull()
    arrived = reports if until is None else reports.where(undated | (F.col("received_at") <= F.lit(until)))
    new = film_months(arrived if upto is None else arrived.where(undated | (F.col("received_at") >= F.lit(upto))))

    known = stored.select(F.col(NORM_TITLE).alias("film"), F.col("year").alias("film_year"), "valid_from", "valid_to",
                          F.col("gross").alias("known_gross"), "is_current", "last_month", "since")
    same_film = F.col(NORM_TITLE).eqNullSafe(F.col("film")) & F.col("year").eqNullSafe(F.col("film_year"))
    within = F.col("report_month").eqNullSafe(F.col("valid_from")) | (F.col("report_month") > F.col("valid_from")) & F.when(
        F.col("is_current"), F.col("report_month") <= F.col("last_month")).otherwise(F.col("report_month") < F.col("valid_to"))
    new = new.join(known, same_film & within & (F.col("gross") == F.col("known_gross")), "left_anti")

    has_history = F.col("since").isNotNull()
    late = has_history & F.coalesce(F.col("report_month") <= F.col("last_month"), F.lit(True))
    new = new.join(known.where("is_current"), same_film, "left").withColumn(
        "rebuild", F.max(late).over(Window.partitionBy(*FILM)))

    this = F.lit(done + 1).cast("long")
    onward = new.where(~F.col("rebuild"))
    opened = onward.where(has_history).select(*FILM, F.col("valid_from").alias("report_month"),
                                              F.col("known_gross").alias("gross"), "since").distinct()
    onward = onward.select(*MONTH, F.coalesce("since", this).alias("since"))
    films = new.where("rebuild").select(F.col(NORM_TITLE).alias("film"), F.col("year").alias("film_year")).distinct()
    rebuilt = film_months(arrived).join(films, same_film, "left_semi").select(*MONTH, this.alias("since"))
    months = union_by_name([opened, onward, rebuilt]).withColumn(
        "last_month", F.max("report_month").over(Window.partitionBy(*FILM)))
    write_batch(gross_versions(months, keep=("last_month", "since")), root, "versions", done + 1)
    write_batch(arrived.agg(F.max("received_at").alias("upto")), root, "progress", done + 1)

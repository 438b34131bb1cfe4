"""Exactly-once micro-batch outputs without a transactional table format.

Each micro-batch writes its output to ``<root>/<name>/batch_id=<id>/attempt=<stamp>``;
a replay of the same batch writes a new attempt.  Reading keeps, per batch
id, only the newest complete attempt, so a batch is counted once whatever
happened to earlier attempts.  Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager
from typing import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Partitions of a shuffle for each partition that a batch is read in.
SPREAD = 4


@contextmanager
def shuffles_sized_for(*inputs: DataFrame) -> Iterator[None]:
    """Shuffles with partitions in proportion to the input, such as a micro-batch.

    A stream keeps the number of partitions it started with, so those of a
    large batch, such as a backlog, would outgrow a task's memory.
    """
    conf, name = inputs[0].sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, max(int(before), SPREAD * sum(rows.rdd.getNumPartitions() for rows in inputs)))
    try:
        yield
    finally:
        conf.set(name, before)


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{root}/{name}/batch_id={batch_id}/attempt={attempt}")


def read_batches(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """All batches of output ``name``, newest attempt of each, with ``batch_id``."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType()),
                                         T.StructField("attempt", T.StringType())])
    try:
        rows = spark.read.schema(full).parquet(f"{root}/{name}")
    except Exception as err:  # no batch has written this output yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
        raise
    newest = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    # One row a batch.  A shuffle by batch instead would put each batch into a single task.
    return rows.join(F.broadcast(newest), ["batch_id", "attempt"]).drop("attempt")


def newest_batch(df: DataFrame) -> DataFrame:
    """The rows of the highest batch id only (for outputs that restate everything)."""
    top = df.agg(F.max("batch_id").alias("batch_id"))
    return df.join(F.broadcast(top), "batch_id").drop("batch_id")

"""Micro-batches of streams: a large one is shuffled into more partitions than a small one."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from feedmerge import jobs
from feedmerge.plans.feeds import FilmTables
from feedmerge.streaming.ledger import newest_batch, read_batches, write_batch
from feedmerge.streaming.watermarked import PAIRS, score_pairs


def rounded(df):
    """Sums of floats depend on the order of their rows."""
    return df.select([F.round(name, 9).alias(name) if kind == "double" else name for name, kind in df.dtypes])


@pytest.mark.parametrize("name, output", [("streaming_catalog", "state"), ("audience_snapshot_stream", "films")])
def test_shuffles_of_a_batch_grow_with_its_input(spark, tiny, name, output):
    landed, state = tempfile.mkdtemp(prefix="many-files-"), tempfile.mkdtemp(prefix="state-")
    for table in ("critic_scores", "audience_ratings", "domestic_gross", "international_gross", "film_financials"):
        files = 12 if table == "audience_ratings" else 1
        FilmTables(spark, tiny).table(table).repartition(files).write.parquet(f"{landed}/{table}.parquet")
    # Each file is read by a task of its own, and partitions stay apart however small they are.
    settings = {"spark.sql.files.maxPartitionBytes": "64k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {setting: spark.conf.get(setting) for setting in settings}
    try:
        for setting, value in settings.items():
            spark.conf.set(setting, value)
        found = getattr(jobs, name)(spark, landed, state)
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)
    written = glob.glob(f"{state}/{output}/batch_id=0/*/part-*.parquet")
    assert len(written) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rounded(found).exceptAll(rounded(getattr(jobs, name)(spark, tiny))).count() == 0


def test_the_rows_of_one_batch_are_read_by_many_tasks(spark):
    root = tempfile.mkdtemp(prefix="ledger-")
    rows = spark.range(4000).repartition(8)
    write_batch(spark.range(7), root, "ids", 0)
    for _ in range(2):  # the second attempt replaces the first
        write_batch(rows, root, "ids", 1)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.openCostInBytes": "64m"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)  # no table counts as small, and each file is read on its own
        for found in (read_batches(spark, root, "ids", rows.schema).where("batch_id = 1"),
                      newest_batch(read_batches(spark, root, "ids", rows.schema))):
            held = found.groupBy(F.spark_partition_id()).count().collect()
            assert sum(row["count"] for row in held) == 4000 and len(held) > 2
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_the_stored_pairs_of_a_large_batch_are_read_by_many_tasks(spark):
    root = tempfile.mkdtemp(prefix="pairs-")
    pairs = spark.range(4000).select(*[F.lit(None).cast(field.dataType).alias(field.name) for field in PAIRS if field.name != "year"],
                                     F.col("id").cast("int").alias("year")).repartition(8)
    write_batch(pairs, root, "pairs", 0)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.openCostInBytes": "64m"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        held = score_pairs(spark, root).groupBy(F.spark_partition_id()).count().collect()
        assert sum(row["count"] for row in held) == 4000 and len(held) > 2
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_the_state_of_a_stream_is_spread_by_the_size_of_its_tables(spark, tiny):
    landed, state = tempfile.mkdtemp(prefix="many-files-"), tempfile.mkdtemp(prefix="state-")
    for table in ("critic_scores", "audience_ratings"):
        FilmTables(spark, tiny).table(table).repartition(3).write.parquet(f"{landed}/{table}.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")  # each file is read by a task of its own
        found = jobs.critic_audience_stream_pairs(spark, landed, state)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    stores = [path for path in glob.glob(f"{state}/checkpoint/state/0/*") if path.rsplit("/")[-1].isdigit()]
    assert len(stores) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert found.exceptAll(jobs.critic_audience_stream_pairs(spark, tiny)).count() == 0

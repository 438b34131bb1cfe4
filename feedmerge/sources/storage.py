"""Where jobs keep what they store: the cluster's shared checkpoint folder.

Published tables, incremental state and stream checkpoints live under the
folder the session names in ``spark.checkpoint.dir``, which on a cluster is
shared storage every executor can reach.  A local session without that
setting gets a fresh temporary folder; a cluster session without it is an
error, because a machine-local folder would lose data with its executor.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up first for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="feedmerge-")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs that store data")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark).rstrip('/')}/feedmerge/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def publish_table(df: DataFrame, spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet version of table ``name`` and return it as read back.

    Each call writes a fresh version folder, so nothing earlier is deleted
    and readers of an older version are not disturbed; the SQL view ``name``
    is then pointed at the new version, which replaces the table's content
    for every query that follows.
    """
    path = location or new_run_dir(spark, f"tables/{name}")
    df.write.mode("errorifexists").parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    stored.createOrReplaceTempView(name)
    return stored


def _summary(df: DataFrame) -> list[Column]:
    """Row count and a sum of row hashes: equal for equal rows in any order."""
    return [F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("hashes")]


def publish_checked(df: DataFrame, spark: SparkSession, name: str, key: list[str], location: str | None = None) -> DataFrame:
    """Publish ``df`` and fail unless the stored table holds exactly its rows, each ``key`` once.

    Rows are counted and hashed while they are written, so the plan that
    produces them runs once.  NULL key parts compare equal.
    """
    written = Observation()
    stored = publish_table(df.observe(written, *_summary(df)), spark, name, location)
    found = stored.agg(*_summary(stored)).first().asDict()
    if found != written.get:
        raise RuntimeError(f"table {name} was written as {written.get} but reads as {found}")
    repeated = stored.groupBy(*key).count().where(F.col("count") > 1)
    if repeated.limit(1).count():
        raise RuntimeError(f"published table repeats a key: {repeated.limit(5).collect()}")
    return stored


def store_once(df: DataFrame, spark: SparkSession, name: str, key: list[str], location: str) -> DataFrame:
    """Store ``df`` as the Parquet table at ``location``, which any later session reads with ``spark.read.parquet``.

    A location that already holds exactly these rows stays as it is, so a
    rerun on the same input changes nothing.  One that holds anything else is
    refused: nothing at a given path is ever deleted, so changed content needs
    a location of its own.
    """
    try:
        return publish_checked(df, spark, name, key, location)
    except AnalysisException as err:
        if err.getCondition() != "PATH_ALREADY_EXISTS":
            raise
    stored = table_at(spark, location)
    if stored is None or stored.columns != df.columns or stored.agg(*_summary(stored)).first() != df.agg(*_summary(df)).first():
        raise FileExistsError(f"{location} holds something else than this table; name a new location")
    stored.createOrReplaceTempView(name)
    return stored


def table_at(spark: SparkSession, location: str) -> DataFrame | None:
    """The Parquet table at ``location``, or None if the folder holds none."""
    try:
        return spark.read.parquet(location)
    except AnalysisException as err:
        if err.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Used where a result is read more than once (so it is computed once) and
    inside iterative jobs (so each round's plan stays short).  The data lives
    on shared storage, so losing an executor does not lose it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

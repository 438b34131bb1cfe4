"""Landed text tables, and intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmerge.sources.storage import new_run_dir
from feedmerge.sources.tables import table_path

#: Parquet closes a group of rows after this many bytes.  Its size is looked at from the first row on:
#: by default a task gathers a hundred rows before, which may hold many megabytes each.
ROW_GROUPS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}


def landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` with whatever columns it has."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage like a reliable checkpoint, but as compressed columns:
    later readers scan only the columns they use, and losing an executor
    loses nothing.
    """
    path = new_run_dir(df.sparkSession, f"stages/{name}")
    df.write.options(compression="zstd", **ROW_GROUPS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_prefix(df: DataFrame) -> str:
    """As many underscores as no column of ``df`` begins with: added columns named so replace none."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` as a stored table with ``position``, each row's place in ``order``, from 0.

    Rows are range-partitioned, sorted and stored with their place in their
    partition; then the sizes of the partitions before are added.
    """
    number, bits = "_number", 33  # a generated number holds its partition above bit 33
    held = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn(number, F.monotonically_increasing_id()), "ranked")
    part = F.shiftright(number, bits)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sort: small enough for every task, whatever the table holds.
    begins = held.groupBy(part.alias("part")).agg(F.count("*").alias("held")).select(
        "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("begin"))
    return held.join(F.broadcast(begins), part == F.col("part")).select(
        *df.columns, (F.col("begin") + F.col(number).bitwiseAND(F.lit((1 << bits) - 1))).alias("position"))

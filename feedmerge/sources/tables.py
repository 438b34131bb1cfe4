"""Landed tables, read as Parquet against declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Read table ``name`` from ``folder`` with a declared schema.

    Declaring the schema skips footer inference and fixes the types, so
    Catalyst can push filters and prune columns straight into the scan.
    """
    return spark.read.schema(schema).parquet(table_path(folder, name))

"""Delivered files on storage, read with Spark's file sources.

* CSV: a header line, fields bound by position to a declared schema,
  RFC 4180 quoting, permissive parsing (a bad field becomes NULL, short lines
  are padded, surplus fields dropped).
* JSON arrays: each file holds one array of objects, bound by field name; a
  file that is not one complete array yields one all-NULL row, as the
  permissive reader reports corrupt input.

Paths may be folders or globs, so a feed's deliveries are read in parallel,
one or more tasks per file.  ``with_source`` adds each row's file path from
the file source's metadata column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType, with_source: bool = False,
                   **options: str) -> DataFrame:
    """CSV deliveries with a header, bound by position to ``schema``.

    Extra reader options (for example ``mode="FAILFAST"`` or
    ``enforceSchema="false"`` to check header names) are passed through.
    """
    reader = spark.read.schema(schema).options(header="true", quote='"', escape='"', mode="PERMISSIVE")
    df = reader.options(**options).csv(path)
    return df.withColumn("source_file", F.col("_metadata.file_path")) if with_source else df


def read_json_array_files(spark: SparkSession, path: str, schema: T.StructType, with_source: bool = False,
                          **options: str) -> DataFrame:
    """JSON-array deliveries, one row per array element, bound by name to ``schema``.

    A multi-line JSON file is parsed by one task, so large feeds should be
    delivered as many files.
    """
    df = spark.read.schema(schema).options(multiLine="true", mode="PERMISSIVE").options(**options).json(path)
    return df.withColumn("source_file", F.col("_metadata.file_path")) if with_source else df

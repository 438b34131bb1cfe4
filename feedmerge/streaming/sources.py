"""Landed tables as streaming file sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedmerge.sources.tables import table_path


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over table ``name`` of ``folder``.

    A table stored as a folder of files is streamed as that folder.  A table
    stored as one file is matched through a one-name pattern, because a
    file source watches folders.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and not path.startswith("file:") and os.path.isfile(path):
        return reader.option("basePath", folder).parquet(path[:-1] + f"[{path[-1]}]")
    return reader.parquet(path)

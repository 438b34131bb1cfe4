"""Intermediate tables on shared storage."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedmerge.llm.staging import stored


def test_large_rows_are_not_gathered_by_the_hundred(spark):
    """A writer or reader holds one group of rows in memory, so large rows need small groups."""
    hashes = F.transform(F.sequence(F.lit(0), F.lit(32767)), lambda n: F.sha2(F.concat_ws("-", "id", n), 256))
    found = stored(spark.range(48, numPartitions=1).select("id", F.concat_ws("", hashes).alias("text")), "large-rows")
    file, = found.inputFiles()
    written = pq.ParquetFile(file.removeprefix("file://")).metadata
    sizes = [written.row_group(i).total_byte_size for i in range(written.num_row_groups)]
    assert max(sizes) < sum(sizes) / 2
    assert found.count() == 48

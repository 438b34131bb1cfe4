"""Global top-k with a rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_top(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, with a 1-based ``rank``.

    The limit runs as a map-side top-k (each task keeps its best ``k`` rows)
    followed by a merge of those candidates; only the ``k`` survivors are
    numbered, so the unpartitioned window sees ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))

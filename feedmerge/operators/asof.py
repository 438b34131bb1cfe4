"""As-of join: beside each row, what was last known of its key at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds of a time slot: a busy key is spread over as many tasks as it has slots.
SLOT_SECONDS = 86_400


def as_of_join(left: DataFrame, right: DataFrame, on: Sequence[str], time: str, values: Sequence[str],
               slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Every row of ``left`` with ``known``: a struct of ``at`` and ``values`` of the latest row of
    ``right`` with the same ``on`` at or before its ``time``.

    Of several such rows at one time the smallest values count.  ``known`` is NULL if there is no
    such row, or if a key or the time of the left row is NULL; NULL keys match nothing.

    Both sides are merged in time order within a key and time slot.  What was known when a slot
    began comes from one row per key and slot, so no task needs the whole history of a busy key.
    """
    slot = F.floor(F.unix_micros(time) / F.lit(slot_seconds * 1_000_000))
    usable = F.lit(True)
    for name in (*on, time):
        usable = usable & F.col(name).isNotNull()
    news = right.where(usable).groupBy(*on, time).agg(F.min(F.struct(*values)).alias("v")) \
        .select(*on, time, F.struct(F.col(time).alias("at"), *[F.col(f"v.{v}").alias(v) for v in values]).alias("known"))
    asked = left.where(usable).select(*on, time, F.struct(*left.columns).alias("row"))
    merged = news.withColumn("row", F.lit(None).cast(asked.schema["row"].dataType)).unionByName(
        asked.withColumn("known", F.lit(None).cast(news.schema["known"].dataType))).withColumn("slot", slot)

    keys = [*on, "slot"]
    upto = Window.partitionBy(*keys).orderBy(F.col(time), F.col("row").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = merged.withColumn("known", F.last("known", ignorenulls=True).over(upto)).where(F.col("row").isNotNull())
    earlier = Window.partitionBy(*on).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = merged.groupBy(*keys).agg(F.max("known").alias("last")) \
        .select(*keys, F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    found = within.join(before, keys).select("row.*", F.coalesce("known", "carried").alias("known"))
    unmatched = left.where(~usable).withColumn("known", F.lit(None).cast(news.schema["known"].dataType))
    return found.unionByName(unmatched)

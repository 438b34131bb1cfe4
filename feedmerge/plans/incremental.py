"""Keeping the catalogue current as deliveries arrive.

The stored state holds, for every film and feed priority, each field's
newest non-NULL value with its arrival time ("newest wins, ties go to the
smallest value").  Folding more rows into that state is associative,
commutative and idempotent, which is what makes the refresh safe:

* processing day by day, or several days at once, gives the same state;
* re-applying a day that was already folded in changes nothing;
* a run that stops after any day resumes from the recorded progress.

The catalogue is then resolved from the state exactly like the batch merge
(best feed priority having a value), with worldwide gross and ROI derived.

A step writes only the state of its own days (a delta, sized by that day's
deliveries, not by the catalogue) and then records its progress, so a crash
between the two only leaves an unreferenced folder behind.  The current state
is the newest compacted snapshot merged with the deltas recorded after it;
:meth:`CatalogRefresh.compact` folds those into a new snapshot from time to
time.  Nothing stored is ever rewritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.functions.dates import utc_date
from feedmerge.functions.metrics import add_derived_metrics
from feedmerge.functions.titles import normalise_title
from feedmerge.operators.merge import PRIORITY, resolve_by_priority, stack_feeds
from feedmerge.plans.catalog import NORM_TITLE, order_catalog
from feedmerge.plans.schemas import CATALOG_COLUMNS, MODEL

KEYS = [NORM_TITLE, "year", PRIORITY]
# Model columns kept in the state (year is part of the key).
STATE_VALUES = [c for c in MODEL.fieldNames() if c != "year"]


def _newest(col: str, time_col: str = "received_at") -> Column:
    """Aggregate: (negated arrival micros, value) of the newest non-NULL value, ties to the smallest."""
    stamped = F.struct((-F.unix_micros(F.col(time_col))).alias("t"), F.col(col).alias("v"))
    return F.min(F.when(F.col(col).isNotNull(), stamped)).alias(col)


def rows_to_state(feeds: list[tuple[int, DataFrame]]) -> DataFrame:
    """Fold feed rows (model columns plus ``received_at``) into state rows."""
    return stacked_to_state(stack_feeds(feeds, MODEL, keep=("received_at",)))


def stacked_to_state(stacked: DataFrame) -> DataFrame:
    """Fold stacked model rows with ``priority`` and ``received_at`` into state rows."""
    keyed = stacked.withColumn(NORM_TITLE, normalise_title("title"))
    return keyed.groupBy(*KEYS).agg(*[_newest(c) for c in STATE_VALUES])


def merge_states(*states: DataFrame) -> DataFrame:
    """Combine state tables; each field keeps its newest value."""
    stacked = states[0]
    for s in states[1:]:
        stacked = stacked.unionByName(s)
    return stacked.groupBy(*KEYS).agg(*[F.min(c).alias(c) for c in STATE_VALUES])


def state_to_catalog(state: DataFrame, priorities: list[int]) -> DataFrame:
    """Resolve the stored state into catalogue rows (unordered, with ``norm_title``)."""
    values = state.select(*KEYS, *[F.col(f"{c}.v").alias(c) for c in STATE_VALUES])
    resolved = resolve_by_priority(values, [NORM_TITLE, "year"], STATE_VALUES, priorities)
    return add_derived_metrics(resolved).select(NORM_TITLE, *CATALOG_COLUMNS)


def _day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


class CatalogRefresh:
    """A resumable day-by-day refresh of a stored catalogue.

    ``feeds`` are the prioritised model feeds, each with ``received_at``.
    ``root`` is the folder holding the state versions, the progress log and
    the published catalogue.
    """

    def __init__(self, spark: SparkSession, feeds: list[tuple[int, DataFrame]], root: str):
        self.spark = spark
        self.feeds = feeds
        self.root = root.rstrip("/")

    # -- progress log: one row per processed day, with the delta holding that day
    PROGRESS = T.StructType([T.StructField("day", T.DateType()), T.StructField("state", T.StringType()),
                             T.StructField("step", T.StringType())])

    def progress(self) -> DataFrame:
        return self._log("progress", self.PROGRESS)

    def last_day(self) -> dt.date | None:
        return self.progress().agg(F.max("day")).first()[0]

    COMPACTIONS = T.StructType([T.StructField("last_day", T.DateType()), T.StructField("snapshot", T.StringType())])

    def _log(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except Exception as err:  # a log does not exist before its first entry
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def current_state(self) -> DataFrame | None:
        """The newest snapshot merged with every delta recorded after it (None before any step).

        The lists read here hold one entry per step and per compaction, so
        they are bounded by how often the job runs, not by the data.
        """
        snapshot = self._log("compactions", self.COMPACTIONS).orderBy(F.col("last_day").desc()).limit(1).collect()
        progress = self.progress()
        if snapshot:
            # The snapshot's last day may have been folded again since, with rows that came later that day.
            progress = progress.where(F.col("day") >= F.lit(snapshot[0]["last_day"]))
        deltas = sorted({r["state"] for r in progress.select("state").distinct().collect()})
        parts = ([self.spark.read.parquet(snapshot[0]["snapshot"])] if snapshot else []) + \
            ([self.spark.read.parquet(*deltas)] if deltas else [])
        return merge_states(*parts) if parts else None

    def compact(self) -> None:
        """Fold the current state into a snapshot covering every processed day."""
        last = self.last_day()
        state = self.current_state()
        if state is None:
            return
        path = f"{self.root}/snapshots/{last.isoformat()}-{uuid.uuid4().hex[:12]}"
        state.write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame([(last, path)], self.COMPACTIONS)
        entry.write.mode("append").parquet(f"{self.root}/compactions")

    def pending_days(self, until: dt.date | None = None) -> list[dt.date]:
        """Delivery days (UTC) from the last processed one on, in order.

        That day is included again because more rows may have arrived since;
        folding it twice changes nothing.  Only rows from that day on are read.
        The list holds one date per calendar day with deliveries, which is
        bounded by the calendar, not by the data volume.
        """
        days, last = None, self.last_day()
        for _, df in self.feeds:
            if last is not None:
                df = df.where(F.col("received_at") >= F.lit(_day_bounds(last)[0]))
            d = df.select(utc_date("received_at").alias("day")).distinct()
            days = d if days is None else days.union(d)
        days = days.distinct()
        if until is not None:
            days = days.where(F.col("day") <= F.lit(until))
        return sorted(r["day"] for r in days.collect())

    def step(self, days: list[dt.date]) -> None:
        """Store the state of the deliveries of ``days`` as a delta, then record the days as done."""
        start, _ = _day_bounds(days[0])
        _, end = _day_bounds(days[-1])
        window = [(p, df.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end))))
                  for p, df in self.feeds]
        step_id = f"{days[-1].isoformat()}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/state/{step_id}"
        rows_to_state(window).write.mode("errorifexists").parquet(path)
        log = self.spark.createDataFrame([(d, path, step_id) for d in days], self.PROGRESS)
        log.write.mode("append").parquet(f"{self.root}/progress")

    def run(self, until: dt.date | None = None, days_per_step: int | None = None) -> None:
        """Process pending days up to ``until`` (all when None).

        By default one step folds every pending day: a step scans the feeds
        once for its whole day range, so a scheduler that fell behind catches
        up in one pass.  ``days_per_step=1`` folds and records day by day;
        the stored table is the same either way.
        """
        pending = self.pending_days(until)
        size = days_per_step or max(len(pending), 1)
        for i in range(0, len(pending), size):
            self.step(pending[i:i + size])

    def catalog(self) -> DataFrame:
        """The stored catalogue: the current state resolved, in catalogue order."""
        state = self.current_state()
        if state is None:
            raise RuntimeError("no day has been processed yet")
        priorities = [p for p, _ in self.feeds]
        return order_catalog(state_to_catalog(state, priorities).select(*CATALOG_COLUMNS))

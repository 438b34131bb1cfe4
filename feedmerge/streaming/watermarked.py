"""Streams that keep state until event time has passed it: sessions, pairs and alerts.

Each stream reads its rows in time order.  A watermark follows the newest
time seen; whatever can no longer change lies behind it, is written out and
leaves the state.  State and watermark are part of the checkpoint, so a
stream that stops anywhere goes on from there.

``WATERMARK_DELAY`` only covers equal and nearly equal times on both sides of
a batch boundary.  Rows that come in one batch may have any order.
"""

from __future__ import annotations

from typing import Any, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.functions.titles import normalise_title
from feedmerge.plans.feeds import audience_feed, critic_feed
from feedmerge.plans.schemas import AUDIENCE_TABLE, CRITIC_TABLE, EVENTS_TABLE
from feedmerge.sources.tables import read_table
from feedmerge.streaming.ledger import read_batches, shuffles_sized_for, write_batch
from feedmerge.streaming.sources import stream_table

WATERMARK_DELAY = "1 minute"


def _run(rows: DataFrame, root: str, output: str, available_now: bool, *landed: DataFrame):
    """Start (or resume) a stream that appends its rows to ``output`` under ``root``.

    The state of a stream keeps the partitions of its first start.  Their
    number follows the size of the tables that have ``landed`` by then.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, output, batch_id)

    writer = rows.writeStream.outputMode("append").foreachBatch(store).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with shuffles_sized_for(*landed):
        return writer.start()


# ---------------------------------------------------------------- sessions

#: Events of a session follow each other within less than this.
SESSION_HOURS = 6
# A session window also takes an event exactly at its end, so it ends one microsecond early.
SESSION_GAP_MICROS = SESSION_HOURS * 3_600_000_000 - 1
SESSIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("session_window", T.StructType([T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())])),
    T.StructField("events", T.LongType()),
])


def run_user_sessions(spark: SparkSession, folder: str, root: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None):
    """Group each user's events into sessions; a session is stored once it can no longer grow."""
    events = stream_table(spark, folder, "events", EVENTS_TABLE, max_files_per_trigger) \
        .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    window = F.session_window("ts", f"{SESSION_GAP_MICROS} microseconds")
    sessions = events.withWatermark("ts", WATERMARK_DELAY).groupBy("user_id", window).agg(F.count("*").alias("events"))
    return _run(sessions, root.rstrip("/"), "sessions", available_now, read_table(spark, folder, "events", EVENTS_TABLE))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The stored sessions and those still open, which are read from the stream's state."""
    root = root.rstrip("/")
    closed = read_batches(spark, root, "sessions", SESSIONS).drop("batch_id")
    still_open = spark.read.format("statestore").load(f"{root}/checkpoint").select(
        "value.user_id", "value.session_window", F.col("value.count").alias("events"))
    every = closed.unionByName(still_open)
    last = F.timestamp_micros(F.unix_micros("session_window.end") - F.lit(SESSION_GAP_MICROS))
    return every.select("user_id", F.col("session_window.start").alias("session_start"), last.alias("session_end"), "events")


# ---------------------------------------------------------------- pairs of two streams

#: Days that may lie between the scores of a pair.
PAIR_DAYS = 7
PAIRS = T.StructType([
    T.StructField("norm_title", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("critic_received_at", T.TimestampType()), T.StructField("audience_received_at", T.TimestampType()),
    T.StructField("critic_score_pct", T.DoubleType()), T.StructField("audience_avg_score", T.DoubleType()),
])


def run_score_pairs(spark: SparkSession, folder: str, root: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None):
    """Join critic and audience scores of a film that arrive within ``PAIR_DAYS`` of each other.

    Both sides are also matched on the week they arrive in, critic scores on
    the weeks before and after as well, so a film with many rows is spread
    over as many tasks as it has weeks.
    """
    def scored(feed: DataFrame, score: str, side: str) -> DataFrame:
        at = f"{side}_received_at"
        # Feed rows have a title.  A key that can't be NULL spares the join a filter that would normalise it once more.
        title = F.coalesce(normalise_title("title"), F.lit(""))
        return feed.where(F.col("year").isNotNull() & F.col(score).isNotNull()).select(
            title.alias(f"{side}_title"), F.col("year").alias(f"{side}_year"),
            F.col("received_at").alias(at), score,
            F.floor(F.unix_micros("received_at") / F.lit(PAIR_DAYS * 86_400_000_000)).alias(f"{side}_week"),
        ).withWatermark(at, WATERMARK_DELAY)

    critic = scored(critic_feed(stream_table(spark, folder, "critic_scores", CRITIC_TABLE, max_files_per_trigger),
                                keep=("received_at",)), "critic_score_pct", "critic")
    critic = critic.withColumn("critic_week", F.explode(F.array(*[F.col("critic_week") + step for step in (-1, 0, 1)])))
    audience = scored(audience_feed(stream_table(spark, folder, "audience_ratings", AUDIENCE_TABLE, max_files_per_trigger),
                                    keep=("received_at",)), "audience_avg_score", "audience")
    near = F.expr(f"critic_received_at between audience_received_at - interval {PAIR_DAYS * 24} hours"
                  f" and audience_received_at + interval {PAIR_DAYS * 24} hours")
    same = (F.col("critic_title") == F.col("audience_title")) & (F.col("critic_year") == F.col("audience_year")) \
        & (F.col("critic_week") == F.col("audience_week"))
    pairs = critic.join(audience, same & near).select(
        F.col("critic_title").alias("norm_title"), F.col("critic_year").alias("year"), "critic_received_at",
        "audience_received_at", "critic_score_pct", "audience_avg_score")
    return _run(pairs, root.rstrip("/"), "pairs", available_now,
                read_table(spark, folder, "critic_scores", CRITIC_TABLE), read_table(spark, folder, "audience_ratings", AUDIENCE_TABLE))


def score_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The stored pairs."""
    return read_batches(spark, root.rstrip("/"), "pairs", PAIRS).drop("batch_id")


# ---------------------------------------------------------------- alerts

#: Tenths of a point by which a score must move, and days of silence after which a film starts anew.
ALERT_TENTHS, SILENT_DAYS = 5, 90
_SILENCE = SILENT_DAYS * 86_400_000_000
ALERTS = T.StructType([
    T.StructField("norm_title", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("alerted_at", T.TimestampType()), T.StructField("old_score", T.DoubleType()),
    T.StructField("new_score", T.DoubleType()),
])
_ALERT_ROWS = "norm_title string, year int, at long, old_tenths int, new_tenths int"
#: Films are followed in this many groups, since each group of a batch costs a call whatever it holds.
FILM_GROUPS = 512
_FOLLOWED = "titles array<string>, years array<int>, lasts array<long>, references array<int>"


def follow_scores(times: np.ndarray, tenths: np.ndarray, last: int | None, reference: int | None) -> tuple[list, int, int]:
    """Alerts of one film's scores, given in time order, and what to remember: last time and reference."""
    alerts = []
    for at, score in zip(times.tolist(), tenths.tolist()):
        if last is not None and at <= last:
            continue  # only the smallest of the scores of one moment counts
        if last is None or at - last > _SILENCE:
            reference = score
        elif abs(score - reference) >= ALERT_TENTHS:
            alerts.append((at, reference, score))
            reference = score
        last = at
    return alerts, last, reference


def _follow_films(key: tuple, chunks: Iterator[pd.DataFrame], state: Any) -> Iterator[pd.DataFrame]:
    """Alerts of the new scores of a group of films; films that stay silent are forgotten."""
    titles, years, lasts, references = state.get if state.exists else ([], [], [], [])
    films = {(title, year): (last, reference) for title, year, last, reference in zip(titles, years, lasts, references)}
    found = []
    if not state.hasTimedOut:
        rows = pd.concat([chunk[["norm_title", "year", "at", "tenths"]] for chunk in chunks], ignore_index=True)
        film = rows.groupby(["norm_title", "year"], sort=False).ngroup().to_numpy()
        order = np.lexsort((rows["tenths"], rows["at"], film))
        times, tenths = rows["at"].to_numpy()[order], rows["tenths"].to_numpy()[order]
        begins = np.flatnonzero(np.diff(film[order], prepend=-1))
        names = rows[["norm_title", "year"]].iloc[order[begins]].itertuples(index=False, name=None)
        for name, begin, end in zip(names, begins, [*begins[1:], len(order)]):
            alerts, *films[name] = follow_scores(times[begin:end], tenths[begin:end], *films.get(name, (None, None)))
            found += [(*name, *alert) for alert in alerts]
    watermark = state.getCurrentWatermarkMs()
    films = {name: film for name, film in films.items() if _silent_from(film[0]) > watermark}
    if films:
        state.update(tuple(map(list, zip(*[(*name, *film) for name, film in films.items()]))))
        state.setTimeoutTimestamp(min(_silent_from(last) for last, _ in films.values()))
    elif state.exists:
        state.remove()
    if found:
        yield pd.DataFrame(found, columns=["norm_title", "year", "at", "old_tenths", "new_tenths"])


def _silent_from(last: int) -> int:
    """The watermark, in milliseconds, from which a film last scored at ``last`` counts as silent."""
    return (last + _SILENCE) // 1000 + 1


def run_score_alerts(spark: SparkSession, folder: str, root: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None):
    """Raise an alert whenever a film's audience score has moved since the last one."""
    feed = audience_feed(stream_table(spark, folder, "audience_ratings", AUDIENCE_TABLE, max_files_per_trigger),
                         keep=("received_at",))
    scores = feed.where(F.col("year").isNotNull() & F.col("audience_avg_score").between(0, 10)) \
        .withWatermark("received_at", WATERMARK_DELAY).select(
            normalise_title("title").alias("norm_title"), "year", "received_at", F.unix_micros("received_at").alias("at"),
            F.round(F.round("audience_avg_score", 1) * 10).cast("int").alias("tenths"))
    grouped = scores.withColumn("films", F.pmod(F.xxhash64("norm_title", "year"), F.lit(FILM_GROUPS))).groupBy("films")
    alerts = grouped.applyInPandasWithState(_follow_films, _ALERT_ROWS, _FOLLOWED, "append", "EventTimeTimeout")
    return _run(alerts.select("norm_title", "year", F.timestamp_micros("at").alias("alerted_at"),
                              (F.col("old_tenths") / 10).alias("old_score"), (F.col("new_tenths") / 10).alias("new_score")),
                root.rstrip("/"), "alerts", available_now, read_table(spark, folder, "audience_ratings", AUDIENCE_TABLE))


def score_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The stored alerts."""
    return read_batches(spark, root.rstrip("/"), "alerts", ALERTS).drop("batch_id")

"""Draws documents that resemble a target, by importance resampling over hashed word runs.

Every run of one to three consecutive words is a feature, hashed into a fixed
number of buckets.  A bucket's gain is the log ratio of its share in the
target to its share in the corpus; a document's weight is the sum of the gains
of its features.  Adding Gumbel noise to the weights and taking the highest
sums draws documents without replacement in proportion to their importance.

A text's separators are collapsed to single spaces.  One overlapped regular
expression scan then matches at every word start and captures the runs that
begin there, whose bytes go straight into a running CRC-32.  The texts are
scanned once; their buckets are stored and read again for counts and weights.

The noise depends on the seed and the document's id only, so a draw can be
repeated.  NULL and wordless texts have no features and weight 0.  Rows that
repeat an id are scored each on its own; a NULL id counts as an empty one and
loses ties last.  An empty corpus gives no rows, an empty target only noise
and the corpus' own shares.
"""

from __future__ import annotations

import math
from array import array
from hashlib import sha256
from typing import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.staging import ranked, stored
from feedmerge.llm.text import ALNUM, slices

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Lower-cases A-Z and turns every byte that belongs to no word into a space.
_FLAT = bytes(ord(chr(byte).lower()) if byte < 128 and word else byte if word else 32 for byte, word in enumerate(ALNUM))
#: At every word start, the word and, as far as they exist, the two that follow.
_RUNS = regex.compile(rb"(?<![^ ])([^ ]++)( [^ ]++)?( [^ ]++)?(?![^ ])")


def run_hashes(text: str) -> tuple[np.ndarray, int]:
    """CRC-32 of every run of one to three words of ``text``, and the number of words."""
    flat = b" ".join(text.encode().translate(_FLAT).split())
    found, words = array("I"), 0
    for match in _RUNS.finditer(flat, overlapped=True):
        first, second, third = match.groups()
        words += 1
        crc = crc32(first)
        found.append(crc)
        if second:
            crc = crc32(second, crc)
            found.append(crc)
            if third:
                found.append(crc32(third, crc))
    return np.frombuffer(found, np.uint32) if found else np.zeros(0, np.uint32), words


def features(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words`` and ``buckets``, the bucket of each feature as a 16-bit integer."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                words, buckets = [], []
                for text in batch.column(1).slice(start, end - start):
                    hashes, count = run_hashes(text.as_py() or "")
                    words.append(count)
                    buckets.append((hashes % BUCKETS).astype("<u2").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(words, pa.int64()), pa.array(buckets, pa.binary())],
                    ["doc_id", "n_words", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_words long, buckets binary")


def bucket_counts(found: DataFrame) -> np.ndarray:
    """How many features of all rows fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch.column(0):
                total += np.bincount(np.frombuffer(buckets.as_buffer(), "<u2"), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    rows = found.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in rows.collect():  # one row per bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of smoothed shares, rounded down, per bucket."""
    held, wanted = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * held / ((s + 1) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(seed: int, doc_id: int | None) -> int:
    """A thousand times a Gumbel variate that the seed and the id decide, rounded down."""
    drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document.

    Of the documents with at least ``LEAST_WORDS`` words, the ``percent`` with
    the highest scores are drawn and ranked from 1; the others have no rank.
    ``target`` needs a ``text`` column only.
    """
    found = stored(features(docs), "word-runs")
    wanted = bucket_counts(features(target.select(F.lit(0).alias("doc_id"), "text")))
    gains = bucket_gains(bucket_counts(found), wanted)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = [np.frombuffer(one.as_buffer(), "<u2") for one in batch.column(2)]
            weights = [int(gains[one].sum()) for one in buckets]
            noise = [gumbel_noise(seed, doc_id) for doc_id in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(map(len, buckets), pa.int64()), pa.array(weights, pa.int64()),
                pa.array([weight + extra for weight, extra in zip(weights, noise)], pa.int64())],
                ["doc_id", "n_words", "n_features", "weight", "score"])

    scored = found.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long, score long")
    eligible = F.col("n_words") >= LEAST_WORDS
    order = ranked(scored, eligible.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    drawn = found.where(eligible).count() * percent // 100
    return order.select("doc_id", "n_features", "weight", "score",
                        F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank"))

"""Best-two-fit packing of token pieces into fixed-length training sequences.

Pieces of equal length are interchangeable, so a packing is planned on the
number of pieces of each length alone: a table with at most as many rows as a
sequence has tokens, however large the corpus.  A sequence is filled greedily
with the longest pieces that fit; then its smallest piece is replaced by two
unpacked ones if they fill the widened gap more tightly.  The same pattern is
repeated for as long as its lengths last.  Spark then gives every piece its
rank among those of its length and looks its place up in the plan, so no group
of pieces ever meets in one task.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.llm.staging import stored
from feedmerge.llm.tokens import encoder, with_end

PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"


class _Numbers:
    """Numbers the pieces of this partition among those of their length."""

    def __init__(self) -> None:
        self.part, self.seen = TaskContext.get().partitionId(), np.zeros(1, np.int64)

    def add(self, length: np.ndarray) -> list[pa.Array]:
        """``part`` and ``nth`` of the next pieces."""
        counts = np.bincount(length, minlength=len(self.seen))
        self.seen = np.pad(self.seen, (0, len(counts) - len(self.seen)))
        order = np.argsort(length, kind="stable")
        nth = np.empty(len(length), np.int64)
        nth[order] = np.arange(len(length)) - (np.cumsum(counts) - counts)[length[order]]
        nth += self.seen[length]
        self.seen = self.seen + counts
        return [pa.array(np.full(len(length), self.part, np.int32)), pa.array(nth)]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, special_tokens: bool = True) -> DataFrame:
    """Encode ``text`` of ``docs`` into pieces of at most ``capacity`` tokens.

    Only documents longer than that are cut; the first piece takes the
    remainder, the others are full.  ``ids`` holds little-endian unsigned
    32-bit token ids, ``start`` the document's tokens before the piece.  NULL
    text counts as empty and gives one piece with the end token.  ``part`` and
    ``nth`` number the pieces as ``pack`` needs it.  With
    ``special_tokens=False`` a text that spells out a special token is encoded
    as ordinary text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _Numbers()
        for batch in batches:
            at = 0
            for ids, lengths in encoder(tokenizer, special_tokens).encode(batch.column(1)):
                ids, lengths = with_end(ids, lengths, end_id)
                pieces = -(-lengths // capacity)
                row = np.repeat(np.arange(len(lengths)), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = lengths - (pieces - 1) * capacity
                start = np.where(number == 0, 0, head[row] + (number - 1) * capacity)
                length = np.where(number == 0, head[row], capacity)
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(lengths)).take(pa.array(row)),
                    pa.array(number.astype(np.int32)), pa.array(start), pa.array(length),
                    pa.Array.from_buffers(pa.binary(), len(length),
                                          [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))]),
                    *numbers.add(length),
                ], ["doc_id", "piece", "start", "length", "ids", "part", "nth"])
                at += len(lengths)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Plan the packing of ``counts[length]`` pieces of each length.

    Returns steps ``(length, first_rank, last_rank, first_sequence, offset)``:
    piece ``first_rank + i`` of that length goes to sequence ``first_sequence +
    i``, after ``offset`` tokens.  Every rank of every length is in one step.
    """
    left = {length: n for length, n in counts.items() if n}
    if any(not 0 < length <= capacity for length in left):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    given: Counter = Counter()
    lengths, steps, sequence = sorted(left), [], 0
    while lengths:
        used: Counter = Counter()
        gap = capacity
        at = bisect_right(lengths, gap) - 1
        while at >= 0:
            take = min(gap // lengths[at], left[lengths[at]])
            used[lengths[at]] += take
            gap -= take * lengths[at]
            at = min(at - 1, bisect_right(lengths, gap) - 1)
        if gap:
            small = min(used)
            free = {length: left[length] - used[length] for length in lengths if left[length] > used[length]}
            pair = _closest_pair(free, gap + small)
            if sum(pair) > small:
                used[small] -= 1
                used.update(pair)
        used = +used
        times = min(left[length] // n for length, n in used.items())
        offset = 0
        for length, n in used.items():
            for _ in range(n):
                steps.append((length, given[length], given[length] + times - 1, sequence, offset))
                given[length] += times
                offset += length
            left[length] -= n * times
        lengths = [length for length in lengths if left[length]]
        sequence += times
    return steps


def _closest_pair(free: dict[int, int], room: int) -> tuple[int, ...]:
    """Two free lengths with the largest sum that fits ``room``; () if none fits."""
    lengths = sorted(free)
    best: tuple[int, ...] = ()
    low, high = 0, len(lengths) - 1
    while low <= high:
        total = lengths[low] + lengths[high]
        if total > room:
            high -= 1
        elif low == high and free[lengths[low]] < 2:
            break
        else:
            if total > sum(best):
                best = (lengths[low], lengths[high])
            low += 1
    return best


def number_pieces(pieces: DataFrame) -> DataFrame:
    """Add ``part`` and ``nth`` to pieces of any origin: the partition, and the piece's
    number among those of its ``length`` there."""
    place = pieces.columns.index("length")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _Numbers()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *numbers.add(np.asarray(batch.column(place)).astype(np.int64))],
                [*batch.schema.names, "part", "nth"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("part", T.IntegerType()),
                           T.StructField("nth", T.LongType())])
    return pieces.mapInArrow(number, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each numbered piece, of 1 to ``capacity`` tokens, its ``sequence_id`` and ``offset``.

    Every piece gets one place; the pieces of a sequence lie side by side from
    offset 0.  Other columns pass through.  Repeated rows are packed each.
    """
    held = stored(pieces, "pieces")
    per_part = held.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = per_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    counts = {row["length"]: row["n"] for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = held.sparkSession.createDataFrame(
        best_two_fit(counts, capacity),
        "length long, first_rank long, last_rank long, first_sequence long, offset long")
    ranked = held.join(begins, ["part", "length"]).withColumn("rank", F.col("begin") + F.col("nth"))
    # The plan has a few rows per length, never more for a larger corpus.
    return ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"])
                       & ranked["rank"].between(plan["first_rank"], plan["last_rank"])).select(
        *[ranked[name] for name in pieces.columns if name not in ("part", "nth")],
        (plan["first_sequence"] + ranked["rank"] - plan["first_rank"]).alias("sequence_id"), plan["offset"])

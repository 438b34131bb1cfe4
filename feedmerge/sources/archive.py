"""One huge JSON array in a single file, read by many tasks at once.

A task that starts in the middle of the file cannot know whether it starts
inside a quoted text, where braces and quotes mean nothing.  So the file is
read twice.  First each block of it is summed up for both cases: how it ends,
and how many objects it opens and closes.  Chaining these few results gives
the true state at the start of every block.  Then each task cuts its block
into elements; the rare element that two blocks share is put together from its
parts.
"""

from __future__ import annotations

import re
from typing import Iterator, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.sources.bodies import parse_json_array

#: A quoted text, and what is left of one after its begin.
_QUOTED = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"', re.S)
_REST = re.compile(r'[^"\\]*(?:\\.[^"\\]*)*"', re.S)
_BETWEEN = " \t\r\n,["

_SUMMARY = "start long, quoted boolean, ends_quoted boolean, depth long"
_PARTS = "start long, nth long, opens boolean, element string, whole boolean"


class State(NamedTuple):
    """Where a place in the file lies: within a quoted text, and in how many open objects."""

    quoted: bool
    depth: int


def after_part(text: str, state: State) -> State:
    """The state after ``text`` and the brace that follows it."""
    quoted, depth = state
    if quoted:
        rest = _REST.match(text)
        if not rest:
            return state
        text = text[rest.end():]
    bare = _QUOTED.sub("", text)
    quote = bare.find('"')
    if quote >= 0:
        return State(True, depth + bare.count("{", 0, quote))
    return State(False, depth + bare.count("{") - 1)


def _braced_parts(spark: SparkSession, path: str) -> DataFrame:
    """The text of the file between closing braces, with the block that each part lies in."""
    return spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_block_start").alias("start"),
        (F.col("_metadata.file_block_start") + F.col("_metadata.file_block_length") >= F.col("_metadata.file_size")).alias("last"),
        "value")


def _block_states(parts: DataFrame) -> dict[int, State]:
    """The state at the start of each block.  Only one row per block and case reaches the driver."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[int, list[State]] = {}
        for batch in batches:
            for start, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                held = states.setdefault(start, [State(False, 0), State(True, 0)])
                held[:] = [after_part(text, state) for state in held]
        rows = [(start, bool(case), *state) for start, both in states.items() for case, state in enumerate(both)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)],
                                             ["start", "quoted", "ends_quoted", "depth"])

    ends = {(row.start, row.quoted): row for row in parts.mapInArrow(summarise, _SUMMARY).collect()}
    states, state = {}, State(False, 0)
    for start in sorted({start for start, _ in ends}):
        states[start] = state
        end = ends[start, state.quoted]
        state = State(end.ends_quoted, state.depth + end.depth)
    return states


def read_json_archive(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row of ``schema`` per object of the JSON array in the file at ``path``.

    Fields bind by name and values that do not fit are NULL, as in small
    files.  If the file breaks off within an object, that one is a row of NULLs.
    """
    parts = _braced_parts(spark, path)
    states = _block_states(parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, final, state, opens, nth = None, False, State(False, 0), True, 0
        text: list[str] = []  # the parts of the object at hand
        waiting = None  # the newest part: only the file's very last has no brace after it
        rows: list[tuple] = []

        def close_block() -> None:
            nonlocal waiting
            if waiting is not None:
                take(waiting, braced=not final)
            waiting = None
            if text and (state.quoted or state.depth > 0):
                rows.append((start, nth, opens, "".join(text), False))
            text.clear()

        def take(part: str, braced: bool = True) -> None:
            nonlocal state, opens, nth
            if not braced:  # what follows the last object: nothing but the end of the array
                state = State(False, 1) if "{" in part or text else state
                text.append(part)
                return
            state = after_part(part, state)
            text.append(part + "}")
            if not state.quoted and state.depth <= 0:
                rows.append((start, nth, opens, "".join(text), True))
                text.clear()
                opens, nth = True, nth + 1

        for batch in batches:
            for block, last, part in zip(*(column.to_pylist() for column in batch.columns)):
                if block != start:
                    close_block()
                    start, final, state, nth = block, last, states[block], 0
                    opens = not state.quoted and state.depth == 0
                if waiting is not None:
                    take(waiting)
                waiting = part
            yield _part_rows(rows)
            rows.clear()
        close_block()
        yield _part_rows(rows)

    found = parts.mapInArrow(cut, _PARTS)
    complete = found.where(F.col("whole") & F.col("opens")).select("element")
    # Parts of objects that cross a block: at most two a block.
    crossing = found.where(~(F.col("whole") & F.col("opens")))
    order = Window.orderBy("start", "nth")
    joined = crossing.withColumn("object", F.sum(F.col("opens").cast("int")).over(order)).groupBy("object").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "nth", "element"))), lambda p: p["element"]), "")
        .alias("element")).select("element")
    element = parse_json_array(F.concat(F.lit("["), F.ltrim("element", F.lit(_BETWEEN)), F.lit("]")), schema)
    return complete.unionByName(joined).select(F.get(element, F.lit(0)).alias("e")).select(
        *[F.col(f"e.{field.name}").alias(field.name) for field in schema.fields])


def _part_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"start": pa.int64(), "nth": pa.int64(), "opens": pa.bool_(), "element": pa.string(), "whole": pa.bool_()}
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds.values())], list(kinds))

"""Shards along a Hilbert curve over several metadata dimensions.

Each dimension is quantised to a few bits, and a row's place on the Hilbert
curve through that grid becomes its sort key.  Cutting the sorted rows into
runs of equal count gives shards whose files cover small ranges of *every*
dimension, so readers that filter on any of them skip most files.

All of it is DataFrame expressions.  Rows are range-partitioned by curve index
and id, so a cell that holds a third of all rows is split like any other run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmerge.llm.staging import free_prefix, stored

#: Bits of each quantised dimension.
BITS = 5


def category_cell(value: Column, bits: int = BITS) -> Column:
    """A grid cell for a text value: equal values share one.  NULL lies in cell 0."""
    return F.coalesce(F.pmod(F.crc32(value), F.lit(1 << bits)), F.lit(0)).cast("int")


def size_cell(value: Column, bits: int = BITS) -> Column:
    """A grid cell for a count: two cells for each doubling.  NULL and negative counts lie in cell 0."""
    cell = F.floor(2 * F.log2(F.greatest(value, F.lit(0)) + 1))
    return F.coalesce(F.least(cell, F.lit((1 << bits) - 1)), F.lit(0)).cast("int")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def curve_index(cells: list[Column], bits: int = BITS) -> Column:
    """The position on the Hilbert curve of a grid cell with a coordinate per dimension."""
    axes = len(cells)
    levels = range(bits - 1, 0, -1)
    steps = F.array(*[F.struct(F.lit(1 << level).alias("bit"), F.lit(axis).alias("axis"))
                      for level in levels for axis in range(axes)])
    places = F.array(*[F.struct(F.lit(1 << level).alias("bit"), F.lit(axis).alias("axis"))
                       for level in [*levels, 0] for axis in range(axes)])

    def turn(at: Column, step: Column) -> Column:
        """Undo the rotation and reflection of one level along one axis."""
        below = step["bit"] - 1
        own, first = F.get(at, step["axis"]), F.get(at, F.lit(0))
        swapped = first.bitwiseXOR(own).bitwiseAND(below)
        return F.when(own.bitwiseAND(step["bit"]) != 0, F.transform(
            at, lambda value, axis: F.when(axis == 0, value.bitwiseXOR(below)).otherwise(value))
        ).otherwise(F.transform(at, lambda value, axis: F.when(
            (axis == 0) | (axis == step["axis"]), value.bitwiseXOR(swapped)).otherwise(value)))

    def gray(turned: Column) -> Column:
        """Combine each axis with all axes before it."""
        return F.transform(turned, lambda _, axis: F.aggregate(
            F.slice(turned, F.lit(1), axis + 1), F.lit(0), lambda total, value: total.bitwiseXOR(value)))

    def flip(coordinates: Column) -> Column:
        last = F.get(coordinates, F.lit(axes - 1))
        return F.aggregate(F.array(*[F.lit(1 << level) for level in levels]), F.lit(0), lambda total, bit: F.when(
            last.bitwiseAND(bit) != 0, total.bitwiseXOR(bit - 1)).otherwise(total))

    def interleave(coordinates: Column) -> Column:
        return F.aggregate(places, F.lit(0).cast("long"), lambda total, place: total * 2 + F.when(
            F.get(coordinates, place["axis"]).bitwiseAND(place["bit"]) != 0, 1).otherwise(0).cast("long"))

    return _once(F.aggregate(steps, F.array(*cells), turn), lambda turned: _once(
        gray(turned), lambda grayed: _once(flip(grayed), lambda mask: _once(
            F.transform(grayed, lambda value: value.bitwiseXOR(mask)), interleave))))


def curve_shards(rows: DataFrame, cells: list[Column], shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0).

    Shard sizes differ by at most one row.  Rows in one cell are ordered by
    ``key``; rows that repeat a key take neighbouring places.  Other columns
    pass through; they are shuffled once, so leave out what is not needed.  An
    earlier ``shard`` or ``slot`` is replaced.
    """
    prefix = free_prefix(rows)
    curve, row, part, nth, begin, total, rank = (f"{prefix}{name}" for name in (
        "curve", "row", "part", "nth", "begin", "total", "rank"))
    ordered = rows.withColumn(curve, curve_index(cells)).repartitionByRange(curve, key) \
        .sortWithinPartitions(curve, key).withColumn(row, F.monotonically_increasing_id())
    held = stored(ordered.drop(curve), "curve-order")
    # The generated number holds the partition above bit 33 and the row's place in it below.
    held = held.withColumn(part, F.shiftright(row, 33)) \
        .withColumn(nth, F.col(row).bitwiseAND(F.lit((1 << 33) - 1)))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = held.groupBy(part).agg(F.count("*").alias("n")).select(
        part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(begin),
        F.sum("n").over(Window.partitionBy()).alias(total))
    # One row per partition of the sort: small enough for every task, whatever the corpus holds.
    ranked = held.join(F.broadcast(parts), part).withColumn(rank, F.col(begin) + F.col(nth))
    placed = ranked.withColumn("shard", F.expr(f"int({rank} * {shards} div {total})"))
    passed = [name for name in rows.columns if name.lower() not in ("shard", "slot")]
    return placed.select(*passed, "shard", F.expr(
        f"{rank} - (shard * {total} + {shards - 1}) div {shards}").alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write placed rows as one folder per shard, its files consecutive runs of the curve."""
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)

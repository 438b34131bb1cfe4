"""Near-duplicate documents by SetSketch registers.

A document is its set of word shingles.  Each register of its sketch keeps the
smallest of exponentially distributed hash values over the set, truncated to a
power of the base; sketches of parts merge by taking the larger register, and
the share of equal registers follows the Jaccard similarity.

1. Documents with equal sets form a class; its smallest id stands for it.
2. Registers are grouped into bands.  Documents that agree on a band share a
   bucket, and each is paired with the bucket's smallest id only, so a bucket
   of any size gives as many pairs as it has members.
3. For each pair the most likely similarity given all registers and both set
   sizes is found; pairs far below the threshold are dropped, the others are
   verified on their full sets.
4. Links join into components.  Documents paired with the same smallest id but
   left in several components are compared with each other, so a link that
   misses the smallest id is not lost.  They meet in blocks of bounded size,
   whose set intersections come from one matrix product, and a block returns
   at most one link for two components.

Documents without words are linked with nothing.  A text with fewer words than
a shingle counts as one shingle.  Rows that repeat an id count as copies of
one document if their texts agree.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.staging import free_prefix, stored
from feedmerge.llm.text import BLACK, hashed_words, mix, shingles, slices
from feedmerge.operators.graph import connected_components

REGISTERS = 96
#: Registers in a band.  Two divisions of the registers give 38 bands; documents at a
#: similarity of 0.8 share none of them with a probability of about nine in a million.
BAND = 5
#: Sketch parameters: base of the register scale, rate of the exponential values, largest register.
BASE, RATE, LARGEST = 1.001, 20.0, (1 << 16) - 1
#: Standard errors by which an estimate may fall short of the threshold: the chance that a
#: pair at the threshold falls further is below one in a million.
ERRORS = 6.0

#: Documents of a block that are compared with those of another, and shingles per matrix product.
BLOCK, SLAB = 1000, 4096

SKETCH = "doc_id long, n_shingles long, set_low long, set_high long, registers binary, bands array<long>"

_source = np.random.default_rng(11)
_FACTORS = _source.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _source.integers(0, 1 << 63, REGISTERS, dtype=np.uint64)
_BANDS = np.stack([order[at:at + BAND] for order in (np.arange(REGISTERS), _source.permutation(REGISTERS))
                   for at in range(0, REGISTERS - BAND + 1, BAND)])


def registers(values: np.ndarray) -> np.ndarray:
    """The sketch of a set of hashes: one 16-bit register per hash function."""
    low = np.full(REGISTERS, np.iinfo(np.uint64).max)
    short = values >> np.uint64(32)
    for at in range(0, len(values), 1024):
        np.minimum(low, (short[at:at + 1024, None] * _FACTORS + _SHIFTS).min(0), out=low)
    smallest = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0 ** 64) / RATE
    return np.clip(np.floor(1 - np.log(np.maximum(smallest, 1e-300)) / np.log(BASE)), 0, LARGEST).astype(np.uint16)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A bucket key per band for every row of registers."""
    keys = np.broadcast_to(mix(np.arange(1, len(_BANDS) + 1, dtype=np.uint64)), (len(sketches), len(_BANDS)))
    for place in range(BAND):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + sketches[:, _BANDS[:, place]])
    return keys


def likeliest_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity that best explains two rows of registers each, given the set sizes."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    most = np.minimum(share, 1 - share) / np.maximum(share, 1 - share)
    tried = np.linspace(0, 1, 101)[None, :] * most

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    more, less = chance(share - (1 - share) * tried), chance(1 - share - share * tried)
    fit = above * np.log(more) + below * np.log(less) \
        + (REGISTERS - above - below) * np.log(np.clip(1 - more - less, 1e-9, 1))
    return tried[np.arange(len(tried)), fit.argmax(1)]


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every row."""
    for start, end in slices(column):
        hashes, first = hashed_words(column.slice(start, end - start), BLACK)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(shingles(hashes[a:b], width))


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """Set size, set hash, registers and bucket keys of every document."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, low, high, found = [], [], [], []
            for values in _sets(batch.column(1), width):
                sizes.append(len(values))
                low.append(int(values.sum(dtype=np.uint64)))
                high.append(int(mix(values).sum(dtype=np.uint64)))
                found.append(registers(values))
            if not sizes:
                continue
            found = np.array(found, np.uint16)
            keys = pa.array(band_keys(found).astype(np.uint64).view(np.int64).ravel())
            ends = np.where(np.array(sizes) > 0, len(_BANDS), 0)
            held = np.repeat(ends > 0, len(_BANDS))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.array(np.array(low, np.uint64).view(np.int64)), pa.array(np.array(high, np.uint64).view(np.int64)),
                pa.array([row.tobytes() for row in found], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(ends)]).astype(np.int32)),
                                         keys.filter(pa.array(held))),
            ], ["doc_id", "n_shingles", "set_low", "set_high", "registers", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(summarise, SKETCH)


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``(a, b)`` of ``pairs`` whose shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sketches = [np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                        for i in (3, 6)]
            sizes = [np.asarray(batch.column(i)).astype(float) for i in (2, 5)]
            guess = likeliest_similarity(*sketches, *sizes)
            least = percent / 100
            likely = pa.array(guess >= least - ERRORS * np.sqrt(least * (1 - least) / REGISTERS))
            some = batch.filter(likely)
            ids, same = some.column(0).to_pylist(), []
            last, known = None, None
            for i, other in enumerate(_sets(some.column(7), width)):
                if ids[i] != last:
                    last, known = ids[i], next(_sets(some.column(4).slice(i, 1), width))
                shared = len(np.intersect1d(known, other, assume_unique=True))
                same.append(100 * shared >= percent * (len(known) + len(other) - shared))
            yield pa.RecordBatch.from_arrays([some.column(0), some.column(1)], ["a", "b"]).filter(
                pa.array(same, pa.bool_()))

    left = texts.select(F.col("doc_id").alias("a"), *[F.col(c).alias(f"a_{c}") for c in ("n_shingles", "registers", "text")])
    right = texts.select(F.col("doc_id").alias("b"), *[F.col(c).alias(f"b_{c}") for c in ("n_shingles", "registers", "text")])
    return pairs.join(right, "b").join(left, "a").select(
        "a", "b", "a_n_shingles", "a_registers", "a_text", "b_n_shingles", "b_registers", "b_text"
    ).mapInArrow(compare, "a long, b long")


def _texts_of(pairs: DataFrame, docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Text and sketch of the documents that occur in ``pairs``: few beside the corpus."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    known = sketches.join(wanted, "doc_id", "left_semi").select("doc_id", "n_shingles", "registers")
    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                  .join(known.dropDuplicates(["doc_id"]), "doc_id").dropDuplicates(["doc_id"]), "near-texts")


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set on the left with every set on the right."""
    both = left + right
    row = np.repeat(np.arange(len(both)), [len(one) for one in both])
    _, column, seen = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    common = np.cumsum(seen > 1) - 1
    used = seen[column] > 1
    row, column = row[used], common[column[used]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, SLAB):
        a, b = np.searchsorted(column, [low, low + SLAB])
        held = np.zeros((len(both), SLAB), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        shared += held[:len(left)] @ held[len(left):].T
    return shared


def _across_components(pairs: DataFrame, labels: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents of different components that are paired with the same smallest id."""
    named = labels.select(F.col("node").alias("b"), "component")
    heads = labels.select(F.col("node").alias("a"), F.col("component").alias("head"))
    around = pairs.join(named, "b", "left").join(heads, "a", "left").select(
        "a", "b", F.coalesce("component", "b").alias("component"),
        (F.coalesce("component", "b") != F.coalesce("head", "a")).alias("outside"))
    sizes = around.groupBy("a").agg(F.count("*").alias("n"), F.count_if("outside").alias("n_outside")) \
        .where((F.col("n") > 1) & (F.col("n_outside") > 0))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    outer_blocks = F.ceil(F.col("n_outside") / BLOCK).cast("int")
    own, outer = F.pmod(F.xxhash64("b"), blocks).cast("int"), F.pmod(F.xxhash64("b"), outer_blocks).cast("int")
    # Each block of outside documents meets each block of all documents around "a" once.
    placed = around.join(sizes, "a")
    every = placed.select("a", "b", "component", F.lit(False).alias("outside"), own.alias("own"),
                          F.explode(F.sequence(F.lit(0), outer_blocks - 1)).alias("outer"))
    outside = placed.where("outside").select("a", "b", "component", "outside", outer.alias("outer"),
                                             F.explode(F.sequence(F.lit(0), blocks - 1)).alias("own"))
    rows = every.unionByName(outside).join(texts.select(F.col("doc_id").alias("b"), "text"), "b")

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        flag = table["outside"]
        left, right = table.filter(flag), table.filter(pc.invert(flag))
        sets = [list(_sets(side["text"].combine_chunks(), width)) if side.num_rows else [] for side in (left, right)]
        if not sets[0] or not sets[1]:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        shared = _shared(*sets)
        total = np.add.outer([len(one) for one in sets[0]], [len(one) for one in sets[1]])
        parts = [np.asarray(side["component"]) for side in (left, right)]
        alike = (100 * shared >= percent * (total - shared)) & (parts[0][:, None] != parts[1][None, :])
        x, y = np.nonzero(alike)
        _, one = np.unique(np.stack([parts[0][x], parts[1][y]]), axis=1, return_index=True)
        return pa.table({"a": np.asarray(left["b"])[x[one]], "b": np.asarray(right["b"])[y[one]]})

    return rows.select("a", "own", "outer", "b", "component", "outside", "text") \
        .groupBy("a", "own", "outer").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document with an id.

    Documents are linked if ``100 * intersection >= percent * union`` of their
    shingle sets.  ``component_id`` is the smallest id that links lead to; the
    document with that id is kept.
    """
    sketches = stored(sketch(docs.where(F.col("doc_id").isNotNull()), width), "sketches")
    same_set = ["set_low", "set_high", "n_shingles"]
    classes = sketches.where(F.col("n_shingles") > 0).groupBy(*same_set) \
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where(F.col("copies") > 1)
    members = stored(sketches.select("doc_id", *same_set).join(classes, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "classes")
    copies = members.where(F.col("doc_id") != F.col("first")).select("doc_id")

    banded = sketches.select("doc_id", "bands").join(copies, "doc_id", "left_anti") \
        .select("doc_id", F.explode("bands").alias("bucket"))
    leaders = banded.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.count("*").alias("size")).where(F.col("size") > 1)
    pairs = stored(banded.join(leaders, "bucket").where(F.col("a") != F.col("doc_id"))
                   .select("a", F.col("doc_id").alias("b")).distinct(), "near-pairs")
    texts = _texts_of(pairs, docs, sketches)
    links = stored(_verified(pairs, texts, width, percent), "near-links")
    labels = connected_components(links, "a", "b")

    late = stored(_across_components(pairs, labels, texts, width, percent), "late-links")
    if late.limit(1).count():
        labels = connected_components(links.union(late), "a", "b")
    component = F.coalesce("component", "first")
    return members.join(labels, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def keep_first(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates, with all its columns; rows without id stay.

    The row with the smallest id is kept.  Rows are compared by their texts
    alone, so rows that repeat an id stay if their texts differ enough.
    """
    # A number stored with the rows tells those of one id apart.
    row = f"{free_prefix(docs)}row"
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    known = rows.where(F.col("doc_id").isNotNull())
    groups = near_duplicates(known.select(F.col(row).alias("doc_id"), "text"), width, percent) \
        .select(F.col("doc_id").alias(row), "component_id")
    first = groups.join(known.select(row, "doc_id"), row).groupBy("component_id") \
        .agg(F.min(F.struct("doc_id", row)).alias("first")).select(f"first.{row}")
    dropped = groups.join(first, row, "left_anti").select(row)
    return rows.join(dropped, row, "left_anti").select(*docs.columns)

"""Collocations: phrases whose words occur together far more often than apart.

Occurrences are relations, mined length by length.  The relation of one
length holds the place of every occurrence of a phrase that may be frequent,
sorted by piece and position, and is kept in storage.  Merging it with itself
at the next position gives the occurrences of phrases one word longer.  These
are grouped and counted; the frequent groups then select, as a semi-join, the
occurrences from which the next length grows.

A relation is stored in blocks: a row holds all occurrences of a stretch of
texts of one language.  Pieces never cross blocks, so the merge needs no
shuffle; only the counts of distinct phrases are exchanged.

Most groups are rare, so they are first counted by 64-bit hashes, packed into
arrays of neighbouring hashes.  The semi-join reads the frequent hashes from a
bit table of bounded size.  Either may let through a rare phrase, neither can
lose a frequent one, and what is left is counted by its text, so results are
exact.

Texts are split into pieces at ``. , ; : ! ?`` and line breaks, and pieces
into words at spaces and tabs.  NULL text counts as empty, NULL language as
``und``.  Repeated rows count each time.  An empty table gives no rows.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmerge.llm.staging import stored
from feedmerge.llm.text import buffers, hash_word, mix, slices, word_bytes, word_hashes, words

LONGEST = 5
#: Bits of the table of frequent phrases that tasks hold in memory.
FILTER_BITS = 1 << 27
BREAKS = ".,;:!?\n\v\f\r"
_WORD = word_bytes(apart=BREAKS + " \t")
_BREAK = ~word_bytes(apart=BREAKS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


#: Bytes of text in a block of occurrences.
BLOCK = 1 << 23

#: Distinct phrases, about, whose counts are added up together.
GROUP = 1 << 21

RELATION = "lang string, gaps binary, codes binary, phrases array<string>"
COUNTS = "lang string, phrase string, n long"


class Occurrences(NamedTuple):
    """A block of a relation: occurrence ``i`` of ``phrases[codes[i]]`` begins at ``places[i]``.

    Places are sorted; they rise by one within a piece and by more between pieces.
    """

    lang: str
    places: np.ndarray
    codes: np.ndarray
    phrases: pa.Array


Blocks = Iterator[Occurrences]


def _strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A string column of consecutive runs of bytes."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))


def placed_words(batches: Iterator[pa.RecordBatch]) -> Blocks:
    """The relation of single words, from rows of ``lang, text``."""
    for batch in batches:
        for lang in pc.unique(batch.column(0)):
            column = batch.column(1).filter(pc.equal(batch.column(0), lang))
            for start, end in slices(column, BLOCK):
                data, offsets = buffers(column.slice(start, end - start))
                starts, ends, first = words(data, offsets, _WORD)
                if not len(starts):
                    continue
                breaks = np.cumsum(_BREAK[data], dtype=np.int32)[starts]
                rows = np.repeat(np.arange(end - start), np.diff(first))
                found = _strings(_LOWER[data[_WORD[data]]], ends - starts).dictionary_encode()
                yield Occurrences(lang.as_py(), (np.arange(len(starts)) + breaks + rows).astype(np.int32),
                                  np.asarray(found.indices), found.dictionary)


def stored_blocks(batches: Iterator[pa.RecordBatch]) -> Blocks:
    """The blocks of a stored relation."""
    for batch in batches:
        for row in range(batch.num_rows):
            lang, gaps, codes, phrases = (column[row] for column in batch.columns)
            yield Occurrences(lang.as_py(), np.cumsum(np.frombuffer(gaps.as_buffer(), np.int32), dtype=np.int32),
                              np.frombuffer(codes.as_buffer(), np.int32), phrases.values)


def _word_codes(phrases: pa.Array) -> np.ndarray:
    """The hashes of the words of phrases of one length, a row for each phrase."""
    data, offsets = buffers(phrases)
    starts, ends, _ = words(data, offsets, _WORD)
    return word_hashes(data, starts, ends).reshape(len(phrases), -1)


def _joined(code: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase and one more word."""
    return mix(code * np.uint64(0x9E3779B97F4A7C15) + word)


def phrase_codes(lang: str, phrases: pa.Array) -> np.ndarray:
    """A 64-bit hash for each of several phrases of one length."""
    code = np.full(len(phrases), hash_word(lang), np.uint64)
    for word in _word_codes(phrases).T if len(phrases) else []:
        code = _joined(code, word)
    return code


class Extended(NamedTuple):
    """Occurrences of phrases one word longer than those of ``block``.

    Occurrence ``i`` of phrase ``numbers[i]`` begins at ``places[i]``; phrase ``j`` is
    ``phrases[left[j]]`` with the last word of ``phrases[right[j]]``.
    """

    block: Occurrences
    places: np.ndarray
    numbers: np.ndarray
    left: np.ndarray
    right: np.ndarray
    codes: np.ndarray


def extended(blocks: Blocks) -> Iterator[Extended]:
    """Each relation merged with itself at the next position."""
    for block in blocks:
        at = np.flatnonzero(block.places[1:] == block.places[:-1] + 1)
        if not len(at):
            continue
        pairs, numbers = np.unique(block.codes[at].astype(np.int64) * len(block.phrases) + block.codes[at + 1],
                                   return_inverse=True)
        left, right = np.divmod(pairs, len(block.phrases))
        codes = _joined(phrase_codes(block.lang, block.phrases)[left], _word_codes(block.phrases)[right, -1])
        yield Extended(block, block.places[at], numbers, left, right, codes)


def _row(lang: str, places: np.ndarray, codes: np.ndarray, phrases: pa.Array) -> pa.RecordBatch:
    """A block as a row of its relation."""
    gaps = np.diff(places, prepend=np.int32(0)).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array([lang], pa.string()), pa.array([gaps.tobytes()], pa.binary()),
        pa.array([codes.astype(np.int32).tobytes()], pa.binary()),
        pa.ListArray.from_arrays(pa.array([0, len(phrases)], pa.int32()), phrases)], ["lang", "gaps", "codes", "phrases"])


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, codes, found in placed_words(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), found, pa.array(np.bincount(codes, minlength=len(found)))],
                ["lang", "phrase", "n"])

    return texts.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _packed(codes: np.ndarray, counts: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Counts dealt out by their codes: ``(order, groups, bounds, counts)``.

    ``order`` sorts the codes; group ``groups[i]`` takes those between ``bounds[i]`` and
    ``bounds[i + 1]``.  A corpus of ``total`` words gives groups of about ``GROUP`` codes.
    """
    order = np.argsort(codes)
    group = (codes[order] >> np.uint64(32)).astype(np.int64) * (total // GROUP + 1) >> 32
    cuts = np.flatnonzero(np.diff(group, prepend=-1))
    bounds, sizes = np.append(cuts, len(codes)), counts[order].astype(np.int32)
    return order, group[cuts], bounds, pa.array([sizes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(one.as_buffer(), kind) for one in column])


def _frequent_phrases(relation: DataFrame, least: int, total: int) -> DataFrame:
    """The phrases of a relation that occur at least ``least`` times, counted by their texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, numbers, phrases in stored_blocks(batches):
            order, groups, bounds, counts = _packed(phrase_codes(lang, phrases), np.bincount(numbers, minlength=len(phrases)), total)
            yield pa.RecordBatch.from_arrays([
                pa.array(groups), pa.array([lang] * len(groups), pa.string()),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), phrases.take(pa.array(order))), counts],
                ["group", "lang", "phrases", "counts"])

    def add(table: pa.Table) -> pa.Table:
        phrases = table["phrases"].combine_chunks()
        rows = pa.table({"lang": table["lang"].take(pc.list_parent_indices(phrases)), "phrase": phrases.flatten(),
                         "n": _numbers(table["counts"], np.int32).astype(np.int64)})
        sums = rows.group_by(["lang", "phrase"]).aggregate([("n", "sum")])
        return sums.filter(pc.greater_equal(sums["n_sum"], least)).select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])

    packed = relation.mapInArrow(count, "group long, lang string, phrases array<string>, counts binary")
    return packed.groupBy("group").applyInArrow(add, COUNTS)


def _frequent_codes(relation: DataFrame, least: int, total: int) -> DataFrame:
    """``code`` of phrases one word longer that occur at least ``least`` times in a corpus of ``total`` words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in extended(stored_blocks(batches)):
            order, groups, bounds, counts = _packed(found.codes, np.bincount(found.numbers), total)
            codes = found.codes[order]
            yield pa.RecordBatch.from_arrays([
                pa.array(groups), pa.array([codes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()), counts],
                ["group", "codes", "counts"])

    def add(table: pa.Table) -> pa.Table:
        codes, counts = _numbers(table["codes"], np.uint64), _numbers(table["counts"], np.int32)
        order = np.argsort(codes, kind="stable")  # merges the sorted runs
        codes = codes[order]
        begins = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        totals = np.add.reduceat(counts[order], begins, dtype=np.int64)
        return pa.table({"code": codes[begins][totals >= least].view(np.int64)})

    return relation.mapInArrow(count, "group long, codes binary, counts binary").groupBy("group").applyInArrow(add, "code long")


def _codes(frequent: DataFrame) -> DataFrame:
    """``code`` of each of several words."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column(0)):
                codes = phrase_codes(lang.as_py(), batch.column(1).filter(pc.equal(batch.column(0), lang)))
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64))], ["code"])

    return frequent.select("lang", "phrase").mapInArrow(hash_words, "code long")


def _bit_table(codes: DataFrame) -> np.ndarray:
    """A table with a bit set for each code: of fixed size, however many there are."""
    bit = F.pmod("code", F.lit(FILTER_BITS))
    cells = codes.groupBy(F.shiftright(bit, 6).alias("cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS >> 6, np.int64)
    table[np.asarray(cells["cell"])] = np.asarray(cells["bits"])
    return table


def _known(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which codes have their bit set."""
    bits = (codes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (table[bits >> 6] >> (bits & 63) & 1).astype(bool)


def _frequent_words(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """The stored relation of frequent words."""
    shared = docs.sparkSession.sparkContext.broadcast(_bit_table(_codes(frequent)))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, places, codes, phrases in placed_words(batches):
            known = _known(shared.value, phrase_codes(lang, phrases))
            kept = known[codes]
            yield _row(lang, places[kept], (np.cumsum(known) - 1)[codes[kept]], phrases.filter(pa.array(known)))

    return stored(docs.mapInArrow(select, RELATION), "occurrences")


def _frequent_longer(relation: DataFrame, frequent: DataFrame) -> DataFrame:
    """The stored relation of phrases one word longer whose codes are frequent."""
    shared = relation.sparkSession.sparkContext.broadcast(_bit_table(frequent))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, places, numbers, left, right, codes in extended(stored_blocks(batches)):
            known = _known(shared.value, codes)
            kept = known[numbers]
            phrases = pc.binary_join_element_wise(
                block.phrases.take(pa.array(left[known])),
                pc.replace_substring_regex(block.phrases.take(pa.array(right[known])), "^.* ", ""), " ")
            yield _row(block.lang, places[kept], (np.cumsum(known) - 1)[numbers[kept]], phrases)

    return stored(relation.mapInArrow(select, RELATION), "occurrences")


def frequent_phrases(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, n, length`` of all phrases of up to ``LONGEST`` words that occur at
    least ``least`` times, and ``lang, total``, the number of words of each language."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.col("text").cast("string").alias("text"))
    counts = stored(_word_counts(texts), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    found = counts.where(F.col("n") >= least).withColumn("length", F.lit(1))
    relation = _frequent_words(texts, found)
    held = totals.agg(F.sum("total")).first()[0] or 0
    for length in range(2, LONGEST + 1):
        relation = _frequent_longer(relation, _frequent_codes(relation, least, held))
        frequent = stored(_frequent_phrases(relation, least, held), "frequent-phrases")
        found = found.union(frequent.withColumn("length", F.lit(length)))
    return found, totals


def _joined_words(start: Column | int, count: Column) -> Column:
    """``count`` words of ``phrase`` from word ``start``, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), start, count), " ")


def _top(scored: DataFrame, parts: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*parts).orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of the ``top`` collocations of each language.

    Cutting a phrase that occurs ``a`` times in two gives parts that occur ``l``
    and ``r`` times; of ``n`` words, chance alone would join them ``l * r / n``
    times.  ``score`` is a thousand times the ratio of ``a`` to that, rounded
    down, for the cut where it is lowest.  Phrases that never occur outside a
    longer one are left out.
    """
    found, totals = frequent_phrases(docs, least)
    counts = found.select("lang", F.col("phrase").alias("part"), F.col("n").alias("held"))
    phrases = found.where(F.col("length") > 1).select("lang", "phrase", F.col("n").alias("a"), "length")

    inside = phrases.where(F.col("length") > 2).select("lang", "a", F.explode(F.array(
        _joined_words(1, F.col("length") - 1), _joined_words(2, F.col("length") - 1))).alias("phrase"))
    cuts = phrases.join(inside, ["lang", "phrase", "a"], "left_anti") \
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    halves = cuts.withColumn("left", _joined_words(1, F.col("k"))) \
        .withColumn("right", _joined_words(F.col("k") + 1, F.col("length") - F.col("k")))
    for side, name in (("left", "l"), ("right", "r")):
        halves = halves.join(counts.select("lang", F.col("part").alias(side), F.col("held").alias(name)), ["lang", side])
    # Products of two counts need more than 64 bits.
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r", "total")}
    scored = halves.join(totals, "lang").select(
        "lang", "phrase", "a", F.col("total").alias("n"),
        F.struct(F.call_function("div", exact["a"] * exact["total"] * 1000, exact["l"] * exact["r"]).alias("score"),
                 "k", "l", "r").alias("cut"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min("cut").alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # The best of each task first, so that no task ranks all phrases of a large language.
    first = _top(lowest.withColumn("task", F.spark_partition_id()), ["lang", "task"], top).drop("task", "rank")
    return _top(first, ["lang"], top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

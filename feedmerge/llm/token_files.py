"""Token-id files: texts encoded into Parquet list columns that can be read selectively.

Files hold one row per document in ascending id order: its id, the number of
its tokens, its place within the file set and the token ids as a list column.
Token ids are dictionary-encoded (or delta-encoded, on request); ids and
counts, which rise slowly, are delta-encoded.  Row groups are small enough for
a reader to skip most of a file by document id, and the page index that the
writer adds lets it skip pages within a row group.  Metadata can be read
without touching the tokens.

NULL text counts as empty: such a document holds the end token only.  Repeated
ids stay separate rows, next to each other; a NULL id sorts first.  An empty
table gives an empty file set.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmerge.llm.tokens import encoder, with_end

SCHEMA = "doc_id long, file_part int, part_start long, n_tokens long, tokens array<int>"
#: Bytes of column data in a row group, and rows in a page.
ROW_GROUP = 32 << 20
PAGE_ROWS = 2_000


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, encoding: str = "dictionary") -> None:
    """Encode ``text`` of ``docs`` and write the files of ``path``, which must not exist."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for ids, lengths in encoder(tokenizer).encode(batch.column(1)):
                ids, lengths = with_end(ids, lengths, end_id)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(lengths)),
                    pa.array(np.full(len(lengths), part, np.int32)),
                    pa.array(before + ends - lengths),
                    pa.array(lengths),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                             pa.array(ids.astype(np.int32))),
                ], ["doc_id", "file_part", "part_start", "n_tokens", "tokens"])
                before += int(ends[-1])
                at += len(lengths)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(encode, SCHEMA).write
     .option("compression", "zstd")
     .option("parquet.writer.version", "v2")
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#tokens.list.element", str(encoding == "dictionary").lower())
     .option("parquet.block.size", str(ROW_GROUP))
     .option("parquet.page.row.count.limit", str(PAGE_ROWS))
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` of a file set; ``start`` counts the tokens
    of all documents before it.  Only the columns a caller uses are read."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    parts = rows.groupBy("file_part").agg(F.sum("n_tokens").alias("held"))
    # One row per file, so the running total over files is small enough for every task.
    earlier = Window.orderBy("file_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select("file_part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("part_begin"))
    return rows.join(F.broadcast(begins), "file_part").select(
        "doc_id", (F.col("part_begin") + F.col("part_start")).alias("start"), "n_tokens", "tokens")


def token_digests(rows: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens`` with the CRC-32 of the tokens as little-endian 32-bit integers."""
    import zlib

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(3)
            ends = np.asarray(tokens.offsets)
            ids = np.asarray(tokens.values).astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long")

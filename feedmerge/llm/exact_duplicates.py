"""Exact duplicates by merging sorted runs of digests in a tree.

A text's identity is the SHA-256 of its characters without ASCII white space.
Each partition of the documents is a run.  In every round, groups of
neighbouring runs exchange their digests and merge them in digest order; of
equal digests, the merged run keeps one row: the number of copies so far and
the best candidate to stay.  After a few rounds one run is left, spread over
all tasks by digest.  The answer then goes back to the documents run by run,
so even a text that makes up a third of the corpus is never in one task: a
digest reaches a round at most once per run.

The document with the most characters stays, then the one with the smallest
id, then the first row read.  NULL text counts as empty, and all empty and
blank texts are copies of each other.  A NULL id gives way to any other.  Rows
that repeat an id are documents of their own.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.staging import stored

#: Runs that merge into one in a round, as a power of two.
FAN_IN_BITS = 4
#: A generated row number holds the number of its partition above this bit.
PARTITION_BIT = 33


def text_digests(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """``row, doc_id, digest, characters`` of every document; ``row`` numbers the rows
    and, above ``PARTITION_BIT``, their runs."""
    row = F.monotonically_increasing_id() if row is None else row
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        row.alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.sha2(F.regexp_replace(text, r"[ \x09-\x0D]+", ""), 256)).alias("digest"),
        F.length(text).alias("characters"))


def merge_runs(runs: DataFrame, count: int) -> DataFrame:
    """Merge ``count`` runs of ``run, digest, best, copies`` into one, a tree level at a time.

    ``best`` is smallest for the document that stays; partial aggregation
    merges equal digests of a task before they are exchanged.
    """
    while count > 1:
        runs = runs.groupBy(F.shiftright("run", FAN_IN_BITS).alias("run"), "digest").agg(
            F.min("best").alias("best"), F.sum("copies").alias("copies"))
        count = (count - 1 >> FAN_IN_BITS) + 1
    return runs


def _resolved(digests: DataFrame) -> DataFrame:
    """Every row of ``digests`` with ``keep_row``, ``keep_id`` and ``group_size`` of its group."""
    best = F.struct((-F.col("characters")).alias("shorter"), F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
    rows = digests.withColumn("run", F.shiftright("row", PARTITION_BIT))
    runs = rows.groupBy("run", "digest").agg(F.min(best).alias("best"), F.count("*").alias("copies"))
    last = digests.agg(F.max("row")).first()[0]
    merged = merge_runs(runs, ((last or 0) >> PARTITION_BIT) + 1)
    answers = runs.select("run", "digest").join(merged.where(F.col("copies") > 1).drop("run"), "digest")
    return rows.join(answers, ["run", "digest"], "left").select(
        "row", "doc_id", "digest", F.coalesce("best.row", "row").alias("keep_row"),
        F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every document."""
    return _resolved(stored(text_digests(docs), "digests")).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def keep_longest(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns."""
    # Numbered rows are stored, since a second scan might number them differently.
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("document")),
                      "numbered")
    digests = stored(text_digests(numbered.select("number", "document.doc_id", "document.text"), F.col("number")), "digests")
    kept = _resolved(digests).where(F.col("row") == F.col("keep_row")).select(F.col("row").alias("number"))
    return numbered.join(kept, "number", "left_semi").select("document.*")

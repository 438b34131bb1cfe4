"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that its
predecessor kept and returns those it keeps, with their columns as they are;
the last returns the pieces of the packed sequences.  ``run`` writes what each
step returns to shared storage before the next one reads it, so a lost executor
costs at most the step at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmerge.llm import benchmark_leaks, language, near_duplicates, packing, toxicity
from feedmerge.llm.jobs import SEQUENCE_TOKENS
from feedmerge.llm.staging import landed, stored
from feedmerge.llm.tokens import default_tokenizer

#: Token id after each document.
END_OF_TEXT = 50256


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; whatever language a text with letters is in, it stays."""
    return language.keep_identified(docs, language.train(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably toxic, as the labelled ones teach."""
    return toxicity.keep_harmless(docs, toxicity.train(docs, landed(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree by four fifths."""
    return near_duplicates.keep_first(docs, width=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return benchmark_leaks.keep_unleaked(docs, landed(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences: one row per piece,
    with its token ids, sequence and place there.  Only the end of a document gives
    END_OF_TEXT, not a text that spells it out."""
    pieces = packing.token_pieces(docs, default_tokenizer(), END_OF_TEXT, SEQUENCE_TOKENS, special_tokens=False)
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("language", identify_language),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the landed documents; returns the packed pieces."""
    docs = landed(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)

"""Entry points: each applies one operator to the landed tables of a folder.

``folder`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings`` as ``<name>.parquet``.  Token jobs take the tokenizer's file
from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.llm import benchmark_leaks as leaks
from feedmerge.llm import collocations, curve_shards, exact_duplicates, language, license_scan, near_duplicates, neighbours, packing, resampling, token_files, toxicity, url_filter
from feedmerge.llm.staging import landed
from feedmerge.llm.tokens import default_tokenizer
from feedmerge.sources.storage import new_run_dir

#: Tokens of a packed training sequence.
SEQUENCE_TOKENS = 1024


def _fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id's decimal digits."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and digest what the files hold."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(landed(spark, folder, "documents"), path, default_tokenizer(), end_id=0)
    return token_files.token_digests(token_files.read_token_files(spark, path))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = landed(spark, folder, "documents")
    model = language.train(docs.where(_fold(4) != 2))
    return language.predict(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, with a digest of every piece."""
    pieces = packing.token_pieces(landed(spark, folder, "documents"), default_tokenizer(), 2, SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "part", "nth")
    return packing.pack(digests, SEQUENCE_TOKENS)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four of five folds of the labels."""
    docs, labels = landed(spark, folder, "documents"), landed(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(_fold(5) != 0))
    return toxicity.predict(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(landed(spark, folder, "documents"), width=2, percent=80)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, with the items."""
    return leaks.leaks(landed(spark, folder, "documents"), landed(spark, folder, "benchmark"))


#: Hosts and paths that are blocked or allowed; each rule also covers the host's subdomains.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules for its address and its aliases."""
    pages = landed(spark, folder, "pages")
    return url_filter.judge_urls(pages, url_filter.declared_links(pages),
                                 spark.createDataFrame(URL_RULES, url_filter.RULES))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Documents in shards along a curve through language, source and text size."""
    text = F.coalesce("text", F.lit(""))
    docs = landed(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source")
    cells = [curve_shards.category_cell(F.col("lang")), curve_shards.category_cell(F.col("source")),
             curve_shards.size_cell(F.col("size"))]
    return curve_shards.curve_shards(docs, cells, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document mentions or carries a notice of."""
    templates = license_scan.PHRASES + license_scan.NOTICES
    found = license_scan.scan(landed(spark, folder, "documents"), templates)
    phrases = F.filter("matches", lambda match: match["template"] < len(license_scan.PHRASES))
    names = F.array(*[F.lit(template.label) for template in templates])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(
            F.transform(matches, lambda match: F.get(names, match["template"])))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"), F.array_max(phrases["start"]).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.col("matches")["share"]), F.lit(0.0)).alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth."""
    vectors = landed(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return exact_duplicates.exact_duplicates(landed(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the twentieth drawn by it."""
    return resampling.resample(landed(spark, folder, "documents"), landed(spark, folder, "benchmark"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations.collocations(landed(spark, folder, "documents"))

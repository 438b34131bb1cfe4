"""Toxicity scores from gradient-boosted trees over dense features.

A text is described by a few rates: how dense its words are in a lexicon of
abuse, how often those words stand near a second-person pronoun, and how much
it uses capitals, exclamation marks, other punctuation and disguised words.
Boosted trees turn the rates into a raw score and isotonic regression into a
probability.

The lexicon is learned from the labelled texts: word stems whose presence in
toxic texts cannot be chance.  Stems also catch inflected and invented
variants.  Training reads a bounded number of labelled documents; scoring
reads every text in full.  A NULL or empty text has zero rates and gets the
score those have.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import TYPE_CHECKING, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.staging import stored
from feedmerge.llm.text import ALNUM, buffers, hash_word, slices, word_hashes, words

# Spark's machine learning package is loaded where it is used, not in the tasks that import this module.
if TYPE_CHECKING:
    from pyspark.ml.classification import GBTClassificationModel
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import IsotonicRegressionModel

#: Labelled documents that training reads at most.
TRAINING_ROWS = 20_000
#: One in so many labelled texts only serves to calibrate the scores.
CALIBRATION_PART = 4
#: Stems the lexicon holds at most, their lengths in bytes, and how unlikely chance must
#: be as their explanation (twice the log-likelihood ratio).
LEXICON_SIZE = 2_000
STEM_BYTES = (4, 6)
LEAST_EVIDENCE = 20.0
#: Words on either side in which a pronoun counts as near.
NEAR = 5

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you", "your", "yours", "yourself", "u", "ur",
    "du", "dich", "dir", "dein", "deine", "ihr", "euch", "euer",
    "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos",
    "tú", "ti", "usted", "ustedes", "vosotros", "tus", "su",
)

FEATURES = ("abuse_density", "abuse_count", "abuse_near_you", "you_density", "capitals", "exclamations",
            "punctuation", "disguised", "length")


def _stems(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    return [word_hashes(data, starts, np.minimum(ends, starts + size)) for size in STEM_BYTES]


def features(column: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """A row of ``FEATURES`` per text; ``lexicon`` holds sorted stem hashes."""
    pronouns = np.sort(np.array([hash_word(word) for word in SECOND_PERSON], np.uint64))
    kinds = np.zeros((4, 256), bool)
    kinds[0, ord("A"):ord("Z") + 1] = True
    kinds[1, [ord("!"), ord("?")]] = True
    kinds[2] = ~ALNUM & (np.arange(256) > 32)
    found = []
    for start, end in slices(column):
        data, offsets = buffers(column.slice(start, end - start))
        begins, ends, first = words(data, offsets, ALNUM)
        listed = np.zeros(len(begins), bool)
        if len(lexicon):
            for stems in _stems(data, begins, ends):
                listed |= lexicon[np.searchsorted(lexicon, stems) % len(lexicon)] == stems
        full = word_hashes(data, begins, ends)
        you = pronouns[np.searchsorted(pronouns, full) % len(pronouns)] == full
        heard = np.concatenate([[0], np.cumsum(you)])
        place = np.arange(len(begins))
        row = np.repeat(np.arange(end - start), np.diff(first))
        near = heard[np.minimum(place + NEAR + 1, first[row + 1])] > heard[np.maximum(place - NEAR, first[row])]
        # A symbol or digit between two letters, as in "id1ot" or "st*pid".
        letter = kinds[0][data] | ((data >= ord("a")) & (data <= ord("z")))
        odd = ~letter & (data > 32) & (data < 128) & (data != ord("'")) & (data != ord("-"))
        disguised = np.zeros(len(data), bool)
        disguised[1:-1] = odd[1:-1] & letter[:-2] & letter[2:]

        def total(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])

        count, size = np.maximum(1, np.diff(first)), np.maximum(1, np.diff(offsets))
        abuse = total(listed, first)
        found.append(np.stack([
            abuse / count, np.log1p(abuse), total(listed & near, first) / np.maximum(1, abuse), total(you, first) / count,
            total(kinds[0][data], offsets) / size, total(kinds[1][data], offsets) / size,
            total(kinds[2][data], offsets) / size, total(disguised, offsets) / count, np.log1p(np.diff(offsets)),
        ], 1))
    return np.concatenate(found) if found else np.zeros((0, len(FEATURES)))


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Hashes of the stems that mark ``toxic`` texts: at most ``LEXICON_SIZE``, the surest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch.column(1))
            parts: list[tuple[np.ndarray, np.ndarray]] = []
            for start, end in slices(batch.column(0)):
                data, offsets = buffers(batch.column(0).slice(start, end - start))
                begins, ends, first = words(data, offsets, ALNUM)
                both = _stems(data, begins, ends)
                for row in range(end - start):
                    own = np.unique(np.concatenate([stems[first[row]:first[row + 1]] for stems in both]))
                    parts.append((own, np.full(len(own), toxic[start + row], np.int64)))
            stems, place = np.unique(np.concatenate([own for own, _ in parts]), return_inverse=True)
            hits = np.bincount(place, np.concatenate([flags for _, flags in parts]), minlength=len(stems))
            yield pa.RecordBatch.from_arrays(
                [pa.array(stems.view(np.int64)), pa.array(hits.astype(np.int64)), pa.array(np.bincount(place, minlength=len(stems)))],
                ["stem", "hits", "seen"])

    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    if not totals["toxic"] or totals["toxic"] == totals["n"]:
        return np.zeros(0, np.uint64)
    base = totals["toxic"] / totals["n"]
    counted = labelled.select("text", "toxic").mapInArrow(count, "stem long, hits long, seen long") \
        .groupBy("stem").agg(F.sum("hits").alias("hits"), F.sum("seen").alias("seen"))
    share = F.col("hits") / F.col("seen")
    rest = F.col("seen") - F.col("hits")
    evidence = 2 * (F.col("hits") * F.log(share / base)
                    + F.when(rest > 0, rest * F.log((1 - share) / (1 - base))).otherwise(0.0))
    sure = counted.where((share > (1 + base) / 2) & (F.col("hits") > 0)).withColumn("evidence", evidence) \
        .where(F.col("evidence") > LEAST_EVIDENCE).orderBy(F.desc("evidence"), "stem").limit(LEXICON_SIZE)
    return np.sort(np.array([row["stem"] for row in sure.select("stem").collect()], np.int64).view(np.uint64))


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    #: None if the labelled rows hold one class only; every score is then ``base``.
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base: float


def _with_features(docs: DataFrame, lexicon: np.ndarray, name: str) -> DataFrame:
    """All columns of ``docs`` and the features of ``text`` as array ``name``."""
    place = docs.columns.index("text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = features(batch.column(place), lexicon)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(rates) + 1, dtype=np.int32) * len(FEATURES)),
                                            pa.array(rates.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, flat], [*batch.schema.names, name])

    from pyspark.sql import types as T

    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.ArrayType(T.DoubleType()))])
    return docs.mapInArrow(describe, schema)


def _assembler(name: str) -> VectorAssembler:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=[f"{name}_{feature}" for feature in FEATURES], outputCol=f"{name}_vector")


def _vectors(described: DataFrame, name: str) -> DataFrame:
    spread = described.select("*", *[F.col(name)[i].alias(f"{name}_{feature}") for i, feature in enumerate(FEATURES)])
    return _assembler(name).transform(spread).drop(*[f"{name}_{feature}" for feature in FEATURES])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` of the ``labels`` (``doc_id, toxic``), chosen by a hash of the id.

    The chosen labels are few enough to send to every task, so the documents
    are not shuffled to find their texts.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.regression import IsotonicRegression

    chosen = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("long").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    known = stored(docs.select("doc_id", F.col("text").cast("string").alias("text"))
                   .join(F.broadcast(chosen), "doc_id")
                   .select("text", "toxic", (F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_PART)) == 0).alias("apart")), "toxicity-training")
    lexicon = learn_lexicon(known.where(~F.col("apart")))
    rated = stored(_with_features(known, lexicon, "rates").select("rates", "toxic", "apart").coalesce(4), "toxicity-features")
    totals = rated.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    base = (totals["toxic"] or 0) / max(1, totals["n"])
    if base in (0.0, 1.0):
        return ToxicityModel(lexicon, None, None, base)
    table = _vectors(rated, "rates").withColumn("toxic", F.col("toxic").cast("double"))
    # With so few labels that a part lacks a class, all rows serve both purposes.
    classes = {row["apart"]: row["classes"] for row in rated.groupBy("apart").agg(F.count_distinct("toxic").alias("classes")).collect()}
    learned, held = (table.where(~F.col("apart")), table.where("apart")) if list(classes.values()) == [2, 2] else (table, table)
    trees = GBTClassifier(featuresCol="rates_vector", labelCol="toxic", maxIter=12, maxDepth=4, stepSize=0.3,
                          minInstancesPerNode=5, seed=1).fit(learned)
    # Rows that the trees have learned are scored too surely to calibrate them.
    raw = trees.transform(held).select(vector_to_array("probability")[1].alias("raw"), "toxic")
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(raw)
    return ToxicityModel(lexicon, trees, calibration, base)


def _scored(docs: DataFrame, model: ToxicityModel, name: str) -> DataFrame:
    """All columns of ``docs`` and their score as column ``name``."""
    from pyspark.ml.functions import vector_to_array

    if model.trees is None:
        return docs.withColumn(name, F.lit(float(model.base)))
    mid = f"{name}_rates"
    table = _vectors(_with_features(docs, model.lexicon, mid), mid)
    trees = model.trees.copy().setFeaturesCol(f"{mid}_vector").setProbabilityCol(f"{name}_probability") \
        .setRawPredictionCol("").setPredictionCol("")
    raw = trees.transform(table).withColumn(f"{name}_raw", vector_to_array(f"{name}_probability")[1])
    scored = model.calibration.copy().setFeaturesCol(f"{name}_raw").setPredictionCol(name).transform(raw)
    return scored.select(*docs.columns, F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col(name))).alias(name))


def predict(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every document."""
    return _scored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")),
                   model, "score")


def keep_harmless(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns as they are."""
    name = "toxicity"
    while any(column.startswith(name) for column in docs.columns):
        name = f"own_{name}"
    return _scored(docs, model, name).where(F.col(name) < threshold).select(*docs.columns)

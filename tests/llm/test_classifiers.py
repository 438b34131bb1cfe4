"""Language and toxicity: accuracy on held-out rows, and defined results for odd ones."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from feedmerge.llm import jobs, language, toxicity
from tests.llm.rows import DOCS, odd_documents, prose


def test_codewords_correct_a_wrong_bit():
    for languages in (3, 4, 6, 12):
        code = language.codewords(languages).astype(int)
        apart = (code.shape[1] - code @ code.T) / 2
        assert apart[~np.eye(languages, dtype=bool)].min() >= (2 if languages == 3 else 3)


def test_languages_are_found_on_held_out_documents(spark, sf001):
    found = jobs.document_languages(spark, sf001)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    right = found.join(docs, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame(odd_documents(), DOCS)
    labelled = spark.createDataFrame([("en", prose(5)), ("xx", "zzq qqz zqz " * 20), (None, "y"), ("en", None)],
                                     "lang string, text string")
    model = language.train(labelled)
    found = {row["doc_id"]: row for row in language.predict(docs, model).collect()}
    unread = {i for i, row in found.items() if row["lang_pred"] == "und"}
    assert unread == {0, 1, 2, 3}
    assert all(found[i]["score"] == 0 for i in unread)
    assert found[6]["lang_pred"] == "en"
    kept = language.keep_identified(docs, model)
    assert kept.columns == docs.columns and kept.count() == len(found) - 4


def test_texts_in_other_languages_are_dropped(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = language.train(docs)
    unsure = {row["doc_id"] for row in language.predict(docs, model).where("ambiguous").collect()}
    kept = language.keep_identified(docs, model, ["fr", "de"]).select("doc_id", "lang").collect()
    counts = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    sure = [row["lang"] for row in kept if row["doc_id"] not in unsure]
    assert sum(lang in ("fr", "de") for lang in sure) > 0.97 * len(sure)
    assert sum(row["lang"] in ("fr", "de") for row in kept) > 0.97 * (counts["fr"] + counts["de"])


def test_toxicity_scores_are_calibrated_on_held_out_rows(spark):
    """Made-up abuse that is labelled toxic in four of five cases scores about that much."""
    docs = [(i, prose(i) + (" you grumblenutter, you snorkwit" if i % 4 == 0 else ""), None, "x", 7) for i in range(2400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0 and i % 5 != 0)) for i in range(2400)], "doc_id long, toxic int")
    docs = spark.createDataFrame(docs, DOCS)
    scores = toxicity.predict(docs, toxicity.train(docs, labels.where("doc_id < 1600"))).where("doc_id >= 1600").collect()
    abusive = [row["score"] for row in scores if row["doc_id"] % 4 == 0]
    assert abs(sum(abusive) / len(abusive) - 0.8) < 0.08
    assert sum(row["score"] for row in scores if row["doc_id"] % 4) / len(scores) < 0.03


def test_without_labelled_text_nothing_is_identified(spark):
    model = language.train(spark.createDataFrame([], "lang string, text string"))
    docs = spark.createDataFrame(odd_documents(), DOCS)
    assert {row["lang_pred"] for row in language.predict(docs, model).collect()} == {"und"}


def _made_up_labels(spark, count: int = 400):
    """Invented prose; every fourth text is labelled toxic and carries invented abuse."""
    docs = [(i, prose(i) + (" you grumblenutter, you snorkwit" if i % 4 == 0 else ""), None, "x", 7) for i in range(count)]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(count)],
                                                                    "doc_id long, toxic int")


def test_toxic_texts_are_found_on_held_out_rows(spark):
    docs, labels = _made_up_labels(spark)
    model = toxicity.train(docs, labels.where("doc_id < 300"))
    scores = {row["doc_id"]: row["score"] for row in toxicity.predict(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    kept = toxicity.keep_harmless(docs, model)
    assert kept.columns == docs.columns and kept.where("doc_id % 4 = 0").count() == 0 and kept.count() == 300


def test_odd_texts_get_a_toxicity_score(spark):
    docs, labels = _made_up_labels(spark)
    odd = spark.createDataFrame(odd_documents(), DOCS)
    scores = toxicity.predict(odd, toxicity.train(docs, labels)).collect()
    assert len(scores) == len(odd_documents()) and all(0 <= row["score"] < 0.5 for row in scores)
    one_class = toxicity.train(docs, labels.where("toxic = 0"))
    assert {row["score"] for row in toxicity.predict(odd, one_class).collect()} == {0.0}

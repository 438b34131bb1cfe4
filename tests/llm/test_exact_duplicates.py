"""Exact duplicates against grouping in Python."""

from __future__ import annotations

import hashlib
import os

from feedmerge.llm import exact_duplicates, jobs
from tests.llm.rows import DOCS, odd_documents, prose


def _expected(rows: list[tuple]) -> list[tuple]:
    groups: dict[str, list[tuple]] = {}
    for doc_id, text in rows:
        digest = hashlib.sha256("".join(c for c in text or "" if c not in " \t\n\v\f\r").encode()).hexdigest()
        groups.setdefault(digest, []).append((-len(text or ""), doc_id))
    best = {digest: min(group)[1] for digest, group in groups.items()}
    found = []
    for doc_id, text in rows:
        digest = hashlib.sha256("".join(c for c in text or "" if c not in " \t\n\v\f\r").encode()).hexdigest()
        found.append((doc_id, best[digest], len(groups[digest]), doc_id == best[digest], digest))
    return sorted(found)


def test_groups_equal_brute_force_over_many_runs(spark):
    """Copies that differ in white space only, spread over more partitions than one merge takes."""
    texts = [row[1] for row in odd_documents()] + [prose(i % 7).replace(" ", " " * (1 + i % 3)) for i in range(400)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(40)
    assert sorted(map(tuple, exact_duplicates.exact_duplicates(docs).collect())) == _expected(rows)


def test_documents_of_the_landed_table(spark, tiny):
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet")).select("doc_id", "text")
    found = sorted(map(tuple, jobs.document_copies(spark, tiny).collect()))
    assert found == _expected([tuple(row) for row in docs.collect()])


def test_repeated_and_null_ids_are_rows_of_their_own(spark):
    rows = [(5, "a b"), (5, "a b"), (None, "ab"), (None, "a b"), (7, "c"), (7, "d")]
    found = exact_duplicates.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = sorted((row.group_size, row.doc_id is None, row.keep_id) for row in found)
    assert groups == [(1, False, 7), (1, False, 7), (4, False, 5), (4, False, 5), (4, True, 5), (4, True, 5)]
    assert sum(row.kept for row in found) == 3


def test_kept_rows_carry_their_columns(spark):
    docs = spark.createDataFrame([(i, t, "number", "row", i) for i, t in enumerate(["x y", "xy", "z", None, ""])],
                                 "doc_id long, text string, number string, row string, run int")
    kept = exact_duplicates.keep_longest(docs)
    assert kept.columns == docs.columns
    assert sorted((row.doc_id, row.number, row.row, row.run) for row in kept.collect()) == [
        (0, "number", "row", 0), (2, "number", "row", 2), (3, "number", "row", 3)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert exact_duplicates.exact_duplicates(empty).count() == exact_duplicates.keep_longest(empty).count() == 0

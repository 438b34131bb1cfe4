"""Importance resampling against a plain computation in Python."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib

from feedmerge.llm import jobs, resampling
from tests.llm.rows import DOCS, odd_documents, prose


def _features(text: str | None) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def _expected(rows: list[tuple], target: list[str]) -> list[tuple]:
    docs = {doc_id: _features(text) for doc_id, text in rows}
    s, t = [0] * 10_000, [0] * 10_000
    for _, found in docs.values():
        for bucket in found:
            s[bucket] += 1
    for text in target:
        for bucket in _features(text)[1]:
            t[bucket] += 1
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10_000) / ((s[b] + 1) * (sum(t) + 10_000)))) if s[b] else 0
            for b in range(10_000)]
    score, weight = {}, {}
    for doc_id, (_, found) in docs.items():
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight[doc_id] = sum(gain[bucket] for bucket in found)
        score[doc_id] = weight[doc_id] + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    able = sorted((doc_id for doc_id, (n, _) in docs.items() if n >= 20), key=lambda i: (-score[i], i))
    rank = {doc_id: place + 1 for place, doc_id in enumerate(able[:5 * len(able) // 100])}
    return sorted((i, len(docs[i][1]), weight[i], score[i], rank.get(i)) for i in docs)


def test_odd_texts_and_ranks_equal_brute_force(spark):
    rows = [(row[0], row[1]) for row in odd_documents()] + [(100 + i, prose(i % 50, 15 + i % 30)) for i in range(300)]
    target = [(prose(3, 40),), (None,), ("river of stone",)]
    found = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string").repartition(5),
                                spark.createDataFrame(target, "text string"))
    assert sorted(map(tuple, found.collect())) == _expected(rows, [row[0] for row in target])


def test_landed_documents(spark, tiny):
    read = {name: spark.read.parquet(os.path.join(tiny, f"{name}.parquet")) for name in ("documents", "benchmark")}
    rows = [tuple(row) for row in read["documents"].select("doc_id", "text").collect()]
    found = sorted(map(tuple, jobs.resampled_documents(spark, tiny).collect()))
    assert found == _expected(rows, [row.text for row in read["benchmark"].collect()])
    assert any(row[-1] for row in found)


def test_repeated_and_null_ids_and_empty_tables(spark):
    target = spark.createDataFrame([("river",)], "text string")
    rows = [(1, prose(1)), (1, prose(2)), (None, prose(3)), (None, None)]
    found = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string"), target, percent=50).collect()
    assert sorted(row.rank for row in found if row.rank) == [1] and len(found) == 4
    assert resampling.resample(spark.createDataFrame([], DOCS), target).count() == 0
    assert resampling.resample(spark.createDataFrame(rows, "doc_id long, text string"), target.limit(0)).count() == 4

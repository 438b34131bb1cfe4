"""The text jobs over landed tables, each against a plain computation of the columns it returns."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedmerge.llm import benchmark_leaks, jobs
from feedmerge.llm.tokens import default_tokenizer
from tests.llm.test_similarity import _groups


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def table(spark, folder: str, name: str) -> list:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def encoded(docs: list, end: int) -> list[tuple[int, list[int]]]:
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [(doc.doc_id, [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, end]) for doc in docs]


def test_token_digests(spark, folder):
    found = jobs.encoded_documents(spark, folder).collect()
    texts = encoded(table(spark, folder, "documents"), 0)
    assert Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in found) == \
        Counter((doc_id, len(ids), crc(ids)) for doc_id, ids in texts)
    start = 0
    for row in sorted(found, key=lambda row: row.start):
        assert row.start == start
        start += row.n_tokens


def test_packed_sequences(spark, folder):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in jobs.packed_documents(spark, folder).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    texts = encoded(table(spark, folder, "documents"), 2)
    for doc_id, ids in texts:
        own = [row for row in pieces[doc_id] if crc(ids[row.start:row.start + row.length]) == row.ids_crc32]
        assert {place for row in own for place in range(row.start, row.start + row.length)} == set(range(len(ids)))
    assert sum(row.length for rows in sequences.values() for row in rows) == sum(len(ids) for _, ids in texts)
    for rows in sequences.values():
        end = 0
        for row in sorted(rows, key=lambda row: row.offset):
            assert row.offset == end
            end += row.length
        assert end <= jobs.SEQUENCE_TOKENS


def test_licenses(spark, folder):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    expected = Counter()
    for doc in table(spark, folder, "documents"):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(doc.text))
        starts = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in starts]
        expected[doc.doc_id, len(words), len(starts), min(places, default=None), max(places, default=None),
                 ",".join(sorted({label for _, label in starts}))] += 1
    found = jobs.document_licenses(spark, folder).collect()
    assert Counter((row.doc_id, row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) for row in found) == expected
    assert all(set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1 for row in found)


def test_shards(spark, folder):
    found = jobs.sharded_documents(spark, folder).collect()
    texts = [(doc.doc_id, (doc.text or "").encode()) for doc in table(spark, folder, "documents")]
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in found) == \
        Counter((doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts)
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
        assert row.law == "rows" and row.grown_shard is None
    assert set(slots) <= set(range(8)) and all(sorted(own) == list(range(len(own))) for own in slots.values())
    sizes = [len(slots[shard]) for shard in range(8)]
    assert max(sizes) - min(sizes) <= 1


def test_page_rules(spark, folder):
    expected = Counter()
    for page in table(spark, folder, "pages"):
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", page.url or "")
        host, path = (lower(parts[1]), parts[2]) if parts else ("", "")
        fits = [(len(at) + len(start), at + start, verdict) for at, start, verdict in jobs.URL_RULES
                if (host == at or host.endswith(f".{at}")) and path.startswith(start)]
        expected[(page.page_id, host, path, *max(fits, default=(0, None, None))[1:])] += 1
    found = jobs.page_verdicts(spark, folder).collect()
    assert Counter((row.page_id, row.host, row.path, row.rule, row.rule and row.verdict) for row in found) == expected
    assert {row.verdict for row in found} <= {"allow", "block"}


def test_near_duplicate_groups(spark, tiny):
    texts = {doc.doc_id: doc.text for doc in table(spark, tiny, "documents")}
    expected = _groups(texts, 2, 80)
    for row in jobs.document_duplicates(spark, tiny).collect():
        assert (row.n_shingles, row.component_id) == expected.pop(row.doc_id)
        assert row.kept == (row.doc_id == row.component_id)
    assert not expected


def test_neighbours(spark, tiny):
    vectors = {row.vec_id: np.array(row.embedding, float) for row in table(spark, tiny, "embeddings")}
    found, hits = jobs.embedding_neighbours(spark, tiny).collect(), 0
    for query in (i for i in vectors if i % 50 == 0):
        own = vectors[query]
        scores = {i: one @ own / np.linalg.norm(one) / np.linalg.norm(own) for i, one in vectors.items() if i != query}
        near = sorted((row.rank, row.vec_id, row.score) for row in found if row.query_id == query)
        assert [rank for rank, *_ in near] == [1, 2, 3, 4, 5]
        assert all(abs(scores[i] - score) < 1e-12 for _, i, score in near)
        hits += len({i for _, i, _ in near} & set(sorted(scores, key=lambda i: (-scores[i], i))[:5]))
    assert hits >= 0.9 * len(found)


@pytest.mark.parametrize("job, folds, fold", [(jobs.document_languages, 4, 2), (jobs.document_toxicity, 5, 0)])
def test_held_out_documents(spark, folder, job, folds, fold):
    found = job(spark, folder).collect()
    assert Counter(row.doc_id for row in found) == Counter(doc.doc_id for doc in table(spark, folder, "documents"))
    for row in found:
        assert row.doc_id is None or row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1
        assert "predicted" not in row or row.predicted == (row.score >= 0.5)


def test_whole_benchmark_items_are_found(spark, folder):
    items = [(item.item_id, benchmark_leaks.normalised(item.text)) for item in table(spark, folder, "benchmark") if item.text]
    held = {(doc.doc_id, item_id) for doc in table(spark, folder, "documents") for item_id, item in items
            if item and item in benchmark_leaks.normalised(doc.text or "")}
    assert held <= {(row.doc_id, row.item_id) for row in jobs.benchmark_leaks(spark, folder).collect()}

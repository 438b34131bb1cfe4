"""Token files and packing: exact round trips against the tokenizer itself."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedmerge.llm.packing import best_two_fit, number_pieces, pack, token_pieces
from feedmerge.llm.token_files import read_token_files, token_digests, write_token_files
from feedmerge.llm.tokens import WordEncoder, default_tokenizer
from tests.llm.rows import DOCS, odd_documents


def _documents() -> list[tuple]:
    """The odd documents and made-up ones that spell out a special token."""
    texts = ["one<|endoftext|>two <|endoftext|> three", "<|endoftext|>", "<|endoftext |> <|ENDOFTEXT|>"]
    return [*odd_documents(), *[(50 + i, text, None, "x", 7) for i, text in enumerate(texts)]]


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {row[0]: tokenizer.encode(row[1] or "", add_special_tokens=False).ids for row in _documents()}


def test_word_by_word_ids_equal_those_of_running_text():
    # Made-up mixtures of white space, line breaks, symbols and letters.
    parts = ["a", "Bé", "don't", "'s", "'", "!!", "...", "\n", "\n\n", " ", "  ", "\t", "\r\n", "\xa0", "\x85", "\x1c",
             "12", "_", "x.\ny", ",", "###", "\u3000", "ª", "²", "\u0301", "😀", "-", "<|endoftext|>"]
    source = random.Random(3)
    texts = ["".join(source.choices(parts, k=source.randint(0, 9))) for _ in range(20_000)]
    for special in (True, False):
        tokenizer = Tokenizer.from_file(default_tokenizer())
        if not special:
            tokenizer.encode_special_tokens = True
        encoded = WordEncoder(default_tokenizer(), special_tokens=special).encode(pa.array(texts))
        found = [part.tolist() for ids, lengths in encoded for part in np.split(ids, np.cumsum(lengths)[:-1])]
        assert found == [one.ids for one in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_hold_every_text_in_order(spark, tmp_path, expected, encoding):
    docs = spark.createDataFrame(random.Random(1).sample(_documents(), len(expected)), DOCS)
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, default_tokenizer(), end_id=0, encoding=encoding)
    rows = {row["doc_id"]: row for row in read_token_files(spark, path).collect()}
    digests = {row["doc_id"]: row["ids_crc32"] for row in token_digests(read_token_files(spark, path)).collect()}
    start = 0
    for doc_id, ids in sorted(expected.items()):
        ids = [*ids, 0]
        assert rows[doc_id]["tokens"] == ids
        assert (rows[doc_id]["start"], rows[doc_id]["n_tokens"]) == (start, len(ids))
        assert digests[doc_id] == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)


def test_an_empty_table_gives_empty_files_and_no_sequences(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    write_token_files(docs, str(tmp_path / "none"), default_tokenizer(), end_id=0)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert pack(token_pieces(docs, default_tokenizer(), 2, 64), 64).count() == 0


def test_packed_pieces_rebuild_every_text(spark, expected):
    docs = spark.createDataFrame(_documents(), DOCS)
    rows = pack(token_pieces(docs, default_tokenizer(), 2, 64), 64).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        texts[row["doc_id"]].append((row["start"], np.frombuffer(row["ids"], "<u4").tolist()))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for doc_id, ids in expected.items():
        pieces = sorted(texts[doc_id])
        assert [i for _, piece in pieces for i in piece] == [*ids, 2]
        assert all(len(piece) == 64 for _, piece in pieces[1:])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_pieces_of_other_origin_can_be_packed(spark):
    pieces = spark.createDataFrame([(i, 1 + i % 9) for i in range(200)], "name long, length long")
    rows = pack(number_pieces(pieces), 16).collect()
    assert sorted(row["name"] for row in rows) == list(range(200))
    assert len({(row["sequence_id"], row["offset"]) for row in rows}) == 200


def test_the_plan_places_each_piece_once_and_wastes_little():
    pick = random.Random(5)
    for capacity in (8, 64, 1024):
        counts = Counter(pick.randint(1, capacity) for _ in range(3000))
        filled, placed = Counter(), 0
        for length, first, last, sequence, _ in best_two_fit(counts, capacity):
            placed += last - first + 1
            for i in range(last - first + 1):
                filled[sequence + i] += length
        assert placed == 3000 and max(filled.values()) <= capacity
        assert len(filled) <= 1.02 * sum(n * length for length, n in counts.items()) / capacity + 1

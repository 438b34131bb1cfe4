"""Near duplicates, benchmark leaks, license notices and neighbours against brute force."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmerge.llm import benchmark_leaks, license_scan, license_texts, near_duplicates, neighbours
from tests.llm.rows import DOCS, WORDS, odd_documents, prose


def _edited(text: str, edits: int, seed: int) -> str:
    pick, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = pick.choice(WORDS) + str(seed)
    return " ".join(words)


def _groups(texts: dict, width: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in texts}
    changed = True
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicate_groups_match_brute_force(spark, width):
    rows = odd_documents()
    # Copies of one text with few to many edits: many pairs lie close to the threshold.
    rows += [(100 + i, _edited(prose(9, 120), i % 14, i), None, "x", 7) for i in range(70)]
    docs = spark.createDataFrame(rows, DOCS)
    expected = _groups({row[0]: row[1] for row in rows}, width, 80)
    found = near_duplicates.near_duplicates(docs, width, 80).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == expected
    kept = near_duplicates.keep_first(docs, width, 80)
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect()} == {i for i, (_, first) in expected.items() if first == i}


def test_rows_that_repeat_an_id_are_kept_or_dropped_by_their_texts(spark):
    a, b, c = prose(30), prose(31), prose(32)
    rows = [(5, b), (5, a), (1, a), (1, a), (7, c), (7, c), (7, prose(33)), (None, a), (None, a)]
    kept = near_duplicates.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(5, b), (1, a), (7, c), (7, prose(33)), (None, a), (None, a)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))


def test_columns_named_like_added_ones_are_kept(spark):
    docs = spark.createDataFrame([(1, prose(5), "a", "x"), (2, prose(5), "b", "y"), (3, prose(6), "c", "z")],
                                 "doc_id long, text string, _row string, component_id string")
    assert sorted(map(tuple, near_duplicates.keep_first(docs).drop("text").collect())) == [(1, "a", "x"), (3, "c", "z")]


def test_no_documents_have_no_duplicates(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_merged_registers_are_those_of_the_union():
    values = np.random.default_rng(1).integers(0, 1 << 63, 500, dtype=np.uint64)
    parts = np.maximum(near_duplicates.registers(values[:300]), near_duplicates.registers(values[200:]))
    assert (parts == near_duplicates.registers(values)).all()


def test_edit_distance_matches_the_plain_recurrence():
    pick = random.Random(3)
    for _ in range(200):
        item, text = ("".join(pick.choices("abc", k=pick.randint(low, 15))) for low in (1, 0))
        row, best = list(range(len(item) + 1)), len(item)
        for letter in text:
            new = [0]
            for i, own in enumerate(item):
                new.append(min(row[i] + (own != letter), row[i + 1] + 1, new[i] + 1))
            row, best = new, min(best, new[-1])
        assert benchmark_leaks.edit_distance_within(item, text) == best


def test_benchmark_items_are_found_despite_edits(spark):
    item = prose(20, 40)
    wrong = item.replace("e", "3", 4)
    rows = [*odd_documents(), (50, prose(6) + "\n" + item.upper() + " " + prose(7), None, "x", 7), (51, "x " + wrong, None, "x", 7),
            (52, " ".join(item.split()[:20]), None, "x", 7)]
    docs = spark.createDataFrame(rows, DOCS)
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "one"), (5, item)], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]): row["edits"] for row in benchmark_leaks.leaks(docs, items).collect()}
    texts = {row[0]: benchmark_leaks.normalised(row[1]) for row in rows}
    short = {(doc_id, 4): 0 for doc_id, text in texts.items() if "one" in text}
    assert found == {(50, 1): 0, (50, 5): 0, (51, 1): 4, (51, 5): 4} | short
    kept = benchmark_leaks.keep_unleaked(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 2
    assert benchmark_leaks.leaks(docs, items.limit(0)).count() == 0


def test_leaks_equal_trying_every_item_on_every_document(spark):
    items = [(i, prose(300 + i, 2 + i)) for i in range(12)] + [(90, "stone"), (91, "x"), (92, "Seven  Market")]
    pick = random.Random(8)

    def damaged(text: str) -> str:
        letters = list(text)
        for _ in range(pick.randint(0, len(text) // 15)):
            letters[pick.randrange(len(letters))] = pick.choice(["", "q", "zz"])
        return "".join(letters)

    docs = [(i, " ".join([prose(i, 10), damaged(pick.choice(items)[1]), prose(i + 40, 10)])) for i in range(60)]
    expected = set()
    for doc_id, text in docs:
        for item_id, item in items:
            item = benchmark_leaks.normalised(item)
            edits = benchmark_leaks.edit_distance_within(item, benchmark_leaks.normalised(text))
            if edits <= len(item) * benchmark_leaks.EDIT_PERCENT // 100:
                expected.add((doc_id, item_id, edits))
    found = benchmark_leaks.leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string"))
    assert {(row.doc_id, row.item_id, row.edits) for row in found.collect()} == expected


def test_license_blocks_match_brute_force(spark):
    templates = [license_scan.Template("a", "river stone bridge under", 75), license_scan.Template("p", "stone under", 100, True)]
    rows = [*odd_documents(), *[(100 + i, prose(i, 300) + " Bridge-" + prose(i + 1, 50), None, "x", 7) for i in range(20)],
            (200, "river stone under", None, "x", 7), (201, "stone under stone under", None, "x", 7)]
    found = {row["doc_id"]: row for row in license_scan.scan(spark.createDataFrame(rows, DOCS), templates).collect()}
    wanted = {"river", "stone", "bridge", "under"}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shares = [len(wanted & set(words[i:i + 4])) / 4 for i in range(len(words))]
        matches = found[doc_id]["matches"]
        assert found[doc_id]["n_words"] == len(words)
        assert [m["start"] for m in matches if m["template"] == 1] == \
            [i for i in range(len(words)) if words[i:i + 2] == ["stone", "under"]]
        blocks = [m for m in matches if m["template"] == 0]
        assert sorted(i for m in blocks for i in range(m["start"], m["last"] + 1)) == \
            [i for i, share in enumerate(shares) if share >= 0.75]
        assert all(max(shares[m["start"]:m["last"] + 1]) == m["share"] for m in blocks)


def test_whole_license_texts_are_found_after_edits(spark):
    """Texts of licenses with a tenth of their words replaced, inside made-up prose."""
    notices = {"mit": license_texts.MIT, "bsd": license_texts.BSD, "isc": license_texts.ISC, "apache-2.0": license_texts.APACHE_2}
    docs = []
    for i, text in enumerate(notices.values()):
        words = text.split()
        # The short notices open the texts, so the first words go.
        words = ["river"] * 8 + [word for n, word in enumerate(words[8:]) if n % 12]
        docs.append((i, f"{prose(i, 500)} {' '.join(words)} {prose(i + 9, 500)}"))
    gpl = license_texts.GPL.format(version=3)
    docs += [(10, f"{prose(1)} {gpl}"), (11, prose(2, 5000)), (12, None)]
    found = license_scan.scan(spark.createDataFrame(docs, "doc_id long, text string"), license_scan.NOTICES).collect()
    labels = {row.doc_id: {license_scan.NOTICES[match["template"]].label for match in row.matches} for row in found}
    assert labels == {**{i: {label} for i, label in enumerate(notices)}, 10: {"gpl-3.0"}, 11: set(), 12: set()}
    assert license_scan.scan(spark.createDataFrame([], "doc_id long, text string"), license_scan.NOTICES).count() == 0


def test_neighbours_reach_the_recall_of_brute_force(spark, sf001):
    vectors = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).select("vec_id", "embedding")
    # Invented bad vectors take no part; copies of one vector are all candidates.
    bad = [(9001, None), (9002, [0.0] * 64), (9003, [float("nan")] * 64), (9004, [None] * 64), (9005, [1.0])]
    copies = [(9100 + i, [1.0] + [0.0] * 63) for i in range(20)]
    table = vectors.union(spark.createDataFrame(bad + copies, "vec_id long, embedding array<float>"))
    rows = [row for row in table.collect() if row["vec_id"] not in {i for i, _ in bad}]
    ids, raw = np.array([row["vec_id"] for row in rows]), np.array([row["embedding"] for row in rows], float)
    found: dict = {}
    for row in neighbours.nearest(table, table.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    assert set(found) == {i for i in ids if i % 50 == 0}
    assert [i for i, _ in found[9100]] == [9101, 9102, 9103, 9104, 9105]
    hits = 0
    for query, near in found.items():
        own = raw[ids == query][0]
        scores = raw @ own / np.linalg.norm(raw, axis=1) / np.linalg.norm(own)
        scores[ids == query] = -2
        hits += len({i for i, _ in near} & set(ids[np.lexsort((ids, -scores.round(12)))[:5]]))
        assert all(abs(scores[ids == i][0] - score) < 1e-12 for i, score in near)
    assert hits >= 0.9 * 5 * len(found)


def test_nearly_equal_vectors_are_ranked_exactly(spark):
    # Made-up vectors in many directions whose cosines with the first differ by less than single precision holds.
    source = np.random.default_rng(4)
    sides, steps = source.normal(size=(40, 15)), source.permutation(40)
    near = 0.5 - steps * 1e-9
    sides *= (np.sqrt(1 - near ** 2) / np.linalg.norm(sides, axis=1))[:, None]
    rows = [(0, [1.0] + [0.0] * 15)] + [(1 + i, [float(near[i]), *sides[i].tolist()]) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id = 0"), 5).orderBy("rank").collect()
    assert [row["vec_id"] for row in found] == (1 + np.argsort(steps)[:5]).tolist()


def test_no_vectors_have_no_neighbours(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(none, none, 5).count() == 0


def test_no_table_of_the_search_is_collected_for_a_broadcast(spark, capsys):
    """Blocks of queries are repeated for each shard, so even a small table of queries may become a large one."""
    vectors = spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id")).alias("embedding"))
    neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

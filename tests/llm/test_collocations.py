"""Collocations against counting every phrase in Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

from feedmerge.llm import collocations
from tests.llm.rows import DOCS, odd_documents, prose


def _expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        able = {phrase: a for phrase, a in f.items() if a >= least and len(phrase) > 1}
        scored = []
        for phrase, a in able.items():
            if any(b >= a and len(longer) > len(phrase) and any(
                    longer[i:i + len(phrase)] == phrase for i in range(len(longer))) for longer, b in able.items()):
                continue
            score, _, l, r = min((1000 * a * total[lang] // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                 for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(lang, rank + 1, phrase.decode(), -a, l, r, total[lang], -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(found)


def test_odd_texts_equal_brute_force(spark):
    rows = [(row[1], row[2]) for row in odd_documents()]
    rows += [(prose(i % 9, 30 + i).replace("river", "river, stone.") + "\nÜber\x0bwide  open\tsky", ["en", "fr", None, "und"][i % 4])
             for i in range(120)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(6)
    for least, top in ((8, 2000), (3, 40)):
        assert sorted(map(tuple, collocations.collocations(docs, least, top).collect())) == _expected(rows, least, top)


def test_landed_documents(spark, tiny):
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    rows = [tuple(row) for row in docs.select("text", "lang").collect()]
    found = sorted(map(tuple, collocations.collocations(docs, least=20).collect()))
    assert found == _expected(rows, 20, 2000) and len(found) > 10


def test_empty_table_and_wordless_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert collocations.collocations(spark.createDataFrame([(1, None), (2, " .")], "doc_id long, text string")
                                     .selectExpr("*", "null as lang"), least=1).count() == 0

"""URL verdicts over alias groups, and shards along the Hilbert curve."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from feedmerge.llm import curve_shards, url_filter
from tests.llm.rows import DOCS, odd_documents

RULES = [("bad.example", "/", "block"), ("good.example", "/", "allow"), ("bad.example", "/ok/", "allow")]


def _verdicts(spark, urls: dict, links: list) -> dict:
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    rows = url_filter.judge_urls(pages, spark.createDataFrame(links, "page_id long, target string"),
                                 spark.createDataFrame(RULES, url_filter.RULES)).collect()
    return {row["page_id"]: (row["host"], row["rule"], row["verdict"]) for row in rows}


def test_decisions_follow_redirects_and_an_allow_takes_precedence(spark):
    urls = {1: "http://BAD.example/x", 2: "http://mirror.example/x", 3: "http://far.example/x", 4: "http://other.example/",
            5: "http://sub.bad.example/y", 6: "http://twin.example/y", 7: "http://good.example/y", 8: None, 9: "no scheme",
            10: "https://www.mirror.example/x?utm_source=feed#top", 11: "http://bad.example/ok/1", 12: "http://notbad.example/"}
    links = [(2, "http://bad.example/x"), (3, "http://mirror.example/x"), (6, urls[5]), (6, urls[7]), (4, "http://bad.example/gone")]
    found = _verdicts(spark, urls, links)
    assert found[1] == ("bad.example", "bad.example/", "block")
    assert found[2][1:] == found[3][1:] == found[10][1:] == (None, "block")
    assert found[4][2] == "block"  # it redirects to a blocked address that is no page itself
    assert found[5][2] == "block" and found[6][2] == "allow" and found[7][2] == "allow"
    assert found[8] == found[9] == ("", None, "allow")
    assert found[11][1:] == ("bad.example/ok/", "allow") and found[12][2] == "allow"
    assert _verdicts(spark, {}, []) == {}


def test_every_page_row_is_judged_by_its_own_url(spark):
    # Made-up pages: repeated and NULL ids, with different and equal URLs.
    link = '<link rel="canonical" href="http://bad.example/x">'
    rows = [(1, "http://bad.example/a", None), (1, "http://free.example/b", None), (1, "http://free.example/b", None),
            (None, "http://bad.example/ok/c", None), (None, "http://bad.example/d", None), (None, "http://free.example/e", None),
            (None, None, None), (None, "http://twin.example/f", link), (1, "http://twin.example/g", link), (2, None, link)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = url_filter.judge_urls(pages, url_filter.declared_links(pages), spark.createDataFrame(RULES, url_filter.RULES)).collect()
    assert sorted(map(str, (tuple(row) for row in found))) == sorted(map(str, [
        (1, "bad.example", "/a", "bad.example/", "block"), (1, "free.example", "/b", None, "allow"),
        (1, "free.example", "/b", None, "allow"), (None, "bad.example", "/ok/c", "bad.example/ok/", "allow"),
        (None, "bad.example", "/d", "bad.example/", "block"), (None, "free.example", "/e", None, "allow"),
        (None, "", "", None, "allow"), (None, "twin.example", "/f", None, "block"),
        (1, "twin.example", "/g", None, "block"), (2, "", "", None, "block")]))


def test_html_links_are_read(spark):
    html = ['<link rel="canonical" href="http://a.example/1">', "<link href='http://b.example/2' rel='canonical'/>",
            '<meta http-equiv="refresh" content="0; url=http://c.example/3">', "<p>none</p>", None]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string")
    assert {tuple(row) for row in url_filter.declared_links(pages).collect()} == {
        (0, "http://a.example/1"), (1, "http://b.example/2"), (2, "http://c.example/3")}


def test_html_links_are_read_in_every_spelling(spark):
    # Made-up tags, each with the address that it declares for its page.
    tags = [
        ('<META HTTP-EQUIV="Refresh" CONTENT="0; URL=http://a.example/1">', "http://a.example/1"),
        ('<LINK REL="Canonical" HREF="http://a.example/2">', "http://a.example/2"),
        ('<meta content="5;url=http://a.example/3" http-equiv="refresh">', "http://a.example/3"),
        ("""<meta http-equiv="refresh" content="0; url='http://a.example/4'">""", "http://a.example/4"),
        ("<link rel=canonical href=http://a.example/5>", "http://a.example/5"),
        ("<meta http-equiv=refresh content=0;url=/6>", "https://own.example/6"),
        ('<link href="/de/1" rel="canonical">', "https://own.example/de/1"),
        ('<link rel="canonical" href="next">', "https://own.example/en/x/next"),
        ('<link rel="canonical" href="../../up/./a/../b?q=1">', "https://own.example/up/b?q=1"),
        ('<link rel="canonical" href="//cdn.example/7">', "https://cdn.example/7"),
        ('<link rel="canonical" href="?page=2">', "https://own.example/en/x/page?page=2"),
        ('<link title="a > b" rel="canonical" href="/8?a=1&amp;b=2">', "https://own.example/8?a=1&b=2"),
        ('<base href="/other/"><link rel="canonical" href="9">', "https://own.example/other/9"),
        ('<meta http-equiv="refresh" content="30">', None),
        ('<link rel="stylesheet" href="/canonical.css">', None),
        ('<meta name="description" content="how to refresh; url=http://a.example/">', None),
        ('<link rel="canonical" href="javascript:void(0)">', None),
    ]
    pages = spark.createDataFrame([(i, "https://own.example/en/x/page?page=1#top", f"<head><meta charset=utf-8>{tag}</head>")
                                   for i, (tag, _) in enumerate(tags)], "page_id long, url string, html string")
    found = {row["page_id"]: row["target"] for row in url_filter.declared_links(pages).collect()}
    assert found == {i: target for i, (_, target) in enumerate(tags) if target}


def test_neighbours_on_the_curve_are_neighbours_in_the_grid(spark):
    for axes, bits in ((2, 3), (3, 2)):
        names = [f"x{i}" for i in range(axes)]
        grid = spark.createDataFrame(list(product(range(1 << bits), repeat=axes)), ", ".join(f"{n} int" for n in names))
        rows = grid.withColumn("at", curve_shards.curve_index([F.col(n) for n in names], bits)).orderBy("at").collect()
        assert [row["at"] for row in rows] == list(range(1 << axes * bits))
        assert all(sum(abs(a[n] - b[n]) for n in names) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_even_and_written_as_runs(spark, tmp_path):
    docs = spark.createDataFrame(odd_documents() * 3, DOCS)
    cells = [curve_shards.category_cell(F.col("lang")), curve_shards.size_cell(F.length("text"))]
    placed = curve_shards.curve_shards(docs, cells, 4)
    assert placed.columns == [*docs.columns, "shard", "slot"]
    slots: dict = {}
    for row in placed.collect():
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert sorted(map(len, slots.values())) == [9, 10, 10, 10]
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    curve_shards.write_shards(placed, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 39
    assert curve_shards.curve_shards(docs.limit(0), cells, 4).count() == 0


def test_columns_named_like_added_ones_pass_through(spark):
    names = ["_row", "_part", "__rank", "shard", "Slot"]
    docs = spark.createDataFrame([(i, *[f"{name} {i}" for name in names]) for i in range(20)], ["doc_id", *names])
    placed = curve_shards.curve_shards(docs, [curve_shards.category_cell(F.col("_row"))] * 2, 4)
    assert placed.columns == ["doc_id", "_row", "_part", "__rank", "shard", "slot"]
    rows = placed.collect()
    assert all(row[name] == f"{name} {row.doc_id}" for row in rows for name in names[:3])
    assert sorted((row.shard, row.slot) for row in rows) == list(product(range(4), range(5)))

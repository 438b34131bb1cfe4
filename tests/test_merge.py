"""The priority merge: per-field resolution, tie breaks, entities and plan shape."""

from __future__ import annotations

import pytest

from feedmerge.plans import catalog
from feedmerge.plans.feeds import FilmTables, box_office_feed
from feedmerge.plans.schemas import CATALOG_COLUMNS

MODEL_DDL = "title string, year int, critic_score_pct double, domestic_gross_usd long, production_budget_usd long"


def feed(spark, rows):
    return spark.createDataFrame(rows, MODEL_DDL)


def merged(feeds):
    return {(r["title"], r["year"]): r for r in catalog.merge_feeds(feeds).collect()}


def test_best_priority_wins_per_field(spark):
    a = feed(spark, [("Alpha", 2000, 200.0, None, 0)])
    b = feed(spark, [("ALPHA", 2000, 100.0, 7, 5)])
    row = merged([a, b])[("Alpha", 2000)]
    assert (row["critic_score_pct"], row["domestic_gross_usd"], row["production_budget_usd"]) == (200.0, 7, 0)
    swapped = merged([b, a])[("ALPHA", 2000)]
    assert (swapped["critic_score_pct"], swapped["production_budget_usd"]) == (100.0, 5)


def test_ties_inside_a_feed_take_the_smallest_value(spark):
    a = feed(spark, [("x", 1, 9.0, None, None), ("X ", 1, 7.0, None, None), (" x", 1, None, None, None)])
    for parts in (1, 3, 7):
        row = merged([a.repartition(parts)])
        assert list(row) == [(" x", 1)]
        assert row[(" x", 1)]["critic_score_pct"] == 7.0


def test_entities_keep_null_parts_apart(spark):
    a = feed(spark, [("1917", None, 1.0, None, None), (None, 1917, 2.0, None, None),
                     (None, None, 3.0, None, None), ("Same", 2001, 4.0, None, None), ("Same", 2002, 5.0, None, None)])
    assert len(merged([a])) == 5


def test_empty_feed_list_is_an_error():
    with pytest.raises(ValueError):
        catalog.merge_feeds([])


def test_row_order_and_repeats_do_not_change_the_result(spark, sf001):
    from feedmerge.plans.feeds import critic_feed

    t = FilmTables(spark, sf001)
    base = catalog.unified_catalog(t).collect()
    critic = t.critic_scores
    doubled = catalog.merge_feeds([critic_feed(critic.union(critic).repartition(5))])
    once = catalog.merge_feeds([critic_feed(critic)])
    assert sorted(map(tuple, doubled.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    keys = [(r["title"], r["year"]) for r in base]
    assert len(keys) == len(set(keys))


def test_catalogue_plan_has_one_merge_shuffle_and_no_python(spark, sf001):
    plan = catalog.catalog_entities(FilmTables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "IsNotNull(movie_title)" in plan or "isnotnull(movie_title" in plan


def test_output_columns(spark, tiny):
    df = catalog.unified_catalog(FilmTables(spark, tiny))
    assert df.columns == CATALOG_COLUMNS
    types = dict(df.dtypes)
    assert types["year"] == "int" and types["roi"] == "double" and types["worldwide_gross_usd"] == "bigint"


def test_catalogue_order_puts_null_years_first(spark, sf001):
    years = [r["year"] for r in catalog.unified_catalog(FilmTables(spark, sf001)).select("year").collect()]
    nulls = [y is None for y in years]
    assert nulls == sorted(nulls, reverse=True)
    rest = [y for y in years if y is not None]
    assert rest == sorted(rest)


def test_box_office_join_multiplies_repeated_keys(spark):
    d = spark.createDataFrame([("K", 1, 10), ("K", 1, 11), (None, 1, 12), ("J", 2, 1)],
                              "film_name string, year_of_release int, box_office_gross_usd long")
    i = spark.createDataFrame([("K", 1, 20), ("K", 1, 21), (None, 1, 22), ("k", 1, 23)],
                              "film_name string, year_of_release int, box_office_gross_usd long")
    f = spark.createDataFrame([("K", 1, 5, 6), ("L", 3, 7, None)],
                              "film_name string, year_of_release int, production_budget_usd long, marketing_spend_usd long")
    rows = box_office_feed(d, i, f).collect()
    assert len([r for r in rows if r["title"] == "K"]) == 4
    assert len([r for r in rows if r["title"] is None]) == 2
    assert {r["title"] for r in rows} == {"K", None, "J", "k", "L"}
    assert len(rows) == 4 + 2 + 1 + 1 + 1


def test_merge_without_join_equals_merge_of_joined_box_office(spark, sf001):
    """Stacking the three box-office parts resolves like merging their full join."""
    from feedmerge.plans.feeds import audience_feed, critic_feed

    t = FilmTables(spark, sf001)
    joined = [(0, critic_feed(t.critic_scores)), (1, audience_feed(t.audience_ratings)),
              (2, box_office_feed(t.domestic_gross, t.international_gross, t.film_financials))]
    via_join = catalog.resolve_catalog(joined).select(*CATALOG_COLUMNS)
    stacked = catalog.catalog_entities(t).select(*CATALOG_COLUMNS)
    assert via_join.exceptAll(stacked).count() == 0 and stacked.exceptAll(via_join).count() == 0


def test_film_lookup_pushes_the_year_into_the_scans(spark, sf001):
    from feedmerge.plans.reports import film_lookup

    df = film_lookup(FilmTables(spark, sf001), "quellmarsh LANTERNS", 2019)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(release_year,2019)" in plan
    spellings = ["  QUELLMARSH   lanterns ", "quellmarsh\tlanterns", "Quellmarsh Lanterns"]
    rows = [film_lookup(FilmTables(spark, sf001), s, 2019).collect() for s in spellings]
    assert len(rows[0]) == 1 and rows[0] == rows[1] == rows[2]

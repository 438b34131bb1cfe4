"""Plan shapes: what each batch job asks the cluster to do."""

from __future__ import annotations

import re

import pytest

from feedmerge import jobs

# Jobs whose result is a lazy plan (jobs that store data or run streams execute as they are built).
LAZY_JOBS = [
    "unified_catalog", "critic_feed", "audience_feed", "box_office_feed", "merge_feeds_box_office_first",
    "corrected_catalog", "feed_coverage", "roi_rank_within_year", "critic_audience_gap",
    "top_films_by_critic_score", "score_correlation_by_year", "remake_titles", "catalog_rollup",
    "orphan_box_office_films", "missing_cost_components", "international_share_by_year", "roi_outliers",
    "sql_top_roi_by_year", "film_lookup", "catalog_entity_count", "stacked_feeds", "entity_key_index",
    "field_provenance", "title_spelling_variants", "domestic_gross_conflicts", "duplicate_row_check",
    "title_normalisation", "audience_year_parse", "null_profile", "keyless_rows_report", "invalid_values_report",
    "approx_distinct_entities", "approx_top_titles", "hot_entity_profile", "year_mismatch_candidates",
    "corrections_audit", "late_row_report", "delivery_freshness", "audience_latest_snapshot",
    "audience_rating_growth", "monthly_gross_increments", "critic_weekly_trend", "snapshot_gap_check",
    "critic_score_revisions", "budget_revisions", "as_of_catalog", "catalog_change_report",
    "ingest_critic_files", "ingest_box_office_files", "ingest_audience_files", "approx_roi_quantiles",
    "audience_score_model", "catalog_history",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_rows_and_no_cross_products(spark, tiny, name):
    plan = plan_of(getattr(jobs, name)(spark, tiny))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name, shuffles", [
    ("catalog_change_report", 1), ("field_provenance", 1), ("entity_key_index", 1),
    ("late_row_report", 1), ("feed_coverage", 2),
])
def test_hash_shuffles(spark, tiny, name, shuffles):
    plan = plan_of(getattr(jobs, name)(spark, tiny))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == shuffles


def test_catalogue_is_one_hash_shuffle_and_one_sort(spark, tiny):
    from feedmerge.plans import catalog
    from feedmerge.plans.feeds import FilmTables

    plan = plan_of(catalog.unified_catalog(FilmTables(spark, tiny)))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert len(re.findall(r"Exchange rangepartitioning", plan)) == 1


@pytest.mark.parametrize("name", ["roi_rank_within_year", "sql_top_roi_by_year"])
def test_ranked_limits_are_applied_before_the_shuffle(spark, tiny, name):
    assert "WindowGroupLimit" in plan_of(getattr(jobs, name)(spark, tiny))


@pytest.mark.parametrize("name", ["top_films_by_critic_score", "critic_audience_gap", "approx_top_titles"])
def test_top_k_runs_per_partition(spark, tiny, name):
    assert "TakeOrderedAndProject" in plan_of(getattr(jobs, name)(spark, tiny))


def test_cutoff_and_key_filters_reach_the_scans(spark, tiny):
    plan = plan_of(jobs.as_of_catalog(spark, tiny))
    assert plan.count("LessThanOrEqual(receive") >= 5
    plan = plan_of(jobs.critic_feed(spark, tiny))
    assert "IsNotNull(movie_title)" in plan and "IsNotNull(release_year)" in plan


def test_merge_combines_on_the_map_side_before_its_shuffle(spark, tiny):
    """A film with a large share of rows leaves every map task as one partial row."""
    from feedmerge.plans import catalog
    from feedmerge.plans.feeds import FilmTables

    plan = plan_of(catalog.catalog_entities(FilmTables(spark, tiny)))
    marker = "Exchange hashpartitioning"
    below = plan[plan.index(marker) + len(marker):]
    partial, next_exchange = below.find("partial_min"), below.find("Exchange")
    assert partial != -1 and (next_exchange == -1 or partial < next_exchange)


def test_the_box_office_join_reads_each_table_three_times_at_most(spark, tiny):
    plan = plan_of(jobs.box_office_feed(spark, tiny))
    for table in ("domestic_gross", "international_gross", "film_financials"):
        assert 1 <= plan.count(f"{table}.parquet") <= 3


def test_the_fanout_adds_up_to_the_joined_rows(spark, sf001, odd):
    for folder in (sf001, odd):
        fanout = jobs.box_office_join_fanout(spark, folder).agg({"joined_rows": "sum"}).first()[0]
        assert fanout == jobs.box_office_feed(spark, folder).count()

"""Approximate jobs against exact counts, and the fitted models against NumPy."""

from __future__ import annotations

import math

import numpy as np

from feedmerge import jobs
from feedmerge.functions.titles import normalise_text
from feedmerge.plans import models, profiles
from feedmerge.plans.catalog import catalog_entities
from feedmerge.plans.feeds import FilmTables


def test_approx_distinct_entities_within_five_percent(spark, sf001):
    t = FilmTables(spark, sf001)
    got = {r["table_name"]: r["estimate"] for r in profiles.approx_distinct_entities(t).collect()}
    for name in got:
        exact = profiles._table_entities(t, name).distinct().count()
        assert abs(got[name] - exact) <= 0.05 * exact


def test_approx_top_titles_are_the_heaviest(spark, sf001):
    t = FilmTables(spark, sf001)
    rows = profiles.approx_top_titles(t).collect()
    exact = {}
    for r in t.audience_ratings.select("title").collect():
        if r[0] is not None:
            key = normalise_text(r[0])
            exact[key] = exact.get(key, 0) + 1
    total = t.audience_ratings.count()
    ranked = sorted(exact.values(), reverse=True)
    tenth = ranked[9]
    for r in rows:
        assert abs(r["estimated_rows"] - exact[r["norm_title"]]) <= 0.01 * total
    must = {k for k, v in exact.items() if v > tenth + 0.02 * total}
    assert must <= {r["norm_title"] for r in rows}
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_roi_quartiles_within_rank_tolerance(spark, sf001):
    t = FilmTables(spark, sf001)
    films = catalog_entities(t).where("year IS NOT NULL AND roi IS NOT NULL").select("year", "roi").collect()
    by_year = {}
    for y, v in films:
        by_year.setdefault(y, []).append(v)
    for r in models.approx_roi_quantiles(t).collect():
        values = sorted(by_year[r["year"]])
        n = len(values)
        assert r["films"] == n
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert any(abs(k - target) <= slack for k in ranks)


def test_least_squares_matches_numpy(spark, sf001):
    t = FilmTables(spark, sf001)
    rows = catalog_entities(t).where(
        "critic_score_pct IS NOT NULL AND top_critic_score IS NOT NULL AND audience_avg_score BETWEEN 0 AND 10"
    ).select("critic_score_pct", "top_critic_score", "audience_avg_score").collect()
    x = np.array([[1.0, r[0], r[1]] for r in rows])
    y = np.array([r[2] for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    residual = y - x @ coef
    r2 = 1 - residual @ residual / ((y - y.mean()) @ (y - y.mean()))
    got = models.audience_score_model(t).first()
    assert got["rows_used"] == len(rows)
    assert np.allclose([got["intercept"], got["b_critic_pct"], got["b_top_critic"]], coef, rtol=1e-6, atol=1e-9)
    assert math.isclose(got["r2"], r2, rel_tol=1e-6)


def test_classifier_scores_only_held_out_years(spark, sf001):
    t = FilmTables(spark, sf001)
    scored = models.profitability_classifier(t).collect()
    assert scored
    years = sorted({r["year"] for r in scored})
    all_years = sorted({r[0] for r in catalog_entities(t).where("roi IS NOT NULL AND year IS NOT NULL").select("year").collect()})
    assert years[0] > all_years[0]
    assert all(0.0 <= r["probability_positive"] <= 1.0 for r in scored)
    accuracy = sum(r["actual_positive"] == r["predicted_positive"] for r in scored) / len(scored)
    majority = max(sum(r["actual_positive"] for r in scored), sum(not r["actual_positive"] for r in scored)) / len(scored)
    assert accuracy >= majority - 0.05


def test_classifier_runs_after_a_table_was_published(spark, sf001):
    """Publishing observes the written rows, which leaves a session that cannot be sent to tasks."""
    assert jobs.publish_catalog(spark, sf001).count()
    assert jobs.profitability_classifier(spark, sf001).count()

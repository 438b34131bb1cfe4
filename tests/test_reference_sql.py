"""Every job that has a DuckDB statement returns exactly that statement's rows,
on the regular tables and on the small table copy full of NULLs and repeats."""

from __future__ import annotations

import pytest

from feedmerge import jobs
from feedmerge.plans.reference_sql import available, reference_sql
from tests.compare import diff_rows, duckdb_views

NAMES = available()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder_name):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    expected = duckdb_views(folder).execute(reference_sql(name)).fetchall()
    actual = getattr(jobs, name)(spark, folder).collect()
    assert diff_rows(actual, expected) == []


@pytest.mark.parametrize("name", ["unified_catalog", "audience_feed", "audience_year_parse", "yearly_summary",
                                  "catalog_change_report"])
def test_results_do_not_depend_on_ansi_mode(spark, name):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), "odd")
    expected = duckdb_views(folder).execute(reference_sql(name)).fetchall()
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        actual = getattr(jobs, name)(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert diff_rows(actual, expected) == []

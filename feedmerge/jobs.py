"""Job entry points.

Each job is a function of ``(spark, folder)``: ``folder`` holds the landed
tables as ``<name>.parquet``.  Jobs that continue earlier work also take
``state``, the folder of that work: given the same one again, they resume.  A job builds a lazy plan and returns it as a
DataFrame; jobs that must store data (published tables, incremental state,
stream checkpoints) put it under the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from feedmerge.plans import (catalog, comparables, coverage, feeds, film_records, forecast, gross_history, history, incremental, ingest, linkage, listings, models, profiles,
                             recalls, record_linkage, repair, reports, screenings, timeline)
from feedmerge.plans.feeds import FilmTables
from feedmerge.plans.schemas import CATALOG_COLUMNS
from feedmerge.sources import storage
from feedmerge.streaming import catalog as stream_catalog
from feedmerge.streaming import counts
from feedmerge.streaming import files as stream_files
from feedmerge.streaming import watermarked


def unified_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per film from the critic, audience and box-office feeds.

    The catalogue is written as a new Parquet version of the ``unified_catalog``
    table and returned as stored, in catalogue order (year with NULL first,
    then title).
    """
    films = catalog.catalog_entities(FilmTables(spark, folder)).select(*CATALOG_COLUMNS)
    stored = storage.publish_table(films, spark, "unified_catalog")
    return catalog.order_catalog(stored)


def critic_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Critic rows conformed to the model."""
    return feeds.critic_feed(FilmTables(spark, folder).critic_scores)


def audience_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Audience rows conformed to the model, text year parsed."""
    return feeds.audience_feed(FilmTables(spark, folder).audience_ratings)


def box_office_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The three box-office parts joined on raw title and year."""
    t = FilmTables(spark, folder)
    return feeds.box_office_feed(t.domestic_gross, t.international_gross, t.film_financials)


def merge_feeds_box_office_first(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue with reversed trust: box office, then audience, then critic."""
    t = FilmTables(spark, folder)
    parts = feeds.box_office_parts(t.domestic_gross, t.international_gross, t.film_financials)
    order = [(0, part) for part in parts] + [
        (1, feeds.audience_feed(t.audience_ratings)),
        (2, feeds.critic_feed(t.critic_scores)),
    ]
    return catalog.order_catalog(catalog.resolve_catalog(order).select(*CATALOG_COLUMNS))


def corrected_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue with manual corrections ranked above every provider."""
    return catalog.corrected_catalog(FilmTables(spark, folder))


def cleaned_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue without impossible values, rows with a wrong or missing year rejoined to their film."""
    return repair.cleaned_catalog(FilmTables(spark, folder))


# ---------------------------------------------------------------- film records and ids

def film_dossier(spark: SparkSession, folder: str) -> DataFrame:
    """Each film's catalogue record with the history of its scores, ratings and grosses."""
    return film_records.film_dossier(FilmTables(spark, folder))


def early_film_features(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of each film after 60 days, beside its final worldwide gross."""
    return film_records.early_film_features(FilmTables(spark, folder))


def film_id_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """The industry-wide film id of each catalogue film."""
    return listings.film_id_crosswalk(FilmTables(spark, folder))


def match_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How well title and year find the same film in two feeds."""
    return listings.match_quality(FilmTables(spark, folder))


def weekly_film_series(spark: SparkSession, folder: str) -> DataFrame:
    """Scores, ratings and grosses of each film on one weekly calendar."""
    return film_records.weekly_film_series(film_records.film_dossier(FilmTables(spark, folder), keep=(catalog.NORM_TITLE,)))


# Films whose first 60 days end from here on are forecast; earlier deliveries teach.
FORECAST_FROM = datetime(2026, 1, 1, tzinfo=timezone.utc)


def worldwide_gross_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The final worldwide gross of new films, forecast from their first 60 days."""
    return forecast.worldwide_gross_forecast(FilmTables(spark, folder), FORECAST_FROM)


def comparable_films(spark: SparkSession, folder: str) -> DataFrame:
    """For each film the ten of its year that cost about the same."""
    return comparables.comparable_films(FilmTables(spark, folder))


# The audience snapshots that the provider recalls.
RECALLED_FROM, RECALLED_TO = "2025-03-01", "2025-03-31"


def recall_faulty_deliveries(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The stored catalogue after the audience provider recalled its snapshots of March 2025."""
    from pyspark.sql import functions as F

    tables, root = FilmTables(spark, folder), state or storage.new_run_dir(spark, "recalls")
    if state is None:
        recalls.store_catalog(tables, root)
    recalls.recall_audience_rows(tables, root, F.col("snapshot_date").between(RECALLED_FROM, RECALLED_TO))
    return recalls.stored_catalog(spark, root)


def gross_reports_with_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Domestic gross reports with the critic score known when each arrived."""
    return screenings.gross_reports_with_scores(FilmTables(spark, folder))


def cinema_rivals(spark: SparkSession, folder: str) -> DataFrame:
    """How many films ran beside each film, and the strongest of them."""
    return screenings.cinema_rivals(FilmTables(spark, folder))


# ---------------------------------------------------------------- catalogue reports

def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Films per combination of covering feeds."""
    return reports.feed_coverage(FilmTables(spark, folder))


def yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-year film counts, gross, scores and profitable share."""
    return reports.yearly_summary(FilmTables(spark, folder))


def roi_rank_within_year(spark: SparkSession, folder: str) -> DataFrame:
    """Top five films by ROI in each release year."""
    return reports.roi_rank_within_year(FilmTables(spark, folder))


def critic_audience_gap(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 films where critics and audiences disagree most."""
    return reports.critic_audience_gap(FilmTables(spark, folder))


def top_films_by_critic_score(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best films by critic score."""
    return reports.top_films_by_critic_score(FilmTables(spark, folder))


def score_correlation_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per-year correlation of critic and audience scores."""
    return reports.score_correlation_by_year(FilmTables(spark, folder))


def budget_band_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Profitability per production budget band."""
    return reports.budget_band_profitability(FilmTables(spark, folder))


def remake_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles the catalogue holds for several release years."""
    return reports.remake_titles(FilmTables(spark, folder))


def catalog_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue totals by year, decade and overall."""
    return reports.catalog_rollup(FilmTables(spark, folder))


def orphan_box_office_films(spark: SparkSession, folder: str) -> DataFrame:
    """Films known only to the box-office feed."""
    return reports.orphan_box_office_films(FilmTables(spark, folder))


def missing_cost_components(spark: SparkSession, folder: str) -> DataFrame:
    """Films whose ROI rests on a partial cost."""
    return reports.missing_cost_components(FilmTables(spark, folder))


def international_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of worldwide gross earned abroad, per year."""
    return reports.international_share_by_year(FilmTables(spark, folder))


def roi_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Films with an extreme ROI for their year."""
    return reports.roi_outliers(FilmTables(spark, folder))


def sql_top_roi_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Highest-ROI film per year, answered in SQL over a catalogue view."""
    return reports.sql_top_roi_by_year(FilmTables(spark, folder))


# The film and year the lookup job fetches; the spelling is deliberately untidy.
LOOKUP_TITLE = "  QUELLMARSH   lanterns "
LOOKUP_YEAR = 2019


def film_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One film's catalogue record, however its title is spelled."""
    return reports.film_lookup(FilmTables(spark, folder), LOOKUP_TITLE, LOOKUP_YEAR)


def catalog_entity_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of films in the catalogue."""
    return reports.catalog_entity_count(FilmTables(spark, folder))


# ---------------------------------------------------------------- feed profiles

def stacked_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The merge input with priority tags."""
    return profiles.stacked_feeds(FilmTables(spark, folder))


def entity_key_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every film with its merge key and per-feed row counts."""
    return profiles.entity_key_index(FilmTables(spark, folder))


def field_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Which feed supplied each resolved field of each film."""
    return profiles.field_provenance(FilmTables(spark, folder))


def title_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Films spelled more than one way."""
    return profiles.title_spelling_variants(FilmTables(spark, folder))


def domestic_gross_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Audience and box-office disagreements on domestic gross."""
    return profiles.domestic_gross_conflicts(FilmTables(spark, folder))


def duplicate_row_check(spark: SparkSession, folder: str) -> DataFrame:
    """Total against distinct row counts per feed table."""
    return profiles.duplicate_row_check(FilmTables(spark, folder))


def title_normalisation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw title spellings and their matching form."""
    return profiles.title_normalisation(FilmTables(spark, folder))


def audience_year_parse(spark: SparkSession, folder: str) -> DataFrame:
    """How each audience year text is read."""
    return profiles.audience_year_parse(FilmTables(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts per column of every feed table."""
    return profiles.null_profile(FilmTables(spark, folder))


def invalid_values_report(spark: SparkSession, folder: str) -> DataFrame:
    """Implausible feed values per table, column and rule."""
    return profiles.invalid_values_report(FilmTables(spark, folder))


def keyless_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without a usable title or year, per feed table."""
    return profiles.keyless_rows_report(FilmTables(spark, folder))


def approx_distinct_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct films per feed table."""
    return profiles.approx_distinct_entities(FilmTables(spark, folder))


def approx_top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent audience titles."""
    return profiles.approx_top_titles(FilmTables(spark, folder))


def hot_entity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty films with the most feed rows."""
    return profiles.hot_entity_profile(FilmTables(spark, folder))


def year_mismatch_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Critic films whose release year is probably off by one."""
    return profiles.year_mismatch_candidates(FilmTables(spark, folder))


def corrections_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each manual correction next to the provider value."""
    return profiles.corrections_audit(FilmTables(spark, folder))


# ---------------------------------------------------------------- time-aware jobs

def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows per feed table and period month."""
    return timeline.late_row_report(FilmTables(spark, folder))


def delivery_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Latest delivery and period per feed table."""
    return timeline.delivery_freshness(FilmTables(spark, folder))


def audience_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each film's newest audience figures."""
    return timeline.audience_latest_snapshot(FilmTables(spark, folder))


def audience_rating_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Audience ratings growth between snapshots."""
    return timeline.audience_rating_growth(FilmTables(spark, folder))


def monthly_gross_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Per-month domestic takings."""
    return timeline.monthly_gross_increments(FilmTables(spark, folder))


def domestic_gross_history(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Type-2 history of reported domestic gross, kept as a stored table.

    With ``state``, the reports received since its last run are folded in.  A
    new history is begun with the earlier half of the reports and continued
    with the rest.
    """
    from pyspark.sql import functions as F

    reports, root = FilmTables(spark, folder).domestic_gross, state or storage.new_run_dir(spark, "domestic_gross_history")
    if state is None:
        middle = reports.agg(F.percentile_approx("received_at", 0.5)).first()[0]
        gross_history.fold_reports(reports, root, until=middle)
    gross_history.fold_reports(reports, root)
    return gross_history.stored_history(spark, root)


def critic_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly mean critic score with a four-week moving mean."""
    return timeline.critic_weekly_trend(FilmTables(spark, folder))


def snapshot_gap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Audience films with gaps in their snapshot series."""
    return timeline.snapshot_gap_check(FilmTables(spark, folder))


def critic_score_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Critic scores revised between deliveries."""
    return timeline.critic_score_revisions(FilmTables(spark, folder))


def budget_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Production budgets restated in later deliveries."""
    return timeline.budget_revisions(FilmTables(spark, folder))


# Cutoffs of the point-in-time catalogue jobs (end of the day, UTC).
CUTOFF_A = datetime(2025, 6, 30, 23, 59, 59, 999999, tzinfo=timezone.utc)
CUTOFF_B = datetime(2025, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)


def as_of_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue as it stood at the end of June 2025."""
    return timeline.as_of_catalog(FilmTables(spark, folder), CUTOFF_A)


def catalog_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue changes between the ends of June and December 2025."""
    return timeline.catalog_change_report(FilmTables(spark, folder), CUTOFF_A, CUTOFF_B)


# ---------------------------------------------------------------- delivered files

def ingest_critic_files(spark: SparkSession, folder: str) -> DataFrame:
    """Critic CSV files bound by position to the critic fields."""
    return ingest.ingest_critic_files(FilmTables(spark, folder).feed_files)


def ingest_box_office_files(spark: SparkSession, folder: str) -> DataFrame:
    """Box-office CSV files bound by position to their fields."""
    return ingest.ingest_box_office_files(FilmTables(spark, folder).feed_files)


def ingest_audience_files(spark: SparkSession, folder: str) -> DataFrame:
    """Audience JSON arrays bound by name to the audience fields."""
    return ingest.ingest_audience_files(FilmTables(spark, folder).feed_files)


def feed_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and header checks per delivered file, written as a table."""
    t = FilmTables(spark, folder)
    report = ingest.feed_file_validation(t.feed_files, t.feed_registry)
    return storage.publish_table(report, spark, "feed_file_validation")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines a strict reader would reject, written to their own table."""
    t = FilmTables(spark, folder)
    return storage.publish_table(ingest.quarantine_bad_lines(t.feed_files, t.feed_registry), spark, "quarantined_lines")


def catalog_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job from delivered files: parse, conform, merge by registry
    priority, derive metrics and publish the catalogue as ``film_catalog``."""
    t = FilmTables(spark, folder)
    priorities = ingest.registry_priorities(t.feed_registry)
    unified = catalog.resolve_catalog(ingest.feeds_from_files(t.feed_files, priorities)).select(*CATALOG_COLUMNS)
    return storage.publish_checked(unified, spark, "film_catalog", ["title", "year"])


def catalog_from_folders(spark: SparkSession, critic: str, audience: str, domestic: str, international: str,
                         financials: str, output: str) -> DataFrame:
    """The catalogue from folders of delivered CSV and JSON files, stored at ``output``.

    Any later session reads it there as a plain Parquet table.  Running again on
    the same files leaves it as it is; changed files need a new ``output``.
    """
    folders = {"critic": critic, "audience": audience, "domestic": domestic, "international": international,
               "financials": financials}
    unified = catalog.resolve_catalog(ingest.feeds_from_files(ingest.delivered_files(spark, folders),
                                                              ingest.FEED_PRIORITIES)).select(*CATALOG_COLUMNS)
    return storage.store_once(unified, spark, "film_catalog", ["title", "year"], output)


def corrections_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The manual corrections as model rows, one per film."""
    return catalog.corrections_feed(FilmTables(spark, folder).corrections)


def box_office_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows the box-office join makes of each raw title and year."""
    return profiles.box_office_join_fanout(FilmTables(spark, folder))


def publish_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The unified catalogue written as Parquet, registered as ``film_catalog``
    and returned as read back."""
    films = catalog.catalog_entities(FilmTables(spark, folder)).select(*CATALOG_COLUMNS)
    return storage.publish_checked(films, spark, "film_catalog", ["title", "year"])


def films_seen_by_period(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Different films the audience feed covered in every range of months.

    Daily summaries up to the middle of the history are stored first, the later
    days are then added to them; the answers come from the summaries alone.
    """
    from pyspark.sql import functions as F

    root = state or storage.new_run_dir(spark, "daily_films")
    ratings = FilmTables(spark, folder).audience_ratings
    middle = ratings.agg(F.percentile_approx("snapshot_date", 0.5).cast("string")).first()[0]
    coverage.add_days(ratings, root, upto=middle)
    coverage.add_days(ratings, root)
    return coverage.films_seen_by_period(coverage.daily_summaries(spark, root))


# ---------------------------------------------------------------- fuzzy linkage

def title_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue films of one year whose titles differ by one typo."""
    return linkage.title_clusters(FilmTables(spark, folder))


def cross_year_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Films with equal titles one year apart, grouped."""
    return linkage.cross_year_linkage(FilmTables(spark, folder))


def link_film_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings of the same film, grouped despite misspelt titles and years."""
    return record_linkage.link_film_listings(FilmTables(spark, folder).film_listings)


# ---------------------------------------------------------------- models and sketches

def approx_roi_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per-year ROI quartiles from a quantile sketch."""
    return models.approx_roi_quantiles(FilmTables(spark, folder))


def audience_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of audience score on critic scores."""
    return models.audience_score_model(FilmTables(spark, folder))


def profitability_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Classifier of positive ROI, scored on held-out recent years."""
    return models.profitability_classifier(FilmTables(spark, folder))


# ---------------------------------------------------------------- incremental and streaming

def incremental_catalog_refresh(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The catalogue kept current by folding each day's deliveries into stored state.

    The run is interrupted half-way through the delivery days, its deltas are
    compacted into a snapshot, and a fresh refresh object resumes from the
    recorded progress, as a scheduler restarting after a failure would; the
    stored catalogue (snapshot plus later deltas, resolved) is returned.
    """
    tables = FilmTables(spark, folder)
    root = state or storage.new_run_dir(spark, "incremental_catalog")
    feeds_with_time = feeds.default_feeds(tables, keep=("received_at",))
    first = incremental.CatalogRefresh(spark, feeds_with_time, root)
    pending = first.pending_days()
    if pending:
        first.run(until=pending[len(pending) // 2])
        first.compact()
    resumed = incremental.CatalogRefresh(spark, feeds_with_time, root)
    resumed.run()
    return storage.publish_table(resumed.catalog(), spark, "film_catalog_incremental")


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_catalog(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The catalogue maintained from the feeds read as streams, late rows dropped.

    The stream is started over the tables and runs until all available input
    is consumed; the stored catalogue is then returned.
    """
    root = state or storage.new_run_dir(spark, "streaming_catalog")
    _await(stream_catalog.run_streaming_catalog(spark, folder, root))
    stream_catalog.compact_state(spark, root)
    return stream_catalog.streamed_catalog(spark, root)


def feed_rows_per_day_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Arriving rows per feed table and day, counted by a streaming aggregation."""
    root = state or storage.new_run_dir(spark, "feed_rows_per_day")
    _await(counts.run_feed_rows_per_day(spark, folder, root))
    return counts.feed_rows_per_day(spark, root)


def audience_snapshot_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Per-snapshot audience aggregates from the audience stream."""
    root = state or storage.new_run_dir(spark, "audience_snapshots")
    _await(counts.run_audience_snapshots(spark, folder, root))
    return counts.audience_snapshots(spark, root)


def streaming_file_ingest(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Delivered files landed as they arrive, each file once."""
    root = state or storage.new_run_dir(spark, "file_ingest")
    _await(stream_files.run_file_ingest(spark, folder, root))
    return stream_files.landed_rows(spark, root)


def user_sessions_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Each user's sessions, from the event stream."""
    root = state or storage.new_run_dir(spark, "user_sessions")
    _await(watermarked.run_user_sessions(spark, folder, root))
    return watermarked.user_sessions(spark, root)


def critic_audience_stream_pairs(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Critic and audience scores of a film that arrived within a week of each other, from both streams."""
    root = state or storage.new_run_dir(spark, "score_pairs")
    _await(watermarked.run_score_pairs(spark, folder, root))
    return watermarked.score_pairs(spark, root)


def score_move_alerts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Alerts on audience scores that moved by half a point, from the audience stream."""
    root = state or storage.new_run_dir(spark, "score_alerts")
    _await(watermarked.run_score_alerts(spark, folder, root))
    return watermarked.score_alerts(spark, root)


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Day-level versions of every catalogue record, corrections included."""
    return history.catalog_history(FilmTables(spark, folder))


def dedupe_audience_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The audience feed without repeated deliveries, written as a table."""
    unique_rows = FilmTables(spark, folder).audience_ratings.distinct()
    return storage.publish_table(unique_rows, spark, "audience_ratings_deduplicated")

"""Declared schemas of the film feeds and of the catalogue model.

Nothing is inferred: every reader binds to one of these.  The model is the
set of columns every feed is conformed to before the merge; a feed that has
no data for a column supplies NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven model columns, in model order.
MODEL = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("critic_score_pct", T.DoubleType()),
    T.StructField("top_critic_score", T.DoubleType()),
    T.StructField("total_critic_reviews", T.LongType()),
    T.StructField("audience_avg_score", T.DoubleType()),
    T.StructField("total_audience_ratings", T.LongType()),
    T.StructField("domestic_gross_usd", T.LongType()),
    T.StructField("international_gross_usd", T.LongType()),
    T.StructField("production_budget_usd", T.LongType()),
    T.StructField("marketing_spend_usd", T.LongType()),
])
MODEL_COLUMNS = MODEL.fieldNames()

# The catalogue: the model plus the two derived metrics.
CATALOG = T.StructType(MODEL.fields + [
    T.StructField("worldwide_gross_usd", T.LongType()),
    T.StructField("roi", T.DoubleType()),
])
CATALOG_COLUMNS = CATALOG.fieldNames()

# Model columns resolved by priority (title and year form the entity).
VALUE_COLUMNS = MODEL_COLUMNS[2:]

# Fields as delivered in files (CSV binds by position, JSON by name).
CRITIC_FILE = T.StructType([
    T.StructField("movie_title", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("critic_score_percentage", T.DoubleType()),
    T.StructField("top_critic_score", T.DoubleType()),
    T.StructField("total_critic_reviews_counted", T.LongType()),
])
AUDIENCE_FILE = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("audience_average_score", T.DoubleType()),
    T.StructField("total_audience_ratings", T.LongType()),
    T.StructField("domestic_box_office_gross", T.LongType()),
])
GROSS_FILE = T.StructType([
    T.StructField("film_name", T.StringType()),
    T.StructField("year_of_release", T.IntegerType()),
    T.StructField("box_office_gross_usd", T.LongType()),
])
FINANCIALS_FILE = T.StructType([
    T.StructField("film_name", T.StringType()),
    T.StructField("year_of_release", T.IntegerType()),
    T.StructField("production_budget_usd", T.LongType()),
    T.StructField("marketing_spend_usd", T.LongType()),
])

# Feed tables as landed, with their delivery bookkeeping.
CRITIC_TABLE = T.StructType(CRITIC_FILE.fields + [
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])
AUDIENCE_TABLE = T.StructType(AUDIENCE_FILE.fields + [
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
])
GROSS_TABLE = T.StructType(GROSS_FILE.fields + [
    T.StructField("report_month", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
])
FINANCIALS_TABLE = T.StructType(FINANCIALS_FILE.fields + [
    T.StructField("received_at", T.TimestampType()),
])
CORRECTIONS_TABLE = T.StructType([
    T.StructField("correction_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("critic_score_pct", T.DoubleType()),
    T.StructField("production_budget_usd", T.LongType()),
    T.StructField("marketing_spend_usd", T.LongType()),
    T.StructField("corrected_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])
FEED_FILES_TABLE = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
FEED_REGISTRY_TABLE = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("file_format", T.StringType()),
    T.StructField("cadence_days", T.IntegerType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
])
FILM_LISTINGS_TABLE = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("film_id", T.LongType()),
])
# What users do on the catalogue's site.
EVENTS_TABLE = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

# Table name -> declared schema.
TABLE_SCHEMAS = {
    "critic_scores": CRITIC_TABLE,
    "audience_ratings": AUDIENCE_TABLE,
    "domestic_gross": GROSS_TABLE,
    "international_gross": GROSS_TABLE,
    "film_financials": FINANCIALS_TABLE,
    "corrections": CORRECTIONS_TABLE,
    "feed_files": FEED_FILES_TABLE,
    "feed_registry": FEED_REGISTRY_TABLE,
    "film_listings": FILM_LISTINGS_TABLE,
    "events": EVENTS_TABLE,
}

FEED_TABLES = ["critic_scores", "audience_ratings", "domestic_gross", "international_gross", "film_financials"]

# Declared fields of each delivered file kind, in file order.
FILE_SCHEMAS = {
    "critic": CRITIC_FILE,
    "audience": AUDIENCE_FILE,
    "domestic": GROSS_FILE,
    "international": GROSS_FILE,
    "financials": FINANCIALS_FILE,
}

# Default feed priorities (lower wins); the three box-office parts share one.
CRITIC_PRIORITY = 0
AUDIENCE_PRIORITY = 1
BOX_OFFICE_PRIORITY = 2
CORRECTIONS_PRIORITY = -1

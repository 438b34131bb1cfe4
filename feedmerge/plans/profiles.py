"""Feed profiles: what the providers send, how it overlaps and where it is dirty.

These reports read the landed feed tables (or the filtered merge input) and
answer questions a data team asks before and after a merge: key skew,
duplicates, missing values, spelling variants, conflicts between feeds.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmerge.functions.casts import parse_int_text
from feedmerge.functions.titles import entity_key, normalise_title
from feedmerge.operators.merge import PRIORITY, best_source, resolve_by_priority, stack_feeds
from feedmerge.operators.ranking import ranked_top
from feedmerge.operators.stacking import union_by_name
from feedmerge.plans.catalog import NORM_TITLE, catalog_entities, feed_rows, rows_of
from feedmerge.plans.feeds import FilmTables, audience_feed, box_office_feed, critic_feed, domestic_part
from feedmerge.plans.schemas import (
    AUDIENCE_PRIORITY,
    BOX_OFFICE_PRIORITY,
    CRITIC_PRIORITY,
    FEED_TABLES,
    MODEL,
    VALUE_COLUMNS,
)
from feedmerge.sources.storage import checkpoint

# Feed name of each default priority.
FEED_NAMES = {CRITIC_PRIORITY: "critic", AUDIENCE_PRIORITY: "audience", BOX_OFFICE_PRIORITY: "box_office"}

# Title and year columns of each feed table.
TABLE_KEYS = {
    "critic_scores": ("movie_title", "release_year"),
    "audience_ratings": ("title", "year"),
    "domestic_gross": ("film_name", "year_of_release"),
    "international_gross": ("film_name", "year_of_release"),
    "film_financials": ("film_name", "year_of_release"),
}


def _feed_name(priority: Column) -> Column:
    expr = None
    for p, name in FEED_NAMES.items():
        expr = F.when(priority == p, name) if expr is None else expr.when(priority == p, name)
    return expr


def stacked_feeds(tables: FilmTables) -> DataFrame:
    """The merge input: critic, audience and the joined box-office feed with their priority."""
    feeds = [(CRITIC_PRIORITY, critic_feed(tables.critic_scores)),
             (AUDIENCE_PRIORITY, audience_feed(tables.audience_ratings)),
             (BOX_OFFICE_PRIORITY, box_office_feed(tables.domestic_gross, tables.international_gross,
                                                   tables.film_financials))]
    return stack_feeds(feeds, MODEL)


def entity_key_index(tables: FilmTables) -> DataFrame:
    """Every film with its printable merge key and its row count in each feed."""
    per_film = feed_rows(tables).groupBy(NORM_TITLE, "year").agg(
        rows_of(CRITIC_PRIORITY).alias("critic_rows"),
        rows_of(AUDIENCE_PRIORITY).alias("audience_rows"),
        rows_of(BOX_OFFICE_PRIORITY).alias("box_office_rows"),
    )
    return per_film.select(NORM_TITLE, "year", entity_key(NORM_TITLE, "year").alias("entity_key"),
                           "critic_rows", "audience_rows", "box_office_rows")


def field_provenance(tables: FilmTables) -> DataFrame:
    """For each film and resolved field, the feed that supplied the winning value."""
    sources = [best_source(c).alias(f"src_{c}") for c in VALUE_COLUMNS]
    films = catalog_entities(tables, sources)
    entries = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"src_{c}").alias("src"), F.col(c).cast("string").alias("value_text"))
        for c in VALUE_COLUMNS
    ])
    exploded = films.select(NORM_TITLE, "year", F.explode(entries).alias("e"))
    return exploded.where(F.col("e.value_text").isNotNull()).select(
        NORM_TITLE, "year", F.col("e.field").alias("field"), _feed_name(F.col("e.src")).alias("feed"),
        F.col("e.value_text").alias("value_text"))


def title_spelling_variants(tables: FilmTables) -> DataFrame:
    """Films spelled more than one way across the feeds, with every spelling."""
    rows = feed_rows(tables).where(F.col(NORM_TITLE).isNotNull())
    grouped = rows.groupBy(NORM_TITLE, "year").agg(F.array_sort(F.collect_set("title")).alias("spellings"))
    return grouped.where(F.size("spellings") >= 2).select(
        NORM_TITLE, "year", F.size("spellings").cast("int").alias("spelling_count"), "spellings")


def domestic_gross_conflicts(tables: FilmTables) -> DataFrame:
    """Films where the audience feed and the domestic box-office part disagree on domestic gross."""
    stacked = stack_feeds([(AUDIENCE_PRIORITY, audience_feed(tables.audience_ratings)),
                           (BOX_OFFICE_PRIORITY, domestic_part(tables.domestic_gross))], MODEL)
    stacked = stacked.withColumn(NORM_TITLE, normalise_title("title"))
    gross = F.col("domestic_gross_usd")
    per_film = stacked.groupBy(NORM_TITLE, "year").agg(
        F.min(F.when(F.col(PRIORITY) == AUDIENCE_PRIORITY, gross)).alias("audience_value"),
        F.min(F.when(F.col(PRIORITY) == BOX_OFFICE_PRIORITY, gross)).alias("box_office_value"),
    )
    differ = per_film.where(F.col("audience_value") != F.col("box_office_value"))
    diff = F.try_subtract("audience_value", "box_office_value")
    return differ.select(
        NORM_TITLE, "year", "audience_value", "box_office_value", diff.alias("difference"),
        F.when(F.col("box_office_value") != 0,
               diff.cast("double") / F.col("box_office_value").cast("double")).alias("rel_difference"))


def duplicate_row_check(tables: FilmTables) -> DataFrame:
    """Total and distinct whole-row counts of every feed table."""
    parts = []
    for name in FEED_TABLES:
        df = tables.table(name)
        per_row = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        parts.append(per_row.agg(F.lit(name).alias("table_name"),
                                 F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("total_rows"),
                                 F.count("*").alias("distinct_rows")))
    out = union_by_name(parts)
    return out.withColumn("has_duplicates", F.col("total_rows") > F.col("distinct_rows"))


def title_normalisation(tables: FilmTables) -> DataFrame:
    """Every raw title spelling with its matching form and how often it occurs."""
    titles = [tables.table(name).select(F.col(TABLE_KEYS[name][0]).alias("raw_title")) for name in FEED_TABLES]
    raw = union_by_name(titles).where(F.col("raw_title").isNotNull())
    counted = raw.groupBy("raw_title").agg(F.count("*").alias("row_count"))
    return counted.select("raw_title", normalise_title("raw_title").alias("norm_title"), "row_count")


def audience_year_parse(tables: FilmTables) -> DataFrame:
    """How each distinct audience year text is read as an integer year."""
    counted = tables.audience_ratings.groupBy(F.col("year").alias("year_text")).agg(F.count("*").alias("row_count"))
    return counted.select("year_text", parse_int_text("year_text").alias("year"), "row_count")


def null_profile(tables: FilmTables) -> DataFrame:
    """NULL counts of every column of every feed table, one pass per table."""
    parts = []
    for name in FEED_TABLES:
        df = tables.table(name)
        counts = df.agg(F.count("*").alias("total_rows"),
                        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in df.columns])
        parts.append(counts.select(F.lit(name).alias("table_name"), "total_rows", F.explode(pairs).alias("p")))
    out = union_by_name(parts)
    return out.select("table_name", "p.column_name", "total_rows", "p.null_rows",
                      F.try_divide(F.col("p.null_rows"), F.col("total_rows")).alias("null_share"))


def keyless_rows_report(tables: FilmTables) -> DataFrame:
    """Rows the merge drops or isolates for lack of a usable title or year, per table."""
    parts = []
    for name in FEED_TABLES:
        title_col, year_col = TABLE_KEYS[name]
        df = tables.table(name)
        title, year = F.col(title_col), F.col(year_col)
        blank = title.isNotNull() & (normalise_title(title) == "")
        if name == "audience_ratings":
            unparsable = F.count(F.when(year.isNotNull() & parse_int_text(year).isNull(), 1))
        else:
            unparsable = F.lit(0).cast("long")
        if name in ("critic_scores", "audience_ratings"):
            dropped = F.count(F.when(title.isNull() | year.isNull(), 1))
        else:
            dropped = F.lit(0).cast("long")
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.when(title.isNull(), 1)).alias("null_title"),
            F.count(F.when(blank, 1)).alias("blank_title"),
            F.count(F.when(year.isNull(), 1)).alias("null_year"),
            unparsable.alias("unparsable_year"),
            dropped.alias("dropped"),
        ))
    return union_by_name(parts)


def _table_entities(tables: FilmTables, name: str) -> DataFrame:
    """(norm_title, year) of every row of a feed table with both parts usable."""
    title_col, year_col = TABLE_KEYS[name]
    df = tables.table(name)
    year = parse_int_text(year_col) if name == "audience_ratings" else F.col(year_col)
    keyed = df.select(normalise_title(title_col).alias(NORM_TITLE), year.alias("year"))
    return keyed.where(F.col(NORM_TITLE).isNotNull() & F.col("year").isNotNull())


def approx_distinct_entities(tables: FilmTables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct films each feed table mentions.

    The five tables are stacked and sketched in one grouped aggregation; each
    sketch is a fixed-size register array, merged across partitions.
    """
    stacked = union_by_name([_table_entities(tables, name).withColumn("table_name", F.lit(name))
                             for name in FEED_TABLES])
    return stacked.groupBy("table_name").agg(
        F.approx_count_distinct(F.struct(NORM_TITLE, "year"), rsd).alias("estimate"))


def approx_top_titles(tables: FilmTables, k: int = 10) -> DataFrame:
    """The ``k`` most frequent normalised audience titles with their row counts.

    Counting is an ordinary partial-then-final aggregate, which is both exact
    and distributed, and the top-k is a map-side ``TakeOrderedAndProject``.
    """
    rows = tables.audience_ratings.where(F.col("title").isNotNull())
    counts = rows.groupBy(normalise_title("title").alias(NORM_TITLE)).agg(F.count("*").alias("estimated_rows"))
    order = [F.col("estimated_rows").desc(), F.col(NORM_TITLE).asc()]
    return ranked_top(counts, order, k).select("rank", NORM_TITLE, "estimated_rows")


def hot_entity_profile(tables: FilmTables, k: int = 20) -> DataFrame:
    """The ``k`` films with the most feed rows and their share of all rows."""
    rows = feed_rows(tables)
    per_film = checkpoint(rows.groupBy(NORM_TITLE, "year").agg(F.count("*").alias("total_rows")))
    order = [F.col("total_rows").desc(), F.col(NORM_TITLE).asc_nulls_first(), F.col("year").asc_nulls_first()]
    top = ranked_top(per_film, order, k)
    all_rows = per_film.agg(F.sum("total_rows")).scalar()
    return top.select("rank", NORM_TITLE, "year", "total_rows", F.try_divide(F.col("total_rows"), all_rows).alias("share"))


def box_office_join_fanout(tables: FilmTables) -> DataFrame:
    """Rows per raw title and year in each box-office table, and in their full join.

    The join pairs every row of a key with every other, so its size is the
    product of the counts; rows without title or year stay on their own.
    """
    names = ["domestic", "international", "financials"]
    parts = [df.select("film_name", "year_of_release", F.lit(name).alias("part")) for name, df in zip(
        names, [tables.domestic_gross, tables.international_gross, tables.film_financials])]
    counted = union_by_name(parts).groupBy("film_name", "year_of_release").agg(
        *[F.count_if(F.col("part") == name).alias(f"{name}_rows") for name in names])
    product = F.lit(1).cast("long")
    for name in names:
        product = product * F.greatest(F.col(f"{name}_rows"), F.lit(1))
    total = F.col("domestic_rows") + F.col("international_rows") + F.col("financials_rows")
    keyless = F.col("film_name").isNull() | F.col("year_of_release").isNull()
    return counted.withColumn("joined_rows", F.when(keyless, total).otherwise(product))


def year_mismatch_candidates(tables: FilmTables) -> DataFrame:
    """Critic films whose year is probably off by one.

    A critic film that no other feed has, while the audience or box-office
    feed has the same title one year away.  The neighbour search is an
    equi-join on (title, year +- 1), never a comparison of all pairs.
    """
    per_film = checkpoint(feed_rows(tables).where(F.col(NORM_TITLE).isNotNull() & F.col("year").isNotNull())
                          .groupBy(NORM_TITLE, "year").agg(
                              (rows_of(CRITIC_PRIORITY) > 0).alias("has_critic"),
                              ((rows_of(AUDIENCE_PRIORITY) + rows_of(BOX_OFFICE_PRIORITY)) > 0).alias("has_other")))
    critic_only = per_film.where(F.col("has_critic") & ~F.col("has_other")).select(
        NORM_TITLE, F.col("year").alias("critic_year"))
    probes = critic_only.select(NORM_TITLE, "critic_year",
                                F.explode(F.array(
                                    F.try_subtract("critic_year", F.lit(1)), F.try_add("critic_year", F.lit(1)))).alias("year"))
    others = per_film.where(F.col("has_other")).select(NORM_TITLE, "year")
    found = probes.join(others, [NORM_TITLE, "year"])
    return found.groupBy(NORM_TITLE, "critic_year").agg(F.array_sort(F.collect_set("year")).alias("other_years"))


def corrections_audit(tables: FilmTables) -> DataFrame:
    """Each correction next to the value the providers gave for the same field."""
    from pyspark.sql import Window

    fields = ["critic_score_pct", "production_budget_usd", "marketing_spend_usd"]
    corr = tables.corrections.withColumn(NORM_TITLE, normalise_title("title"))
    entries = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("corrected_value"))
                        for c in fields])
    per_field = corr.select("correction_id", NORM_TITLE, "year", "corrected_at", F.explode(entries).alias("e")) \
        .where(F.col("e.corrected_value").isNotNull()) \
        .select("correction_id", NORM_TITLE, "year", "corrected_at", "e.field", "e.corrected_value")
    later_first = Window.partitionBy(NORM_TITLE, "year", "field").orderBy(
        F.col("corrected_at").desc(), F.col("correction_id").desc())
    per_field = per_field.withColumn("superseded", F.row_number().over(later_first) > 1)
    # Only rows of corrected films are merged; there are few corrections, so Spark can send their keys to the scans.
    corrected = corr.select(NORM_TITLE, "year").distinct()
    rows = feed_rows(tables).select(NORM_TITLE, "year", PRIORITY, *fields).join(corrected, [NORM_TITLE, "year"], "left_semi")
    films = resolve_by_priority(rows, [NORM_TITLE, "year"], fields, list(FEED_NAMES))
    joined = per_field.join(films, [NORM_TITLE, "year"], "left")
    provider_value = None
    for c in fields:
        value = F.col(c).cast("double")
        provider_value = F.when(F.col("field") == c, value) if provider_value is None \
            else provider_value.when(F.col("field") == c, value)
    joined = joined.withColumn("provider_value", provider_value)
    return joined.select("correction_id", "field", "provider_value", "corrected_value", "superseded")


# Plausibility rules: table, column, rule name, and the offending condition's bounds
# (values outside [low, high] offend; None means unbounded; "zero" flags exact zeros).
VALUE_RULES = [
    ("critic_scores", "critic_score_percentage", "out_of_range", 0, 100),
    ("critic_scores", "top_critic_score", "out_of_range", 0, 10),
    ("audience_ratings", "audience_average_score", "out_of_range", 0, 10),
    ("critic_scores", "total_critic_reviews_counted", "negative", 0, None),
    ("audience_ratings", "total_audience_ratings", "negative", 0, None),
    ("audience_ratings", "domestic_box_office_gross", "negative", 0, None),
    ("domestic_gross", "box_office_gross_usd", "negative", 0, None),
    ("international_gross", "box_office_gross_usd", "negative", 0, None),
    ("film_financials", "production_budget_usd", "negative", 0, None),
    ("film_financials", "marketing_spend_usd", "negative", 0, None),
    ("film_financials", "production_budget_usd", "zero", None, None),
]


def offends(column: str, rule: str, low, high) -> Column:
    c = F.col(column)
    if rule == "zero":
        return c == 0
    cond = c < low if low is not None else F.lit(False)
    if high is not None:
        cond = cond | (c > high)
    return cond


def invalid_values_report(tables: FilmTables) -> DataFrame:
    """Counts of implausible feed values per table, column and rule, with the smallest offender.

    Each table is scanned once, all of its rules evaluated in one aggregation.
    """
    parts = []
    for name in FEED_TABLES:
        rules = [r for r in VALUE_RULES if r[0] == name]
        if not rules:
            continue
        aggs = []
        for i, (_, column, rule, low, high) in enumerate(rules):
            bad = offends(column, rule, low, high)
            aggs += [F.count(F.when(bad, 1)).alias(f"n{i}"),
                     F.min(F.when(bad, F.col(column).cast("double"))).alias(f"m{i}")]
        counted = tables.table(name).agg(*aggs)
        entries = F.array(*[F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                                     F.col(f"n{i}").alias("bad_rows"), F.col(f"m{i}").alias("example_value"))
                            for i, (_, column, rule, _, _) in enumerate(rules)])
        parts.append(counted.select(F.lit(name).alias("table_name"), F.explode(entries).alias("e")))
    out = union_by_name(parts)
    return out.select("table_name", "e.column_name", "e.rule", "e.bad_rows", "e.example_value") \
        .where(F.col("bad_rows") > 0)

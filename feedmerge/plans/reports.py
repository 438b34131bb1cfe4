"""Reports over the unified catalogue.

Every report starts from the unordered catalogue (one row per film) or adds
its own per-film aggregates to the merge's single shuffle.  Per-year and
per-band results are small, and no plan moves a whole year of films into one
task: exact medians come from a sketch bracket and a count below it
(:func:`feedmerge.operators.quantiles.exact_median`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmerge.operators.quantiles import exact_median
from feedmerge.operators.ranking import ranked_top
from feedmerge.plans.catalog import NORM_TITLE, catalog_entities, has_rows_of, rows_of
from feedmerge.plans.feeds import FilmTables
from feedmerge.plans.schemas import AUDIENCE_PRIORITY, BOX_OFFICE_PRIORITY, CATALOG_COLUMNS, CRITIC_PRIORITY
from feedmerge.sources.storage import checkpoint


def _catalog(tables: FilmTables) -> DataFrame:
    return catalog_entities(tables)


def feed_coverage(tables: FilmTables) -> DataFrame:
    """Films per combination of covering feeds, and how many of them have an ROI."""
    films = catalog_entities(tables, [
        has_rows_of(CRITIC_PRIORITY).alias("has_critic"),
        has_rows_of(AUDIENCE_PRIORITY).alias("has_audience"),
        has_rows_of(BOX_OFFICE_PRIORITY).alias("has_box_office"),
    ])
    return films.groupBy("has_critic", "has_audience", "has_box_office").agg(
        F.count("*").alias("films"), F.count("roi").alias("films_with_roi"))


def yearly_summary(tables: FilmTables) -> DataFrame:
    """Per release year: films, worldwide gross total and median, mean scores, profitable share."""
    films = checkpoint(_catalog(tables).where(F.col("year").isNotNull()).select(
        "year", "worldwide_gross_usd", "critic_score_pct", "audience_avg_score", "roi"))
    totals = films.groupBy("year").agg(
        F.count("*").alias("films"),
        F.try_sum("worldwide_gross_usd").alias("gross_total"),
        F.avg("critic_score_pct").alias("avg_critic_score"),
        F.avg("audience_avg_score").alias("avg_audience_score"),
        F.try_divide(F.count(F.when(F.col("roi") > 0, 1)), F.count("roi")).alias("profitable_share"),
    )
    medians = exact_median(films, ["year"], "worldwide_gross_usd", "gross_median")
    return totals.join(medians, "year", "left").select(
        "year", "films", "gross_total", "gross_median", "avg_critic_score", "avg_audience_score", "profitable_share")


def roi_rank_within_year(tables: FilmTables, k: int = 5) -> DataFrame:
    """Top ``k`` films by ROI inside each release year.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so each year ships at most ``k`` rows per map task.
    """
    films = _catalog(tables).where(F.col("year").isNotNull() & F.col("roi").isNotNull())
    order = Window.partitionBy("year").orderBy(F.col("roi").desc(), F.col("title").asc_nulls_last())
    ranked = films.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("year", F.col("rank").cast("int"), "title", "roi",
                         "worldwide_gross_usd", "production_budget_usd")


def critic_audience_gap(tables: FilmTables, k: int = 100) -> DataFrame:
    """The ``k`` films where critics and audiences disagree most (both on 0-100)."""
    films = _catalog(tables).where(F.col("critic_score_pct").isNotNull() & F.col("audience_avg_score").isNotNull())
    films = films.withColumn("gap", F.col("audience_avg_score") * 10 - F.col("critic_score_pct"))
    order = [F.abs("gap").desc(), F.col("title").asc_nulls_first(), F.col("year").asc_nulls_first()]
    return ranked_top(films, order, k).select("rank", "title", "year", "critic_score_pct",
                                               "audience_avg_score", "gap")


def top_films_by_critic_score(tables: FilmTables, k: int = 10) -> DataFrame:
    """The ``k`` best films by critic score."""
    films = _catalog(tables).where(F.col("critic_score_pct").isNotNull())
    order = [F.col("critic_score_pct").desc(), F.col("title").asc_nulls_first(), F.col("year").asc_nulls_first()]
    return ranked_top(films, order, k).select("rank", "title", "year", "critic_score_pct")


def score_correlation_by_year(tables: FilmTables, min_pairs: int = 3) -> DataFrame:
    """Pearson correlation of critic and audience scores per release year."""
    films = _catalog(tables).where(F.col("year").isNotNull() & F.col("critic_score_pct").isNotNull()
                                   & F.col("audience_avg_score").isNotNull())
    x, y = F.col("critic_score_pct"), F.col("audience_avg_score")
    stats = films.groupBy("year").agg(
        F.count("*").alias("pairs"),
        F.corr(x, y).alias("r"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
    )
    flat = (F.col("vx") == 0) | (F.col("vy") == 0)
    return stats.where(F.col("pairs") >= min_pairs).select(
        "year", "pairs", F.when(~flat, F.col("r")).alias("correlation"))


# Production budget bands in dollars: name and exclusive upper bound, in order.
BUDGET_BANDS = [
    ("under_1m", 1_000_000),
    ("1m_10m", 10_000_000),
    ("10m_50m", 50_000_000),
    ("50m_100m", 100_000_000),
]
TOP_BUDGET_BAND = "100m_plus"


def budget_band(col: str = "production_budget_usd") -> Column:
    expr = None
    for name, upper in BUDGET_BANDS:
        cond = F.col(col) < upper
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(TOP_BUDGET_BAND)


def budget_band_profitability(tables: FilmTables) -> DataFrame:
    """Profitability per production budget band."""
    films = checkpoint(_catalog(tables).where(F.col("production_budget_usd") > 0).select(budget_band().alias("band"), "roi"))
    totals = films.groupBy("band").agg(
        F.count("*").alias("films"),
        F.count("roi").alias("roi_films"),
        F.count(F.when(F.col("roi") > 0, 1)).alias("profitable"),
        F.avg("roi").alias("avg_roi"),
    )
    return totals.join(exact_median(films, ["band"], "roi", "median_roi"), "band", "left")


def remake_titles(tables: FilmTables) -> DataFrame:
    """Normalised titles that the catalogue holds for two or more release years."""
    films = _catalog(tables).where(F.col(NORM_TITLE).isNotNull() & F.col("year").isNotNull())
    grouped = films.groupBy(NORM_TITLE).agg(F.array_sort(F.collect_list("year")).alias("years"))
    return grouped.where(F.size("years") >= 2).select(
        NORM_TITLE, F.size("years").cast("int").alias("year_count"), "years")


def catalog_rollup(tables: FilmTables) -> DataFrame:
    """Film counts, worldwide gross and mean ROI by year, by decade and overall."""
    films = _catalog(tables).where(F.col("year").isNotNull()).withColumn(
        "decade", (F.col("year") - F.col("year") % 10).cast("int"))
    rolled = films.rollup("decade", "year").agg(
        F.grouping_id().alias("gid"),
        F.count("*").alias("films"),
        F.try_sum("worldwide_gross_usd").alias("worldwide_gross_total"),
        F.count("roi").alias("roi_films"),
        F.avg("roi").alias("avg_roi"),
    )
    level = F.when(F.col("gid") == 0, "year").when(F.col("gid") == 1, "decade").otherwise("all")
    return rolled.select(level.alias("level"), "decade", "year", "films", "worldwide_gross_total",
                         "roi_films", "avg_roi")


def orphan_box_office_films(tables: FilmTables) -> DataFrame:
    """Films only the box-office feed knows, with their catalogue gross and ROI."""
    films = catalog_entities(tables, [
        rows_of(BOX_OFFICE_PRIORITY).alias("box_office_rows"),
        (rows_of(CRITIC_PRIORITY) + rows_of(AUDIENCE_PRIORITY)).alias("other_rows"),
    ])
    keep = (F.col("box_office_rows") > 0) & (F.col("other_rows") == 0) & F.col(NORM_TITLE).isNotNull() \
        & F.col("year").isNotNull()
    return films.where(keep).select(NORM_TITLE, "year", "box_office_rows", "worldwide_gross_usd", "roi")


def missing_cost_components(tables: FilmTables) -> DataFrame:
    """Films whose ROI rests on a cost with exactly one of its two parts missing."""
    b, m = F.col("production_budget_usd"), F.col("marketing_spend_usd")
    films = _catalog(tables).where(F.col("roi").isNotNull() & (b.isNull() != m.isNull()))
    return films.select("title", "year", F.when(b.isNull(), "budget").otherwise("marketing").alias("missing"),
                        "production_budget_usd", "marketing_spend_usd", "roi")


def international_share_by_year(tables: FilmTables) -> DataFrame:
    """Share of worldwide box office earned outside the domestic market, per year."""
    films = _catalog(tables).where(F.col("year").isNotNull() & (F.col("worldwide_gross_usd") > 0))
    exact = "decimal(38,0)"
    return films.groupBy("year").agg(
        F.count("*").alias("films"),
        F.try_divide(F.sum(F.col("international_gross_usd").cast(exact)).cast("double"),
                     F.sum(F.col("worldwide_gross_usd").cast(exact)).cast("double")).alias("international_share"),
    )


def roi_outliers(tables: FilmTables, min_films: int = 10, threshold: float = 4.0) -> DataFrame:
    """Films whose ROI lies more than ``threshold`` population standard deviations
    from their release year's mean; years with fewer than ``min_films`` ROIs are skipped.

    Per-year statistics are one small aggregate joined back on the year; the
    join strategy is left to adaptive execution, which sees its real size.
    """
    films = checkpoint(_catalog(tables).where(F.col("year").isNotNull() & F.col("roi").isNotNull())
                       .select("title", "year", "roi"))
    stats = films.groupBy("year").agg(F.count("*").alias("n"), F.avg("roi").alias("mean"),
                                      F.stddev_pop("roi").alias("sd"))
    stats = stats.where((F.col("n") >= min_films) & (F.col("sd") > 0))
    scored = films.join(stats, "year").withColumn("z", F.try_divide(F.col("roi") - F.col("mean"), F.col("sd")))
    return scored.where(F.abs("z") > threshold).select("title", "year", "roi", "z")


def sql_top_roi_by_year(tables: FilmTables, view_name: str = "catalog_for_top_roi") -> DataFrame:
    """The highest-ROI film of each release year, answered in SQL over a view."""
    _catalog(tables).select(*CATALOG_COLUMNS).createOrReplaceTempView(view_name)
    return tables.spark.sql(f"""
        SELECT year, title, roi, worldwide_gross_usd
        FROM (
          SELECT year, title, roi, worldwide_gross_usd,
                 row_number() OVER (PARTITION BY year ORDER BY roi DESC, title ASC NULLS LAST) AS pos
          FROM {view_name}
          WHERE roi IS NOT NULL AND year IS NOT NULL
        )
        WHERE pos = 1
    """)


def film_lookup(tables: FilmTables, title: str, year: int) -> DataFrame:
    """A film's catalogue row, found by any spelling of its title.

    The filter is on the grouping keys, so Catalyst pushes it below the merge:
    only that film's feed rows are shuffled, and the year reaches the scans.
    """
    from feedmerge.functions.titles import normalise_text

    films = _catalog(tables)
    found = films.where((F.col(NORM_TITLE) == F.lit(normalise_text(title))) & (F.col("year") == F.lit(year)))
    return found.select(*CATALOG_COLUMNS)


def catalog_entity_count(tables: FilmTables) -> DataFrame:
    """The number of films in the catalogue, as one row."""
    return _catalog(tables).agg(F.count("*").alias("entity_count"))

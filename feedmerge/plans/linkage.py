"""Second-pass matching: films that exact keys keep apart but probably are one.

* ``title_clusters`` links catalogue films of one year whose normalised
  titles are one edit apart (Levenshtein distance 1 over code points).
* ``cross_year_linkage`` links a critic film to an audience or box-office
  film with the same title one year away.

Neither compares all pairs.  One-edit neighbours are found through exact
keys: two titles of equal length that differ in one position share the key
"title with position i removed" (and every title sharing that key is one
substitution from every other, so the key becomes a hub vertex instead of a
list of pairs); a title one character longer than another reduces to it by
one deletion, an equi-join of deletion variants against titles.  Hashes of
these keys find the few variants that can match at all, so texts are shuffled
for those alone.  The linked films are then grouped with
:func:`connected_components`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmerge.operators.graph import connected_components
from feedmerge.plans.catalog import NORM_TITLE, catalog_entities, feed_rows, rows_of
from feedmerge.plans.feeds import FilmTables
from feedmerge.plans.schemas import AUDIENCE_PRIORITY, BOX_OFFICE_PRIORITY, CRITIC_PRIORITY
from feedmerge.sources.storage import checkpoint

MIN_CLUSTER_TITLE = 8


def _vertex(kind: int, year: str, text: str, pos) -> F.Column:
    """A graph vertex: films are kind 0 and sort before key hubs (kind 1)."""
    return F.struct(F.lit(kind).alias("kind"), F.col(year).alias("year"), F.col(text).alias("text"),
                    (pos if isinstance(pos, F.Column) else F.lit(pos)).cast("int").alias("pos"))


def deleted(title: str) -> F.Column:
    """``title`` without its character at ``pos``."""
    return F.expr(f"concat(substring({title}, 1, pos - 1), substring({title}, pos + 1))")


def deletion_variants(films: DataFrame, title: str = NORM_TITLE) -> DataFrame:
    """Every title with one character removed: adds ``pos`` (1-based) and ``variant``."""
    with_pos = films.withColumn("pos", F.explode(F.sequence(F.lit(1), F.length(title))))
    return with_pos.withColumn("variant", deleted(title))


def matching_variants(films: DataFrame) -> DataFrame:
    """The deletion variants that another film shares at the same position, or has as its title.

    One row per letter of every title is compared, as numbers only.  Different
    texts of equal hash let through a few variants more, never less.
    """
    film = F.xxhash64(NORM_TITLE, "year").alias("film")
    keys = deletion_variants(films).select(film, F.xxhash64("variant", "year").alias("key"), "pos").unionByName(
        films.select(film, film.alias("key"), F.lit(0).alias("pos")))
    whole = F.min("pos").over(Window.partitionBy("key")) == 0
    shared = F.count("*").over(Window.partitionBy("key", "pos")) > 1
    found = keys.select("film", "pos", (whole | shared).alias("matches")).where(F.col("matches") & (F.col("pos") > 0)).drop("matches")
    return films.select("*", film).join(found, "film").select(NORM_TITLE, "year", "pos", deleted(NORM_TITLE).alias("variant"))


def title_clusters(tables: FilmTables, min_length: int = MIN_CLUSTER_TITLE) -> DataFrame:
    """Films of one year whose titles are one typo apart, grouped into clusters."""
    films = checkpoint(catalog_entities(tables).where(
        F.col(NORM_TITLE).isNotNull() & F.col("year").isNotNull() & (F.length(NORM_TITLE) >= min_length)
    ).select(NORM_TITLE, "year"))
    variants = checkpoint(matching_variants(films))

    # Equal length, one position different: film -> hub (year, variant, position), hubs shared by 2+ films.
    shared = variants.groupBy("year", "variant", "pos").agg(F.count("*").alias("films")).where(F.col("films") > 1)
    substitution = variants.join(shared.drop("films"), ["year", "variant", "pos"]).select(
        _vertex(0, "year", NORM_TITLE, 0).alias("src"), _vertex(1, "year", "variant", F.col("pos")).alias("dst"))

    # One character longer: film -> the film its deletion variant equals.
    shorter = films.select("year", F.col(NORM_TITLE).alias("variant"), F.col(NORM_TITLE).alias("shorter_title"))
    insertion = variants.join(shorter, ["year", "variant"]).select(
        _vertex(0, "year", NORM_TITLE, 0).alias("src"), _vertex(0, "year", "shorter_title", 0).alias("dst"))

    components = connected_components(substitution.unionByName(insertion))
    members = components.where(F.col("node.kind") == 0)
    sizes = members.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return members.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        F.col("node.text").alias(NORM_TITLE), F.col("node.year").alias("year"),
        F.col("component.text").alias("cluster_title"), "cluster_size")


def cross_year_linkage(tables: FilmTables) -> DataFrame:
    """Films with the same title one year apart across feeds, grouped."""
    per_film = checkpoint(feed_rows(tables).where(F.col(NORM_TITLE).isNotNull() & F.col("year").isNotNull())
                          .groupBy(NORM_TITLE, "year").agg(
                              (rows_of(CRITIC_PRIORITY) > 0).alias("has_critic"),
                              ((rows_of(AUDIENCE_PRIORITY) + rows_of(BOX_OFFICE_PRIORITY)) > 0).alias("has_other")))
    critic = per_film.where("has_critic").select(
        NORM_TITLE, F.col("year").alias("critic_year"),
        F.explode(F.array(F.try_subtract("year", F.lit(1)), F.try_add("year", F.lit(1)))).alias("year"))
    other = per_film.where("has_other").select(NORM_TITLE, "year")
    edges = critic.join(other, [NORM_TITLE, "year"]).select(
        F.struct(F.col(NORM_TITLE).alias("t"), F.col("critic_year").alias("y")).alias("src"),
        F.struct(F.col(NORM_TITLE).alias("t"), F.col("year").alias("y")).alias("dst"))
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count("*").alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("node.t").alias(NORM_TITLE), F.col("node.y").alias("year"),
        F.col("component.y").alias("group_year"), "group_size")

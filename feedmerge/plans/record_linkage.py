"""Which provider listings are the same film, though titles or years are misspelt.

Pairs of listings with equal titles, or titles that differ by one missing
character, are described by how title, year and feed agree.  How much each kind of
agreement counts is learned without any known answers (the method of Fellegi
and Sunter): how often years and feeds agree by chance follows from their
frequencies, and how often those of the same film agree from a mixture of both kinds of
pairs, fitted by expectation maximisation.

Only distinct titles and years are compared, never listings with each other.
Pairs are counted by multiplying the listings behind both, so the fit sees
all pairs although none is built, and only the few kinds of pairs reach the driver.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmerge.functions.titles import normalise_title
from feedmerge.operators.graph import connected_components
from feedmerge.sources.storage import checkpoint

#: Probability from which a kind of pair counts as the same film.
LEAST_PROBABILITY = 0.5
ROUNDS = 500
ODD_SPACES = r"[\p{Z}\u0085]"

Kind = tuple[str, ...]


def missing_character_pairs(titles: DataFrame) -> DataFrame:
    """``long, short``: titles of which the second lacks one character of the first.

    Each title is looked up under the hashes of itself and of its shortened
    forms; the texts are compared only where hashes meet.
    """
    known = titles.where(F.length("title") > 1)
    shortened = F.transform(F.sequence(F.lit(1), F.length("title")), lambda i: F.xxhash64(
        F.concat(F.substring("title", F.lit(1), i - 1), F.substring("title", i + 1, F.length("title")))))
    long = known.select(F.col("title").alias("long"), F.explode(F.array_distinct(shortened)).alias("key"))
    short = known.select(F.col("title").alias("short"), F.xxhash64("title").alias("key"))
    return long.join(short, "key").where((F.length("short") == F.length("long") - 1) & (F.levenshtein("long", "short") == 1)) \
        .select("long", "short")


def year_agreement(a: Column, b: Column) -> Column:
    """How two years agree: ``same``, ``next``, ``missing`` or ``other``."""
    return F.when(a.isNull() | b.isNull(), "missing").when(a == b, "same").when(F.abs(a - b) == 1, "next").otherwise("other")


def _title_pairs(titles: DataFrame) -> DataFrame:
    same = titles.select(F.col("title").alias("title_a"), F.col("title").alias("title_b"), F.lit("same").alias("titles"))
    near = missing_character_pairs(titles).select("long", "short", F.lit("near"))
    return same.union(near)


def _compared(films: DataFrame, pairs: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``films`` joined along pairs of titles, each pair once."""
    a, b = (films.select(*[F.col(c).alias(f"{c}_{side}") for c in ("title", *columns)]) for side in "ab")
    return pairs.join(a, "title_a").join(b, "title_b").withColumn("years", year_agreement(F.col("year_a"), F.col("year_b")))


def count_kinds(films: DataFrame, pairs: DataFrame) -> dict[Kind, int]:
    """How many pairs of listings agree in which way: ``(titles, years, feeds)``.

    ``films`` holds ``title, year, feed, n``.
    """
    rows = _compared(films, pairs, ["year", "feed", "n"])
    itself = (F.col("titles") == "same") & F.col("year_a").eqNullSafe(F.col("year_b")) & (F.col("feed_a") == F.col("feed_b"))
    # Pairs of one title come in both orders, those within one row with each listing itself.
    twice = F.when(itself, F.col("n_a") * (F.col("n_a") - 1)).when(F.col("titles") == "same", F.col("n_a") * F.col("n_b")) \
        .otherwise(2 * F.col("n_a") * F.col("n_b"))
    feeds = F.when(F.col("feed_a") == F.col("feed_b"), "same").otherwise("other")
    found = rows.groupBy("titles", "years", feeds.alias("feeds")).agg(F.sum(twice.cast("decimal(38,0)")).alias("n")).collect()
    return {(row.titles, row.years, row.feeds): int(row.n) // 2 for row in found if row.n}


def agreement_by_chance(counted: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """How often the years and the feeds of any two listings agree in which way."""
    years, feeds = ({row[0]: int(row[1]) for row in counted.groupBy(c).agg(F.sum("n")).collect()} for c in ("year", "feed"))
    total = max(1, sum(years.values()))
    share = {year: n / total for year, n in years.items()}
    missing = share.pop(None, 0.0)
    same = sum(part * part for part in share.values())
    following = 2 * sum(part * share.get(year + 1, 0.0) for year, part in share.items())
    absent = 1 - (1 - missing) ** 2
    one_feed = sum((n / total) ** 2 for n in feeds.values())
    return ({"same": same, "next": following, "missing": absent, "other": 1 - same - following - absent},
            {"same": one_feed, "other": 1 - one_feed})


def learn_weights(kinds: dict[Kind, int], by_chance: tuple[dict[str, float], dict[str, float]]
                  ) -> tuple[float, list[dict[str, float]], list[dict[str, float]]]:
    """The share of matching pairs, and for titles, years and feeds how often each level of
    agreement occurs among matching and among other pairs."""
    total = sum(kinds.values())
    levels = [sorted({kind[field] for kind in kinds}) for field in range(3)]
    chance = {kind: 0.9 if kind[1] == "same" else 0.1 for kind in kinds}

    def frequencies(field: int, weight: dict[Kind, float]) -> dict[str, float]:
        held = {level: 1 + sum(kinds[kind] * weight[kind] for kind in kinds if kind[field] == level) for level in levels[field]}
        return {level: n / sum(held.values()) for level, n in held.items()}

    for _ in range(ROUNDS):
        share = sum(kinds[kind] * chance[kind] for kind in kinds) / total
        match = [frequencies(field, chance) for field in range(3)]
        other = [frequencies(0, {kind: 1 - part for kind, part in chance.items()}), *by_chance]
        for kind in kinds:
            likely, unlikely = (part * prod(weights[field][kind[field]] for field in range(3))
                                for part, weights in ((share, match), (1 - share, other)))
            chance[kind] = likely / (likely + unlikely)
    return share, match, other


def matching_kinds(kinds: dict[Kind, int], by_chance: tuple[dict[str, float], dict[str, float]]) -> list[tuple[str, str]]:
    """The agreements of titles and years that tell of the same film, whatever the feeds."""
    if not kinds:
        return []
    share, match, other = learn_weights(kinds, by_chance)
    found = []
    for titles, years in sorted({kind[:2] for kind in kinds}):
        likely = share * match[0][titles] * match[1][years]
        unlikely = (1 - share) * other[0][titles] * other[1][years]
        if likely >= LEAST_PROBABILITY * (likely + unlikely):
            found.append((titles, years))
    return found


def link_film_listings(listings: DataFrame) -> DataFrame:
    """``listing_id, group_id`` of every listing; a group is named after its smallest listing.

    A listing without a year joins the films of its title only if these are
    one group; otherwise nothing tells which it belongs to, and it stays alone, as
    do listings without a title or with a blank one.
    """
    title = normalise_title(F.regexp_replace("title", ODD_SPACES, " "))
    rows = listings.select("listing_id", title.alias("title"), "year", F.coalesce("feed", F.lit("")).alias("feed"))
    counted = checkpoint(rows.where(F.col("title") != "").groupBy("title", "year", "feed")
                         .agg(F.count("*").alias("n"), F.min("listing_id").alias("first")))
    films = counted.groupBy("title", "year").agg(F.min("first").alias("film"))
    pairs = checkpoint(_title_pairs(counted.select("title").distinct()))
    same_film = matching_kinds(count_kinds(counted.drop("first"), pairs), agreement_by_chance(counted))

    agrees = F.lit(False)
    for titles, years in same_film:
        agrees = agrees | ((F.col("titles") == titles) & (F.col("years") == years))
    links = checkpoint(_compared(films, pairs, ["year", "film"]).where(agrees & (F.col("film_a") != F.col("film_b")))
                       .select("film_a", "film_b", "years"))
    dated = connected_components(links.where(F.col("years") != "missing").select("film_a", "film_b"), "film_a", "film_b")
    groups = films.join(dated, F.col("film") == F.col("node"), "left").select(
        "title", "year", "film", F.coalesce("component", "film").alias("group"))

    undated = films.where(F.col("year").isNull()).select("film")
    both_ways = links.where(F.col("years") == "missing").select(
        F.explode(F.array(F.struct(F.col("film_a").alias("film"), F.col("film_b").alias("near")),
                          F.struct(F.col("film_b").alias("film"), F.col("film_a").alias("near")))).alias("l")).select("l.*")
    homes = both_ways.join(undated, "film", "left_semi").join(groups.where(F.col("year").isNotNull())
                                                             .select(F.col("film").alias("near"), "group"), "near") \
        .groupBy("film").agg(F.min("group").alias("home"), (F.min("group") != F.max("group")).alias("unclear"))
    placed = groups.join(homes, "film", "left").select(
        "title", "year", F.coalesce("home", "group").alias("group"), F.coalesce("unclear", F.lit(False)).alias("unclear"))
    known = rows.join(placed.withColumnsRenamed({"title": "t", "year": "y"}),
                      (F.col("title") == F.col("t")) & F.col("year").eqNullSafe(F.col("y")), "left")
    named = known.select("listing_id", F.when(~F.col("unclear"), F.col("group")).alias("group"))
    # An undated listing may have the smallest id of all.
    smallest = named.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("listing_id").alias("smallest"))
    return named.join(smallest, "group", "left").select("listing_id", F.coalesce("smallest", "listing_id").alias("group_id"))

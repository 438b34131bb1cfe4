"""Difference of two large tables that should be equal, found through a tree of digests.

The rows of both tables are counted and hashed per part.  Parts that agree
are left alone; those that differ are split further.  Only the rows of the
last differing parts are fetched and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts into which a differing part is split.
BRANCHES = 64


def _digests(table: DataFrame, parts: dict[str, Column]) -> DataFrame:
    """Row count and sums of two row hashes per part: equal for equal rows in any order."""
    hashes = [F.sum(F.xxhash64(F.lit(seed), *table.columns).cast("decimal(38,0)")).alias(f"hash_{seed}") for seed in (1, 2)]
    return table.groupBy(*[value.alias(name) for name, value in parts.items()]).agg(F.count("*").alias("n"), *hashes)


def differing_parts(original: DataFrame, copy: DataFrame, parts: dict[str, Column]) -> DataFrame:
    """The values of ``parts`` for which the two tables hold different rows."""
    both = _digests(original, parts).unionByName(_digests(copy, parts))
    found = both.groupBy(*parts).agg(F.count("*").alias("tables"), *[
        (F.min(c) != F.max(c)).alias(f"{c}_differs") for c in ("n", "hash_1", "hash_2")])
    return found.where((F.col("tables") == 1) | F.col("n_differs") | F.col("hash_1_differs") | F.col("hash_2_differs")) \
        .select(*parts)


def table_difference(original: DataFrame, copy: DataFrame, range_column: str) -> DataFrame:
    """Each distinct row that the tables hold a different number of times, with both counts.

    ``range_column`` should follow the order in which the tables are stored:
    its differing values are looked up first and pushed down to the scans, so
    files without any are not read again.  Whole rows are compared; NULLs are
    equal to each other.
    """
    branch = F.pmod(F.xxhash64(*original.columns), F.lit(BRANCHES))
    # A value per differing range, such as a day: far fewer than the rows.
    ranges = [row[0] for row in differing_parts(original, copy, {"range": F.col(range_column)}).collect()]
    known = [value for value in ranges if value is not None]
    within = F.col(range_column).isin(known)
    if None in ranges:
        within = within | F.col(range_column).isNull()
    parts = {"range": F.col(range_column), "branch": branch}
    sides = [table.where(within) for table in (original, copy)]
    wanted = differing_parts(*sides, parts)

    def counted(table: DataFrame, name: str) -> DataFrame:
        named = table.select("*", F.col(range_column).alias("_range"), branch.alias("_branch"))
        kept = named.join(wanted, F.col("_range").eqNullSafe(F.col("range")) & (F.col("_branch") == F.col("branch")), "left_semi")
        one = F.lit(1).cast("long")
        return kept.select(*table.columns, *[(one if name == side else one - 1).alias(f"{side}_count") for side in ("original", "copy")])

    rows = counted(sides[0], "original").unionByName(counted(sides[1], "copy"))
    sums = [F.sum(f"{side}_count").alias(f"{side}_count") for side in ("original", "copy")]
    return rows.groupBy(*original.columns).agg(*sums).where(F.col("original_count") != F.col("copy_count"))

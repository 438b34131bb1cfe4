"""Taking faulty deliveries back out of a stored catalogue.

The catalogue is stored as rows per film under a batch id.  A recall merges the
rows that remain, and stores the films that the faulty rows belong to as the
next batch; a film that is left without rows is marked as gone.  Readers take
each film from its newest batch, so the stored rows of all other films stay as
they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.operators.merge import PRIORITY
from feedmerge.plans.catalog import NORM_TITLE, has_rows_of, resolve_catalog
from feedmerge.plans.feeds import FilmTables, audience_feed, default_feeds
from feedmerge.plans.schemas import AUDIENCE_PRIORITY, BOX_OFFICE_PRIORITY, CATALOG, CATALOG_COLUMNS, CRITIC_PRIORITY
from feedmerge.streaming.ledger import read_batches, write_batch

STORED = T.StructType([T.StructField(NORM_TITLE, T.StringType()), *CATALOG.fields, T.StructField("gone", T.BooleanType())])


#: Comes after every provider, so a recalled row never gives a film its title.
RECALLED_PRIORITY = 1 + max(CRITIC_PRIORITY, AUDIENCE_PRIORITY, BOX_OFFICE_PRIORITY)


@dataclass(frozen=True)
class RemainingTables(FilmTables):
    """The film tables without the recalled audience rows."""

    recalled: Column = None

    def table(self, name: str) -> DataFrame:
        rows = super().table(name)
        return rows.where(~F.coalesce(self.recalled, F.lit(False))) if name == "audience_ratings" else rows


def store_catalog(tables: FilmTables, root: str) -> None:
    """Store the whole catalogue as the first batch."""
    write_batch(resolve_catalog(default_feeds(tables), spellings_first=True).withColumn("gone", F.lit(False)), root, "films", 0)


def stored_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with all recalls applied."""
    rows = read_batches(spark, root, "films", STORED)
    newest = rows.groupBy(NORM_TITLE, "year").agg(F.max_by(F.struct("gone", *CATALOG_COLUMNS), "batch_id").alias("film"))
    return newest.where(~F.col("film.gone")).select(*[F.col(f"film.{name}").alias(name) for name in CATALOG_COLUMNS])


def recall_audience_rows(tables: FilmTables, root: str, recalled: Column) -> None:
    """Correct the stored catalogue as if the audience rows that meet ``recalled`` had never come.

    The recalled rows join the merge as a feed of their own that gives no
    values.  So each film is reduced within the tasks that read it, and one
    with very many rows never comes together in a single task.
    """
    remaining = RemainingTables(tables.spark, tables.folder, recalled)
    faulty = audience_feed(tables.audience_ratings.where(recalled)).select("title", "year")
    films = resolve_catalog([*default_feeds(remaining), (RECALLED_PRIORITY, faulty)],
                            [has_rows_of(RECALLED_PRIORITY).alias("recalled"), (F.min(PRIORITY) == RECALLED_PRIORITY).alias("gone")],
                            spellings_first=True)
    rows = films.where("recalled").drop("recalled").withColumn("title", F.when(~F.col("gone"), F.col("title")))
    last = read_batches(tables.spark, root, "films", STORED).agg(F.max("batch_id")).first()[0]
    write_batch(rows, root, "films", last + 1)

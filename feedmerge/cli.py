"""Command line: build the film catalogue and store it where later sessions find it.

    python -m feedmerge.cli --input /data/films --output /data/catalogue
    python -m feedmerge.cli --critic DIR --audience DIR --domestic DIR --international DIR \\
        --financials DIR --output /data/catalogue

``--input`` names a folder of landed tables; the five feed options name folders
of delivered CSV and JSON files.  Prints the number of films, the schema and
the location of the stored table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from feedmerge import jobs
from feedmerge.plans.ingest import FEED_PRIORITIES
from feedmerge.sources import storage


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", help="folder holding <table>.parquet")
    for feed in FEED_PRIORITIES:
        parser.add_argument(f"--{feed}", help=f"folder of delivered {feed} files")
    parser.add_argument("--output", required=True, help="where the catalogue is stored: a new folder, or one that holds the same catalogue")
    args = parser.parse_args(argv)
    folders = {feed: getattr(args, feed) for feed in FEED_PRIORITIES}
    if bool(args.input) == any(folders.values()) or not (args.input or all(folders.values())):
        parser.error("name either --input or all five feed folders")
    spark = SparkSession.builder.appName("feedmerge-catalogue").getOrCreate()
    try:
        if args.input:
            films = jobs.unified_catalog(spark, args.input)
            catalogue = storage.store_once(films, spark, "film_catalog", ["title", "year"], args.output)
        else:
            catalogue = jobs.catalog_from_folders(spark, **folders, output=args.output)
        print(f"{catalogue.count()} films in the catalogue at {args.output}")
        catalogue.printSchema()
    finally:
        spark.stop()


if __name__ == "__main__":
    main()

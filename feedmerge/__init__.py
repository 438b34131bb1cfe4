"""feedmerge: reconcile overlapping data feeds into one record per entity, on Spark.

The library is a set of DataFrame-to-DataFrame functions.  It never creates a
SparkSession, never changes session settings and never collects rows to the
Python driver; every step is a lazy Catalyst plan that runs on the cluster.

Layout:
    functions/  column expressions (title normalisation, lenient casts, metrics)
    operators/  generic table operators (conform, priority merge, joins, graphs)
    sources/    readers for feed tables, delivered files and raw file bodies; sinks
    plans/      the film catalogue and the reports and jobs built on it
    streaming/  Structured Streaming versions of the ingest and catalogue jobs
"""

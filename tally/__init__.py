"""tally: word counts, URL-log rankings and key/value aggregations as Spark DataFrame jobs.

The package is organised by layer:

* ``tally.functions``  column expressions (tokens, URL fields, even slices, UTC calendar)
* ``tally.operators``  DataFrame-to-DataFrame operators (ranking, keyed folds, positions, sketches, sinks)
* ``tally.sources``    readers for the Parquet tables, text folders, caller collections and DB-API stores
* ``tally.plans``      end-to-end batch jobs over a folder of tables, each ``job(spark, data_dir)``
* ``tally.streaming``  Structured Streaming versions of the log and text jobs
"""

__version__ = "0.1.0"

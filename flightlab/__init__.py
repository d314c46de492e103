"""flightlab: arrival-delay modelling and flight data work on Spark.

Packages:

* ``sources``: column lists of the flight extract, Parquet and CSV readers.
* ``functions``: native column expressions (the lenient integer rule).
* ``operators``: DataFrame-to-DataFrame steps for cleaning, profiling, analytics,
  features, models, evaluation, scoring and keyed upserts.
* ``plans``: the end-to-end job and the named queries over a data folder.
* ``streaming``: Structured Streaming versions of ingestion, running aggregates
  and scoring.
"""

"""quarry: batch and streaming jobs that turn raw feeds into queryable tables on Spark.

The package is organised by role:

* ``quarry.functions`` - column expressions (strict text parsing, CSV tokenising, JSON typing).
* ``quarry.sources``   - readers that turn raw tables of lines, documents and archives into rows.
* ``quarry.operators`` - reusable DataFrame -> DataFrame operators (nested flattening,
  profiling, first-per-key, top-with-ties, trigram search, sketches).
* ``quarry.sinks``     - table writers (replace, idempotent insert, layout, audit).
* ``quarry.plans``     - the named queries and whole jobs of each domain (tickets, tournament,
  bibliography, market feed, adverse-event reports, archive acquisition).
* ``quarry.streaming`` - Structured Streaming versions of the incremental loads.

Every job function of the form ``job(spark, data_dir)`` reads the raw tables it needs from
``data_dir`` (one Parquet folder per table) and returns a DataFrame.
"""

__version__ = "0.1.0"

"""cardmill: a medallion pipeline for multi-tenant card-payment data on Spark.

Layers:

* ``sources``   - landing CSV lines, run requests, bronze and silver storage
* ``functions`` - column expressions (money text, CSV cells, fingerprints)
* ``operators`` - DataFrame -> DataFrame steps (audit, extracts, SCD, reports)
* ``plans``     - multi-step jobs that write storage (gold run, publish, replay)
* ``streaming`` - Structured Streaming versions of the ingest and gold jobs
* ``jobs``      - one callable per named job, ``job(spark, base_dir, ...)``,
  reading the input tables from ``base_dir``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

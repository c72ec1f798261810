"""Spark-native product analytics and experiment decisions.

The package turns five raw product tables (users, events, sessions, experiment
assignments and payments) into per-user metrics and marts, checks data quality,
compares A/B arms with significance tests and guardrails, and recommends Ship,
Retest, Hold or Investigate for every experiment in one distributed job.

Layout:

* ``sources``   -- declared schemas, table loading, CSV/JSON/Parquet round trips,
  stored tables and lineage cuts.
* ``functions`` -- column expressions: hour and day boundaries, normal tail,
  two-proportion tests, rounding, labels, stable ids.
* ``operators`` -- lazy ``DataFrame -> DataFrame`` building blocks: staging,
  per-user models, marts, quality checks, experiment evidence, reporting.
* ``plans``     -- runnable jobs of ``(spark, source_dir)`` built from the
  operators, one per published output.
* ``streaming`` -- Structured Streaming ingest and monitors, and the
  incremental per-user metrics merge.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

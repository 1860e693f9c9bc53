"""Spark-native processing of questionnaire-service exports.

The library turns export archives (ZIP members landed as rows), project
listing pulls and a keyed project store into typed, queryable DataFrames:
parsing with quarantine, flattening answers, aligning grid tables, merging
project snapshots with last-record-wins, change detection and keyed upserts,
in batch or with Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` function; the named jobs in
:mod:`questionnaire_spark.plans.jobs` wire them to the input tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

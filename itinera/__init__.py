"""Lifecycle analytics on Spark: event logs, payments and reservation history.

The package is a library of DataFrame -> DataFrame operators (``operators``),
readers and writers for the raw and derived tables (``sources``), column
helpers (``functions``), ready-made jobs over a folder of tables (``plans``)
and Structured Streaming forms of ingest, dedup, state and upserts
(``streaming``).
"""

__version__ = "0.1.0"

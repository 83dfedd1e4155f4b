"""Streaming reads of the raw feeds with their pinned schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itinera.schemas import BI_EVENTS, RAW_PAYMENTS


def read_parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries landing as Parquet files under ``path``, read with the explicit envelope schema."""
    return read_parquet_stream(spark, path, BI_EVENTS, max_files_per_trigger)


def payment_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Payment interactions landing as Parquet files under ``path``."""
    return read_parquet_stream(spark, path, RAW_PAYMENTS, max_files_per_trigger)

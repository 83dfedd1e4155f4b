"""Nightly capture of an overwritten table into a growing, date-partitioned history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.schemas import RAW_RESERVATIONS


def capture_snapshot(current: DataFrame, history_path: str, snapshot_date: dt.date) -> None:
    """Stamp tonight's copy with ``snapshot_date`` and replace that night in the history.

    Dynamic partition overwrite replaces only the ``snapshot_date`` partition
    being written, so earlier nights are untouched and a rerun of the same
    night replaces its own rows instead of adding a second copy.
    """
    stamped = current.withColumn("snapshot_date", F.lit(snapshot_date).cast("date"))
    (stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(history_path))


def read_snapshots(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.schema(RAW_RESERVATIONS).parquet(history_path).select(*RAW_RESERVATIONS.fieldNames())

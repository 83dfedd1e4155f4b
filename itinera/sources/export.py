"""Copying the raw layer to open columnar files partitioned by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

PARTITION = "partition_date"


def export_raw(df: DataFrame, path: str, partition_date: Column, split_by: list[str] | None = None) -> None:
    """Write every row unchanged, partitioned by ``partition_date``; NULL dates go to one null partition.

    Rows are range-partitioned on the day and then ``split_by`` (a
    high-cardinality column such as the row id), so a large day, or the NULL
    partition, is split across several writers rather than landing in one task.
    """
    out = df.withColumn(PARTITION, partition_date.cast(DateType()))
    keys = [PARTITION, *(split_by or [])]
    out.repartitionByRange(*keys).write.mode("overwrite").partitionBy(PARTITION).parquet(path)


def partition_counts(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Rows written per partition of an exported table, read back from the files."""
    written = spark.read.parquet(path)
    return (written.groupBy(PARTITION).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table_name).alias("table_name"), F.col(PARTITION).cast("date").alias(PARTITION),
                    "row_count"))

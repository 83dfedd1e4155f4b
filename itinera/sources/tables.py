"""Reading raw tables with pinned schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itinera.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` with its pinned schema (no inference).

    Column pruning and filter pushdown reach the Parquet scan as usual.
    """
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish a result as a temporary view (a lazy plan) or as a fully rebuilt Parquet table at ``path``.

    Returns what readers see: the view, or the table read back.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "table":
        if not path:
            raise ValueError("a table needs a path")
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    raise ValueError(f"unknown kind {kind!r}; use 'view' or 'table'")


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV with a header and pinned column types; a malformed line fails the whole load.

    Timestamps are ISO-8601; NaN is read as the double NaN; an empty field
    is NULL and a quoted empty field stays the empty string.
    """
    rows = (spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("multiLine", True)
            .option("escape", '"')
            .option("nanValue", "NaN")
            .option("emptyValue", "")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
            .option("enforceSchema", False)
            .csv(path))
    # Only columns that a query needs are parsed. This condition, true for every row, needs all of them, so that
    # a malformed field also fails a count or a selection of other columns.
    return rows.where(F.xxhash64(*rows.columns) >= F.lit(-(1 << 63)))

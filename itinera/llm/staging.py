"""Intermediate tables in the shared work folder, so that a lost executor never costs more than one step."""

from __future__ import annotations

from pyspark.sql import DataFrame

from itinera.session import run_folder


def staged(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage and computes ``df`` once. The folder can be removed
    when the result of the whole job has been saved.
    """
    path = run_folder(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Streaming current state per entity; late or replayed events never move it backwards.

The state store keeps, per ``(entity_type, entity_id)``, the greatest event in
the order ``(occurred_at, sequence_number, event_id)`` with NULL sequence
numbers lowest (struct ordering). Each micro-batch's changed entities are
appended to a change table keyed by the micro-batch id; the current state is
the greatest change per entity.

Every so many micro-batches the changes are merged into a snapshot in a new
folder. One row added to a small table of versions then makes readers use it
together with the changes that came later. A run that stops before that row is
written leaves the earlier version in use. Merged changes are no longer read;
their folders are left to the owner of the storage to remove.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itinera.operators.events import has_envelope
from itinera.sources.staging import is_missing_path

_LATEST = "latest"
_BATCH = "state_batch"
# Digits of the micro-batch number at the end of a batch's name, after a hyphen.
_DIGITS = 12
_VERSION = "version long, folder string, merged map<string,string>"


def _latest_event() -> F.Column:
    return F.struct("occurred_at", "sequence_number", "event_id", "new_status")


def state_updates(deliveries: DataFrame) -> DataFrame:
    """Streaming aggregation: the latest lifecycle event of each entity."""
    lifecycle = deliveries.where(has_envelope() & (F.col("environment") == "prod") & F.col("new_status").isNotNull())
    return lifecycle.groupBy("entity_type", "entity_id").agg(F.max(_latest_event()).alias(_LATEST))


def start_current_state(deliveries: DataFrame, changes_path: str, checkpoint: str, name: str = "state",
                        available_now: bool = True, compact_every: int = 100) -> StreamingQuery:
    """Keep the change table at ``changes_path`` up to date, and merge it every ``compact_every`` micro-batches."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(_BATCH, F.lit(f"{name}-{batch_id:0{_DIGITS}d}"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(_BATCH).parquet(changes_path))
        if (batch_id + 1) % compact_every == 0:
            compact_changes(batch.sparkSession, changes_path)

    writer = (state_updates(deliveries).writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _current_version(spark: SparkSession, changes_path: str):
    """The row of the latest version, or None before the first."""
    try:
        versions = spark.read.schema(_VERSION).parquet(f"{changes_path}_versions")
        return versions.orderBy(F.col("version").desc(), "folder").first()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def _stream_name() -> F.Column:
    return F.expr(f"left({_BATCH}, length({_BATCH}) - {_DIGITS + 1})")


def _later_changes(spark: SparkSession, changes_path: str, version) -> DataFrame:
    """Changes of the micro-batches that the version does not hold; those of others are not read."""
    changes = spark.read.parquet(changes_path).withColumn(_BATCH, F.col(_BATCH).cast("string"))
    for name, last in (version["merged"] if version else {}).items():
        changes = changes.where((_stream_name() != name) | (F.col(_BATCH) > last))
    return changes


def _latest_changes(spark: SparkSession, changes: DataFrame, version) -> DataFrame:
    """The greatest change of each entity, from the version's snapshot and later changes."""
    rows = changes.select("entity_type", "entity_id", _LATEST)
    if version:
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(version["folder"]))
    return rows.groupBy("entity_type", "entity_id").agg(F.max(_LATEST).alias(_LATEST))


def compact_changes(spark: SparkSession, changes_path: str) -> None:
    """Merge all changes so far into a new snapshot, and switch readers to it in one step."""
    version = _current_version(spark, changes_path)
    changes = _later_changes(spark, changes_path, version)  # lists its files once, for both uses
    newest = {r["name"]: r["last"] for r in
              changes.groupBy(_stream_name().alias("name")).agg(F.max(_BATCH).alias("last")).collect()}
    if not newest:
        return
    folder = f"{changes_path}_snapshots/{uuid.uuid4().hex}"
    _latest_changes(spark, changes, version).write.parquet(folder)
    row = ((version["version"] if version else 0) + 1, folder, {**(version["merged"] if version else {}), **newest})
    spark.createDataFrame([row], _VERSION).coalesce(1).write.mode("append").parquet(f"{changes_path}_versions")


def read_current_state(spark: SparkSession, changes_path: str) -> DataFrame:
    """One row per entity: the greatest change recorded for it."""
    version = _current_version(spark, changes_path)
    current = _latest_changes(spark, _later_changes(spark, changes_path, version), version)
    return current.select("entity_type", "entity_id", F.col(f"{_LATEST}.new_status").alias("current_status"),
                          F.col(f"{_LATEST}.occurred_at").alias("status_since"))

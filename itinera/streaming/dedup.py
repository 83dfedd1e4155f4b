"""Streaming deduplication of replayed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itinera.schemas import EVENT_COLUMNS


def dedup_stream(deliveries: DataFrame, keep_for: str | None = None) -> DataFrame:
    """Each ``event_id`` emitted once: the first delivery processed.

    Without ``keep_for`` every seen id stays in the state store, so no event
    is ever dropped for arriving late, whatever the arrival order. With
    ``keep_for`` (for instance ``"2 days"``) ids are forgotten once the load
    clock has moved that far past them, which bounds the state but drops
    deliveries that land behind the watermark.
    """
    rows = deliveries.where(F.col("occurred_at").isNotNull()).select(*EVENT_COLUMNS)
    if keep_for is None:
        return rows.dropDuplicates(["event_id"])
    return rows.withWatermark("loaded_at", keep_for).dropDuplicatesWithinWatermark(["event_id"])


def start_dedup(deliveries: DataFrame, out_path: str, checkpoint: str, keep_for: str | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Write the deduplicated stream to Parquet; the file sink's commit log makes it exactly-once."""
    writer = (dedup_stream(deliveries, keep_for).writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

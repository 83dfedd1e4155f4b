"""Streaming ingest: validate each micro-batch, quarantine bad rows, append the rest to the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from itinera.sources.event_log import ingest_deliveries


def start_event_ingest(deliveries: DataFrame, log_path: str, quarantine_path: str, checkpoint: str,
                       name: str = "events", available_now: bool = True) -> StreamingQuery:
    """Start the ingest query; each micro-batch is one exactly-once log append.

    The append of micro-batch ``n`` is keyed ``<name>-<n>``. After a failure
    Spark replays that micro-batch with the same id and the same rows, so its
    partitions are rewritten rather than appended twice.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Reading the few landed files again costs less than a copy of the whole batch in memory.
        ingest_deliveries(batch, log_path, quarantine_path, batch_id=f"{name}-{batch_id:012d}")

    writer = deliveries.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

"""Streaming upserts of the payment feed into the staged payment table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from itinera.operators.payments import latest_per_interaction, stage_payment_rows
from itinera.sources.staging import is_missing_path, upsert_staged, write_staged


def apply_payment_batch(batch: DataFrame, staged_path: str) -> None:
    """Stage one micro-batch and upsert it: a row replaces the held one only when it was written later.

    Applying the same micro-batch twice changes nothing, and an older
    version arriving after a newer one is ignored. Only the creation days
    the batch touches are rewritten.
    """
    spark = batch.sparkSession
    staged = latest_per_interaction(stage_payment_rows(batch))
    try:
        upsert_staged(spark, staged, staged_path, newer_only=True)
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        write_staged(staged, staged_path)


def start_payment_upsert(payments: DataFrame, staged_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_payment_batch(batch, staged_path)

    writer = payments.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

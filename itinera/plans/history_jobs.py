"""Questions answered from the nightly reservation snapshots and their SCD-2 history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from itinera.operators import history as hs
from itinera.operators import quality as dq
from itinera.operators.events import current_state
from itinera.operators.reconcile import snapshot_log_disagreements as disagreements
from itinera.session import use_utc
from itinera.sources.tables import read_table

HISTORY_VIEW = "stg_reservations"


def load_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "raw_reservations")


def build_reservation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SCD-2 status intervals, published as the temporary view ``stg_reservations`` over the snapshots."""
    hs.reservation_history(load_snapshots(spark, tables_dir)).createOrReplaceTempView(HISTORY_VIEW)
    return spark.table(HISTORY_VIEW)


def snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missed snapshot nights per reservation."""
    return hs.snapshot_gaps(load_snapshots(spark, tables_dir))


def reservation_disappearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservations absent from the latest snapshot."""
    return hs.disappearances(load_snapshots(spark, tables_dir))


def time_in_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed days per status in the SCD-2 history."""
    return hs.time_in_status_history(hs.reservation_history(load_snapshots(spark, tables_dir)))


def reservation_status_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reservation's status on 2026-04-15."""
    return hs.status_as_of(hs.reservation_history(load_snapshots(spark, tables_dir)), dt.date(2026, 4, 15))


def cancellation_rate_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of reservations, by week first seen, that end up cancelled."""
    return hs.cancellation_rate_weekly(hs.reservation_history(load_snapshots(spark, tables_dir)))


def check_one_current_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservations with zero or several current intervals."""
    return dq.check_one_current(hs.reservation_history(load_snapshots(spark, tables_dir)))


def check_snapshot_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows repeating a reservation on one night."""
    return dq.check_unique_combination(load_snapshots(spark, tables_dir), ["reservation_id", "snapshot_date"])


def snapshot_log_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings whose snapshot status and log-derived status disagree."""
    history = hs.reservation_history(load_snapshots(spark, tables_dir))
    return disagreements(history, current_state(read_table(spark, tables_dir, "bi_events")))

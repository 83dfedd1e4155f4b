"""Jobs on the lifecycle of bookings and payments, from the event log alone or against the other records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.operators import lifecycle as lc
from itinera.operators.events import chain_gaps
from itinera.operators.quality import illegal_transitions
from itinera.operators.reconcile import CORRECTION_EVENT, reconcile_state
from itinera.plans.event_jobs import load_events
from itinera.plans.payment_jobs import payment_fact, reservation_history_of
from itinera.plans.warehouse_jobs import CORRECTION_TIME, append_state_corrections
from itinera.session import run_folder, use_utc
from itinera.sources import event_log
from itinera.sources.tables import materialize, read_table

EVENT_LOG = "bi_events"
BOOKING_FACT = "fct_bookings"
# Tables that a nightly run of the event log publishes beside the log.
STATE_TABLE = "current_state"
GAP_REPORT = "chain_gaps"
TRANSITION_REPORT = "illegal_transitions"
MISMATCH_REPORT = "state_mismatches"


def daily_status_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings and payments standing in each status at the end of every day."""
    return lc.daily_status_census(load_events(spark, tables_dir))


def payment_feed_log_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment, whether the provider feed and the event log agree on how it stands."""
    return lc.feed_log_agreement(payment_fact(spark, tables_dir), load_events(spark, tables_dir))


def build_booking_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The booking fact, rebuilt in full and written as a table."""
    fact = lc.booking_fact(load_events(spark, tables_dir), reservation_history_of(spark, tables_dir),
                           payment_fact(spark, tables_dir))
    return materialize(fact, BOOKING_FACT, "table", f"{run_folder(spark, 'bookings')}/{BOOKING_FACT}")


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reservation's money in the payment feed, the event log and the snapshots."""
    return lc.revenue_reconciliation(payment_fact(spark, tables_dir), load_events(spark, tables_dir),
                                     read_table(spark, tables_dir, "raw_reservations"))


def charge_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's charged amount grew after the day closed."""
    return lc.charge_restatements(load_events(spark, tables_dir))


def publish_event_state(spark: SparkSession, deliveries: DataFrame, states: DataFrame, transitions: DataFrame,
                        warehouse: str, batch_id: str, at: dt.datetime) -> DataFrame:
    """One nightly run of the event log in the folder ``warehouse``; the published current state.

    The run appends the valid deliveries and quarantines the others, writes
    reports of chain gaps, illegal transitions and mismatches with the services'
    records, appends a correction for each mismatch, and publishes every entity's
    state. Running it again with the same ``batch_id`` adds nothing to the log, so
    a run that stopped halfway is simply repeated.
    """
    log_path = f"{warehouse}/{EVENT_LOG}"
    event_log.ingest_deliveries(deliveries, log_path, f"{log_path}_quarantine", batch_id)
    produced = event_log.read_log(spark, log_path).where(F.col("event_name") != CORRECTION_EVENT)
    materialize(chain_gaps(produced), GAP_REPORT, "table", f"{warehouse}/{GAP_REPORT}")
    materialize(illegal_transitions(produced, transitions), TRANSITION_REPORT, "table", f"{warehouse}/{TRANSITION_REPORT}")
    # What earlier runs corrected counts as the log's state and is not reported again.
    derived = lc.published_state(event_log.read_log(spark, log_path))
    mismatches = materialize(reconcile_state(derived, states), MISMATCH_REPORT, "table", f"{warehouse}/{MISMATCH_REPORT}")
    append_state_corrections(spark, mismatches, log_path, at)
    state = lc.published_state(event_log.read_log(spark, log_path))
    return materialize(state, STATE_TABLE, "table", f"{warehouse}/{STATE_TABLE}")


def nightly_event_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two nightly runs of the event log on unchanged input; the state that the second one published."""
    use_utc(spark)
    warehouse = run_folder(spark, "nightly-events")
    deliveries, states, transitions = (read_table(spark, tables_dir, name)
                                       for name in ("bi_events", "service_states", "allowed_transitions"))
    for _ in range(2):
        state = publish_event_state(spark, deliveries, states, transitions, warehouse, "deliveries", CORRECTION_TIME)
    return state

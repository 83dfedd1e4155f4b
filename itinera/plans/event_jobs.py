"""Questions answered from the event log ``bi_events``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from itinera.operators import events as ev
from itinera.operators import quality as dq
from itinera.operators.reconcile import reconcile_state
from itinera.session import use_utc
from itinera.sources.tables import read_table


def load_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "bi_events")


def dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event: its original delivery."""
    return ev.dedup_events(load_events(spark, tables_dir))


def prod_lifecycle_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production lifecycle deliveries, replays kept."""
    return ev.prod_lifecycle_events(load_events(spark, tables_dir))


def event_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status of every booking and payment, derived from the log."""
    return ev.current_state(load_events(spark, tables_dir))


def event_chain_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifecycle events whose claimed previous status breaks the entity's chain."""
    return ev.chain_gaps(load_events(spark, tables_dir))


def journey_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every journey as numbered steps with the charge amount as text."""
    return ev.journey_steps(load_events(spark, tables_dir))


def journey_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per journey."""
    return ev.journey_summaries(load_events(spark, tables_dir))


def booking_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys reaching search, click, approval and charge, in order."""
    return ev.funnel(load_events(spark, tables_dir))


def ingestion_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receive and load delays per emitting service."""
    return ev.ingestion_lag(load_events(spark, tables_dir))


def daily_event_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily deliveries, distinct events and replays per domain and environment."""
    return ev.daily_event_volume(load_events(spark, tables_dir))


def charge_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservation and amount of each charge delivery, as text."""
    return ev.charge_amounts(load_events(spark, tables_dir))


def promote_payment_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payment fields lifted out of the payload."""
    return ev.promote_payment_fields(load_events(spark, tables_dir))


def causal_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Causal rank of each entity's lifecycle events, with ambiguous ties flagged."""
    return ev.causal_order(load_events(spark, tables_dir))


def payment_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment retries and the time since the failure they follow."""
    return ev.payment_retries(load_events(spark, tables_dir))


def time_in_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact time spent in each lifecycle status."""
    return ev.time_in_status_events(load_events(spark, tables_dir))


def approval_latency_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request-to-approval latency per approver group."""
    return ev.approval_latency_by_group(load_events(spark, tables_dir))


def link_charges_to_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges tied to their bookings, with the delay in hours."""
    return ev.link_charges_to_bookings(load_events(spark, tables_dir))


def destination_search_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly searches and searching travelers per destination."""
    return ev.destination_search_demand(load_events(spark, tables_dir))


def schema_version_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly share of each payload schema version per event type."""
    return ev.schema_version_mix(load_events(spark, tables_dir))


def top_hotels_by_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most clicked hotels with the bookings started on each."""
    return ev.top_hotels_by_clicks(load_events(spark, tables_dir))


def approx_daily_travelers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct production travelers per day."""
    return ev.approx_daily_travelers(load_events(spark, tables_dir))


def approx_receive_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate receive-lag quantiles per emitting service."""
    return ev.approx_receive_lag_quantiles(load_events(spark, tables_dir))


def reconcile_entity_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mismatches between event-derived state and the operational record."""
    derived = ev.current_state(load_events(spark, tables_dir))
    return reconcile_state(derived, read_table(spark, tables_dir, "service_states"))


STUCK_AS_OF = dt.datetime(2026, 5, 31, tzinfo=dt.timezone.utc)


def stuck_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings waiting more than 48 hours for approval or for their cancellation, at 2026-05-31 00:00 UTC."""
    stuck = ev.stuck_entities(load_events(spark, tables_dir), "booking", ("requested", "pending_cancellation"),
                              STUCK_AS_OF, dt.timedelta(hours=48))
    return stuck.withColumnRenamed("entity_id", "reservation_id")


def unregistered_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload fields missing from the registered contracts."""
    return dq.unregistered_payload_fields(load_events(spark, tables_dir),
                                          read_table(spark, tables_dir, "payload_contracts"))


def check_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries missing required envelope fields."""
    return dq.check_envelope(load_events(spark, tables_dir))


def illegal_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifecycle transitions the allowed-transitions matrix does not permit."""
    return dq.illegal_transitions(load_events(spark, tables_dir), read_table(spark, tables_dir, "allowed_transitions"))


def check_payload_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload fields missing or mistyped against the registered contracts."""
    return dq.check_payload_contract(load_events(spark, tables_dir),
                                     read_table(spark, tables_dir, "payload_contracts"))

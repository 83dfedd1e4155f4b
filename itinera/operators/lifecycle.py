"""Lifecycle states across records: daily counts, published state, the booking fact, and money on three books."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.json import json_string, parse_payload
from itinera.functions.time import utc_date
from itinera.operators.core import SLICE_WIDTH, first_per_key, last_before
from itinera.operators.events import (ENTITY, filter_environment, first_prod_deliveries,
                                      payload_amount, state_events, valid_envelope)
from itinera.operators.payments import money
from itinera.operators.reconcile import CORRECTION_EVENT

# Where an event stands in its entity's lifecycle; NULL sequence numbers come first.
_POSITION = ("occurred_at", "sequence_number", "event_id")

BOOKING_STEPS = {"initialized": "initialized_at", "requested": "requested_at", "approved": "approved_at",
                 "completed": "completed_at", "pending_cancellation": "cancellation_requested_at",
                 "cancelled": "cancelled_at"}

OPEN_IN_FEED = ("pending", "processing")
OPEN_IN_LOG = ("initiated", "processing")


def daily_status_census(events: DataFrame) -> DataFrame:
    """Entities standing in each status at the end of every UTC day, from the first to the last day with an event.

    An entity adds one to the status that ends its day, and takes one from it on
    the next day it has events. Running sums of these changes give every day, so
    the rows worked on grow with the events, not with entities times days.
    """
    ends = (state_events(events).groupBy(*ENTITY, utc_date("occurred_at").alias("day"))
            .agg(F.max_by("new_status", F.struct(*_POSITION)).alias("status")))
    # At most one row for each day of an entity.
    until = F.lead("day").over(Window.partitionBy(*ENTITY).orderBy("day"))
    moves = F.array(F.struct(F.col("day"), F.lit(1).alias("change")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))
    changes = (ends.withColumn("until", until).select("entity_type", "status", F.inline(moves)).where("day IS NOT NULL")
               .groupBy("entity_type", "status", "day").agg(F.sum("change").alias("change")))
    # From here on there is at most one row for each day and status.
    in_order = Window.partitionBy("entity_type", "status").orderBy("day")
    last = F.max("day").over(Window.partitionBy(F.lit(0)))
    steps = changes.select("entity_type", "status", "day", F.sum("change").over(in_order).alias("entities"),
                           F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), last).alias("to"))
    return (steps.where("entities > 0")
            .select(F.explode(F.sequence("day", "to")).alias("day"), "entity_type", "status", "entities"))


def published_state(log: DataFrame) -> DataFrame:
    """Each entity's current status by the whole log, and whether a correction set it.

    A correction counts as later than any other event of its instant.
    """
    events = state_events(log).withColumn("corrected", F.col("event_name") == CORRECTION_EVENT)
    latest = [F.col("occurred_at").desc(), F.col("corrected").desc(), F.col("sequence_number").desc_nulls_last(),
              F.col("event_id").desc()]
    return first_per_key(events, ENTITY, latest).select(
        *ENTITY, F.col("new_status").alias("current_status"), F.col("occurred_at").alias("status_since"), "corrected")


def booking_fact(events: DataFrame, history: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per booking: its hotel, traveler, company, the time of each lifecycle step, status and revenue.

    ``history`` is the reservation history and ``payments`` the payment fact.
    Each of the three is reduced to one row per reservation before they are joined.
    """
    position = F.struct(*_POSITION)
    first = F.min_by(F.struct("subject_user_id", "payload"), F.when(F.col("new_status") == "initialized", position))
    bookings = (state_events(events, "subject_user_id", "payload").where(F.col("entity_type") == "booking")
                .groupBy(F.col("entity_id").alias("reservation_id"))
                .agg(first.alias("_first"), F.max_by("new_status", position).alias("current_status"),
                     *[F.min(F.when(F.col("new_status") == status, F.col("occurred_at"))).alias(column)
                       for status, column in BOOKING_STEPS.items()])
                .withColumn("_v", parse_payload("_first.payload")))
    companies = history.groupBy("reservation_id").agg(F.min("company_id").alias("company_id"))
    paid = payments.groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.when(F.col("final_status") == "succeeded", F.col("amount_usd"))).cast("decimal(38,9)").alias("revenue"))
    return (bookings.join(companies, "reservation_id", "left").join(paid, "reservation_id", "left").select(
        "reservation_id", F.col("_first.subject_user_id").alias("traveler_id"), "company_id",
        json_string("_v", "$.hotel_id").alias("hotel_id"), json_string("_v", "$.payment_policy").alias("payment_policy"),
        payload_amount("_v", "$.total_usd").alias("booked_usd"), *BOOKING_STEPS.values(), "current_status",
        F.coalesce("payments", F.lit(0)).alias("payments"), "revenue"))


def feed_log_agreement(payments: DataFrame, events: DataFrame, slice_width: int = SLICE_WIDTH) -> DataFrame:
    """Per payment, its final status in the provider feed beside its state in the event log.

    The log keeps one entity for all retries, so a payment's events are those on
    its reservation from its start up to the next later start. Starts and events
    are put in one order by time, and each event takes the last start before it;
    events and payments are never paired, and busy reservations are split by time.
    """
    log = state_events(events, "payload").where(F.col("entity_type") == "payment")
    owner = (log.groupBy("entity_id")
             .agg(F.min(json_string(parse_payload("payload"), "$.reservation_id")).alias("reservation_id"))
             .where(F.col("reservation_id").isNotNull()))
    changes = log.join(owner, "entity_id").select("reservation_id", *_POSITION, "new_status", F.lit(1).alias("_event"))
    starts = (payments.where(F.col("reservation_id").isNotNull() & F.col("initiated_at").isNotNull())
              .select("reservation_id", F.col("initiated_at").alias("occurred_at")).distinct()
              .withColumns({"_event": F.lit(0), "_start": F.col("occurred_at")}))
    placed = last_before(changes.unionByName(starts, allowMissingColumns=True), ["reservation_id"],
                         ["occurred_at", "_event"], "_start", "initiated_at", slice_width)
    last = (placed.where((F.col("_event") == 1) & F.col("initiated_at").isNotNull())
            .groupBy("reservation_id", "initiated_at").agg(F.max(F.struct(*_POSITION, "new_status")).alias("_last")))
    feed, in_log = F.col("final_status"), F.col("_last.new_status")
    feed_open, log_open = (F.coalesce(c.isin(*known), F.lit(False))
                           for c, known in ((feed, OPEN_IN_FEED), (in_log, OPEN_IN_LOG)))
    outcome = (F.when(F.col("_last").isNull(), "missing_in_log").when((feed_open & log_open) | (feed == in_log), "agree")
               .when(feed_open, "feed_unresolved").when(log_open, "log_unresolved").otherwise("status_differs"))
    return payments.join(last, ["reservation_id", "initiated_at"], "left").select(
        "payment_key", "reservation_id", "amount_usd", "initiated_at", feed.alias("feed_status"),
        in_log.alias("log_status"), F.col("_last.occurred_at").alias("log_since"), outcome.alias("outcome"))


def revenue_reconciliation(payments: DataFrame, events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each reservation's money by the payment feed, by the event log and by the latest snapshot, in cents."""
    def cents(column):
        return F.round(column, 2).cast("decimal(38,2)")

    feed = (payments.where(F.col("final_status") == "succeeded").groupBy("reservation_id")
            .agg(cents(F.sum("amount_usd")).alias("feed_usd")))
    moved = (first_prod_deliveries(events)
             .where(F.col("event_name").isin("payment_charged", "payment_refunded")).withColumn("_v", parse_payload("payload")))
    amount = (F.when(F.col("event_name") == "payment_charged", payload_amount("_v", "$.amount_usd"))
              .otherwise(-payload_amount("_v", "$.refund_usd")))
    log = (moved.groupBy(json_string("_v", "$.reservation_id").alias("reservation_id"))
           .agg(cents(F.sum(amount)).alias("log_usd")))
    booked = (snapshots.groupBy("reservation_id")
              .agg(F.max(F.struct("snapshot_date", money("amount_usd").alias("amount"))).alias("_last"))
              .select("reservation_id", cents(F.col("_last.amount")).alias("booked_usd")))
    amounts = ("booked_usd", "feed_usd", "log_usd")
    joined = booked.join(feed, "reservation_id", "full_outer").join(log, "reservation_id", "full_outer")
    zero = F.lit(0).cast("decimal(38,2)")
    return (joined.where(F.col("reservation_id").isNotNull() & F.coalesce(*amounts).isNotNull())
            .select("reservation_id", *amounts, (F.coalesce("feed_usd", zero) - F.coalesce("log_usd", zero))
                    .cast("decimal(38,2)").alias("feed_minus_log_usd")))


def charge_restatements(events: DataFrame) -> DataFrame:
    """Per day, its charges and how much of their amount had landed when the day closed and one and three days later."""
    delivery = F.struct("received_at", "loaded_at", "occurred_at", F.col("payload").isNull(), "payload")
    charges = (filter_environment(valid_envelope(events)).where(F.col("event_name") == "payment_charged")
               .groupBy("event_id").agg(F.min(delivery).alias("_first"), F.min("loaded_at").alias("landed_at"))
               .select("landed_at", utc_date("_first.occurred_at").alias("day"), F.coalesce(
                   payload_amount(parse_payload("_first.payload"), "$.amount_usd"), F.lit(0)).alias("amount")))

    def landed_by(days: int):
        in_time = F.col("landed_at") < F.date_add("day", 1 + days).cast("timestamp")
        return F.sum(F.when(in_time, F.col("amount")).otherwise(0)).cast("decimal(38,9)")

    return charges.groupBy("day").agg(
        F.count(F.lit(1)).alias("charges"), F.sum("amount").cast("decimal(38,9)").alias("charged_usd"),
        landed_by(0).alias("usd_at_close"), landed_by(1).alias("usd_after_1_day"), landed_by(3).alias("usd_after_3_days"),
        F.max("landed_at").alias("last_landed_at"))

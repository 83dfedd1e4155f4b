"""Operators over the event log (one row per delivery of a producer event).

The log is append-only and delivered at least once, so most questions start
with the same prefix: keep deliveries with a valid envelope, restrict to
production lifecycle traffic, then keep one delivery per ``event_id``.
Filters always run before deduplication, as the questions define them.

Shuffles: deduplication partitions by ``event_id`` and keeps one row per id in
each map task before the shuffle. Per-entity and per-journey ordering goes
through the hot-key-aware cores in ``core``, so an entity or journey with an
outsized share of the rows is split across tasks. Hot users and hotels only
meet aggregations that combine map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.json import json_field_type, json_scalar_text, json_string, parse_payload
from itinera.functions.time import hours_between, iso_week_start, seconds_between, utc_date
from itinera.operators.core import (SLICE_WIDTH, first_per_key, last_before, neighbour_value, number_in_order,
                                    rate)
from itinera.schemas import EVENT_COLUMNS, REQUIRED_EVENT_FIELDS

ENTITY = ["entity_type", "entity_id"]

_DELIVERY = ("event_id", "received_at", "loaded_at")
# What questions about entity states need of an event.
_STATE = ("event_name", *ENTITY, "previous_status", "new_status", "occurred_at", "sequence_number", "source_service")


# Delivery preference when an event arrives more than once: the original
# delivery is the earliest received, then the earliest loaded (NULL first).
def delivery_order(columns: Sequence[str] = EVENT_COLUMNS) -> list[Column]:
    """Earliest received, then earliest loaded (NULL first); remaining ties keep the most complete
    delivery, then the smallest values of ``columns``, so the choice never depends on input order."""
    rest = [F.col(c).asc_nulls_last() for c in EVENT_COLUMNS if c in columns and c not in _DELIVERY]
    return [F.col("received_at").asc_nulls_first(), F.col("loaded_at").asc_nulls_first(), *rest]

# Lifecycle order within an entity or a journey: event time, then the
# producer's sequence number (NULL first), then event id.
def event_order() -> list[Column]:
    return [F.col("occurred_at").asc(), F.col("sequence_number").asc_nulls_first(), F.col("event_id").asc()]


def event_order_desc() -> list[Column]:
    return [F.col("occurred_at").desc(), F.col("sequence_number").desc_nulls_last(), F.col("event_id").desc()]

# Funnel steps of a booking journey, in order.
FUNNEL_STEPS = ("search_performed", "search_result_clicked", "booking_approved", "payment_charged")


def has_envelope() -> Column:
    """TRUE when all six required envelope fields are set."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUIRED_EVENT_FIELDS])


def valid_envelope(events: DataFrame) -> DataFrame:
    return events.where(has_envelope())


def filter_environment(events: DataFrame, env: str = "prod") -> DataFrame:
    """Deliveries from exactly ``env``; variants in case or spacing and NULL are excluded."""
    return events.where(F.col("environment") == env)


def lifecycle_events(events: DataFrame) -> DataFrame:
    """Deliveries that carry a new status."""
    return events.where(F.col("new_status").isNotNull())


def prod_lifecycle_events(events: DataFrame) -> DataFrame:
    """Production lifecycle deliveries, replays kept."""
    return lifecycle_events(filter_environment(events))


# Lifecycle order as plain ascending columns: sequence numbers sort NULL first.
_RANK_ORDER = ["occurred_at", "sequence_number", "event_id"]


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: its original delivery, unchanged."""
    return first_per_key(events, ["event_id"], delivery_order(events.columns))


def first_deliveries(events: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each event's original delivery; the scan and the shuffle leave out all others."""
    return dedup_events(events.select(*_DELIVERY, *columns))


def state_events(events: DataFrame, *more: str) -> DataFrame:
    """Valid, production, lifecycle deliveries, one per event: the input of state questions.

    Holds the columns that describe a change of state, and those named in ``more``.
    """
    return first_deliveries(prod_lifecycle_events(valid_envelope(events)), *_STATE, *more)


def current_state(events: DataFrame) -> DataFrame:
    """Each entity's latest status and the time it was set."""
    last = first_per_key(state_events(events), ENTITY, event_order_desc())
    return last.select(*ENTITY, F.col("new_status").alias("current_status"),
                       F.col("occurred_at").alias("status_since"))


def stuck_entities(events: DataFrame, entity_type: str, statuses: tuple[str, ...], as_of: dt.datetime,
                   max_age: dt.timedelta) -> DataFrame:
    """Entities whose current status is one of ``statuses`` and was set more than ``max_age`` before ``as_of``."""
    as_of_col = F.lit(as_of).cast("timestamp")
    waiting = current_state(events).where((F.col("entity_type") == entity_type)
                                          & F.col("current_status").isin(list(statuses)))
    hours = hours_between("status_since", as_of_col)
    return (waiting.select("entity_id", "current_status", "status_since", hours.alias("hours_waiting"))
            .where(F.col("hours_waiting") > max_age.total_seconds() / 3600.0))


def _chained(events: DataFrame, slice_width: int) -> DataFrame:
    """State events with the new status of the entity's prior event as ``expected_previous_status``."""
    return neighbour_value(state_events(events), ENTITY, _RANK_ORDER, "new_status",
                           "expected_previous_status", "previous", slice_width)


def _breaks_chain() -> Column:
    expected = F.col("expected_previous_status")
    return expected.isNotNull() & ~F.col("previous_status").eqNullSafe(expected)


def chain_gaps(events: DataFrame, slice_width: int = SLICE_WIDTH) -> DataFrame:
    """Events whose claimed previous status is not the new status of the entity's prior event."""
    return _chained(events, slice_width).where(_breaks_chain()).select(
        *ENTITY, "event_id", "event_name", "occurred_at", "expected_previous_status",
        F.col("previous_status").alias("claimed_previous_status"))


def state_and_gaps(events: DataFrame, slice_width: int = SLICE_WIDTH) -> DataFrame:
    """Each entity's latest status, its number of state events, and how many of them break its status chain.

    An entity's first event in ``events`` is never a gap.
    """
    return (_chained(events, slice_width).groupBy(*ENTITY)
            .agg(F.max_by("new_status", F.struct(*_RANK_ORDER)).alias("current_status"),
                 F.max("occurred_at").alias("status_since"),
                 F.count(F.lit(1)).alias("transitions"),
                 F.count_if(_breaks_chain()).alias("gaps"),
                 F.min(F.when(_breaks_chain(), F.col("occurred_at"))).alias("first_gap_at")))


def in_journey(events: DataFrame) -> DataFrame:
    """Deliveries that belong to a journey and have an event time."""
    return events.where(F.col("correlation_id").isNotNull() & F.col("occurred_at").isNotNull())


def journey_steps(events: DataFrame, slice_width: int = SLICE_WIDTH) -> DataFrame:
    """Every journey as ordered steps, with the charge amount lifted from the payload as text.

    Step numbers come from ``number_in_order``, so a journey with very many
    events is numbered across several tasks.
    """
    kept = first_deliveries(in_journey(events), "event_domain", "event_name", "entity_type", "entity_id", "correlation_id",
                            "actor_type", "occurred_at", "sequence_number", "source_service", "payload")
    steps = number_in_order(kept, ["correlation_id"], _RANK_ORDER, "step_no", slice_width)
    return steps.select("correlation_id", "step_no", "occurred_at", "event_domain", "event_name", "entity_type",
                        "entity_id", "source_service", "actor_type",
                        json_scalar_text(parse_payload("payload"), "$.amount_usd", "payload").alias("amount_usd"))


def _journey_position() -> Column:
    """Sortable position of an event within its journey: time, sequence (NULL first), id."""
    return F.struct("occurred_at", F.coalesce(F.col("sequence_number").isNotNull(), F.lit(False)).alias("has_seq"),
                    "sequence_number", "event_id")


def journey(events: DataFrame, correlation_id: str) -> DataFrame:
    """One journey, deduplicated and in step order, with the charge amount as text."""
    one = events.where(F.col("correlation_id") == correlation_id)
    return journey_steps(one).orderBy("step_no")


def extract_payload(events: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Add one text column per ``{name: "$.path"}``: the JSON scalar there, NULL if missing or not a scalar."""
    v = parse_payload("payload")
    return events.select("*", *[json_scalar_text(v, path, "payload").alias(name) for name, path in fields.items()])


def promote_payload(events: DataFrame, fields: dict[str, tuple[str, str]]) -> DataFrame:
    """Add typed columns ``{name: ("$.path", "spark type")}`` read from one parse of each payload.

    Values of another JSON type than the target (a string for a number, say)
    become NULL rather than being coerced. Dates and timestamps are read from
    strings, timestamps from those in ISO-8601 and UTC.
    """
    parsed = events.withColumn("_v", parse_payload("payload"))
    cols = []
    for name, (path, kind) in fields.items():
        found = json_field_type(F.col("_v"), path)
        if kind in ("date", "timestamp"):
            text = json_string("_v", path)
            cols.append(F.when(text.rlike(ISO_DATE if kind == "date" else ISO_DATETIME), text.try_cast(kind))
                        .alias(name))
            continue
        if kind == "string":
            ok = found == "STRING"
        elif kind == "boolean":
            ok = found == "BOOLEAN"
        else:
            ok = found.rlike(NUMBER_TYPE)
        cols.append(F.when(ok, F.try_variant_get(F.col("_v"), path, kind)).alias(name))
    return parsed.select(*events.columns, *cols)


def journey_summaries(events: DataFrame) -> DataFrame:
    """One row per journey: whose it is, when it started and ended, its steps and services.

    One aggregation. ``steps`` names every event of the journey, so a row of the
    result grows with its journey.
    """
    kept = first_deliveries(in_journey(events), "subject_user_id", "correlation_id", "event_name", "occurred_at",
                            "sequence_number", "source_service").withColumn("_pos", _journey_position())
    agg = kept.groupBy("correlation_id").agg(
        F.min_by("subject_user_id", "_pos").alias("subject_user_id"),
        F.min("occurred_at").alias("started_at"),
        F.max("occurred_at").alias("ended_at"),
        F.count(F.lit(1)).alias("event_count"),
        F.sort_array(F.collect_list(F.struct(F.col("_pos").alias("pos"), "event_name"))).alias("_steps"),
        F.sort_array(F.collect_set("source_service")).alias("services"),
    )
    return agg.select("correlation_id", "subject_user_id", "started_at", "ended_at", "event_count",
                      seconds_between("started_at", "ended_at").alias("duration_seconds"),
                      F.col("_steps.event_name").alias("steps"), "services")


def funnel(events: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Journeys reaching each step in order, other events allowed between steps.

    Step k is reached at the first step-k event after the position where step
    k-1 was reached (a greedy in-order match, which finds the longest prefix of
    ``steps`` occurring as a subsequence). Each step is one aggregation of
    ``min(position)`` per journey, joined to the previous step's one row per
    journey, so no journey's events are ever collected together.
    """
    base = first_deliveries(in_journey(filter_environment(valid_envelope(events))),
                            "correlation_id", "event_name", "occurred_at", "sequence_number")
    step_events = (base.where(F.col("event_name").isin(list(steps)))
                   .select("correlation_id", "event_name", _journey_position().alias("pos")))
    reached = []
    previous = None
    for name in steps:
        candidates = step_events.where(F.col("event_name") == name)
        if previous is not None:
            candidates = candidates.join(previous, "correlation_id").where(F.col("pos") > F.col("_prev"))
        previous = candidates.groupBy("correlation_id").agg(F.min("pos").alias("_prev"))
        reached.append(previous)
    counts = None
    for k, (name, df) in enumerate(zip(steps, reached), start=1):
        row = df.agg(F.count(F.lit(1)).alias("journeys_reached")).select(
            F.lit(k).cast("int").alias("step_no"), F.lit(name).alias("event_name"), "journeys_reached")
        counts = row if counts is None else counts.unionByName(row)
    # Four rows remain, so comparing each with the one before needs no partitioning.
    w = Window.orderBy("step_no")
    return counts.withColumn("conversion_from_previous",
                             rate(F.col("journeys_reached"), F.lag("journeys_reached").over(w)))


def ingestion_lag(events: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Receive and load delay per emitting service, with late and unreceived counts."""
    first = first_deliveries(events, "occurred_at", "source_service").where(F.col("occurred_at").isNotNull())
    recv = seconds_between("occurred_at", "received_at")
    load = seconds_between("received_at", "loaded_at")
    return first.groupBy("source_service").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(recv).alias("avg_receive_lag_seconds"),
        F.max(recv).alias("max_receive_lag_seconds"),
        F.avg(load).alias("avg_load_lag_seconds"),
        F.max(load).alias("max_load_lag_seconds"),
        F.count_if(recv > late_after_seconds).alias("late_events"),
        F.count_if(F.col("received_at").isNull()).alias("missing_received"),
    )


def daily_event_volume(events: DataFrame) -> DataFrame:
    """Deliveries, distinct events and replayed events per day, domain and environment.

    Counted in two aggregations: per event within a group, then per group.
    Both combine map-side, so no group's rows travel whole to one task.
    """
    keys = ["event_date", "event_domain", "environment"]
    per_event = (events.where(F.col("occurred_at").isNotNull())
                 .withColumn("event_date", utc_date("occurred_at"))
                 .groupBy(*keys, "event_id").agg(F.count(F.lit(1)).alias("n")))
    return per_event.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_events"),
        F.count_if(F.col("n") > 1).alias("replayed_events"),
    )


def payment_retries(events: DataFrame, window_seconds: float = 86400.0,
                    slice_width: int = SLICE_WIDTH) -> DataFrame:
    """Retries (failed to processing) on payment entities and the time since the failure before them."""
    pay = (state_events(events).where(F.col("entity_type") == "payment")
           .withColumn("_failed_time", F.when(F.col("new_status") == "failed", F.col("occurred_at"))))
    marked = last_before(pay, ["entity_id"], _RANK_ORDER, "_failed_time", "failed_at", slice_width)
    retries = marked.where((F.col("previous_status") == "failed") & (F.col("new_status") == "processing"))
    since = seconds_between("failed_at", "occurred_at")
    return retries.select("entity_id", "event_id", F.col("occurred_at").alias("retried_at"), "failed_at",
                          since.alias("seconds_since_failure"),
                          F.coalesce(since <= window_seconds, F.lit(False)).alias("within_24h"))


def time_in_status_events(events: DataFrame, slice_width: int = SLICE_WIDTH) -> DataFrame:
    """Time each entity spends in each status, closed by the entity's next event."""
    nxt = neighbour_value(state_events(events), ENTITY, _RANK_ORDER, "occurred_at", "_next",
                          "next", slice_width)
    stays = nxt.withColumn("_stay", seconds_between("occurred_at", "_next"))
    return stays.groupBy("entity_type", F.col("new_status").alias("status")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.count("_stay").alias("closed_stays"),
        F.avg("_stay").alias("avg_seconds"),
        F.max("_stay").alias("max_seconds"),
    )


def approval_latency_by_group(events: DataFrame) -> DataFrame:
    """Time from a booking's request to its approval, per approver group named in the request.

    The request is the booking's first ``requested`` event and the approval its
    first ``approved`` event after it; both are ``min(position)`` aggregations
    per booking (map-side combined), joined on the booking, so no booking's
    events are gathered in one task.
    """
    bookings = (state_events(events, "payload").where(F.col("entity_type") == "booking")
                .withColumn("_pos", _journey_position()))
    requests = (bookings.where(F.col("new_status") == "requested").groupBy("entity_id")
                .agg(F.min(F.struct(F.col("_pos").alias("pos"), F.col("occurred_at").alias("at"),
                                    F.col("payload").alias("payload"))).alias("_req")))
    approvals = (bookings.where(F.col("new_status") == "approved").join(requests, "entity_id")
                 .where(F.col("_pos") > F.col("_req.pos"))
                 .groupBy("entity_id").agg(F.min(F.struct(F.col("_pos").alias("pos"),
                                                          F.col("occurred_at").alias("at"))).alias("_appr"),
                                           F.min("_req").alias("_req")))
    latency = seconds_between(F.col("_req.at"), F.col("_appr.at"))
    group = json_string(parse_payload(F.col("_req.payload")), "$.approver_group")
    return (approvals.select(group.alias("approver_group"), latency.alias("_lat"))
            .groupBy("approver_group").agg(F.count(F.lit(1)).alias("approved_bookings"),
                                           F.avg("_lat").alias("avg_latency_seconds"),
                                           F.max("_lat").alias("max_latency_seconds")))


def charge_amounts(events: DataFrame) -> DataFrame:
    """Reservation and amount of every charge delivery, as text read from the payload."""
    charges = events.where(F.col("event_name") == "payment_charged")
    v = parse_payload("payload")
    return charges.select("event_id", "occurred_at",
                          json_scalar_text(v, "$.reservation_id", "payload").alias("reservation_id"),
                          json_scalar_text(v, "$.amount_usd", "payload").alias("amount_usd"))


# A string amount counts only when it spells a plain decimal number.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# Timestamps in payloads are ISO-8601 date-times in UTC.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-]00:?00)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def payload_amount(variant: Column | str, path: str) -> Column:
    """The amount at ``path`` of a parsed payload: a JSON number, or a string that spells a plain decimal number."""
    v = F.col(variant) if isinstance(variant, str) else variant
    text = json_string(v, path)
    return (F.when(json_field_type(v, path).rlike(NUMBER_TYPE), F.try_variant_get(v, F.lit(path), "decimal(38,9)"))
            .when(text.rlike(PLAIN_DECIMAL), text.try_cast("decimal(38,9)")))


def promote_payment_fields(events: DataFrame) -> DataFrame:
    """Typed columns lifted from payment payloads, parsing each payload once."""
    pay = events.where(F.col("event_domain") == "payment").withColumn("_v", parse_payload("payload"))
    v = F.col("_v")
    created_text = json_string(v, "$.booking_created_at")
    created = F.when(created_text.rlike(ISO_DATETIME), created_text.try_cast("timestamp"))
    return pay.select(
        "event_id", "event_name", "occurred_at", "schema_version",
        json_string(v, "$.reservation_id").alias("reservation_id"),
        payload_amount(v, "$.amount_usd").alias("amount_usd"),
        json_string(v, "$.payment_method").alias("payment_method"),
        json_string(v, "$.payment_policy").alias("payment_policy"),
        json_string(v, "$.provider").alias("provider"),
        json_string(v, "$.currency").alias("currency"),
        created.alias("booking_created_at"),
    )


def first_prod_deliveries(events: DataFrame) -> DataFrame:
    """Valid production events by their original delivery: the envelope and the payload."""
    return filter_environment(valid_envelope(first_deliveries(
        events, *[c for c in REQUIRED_EVENT_FIELDS if c != "event_id"], "environment", "payload")))


def link_charges_to_bookings(events: DataFrame) -> DataFrame:
    """Each charge tied to its booking through the payload's reservation id, with the delay in hours."""
    base = first_prod_deliveries(events)
    v = parse_payload("payload")
    charges = base.where(F.col("event_name") == "payment_charged").select(
        "event_id", F.col("entity_id").alias("payment_entity_id"),
        json_string(v, "$.reservation_id").alias("reservation_id"),
        json_string(v, "$.payment_policy").alias("payment_policy"),
        F.col("occurred_at").alias("charged_at"))
    starts = (base.where(F.col("entity_type") == "booking").groupBy("entity_id")
              .agg(F.min("occurred_at").alias("booking_started_at"))
              .withColumnRenamed("entity_id", "reservation_id"))
    linked = charges.join(starts, "reservation_id", "left")
    return linked.select("event_id", "payment_entity_id", "reservation_id", "payment_policy", "charged_at",
                         "booking_started_at",
                         hours_between("booking_started_at", "charged_at").alias("delay_hours"))


def destination_search_demand(events: DataFrame) -> DataFrame:
    """Weekly searches and distinct searching travelers per destination, as spelled in the payload."""
    first = first_deliveries(events, "event_name", "subject_user_id", "occurred_at", "environment", "payload")
    searches = filter_environment(first).where((F.col("event_name") == "search_performed") & F.col("occurred_at").isNotNull())
    with_dest = searches.select(iso_week_start("occurred_at").alias("week"),
                                json_string(parse_payload("payload"), "$.destination").alias("destination"),
                                "subject_user_id").where(F.col("destination").isNotNull())
    return with_dest.groupBy("week", "destination").agg(F.count(F.lit(1)).alias("searches"),
                                                         F.countDistinct("subject_user_id").alias("travelers"))


def schema_version_mix(events: DataFrame) -> DataFrame:
    """Per ISO week and event type, the events on each payload schema version and their share.

    Counted once per event (original delivery). The share is taken over the
    already aggregated rows, a handful per week and event type.
    """
    first = (first_deliveries(events, "event_name", "occurred_at", "schema_version")
             .where(F.col("event_name").isNotNull() & F.col("occurred_at").isNotNull()))
    counts = (first.groupBy(iso_week_start("occurred_at").alias("week"), "event_name", "schema_version")
              .agg(F.count(F.lit(1)).alias("events")))
    total = F.sum("events").over(Window.partitionBy("week", "event_name"))
    return counts.withColumn("share", rate(F.col("events"), total))


def top_hotels_by_clicks(events: DataFrame, top: int = 20) -> DataFrame:
    """The most clicked hotels with the bookings started on each; a distributed top-k."""
    base = first_prod_deliveries(events)
    clicked = (F.col("event_name") == "search_result_clicked") & (F.col("entity_type") == "hotel")
    booked = F.col("event_name") == "booking_initialized"
    hotel = F.when(clicked, F.col("entity_id")).when(booked, json_string(parse_payload("payload"), "$.hotel_id"))
    counts = (base.where(clicked | booked).select(hotel.alias("hotel_id"), clicked.alias("_clicked"))
              .where(F.col("hotel_id").isNotNull()).groupBy("hotel_id")
              .agg(F.count_if("_clicked").alias("clicks"), F.count_if(~F.col("_clicked")).alias("bookings")))
    ranked = (counts.where(F.col("clicks") > 0)
              .orderBy(F.col("clicks").desc(), F.col("hotel_id").asc()).limit(top))
    # At most ``top`` rows remain, so numbering them in one partition is bounded.
    w = Window.orderBy(F.col("clicks").desc(), F.col("hotel_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("click_rank"), "hotel_id", "clicks",
                         "bookings", rate(F.col("bookings"), F.col("clicks")).alias("bookings_per_click"))


def approx_daily_travelers(events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct production travelers per day."""
    active = events.where(F.col("occurred_at").isNotNull() & F.col("subject_user_id").isNotNull()
                          & (F.col("environment") == "prod"))
    return (active.groupBy(utc_date("occurred_at").alias("event_date"))
            .agg(F.approx_count_distinct("subject_user_id", rsd=relative_sd).alias("approx_travelers")))


def approx_receive_lag_quantiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, p95 and p99 receive lag per emitting service (rank error 1/accuracy)."""
    first = (first_deliveries(events, "occurred_at", "source_service")
             .where(F.col("occurred_at").isNotNull() & F.col("received_at").isNotNull()))
    lag = seconds_between("occurred_at", "received_at")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (first.groupBy("source_service").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
            .select("source_service", "events", F.col("_q")[0].alias("p50_seconds"),
                    F.col("_q")[1].alias("p95_seconds"), F.col("_q")[2].alias("p99_seconds")))


def _walk_tie(items: Column, before: Column) -> Column:
    """The order of tied events of several services, and whether only ``event_id`` decided some of it.

    ``items`` are sorted by sequence number, and ``before`` is the status that
    the entity had. Each step takes one event that waits for no other: events
    with a number wait for those of their service with a smaller one.
    """
    def numbered(e):
        return F.struct(e["sequence_number"], e["event_id"])

    def step(walk, _):
        left = walk["left"]
        ready = F.filter(left, lambda e: e["sequence_number"].isNull() | ~F.exists(
            left, lambda x: x["source_service"].eqNullSafe(e["source_service"]) & x["sequence_number"].isNotNull()
            & (numbered(x) < numbered(e))))
        linked = F.filter(ready, lambda e: e["previous_status"].eqNullSafe(walk["status"]))
        found = F.when(F.size(linked) > 0, linked).otherwise(ready)
        taken = F.array_min(F.transform(found, lambda e: F.struct(e["event_id"], e["new_status"])))
        return F.struct(
            F.filter(left, lambda e: e["event_id"] != taken["event_id"]).alias("left"),
            F.concat(walk["done"], F.array(taken["event_id"])).alias("done"), taken["new_status"].alias("status"),
            (walk["only_id"] | ((F.size(ready) > 1) & (F.size(linked) != 1))).alias("only_id"))

    with_number = F.transform(F.filter(items, lambda e: e["sequence_number"].isNotNull()),
                              lambda e: F.struct(e["source_service"], e["sequence_number"]))
    start = F.struct(items.alias("left"), F.array().cast("array<string>").alias("done"), before.alias("status"),
                     (F.size(F.array_distinct(with_number)) < F.size(with_number)).alias("only_id"))
    return F.aggregate(items, start, step, lambda walk: F.struct(walk["done"], walk["only_id"]))


def causal_order(events: DataFrame, slice_width: int = SLICE_WIDTH) -> DataFrame:
    """Causal rank of each entity's lifecycle events.

    Events are ordered by time. Events sharing a timestamp are ordered by
    sequence number within each service, since only there are the numbers
    comparable. Ties across services are walked along status links: starting
    from the entity's status before the tie, the next event is one whose
    previous status is the current status. Whatever neither decides falls back
    to ``event_id`` and is flagged ``ambiguous``.

    Only tied timestamps are grouped, so each group is a handful of events.
    """
    e = state_events(events)
    ts_key = ENTITY + ["occurred_at"]
    groups = e.groupBy(*ts_key).agg(
        F.sort_array(F.collect_list(F.struct(
            F.coalesce(F.col("sequence_number").isNotNull(), F.lit(False)).alias("has_seq"),
            "sequence_number", "event_id", "source_service", "previous_status", "new_status"))).alias("items"),
        F.countDistinct(F.coalesce("source_service", F.lit(""))).alias("_services"))
    # Status before the tie: the new status that ends the previous group's chain
    # (the one no other event of that group continues from).
    moves = F.filter("items", lambda x: ~x["previous_status"].eqNullSafe(x["new_status"]))
    end = F.array_except(F.transform("items", lambda x: x["new_status"]),
                         F.transform(moves, lambda x: x["previous_status"]))
    groups = groups.withColumn("_end", F.when(F.size(end) == 1, end[0]))
    groups = neighbour_value(groups, ENTITY, ["occurred_at"], "_end", "_before", "previous", slice_width)
    n = F.size("items")
    single_service = F.col("_services") <= 1
    groups = groups.withColumn("_walked", _walk_tie(F.when(~single_service, F.col("items")), F.col("_before")))
    seq_order = F.transform(F.col("items"), lambda x: x["event_id"])
    seqs = F.transform(F.col("items"), lambda x: x["sequence_number"])
    seq_ambiguous = (F.size(F.array_distinct(seqs)) < n) | F.exists(seqs, lambda s: s.isNull())
    ordered = groups.select(
        *ts_key,
        F.when(single_service, seq_order).otherwise(F.col("_walked.done")).alias("_order"),
        F.when(n == 1, F.lit(False)).when(single_service, seq_ambiguous).otherwise(F.col("_walked.only_id"))
        .alias("ambiguous"),
    )
    positioned = ordered.select(*ts_key, "ambiguous", F.posexplode("_order").alias("_pos", "event_id"))
    ranked = number_in_order(positioned, ENTITY, ["occurred_at", "_pos"], "causal_rank", slice_width)
    detail = e.select("event_id", "event_name", "source_service", "sequence_number", "previous_status",
                      "new_status")
    return ranked.join(detail, "event_id").select(
        *ENTITY, "causal_rank", "event_id", "event_name", "occurred_at", "source_service", "sequence_number",
        "previous_status", "new_status", "ambiguous")

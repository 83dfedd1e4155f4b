"""Event-log operators on hand-built deliveries: dedup, state, chain gaps, journeys, funnel, payloads."""

from __future__ import annotations

from pyspark.sql import functions as F

from itinera.functions.json import json_scalar_text, json_string, parse_payload
from itinera.operators import events as ev
from tests.rows import at, event, events_df


def collect_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_dedup_keeps_original_delivery(spark):
    rows = [
        event("e1", received_at=at(0, 5), loaded_at=at(0, 9), payload='{"v": 2}'),
        event("e1", received_at=at(0, 1), loaded_at=at(0, 9), payload='{"v": 1}'),
        event("e2", received_at=None, loaded_at=at(1), payload='{"v": "null-received wins"}'),
        event("e2", received_at=at(0, 1), loaded_at=at(0, 1), payload='{"v": "later"}'),
        event("e3", received_at=at(0, 1), loaded_at=None, payload='{"v": "null-loaded wins"}'),
        event("e3", received_at=at(0, 1), loaded_at=at(0, 2), payload='{"v": "x"}'),
    ]
    out = collect_map(ev.dedup_events(events_df(spark, rows)), "event_id", "payload")
    assert out == {"e1": '{"v": 1}', "e2": '{"v": "null-received wins"}', "e3": '{"v": "null-loaded wins"}'}


def test_dedup_laws(spark):
    rows = [event(f"e{i % 7}", received_at=at(0, i), payload=str(i)) for i in range(30)]
    df = events_df(spark, rows)
    once = ev.dedup_events(df)
    twice = ev.dedup_events(once)
    shuffled = ev.dedup_events(events_df(spark, list(reversed(rows))))
    assert once.count() == 7 == df.select("event_id").distinct().count()
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())


def test_current_state_order_and_filters(spark):
    rows = [
        event("a1", new_status="initialized", occurred_at=at(0)),
        event("a2", previous_status="initialized", new_status="requested", occurred_at=at(1), sequence_number=None),
        event("a3", previous_status="requested", new_status="approved", occurred_at=at(1), sequence_number=5),
        event("a4", new_status="cancelled", occurred_at=at(5), environment="prod "),
        event("a5", new_status="cancelled", occurred_at=at(6), environment="staging"),
        event("a6", new_status="cancelled", occurred_at=at(7), entity_type=None),
        event("a7", new_status=None, occurred_at=at(8)),
    ]
    out = ev.current_state(events_df(spark, rows)).collect()
    assert [(r.entity_id, r.current_status, r.status_since) for r in out] == [("bkg_1", "approved", at(1))]


def test_chain_gaps(spark):
    rows = [
        event("b1", previous_status="initialized", new_status="requested", occurred_at=at(0)),
        event("b2", previous_status="requested", new_status="approved", occurred_at=at(1)),
        event("b3", previous_status=None, new_status="completed", occurred_at=at(2)),
        event("b4", previous_status="Completed", new_status="cancelled", occurred_at=at(3)),
        event("b5", previous_status="cancelled", new_status="cancelled", occurred_at=at(4)),
    ]
    gaps = ev.chain_gaps(events_df(spark, rows)).collect()
    assert {(r.event_id, r.expected_previous_status, r.claimed_previous_status) for r in gaps} == {
        ("b3", "approved", None), ("b4", "completed", "Completed")}


def test_state_and_gaps(spark):
    rows = [
        event("b1", previous_status="lost", new_status="requested", occurred_at=at(0)),
        event("b2", previous_status="requested", new_status="approved", occurred_at=at(1)),
        event("b3", previous_status=None, new_status="completed", occurred_at=at(2), sequence_number=1),
        event("b4", previous_status="approved", new_status="cancelled", occurred_at=at(2), sequence_number=None),
    ]
    (r,) = ev.state_and_gaps(events_df(spark, rows)).collect()
    assert (r.current_status, r.transitions, r.gaps) == ("completed", 4, 1)
    assert r.first_gap_at == r.status_since


def test_journey_steps_and_summary(spark):
    rows = [
        event("j3", correlation_id="c1", occurred_at=at(2), event_name="payment_charged", source_service="payment-svc",
              payload='{"amount_usd": 30.00}'),
        event("j1", correlation_id="c1", occurred_at=at(0), event_name="search_performed", subject_user_id="u1",
              source_service="search-svc"),
        event("j2", correlation_id="c1", occurred_at=at(1), event_name=None, source_service=None,
              subject_user_id="u2", environment="staging"),
        event("j4", correlation_id=None, occurred_at=at(3)),
    ]
    df = events_df(spark, rows)
    steps = ev.journey_steps(df).orderBy("step_no").collect()
    assert [s.step_no for s in steps] == [1, 2, 3]
    assert float(steps[2].amount_usd) == 30.0 and steps[0].amount_usd is None
    summary = ev.journey_summaries(df).collect()[0]
    assert summary.subject_user_id == "u1"
    assert summary.steps == ["search_performed", None, "payment_charged"]
    assert summary.services == ["payment-svc", "search-svc"]
    assert summary.duration_seconds == 7200.0 and summary.event_count == 3


def test_funnel_needs_order(spark):
    def journey(cid, names):
        return [event(f"{cid}-{i}", correlation_id=cid, event_name=n, occurred_at=at(i)) for i, n in enumerate(names)]

    rows = (journey("c1", ["search_performed", "search_result_clicked", "booking_approved", "payment_charged"])
            + journey("c2", ["search_result_clicked", "search_performed", "booking_approved"])
            + journey("c3", ["search_performed", "user_signed_in", "search_result_clicked"])
            + journey("c4", ["payment_charged"]))
    out = {r.step_no: (r.journeys_reached, r.conversion_from_previous)
           for r in ev.funnel(events_df(spark, rows)).collect()}
    assert out == {1: (3, None), 2: (2, 2 / 3), 3: (1, 0.5), 4: (1, 1.0)}


def test_json_scalar_text(spark):
    payloads = ['{"a": "x y"}', '{"a": 12.50}', '{"a": true}', '{"a": {"b": 1}}', '{"a": [1]}', '{"a": null}',
                '{"b": 1}', '{"a": "x"', None, '[1, 2]']
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    v = parse_payload("payload")
    out = [(r.t, r.s) for r in df.select(json_scalar_text(v, "$.a").alias("t"), json_string(v, "$.a").alias("s"))
           .collect()]
    assert out[0] == ("x y", "x y")
    assert float(out[1][0]) == 12.5 and out[1][1] is None
    assert out[2] == ("true", None)
    assert all(x == (None, None) for x in out[3:])


def test_payment_retries_time_since_failure(spark):
    rows = [
        event("p1", entity_type="payment", entity_id="pay_1", new_status="processing", occurred_at=at(0)),
        event("p2", entity_type="payment", entity_id="pay_1", previous_status="processing", new_status="failed",
              occurred_at=at(1)),
        event("p3", entity_type="payment", entity_id="pay_1", previous_status="failed", new_status="processing",
              occurred_at=at(3)),
        event("p4", entity_type="payment", entity_id="pay_2", previous_status="failed", new_status="processing",
              occurred_at=at(30)),
    ]
    out = {r.event_id: (r.seconds_since_failure, r.within_24h) for r in ev.payment_retries(events_df(spark, rows))
           .collect()}
    assert out == {"p3": (7200.0, True), "p4": (None, False)}


def test_causal_order_uses_links_across_services(spark):
    rows = [
        event("z9", previous_status=None, new_status="initialized", occurred_at=at(0), source_service="booking-svc",
              sequence_number=1),
        event("z2", previous_status="requested", new_status="approved", occurred_at=at(1),
              source_service="approval-svc", sequence_number=1),
        event("z1", previous_status="initialized", new_status="requested", occurred_at=at(1),
              source_service="booking-svc", sequence_number=99),
    ]
    out = ev.causal_order(events_df(spark, rows)).orderBy("causal_rank").collect()
    assert [r.event_id for r in out] == ["z9", "z1", "z2"]
    assert not any(r.ambiguous for r in out)


def test_causal_order_flags_unresolved_ties(spark):
    rows = [
        event("y1", previous_status="x", new_status="a", occurred_at=at(1), source_service="booking-svc"),
        event("y2", previous_status="x", new_status="b", occurred_at=at(1), source_service="approval-svc"),
    ]
    out = ev.causal_order(events_df(spark, rows)).orderBy("causal_rank").collect()
    assert [r.event_id for r in out] == ["y1", "y2"] and all(r.ambiguous for r in out)


def test_causal_order_keeps_a_services_sequence_and_takes_linked_events_first(spark):
    def tied(event_id, before, after, service, number):
        return event(event_id, previous_status=before, new_status=after, occurred_at=at(1), source_service=service,
                     sequence_number=number)

    first = event("s0", new_status="requested", occurred_at=at(0))
    linked = [first, tied("a1", "unknown", "cancelled", "a", 1), tied("b1", "requested", "approved", "b", 1),
              tied("c1", "requested", "approved", "c", 1)]
    out = ev.causal_order(events_df(spark, linked)).orderBy("causal_rank").collect()
    # b1 is linked to "requested"; nothing is linked to "approved", so ids decide the rest.
    assert [r.event_id for r in out] == ["s0", "b1", "a1", "c1"]
    assert [r.ambiguous for r in out] == [False, True, True, True]
    # The link from "requested" would take a1 first, but its service numbered it after a2.
    numbered = [first, tied("a1", "requested", "approved", "a", 2), tied("a2", "requested", "requested", "a", 1),
                tied("b1", "approved", "completed", "b", 9)]
    out = ev.causal_order(events_df(spark, numbered)).orderBy("causal_rank").collect()
    assert [(r.event_id, r.ambiguous) for r in out] == [("s0", False), ("a2", False), ("a1", False), ("b1", False)]


def test_top_hotels_count_clicks_and_bookings(spark):
    def click(event_id, hotel):
        return event(event_id, event_name="search_result_clicked", entity_type="hotel", entity_id=hotel)

    def start(event_id, payload):
        return event(event_id, event_name="booking_initialized", payload=payload)

    rows = [click("c1", "h2"), click("c2", "h2"), click("c2", "h2"), click("c3", "h1"), click("c4", "h3"),
            start("b1", '{"hotel_id": "h2"}'), start("b2", '{"hotel_id": "never clicked"}'), start("b3", "no json")]
    out = ev.top_hotels_by_clicks(events_df(spark, rows), top=2).orderBy("click_rank").collect()
    assert [tuple(r) for r in out] == [(1, "h2", 2, 1, 0.5), (2, "h1", 1, 0, 0.0)]


def test_charges_link_to_the_start_of_their_booking(spark):
    def charge(event_id, reservation, hours):
        return event(event_id, event_name="payment_charged", entity_type="payment", entity_id=f"pay_{event_id}",
                     payload=f'{{"reservation_id": "{reservation}"}}', occurred_at=at(hours))

    rows = [event("s1", entity_id="b1", occurred_at=at(2)), event("s2", entity_id="b1", occurred_at=at(1)),
            charge("p1", "b1", 4), charge("p2", "unknown", 4)]
    out = {r.event_id: (r.booking_started_at, r.delay_hours)
           for r in ev.link_charges_to_bookings(events_df(spark, rows)).collect()}
    assert out == {"p1": (at(1), 3.0), "p2": (None, None)}


def test_approval_latency_and_ingestion_lag(spark):
    rows = [event("r1", new_status="requested", payload='{"approver_group": "g"}'),
            event("r2", new_status="approved", occurred_at=at(2), received_at=at(4), loaded_at=at(5)),
            event("r3", new_status="approved", occurred_at=at(3), received_at=None)]
    df = events_df(spark, rows)
    assert [tuple(r) for r in ev.approval_latency_by_group(df).collect()] == [("g", 1, 7200.0, 7200.0)]
    assert [tuple(r) for r in ev.ingestion_lag(df).collect()] == [
        ("booking-svc", 3, 3600.0, 7200.0, 1800.0, 3600.0, 1, 1)]


def test_destination_search_demand(spark):
    def search(event_id, user, **fields):
        return event(event_id, event_name="search_performed", subject_user_id=user, payload='{"destination": "Rome"}',
                     **fields)

    rows = [search("d1", "u1"), search("d2", "u1"), search("d3", "u2"), search("d4", "u3", environment="staging")]
    out = ev.destination_search_demand(events_df(spark, rows)).collect()
    assert [(r.destination, r.searches, r.travelers) for r in out] == [("Rome", 3, 2)]


def test_promote_payload_reads_dates_and_times(spark):
    rows = [event("t1", payload='{"at": "2026-04-02T10:15:00Z", "day": "2026-04-02"}'),
            event("t2", payload='{"at": "2026-04-02T10:15:00+05:00", "day": 20260402}')]
    typed = ev.promote_payload(events_df(spark, rows), {"at": ("$.at", "timestamp"), "day": ("$.day", "date")})
    out = {r.event_id: (str(r["at"]), str(r.day)) for r in typed.collect()}
    assert out == {"t1": ("2026-04-02 10:15:00", "2026-04-02"), "t2": ("None", "None")}


def test_promote_payment_fields_types(spark):
    rows = [
        event("m1", event_domain="payment", payload='{"amount_usd": "870.00", "reservation_id": "bkg_9", '
                                                     '"booking_created_at": "2026-04-02T10:15:00Z"}'),
        event("m2", event_domain="payment", payload='{"amount_usd": 12.345, "reservation_id": 7}'),
        event("m3", event_domain="payment", payload='{"amount_usd": "12 USD"}'),
        event("m4", event_domain="payment", payload='not json'),
    ]
    out = {r.event_id: r for r in ev.promote_payment_fields(events_df(spark, rows)).collect()}
    assert str(out["m1"].amount_usd) == "870.000000000" and out["m1"].reservation_id == "bkg_9"
    assert out["m1"].booking_created_at.isoformat() == "2026-04-02T10:15:00"
    assert str(out["m2"].amount_usd) == "12.345000000" and out["m2"].reservation_id is None
    assert out["m3"].amount_usd is None and out["m4"].amount_usd is None


def test_daily_event_volume_counts_replays(spark):
    rows = [event("v1"), event("v1"), event("v2"), event("v3", environment=None), event("v4", occurred_at=None)]
    out = ev.daily_event_volume(events_df(spark, rows)).where(F.col("environment") == "prod").collect()[0]
    assert (out.deliveries, out.distinct_events, out.replayed_events) == (3, 2, 1)


def test_stuck_entities(spark):
    import datetime as dt

    rows = [event("s1", entity_id="b1", new_status="requested", occurred_at=at(0)),
            event("s2", entity_id="b2", new_status="requested", occurred_at=at(0)),
            event("s3", entity_id="b2", previous_status="requested", new_status="approved", occurred_at=at(1)),
            event("s4", entity_id="b3", new_status="requested", occurred_at=at(40))]
    out = ev.stuck_entities(events_df(spark, rows), "booking", ("requested",), at(72), dt.timedelta(hours=48))
    assert [(r.entity_id, r.hours_waiting) for r in out.collect()] == [("b1", 72.0)]


def test_journey_extract_and_promote(spark):
    rows = [event("k2", correlation_id="c9", occurred_at=at(1), payload='{"amount_usd": 5, "n": "7", "ok": true}'),
            event("k1", correlation_id="c9", occurred_at=at(0), payload='{"amount_usd": "x"}'),
            event("k3", correlation_id="c8", occurred_at=at(0))]
    df = events_df(spark, rows)
    assert [(r.step_no, r.occurred_at) for r in ev.journey(df, "c9").collect()] == [(1, at(0)), (2, at(1))]
    got = {r.event_id: (r.amount, r.n) for r in ev.extract_payload(df, {"amount": "$.amount_usd", "n": "$.n"})
           .collect()}
    assert got["k1"] == ("x", None) and float(got["k2"][0]) == 5 and got["k2"][1] == "7"
    promoted = ev.promote_payload(df, {"n": ("$.n", "bigint"), "ok": ("$.ok", "boolean")})
    typed = {r.event_id: (r.n, r.ok) for r in promoted.collect()}
    assert typed["k2"] == (None, True)


def test_hot_entities_split_across_tasks_give_the_same_gaps_and_stays(spark):
    import random

    rnd = random.Random(5)
    statuses = ["requested", "approved", "completed", None]
    rows = []
    for i in range(400):
        entity = "hot" if i % 4 else f"b{i % 7}"
        rows.append(event(f"g{i:04d}", entity_id=entity, occurred_at=at(rnd.randrange(0, 50)),
                          sequence_number=rnd.choice([None, 1, 2, 3]), previous_status=rnd.choice(statuses),
                          new_status=rnd.choice(statuses[:3]), source_service=rnd.choice(["a", "b"])))
    df = events_df(spark, rows).repartition(6)
    # Keep all range partitions, so the hot entity really spans several tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plain_gaps = sorted(ev.chain_gaps(df).collect())
        split_gaps = sorted(ev.chain_gaps(df, slice_width=3_600_000_000).collect())
        plain_stays = sorted(ev.time_in_status_events(df).collect())
        split_stays = sorted(ev.time_in_status_events(df, slice_width=3_600_000_000).collect())
        ranged = df.where(F.col("entity_id") == "hot").repartitionByRange("entity_id", "occurred_at")
        spread = ranged.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spread > 1
    assert plain_gaps == split_gaps and len(plain_gaps) > 50
    assert plain_stays == split_stays


def test_hot_journey_numbering_matches_row_number(spark):
    import random

    rnd = random.Random(9)
    rows = [event(f"h{i:04d}", correlation_id="hot" if i % 5 else f"c{i % 3}", occurred_at=at(rnd.randrange(0, 30)),
                  sequence_number=rnd.choice([None, 1, 2])) for i in range(300)]
    df = events_df(spark, rows).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plain = sorted(ev.journey_steps(df).collect())
        split = sorted(ev.journey_steps(df, slice_width=3_600_000_000).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert plain == split
    assert sorted(r.step_no for r in split if r.correlation_id == "hot") == list(range(1, 241))


def test_hot_payment_retries_match_plain_window(spark):
    import random

    rnd = random.Random(2)
    rows = [event(f"r{i:04d}", entity_type="payment", entity_id="pay_hot" if i % 6 else f"pay_{i % 4}",
                  occurred_at=at(rnd.randrange(0, 40)), sequence_number=rnd.choice([None, 1, 2]),
                  previous_status=rnd.choice(["failed", "processing", None]),
                  new_status=rnd.choice(["failed", "processing", "succeeded"])) for i in range(300)]
    df = events_df(spark, rows).repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plain = sorted(ev.payment_retries(df).collect())
        split = sorted(ev.payment_retries(df, slice_width=3_600_000_000).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert plain == split and len(plain) > 20


def test_hot_entity_causal_order_matches(spark):
    import random

    rnd = random.Random(4)
    rows = [event(f"q{i:04d}", entity_id="hot" if i % 3 else f"b{i % 5}", occurred_at=at(rnd.randrange(0, 25)),
                  source_service=rnd.choice(["booking-svc", "approval-svc"]), sequence_number=rnd.choice([None, 1, 2]),
                  previous_status=rnd.choice(["requested", "approved", None]),
                  new_status=rnd.choice(["requested", "approved", "completed"])) for i in range(200)]
    df = events_df(spark, rows).repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plain = sorted(ev.causal_order(df).collect())
        split = sorted(ev.causal_order(df, slice_width=3_600_000_000).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert plain == split


def test_schema_version_mix(spark):
    rows = [event("v1", event_name="payment_charged", schema_version=1),
            event("v1", event_name="payment_charged", schema_version=1, received_at=at(0, 30)),
            event("v2", event_name="payment_charged", schema_version=2),
            event("v3", event_name="payment_charged", schema_version=2),
            event("v4", event_name="payment_charged", schema_version=None),
            event("v5", event_name="payment_charged", schema_version=2, occurred_at=None)]
    out = {r.schema_version: (r.events, r.share) for r in ev.schema_version_mix(events_df(spark, rows)).collect()}
    assert out == {1: (1, 0.25), 2: (2, 0.5), None: (1, 0.25)}

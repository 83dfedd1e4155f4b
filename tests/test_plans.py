"""Physical plans: filters reach the scan, columns are pruned, windows are partitioned, no pairwise joins."""

from __future__ import annotations

import re

from itinera.plans import event_jobs, history_jobs, payment_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_root):
    df = event_jobs.charge_amounts(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert {c.split(":")[0] for c in schema.split(",")} == {"event_id", "event_name", "occurred_at", "payload"}
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,payment_charged)]" in text


def test_state_filters_are_pushed_below_dedup(spark, data_root):
    text = plan_text(event_jobs.event_current_state(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(environment,prod)" in text and "IsNotNull(new_status)" in text


def test_every_window_is_partitioned(spark, data_root):
    tables = f"{data_root}/sf0.001"
    jobs = [event_jobs.event_current_state, event_jobs.event_chain_gaps, event_jobs.journey_steps,
            event_jobs.causal_order, event_jobs.approval_latency_by_group, payment_jobs.daily_company_payment_metrics,
            payment_jobs.failed_payment_recovery, payment_jobs.top_companies_by_revenue, history_jobs.snapshot_gaps,
            history_jobs.build_reservation_history]
    for job in jobs:
        text = plan_text(job(spark, tables))
        for line in text.splitlines():
            if re.search(r"\bWindow \[", line):
                assert not re.search(r"\], \[\], \[", line), f"{job.__name__}: unpartitioned window: {line}"


def test_fact_plan_has_no_cartesian_or_nested_loop(spark, data_root):
    text = plan_text(payment_jobs.payment_fact(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_top1_per_key_uses_group_limit(spark, data_root):
    df = event_jobs.dedup_events(spark, f"{data_root}/sf0.001")
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString() or \
        "WindowGroupLimit" in plan_text(df)


def test_fact_scans_each_feed_once(spark, data_root):
    text = plan_text(payment_jobs.payment_fact(spark, f"{data_root}/sf0.001"))
    assert text.count("raw_payments.parquet") == 1
    assert text.count("raw_reservations.parquet") == 1


def test_questions_without_payload_fields_do_not_read_payloads(spark, data_root):
    for job in (event_jobs.event_current_state, event_jobs.event_chain_gaps, event_jobs.ingestion_lag,
                event_jobs.booking_funnel, event_jobs.illegal_transitions):
        assert "payload" not in plan_text(job(spark, f"{data_root}/sf0.001")), job.__name__


def test_lookbacks_split_a_reservation_by_day(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = plan_text(payment_jobs.payment_fact(spark, f"{data_root}/sf0.001"))
        recovery = plan_text(payment_jobs.failed_payment_recovery(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for text in (fact, recovery):
        assert re.search(r"Exchange hashpartitioning\(reservation_id#\d+, _\w+#\d+", text)


def test_causal_order_runs_no_python(spark, data_root):
    assert not re.search("Python|Arrow|Pandas", plan_text(event_jobs.causal_order(spark, f"{data_root}/sf0.001")))


def test_deduplication_leaves_out_unused_columns(spark, data_root):
    for job in (event_jobs.journey_steps, event_jobs.link_charges_to_bookings, event_jobs.destination_search_demand,
                event_jobs.top_hotels_by_clicks, event_jobs.check_payload_contract, event_jobs.unregistered_payload_fields):
        assert "actor_id" not in plan_text(job(spark, f"{data_root}/sf0.001")), job.__name__

"""Payment staging, the fact, the 24-hour prior-failure flag and recovery, against brute force."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from itinera.operators import payments as pm
from itinera.operators.history import reservation_history
from itinera.schemas import PAYMENT_FACT
from tests.rows import T0, at, night, nights_df, payment, payments_df

DAY = dt.timedelta(hours=24)


def test_stage_rows_clean_keys_and_amounts(spark):
    rows = [payment("py_1", payment_id="", amount_usd=float("nan")),
            payment("py_2", payment_id="  ", amount_usd=1.0000000004),
            payment("py_3", payment_id="pay_3", amount_usd=None, status="SUCCEEDED ")]
    out = {r.payment_event_id: r for r in pm.stage_payment_rows(payments_df(spark, rows)).collect()}
    assert out["py_1"].payment_id is None and out["py_1"].amount_usd is None
    assert out["py_2"].payment_id == "  " and str(out["py_2"].amount_usd) == "1.000000000"
    assert out["py_3"].status == "SUCCEEDED " and out["py_3"].amount_usd is None


def test_stage_keeps_latest_version(spark):
    rows = [payment("py_1", status="pending", updated_at=at(0)), payment("py_1", status="processing", updated_at=at(1)),
            payment("py_1", status="stale", updated_at=None)]
    out = pm.stage_payments(payments_df(spark, rows)).collect()
    assert [r.status for r in out] == ["processing"]


def _fact_rows(spark, rows):
    return spark.createDataFrame(rows, PAYMENT_FACT)


def fact_row(key, reservation, status, initiated, resolved):
    return (key, reservation, None, status, "resolution", None, "credit_card", "pay_now", initiated, resolved,
            False, None)


def brute_force_flags(rows):
    out = {}
    for key, res, _, _, _, _, _, _, start, _, _, _ in rows:
        hit = False
        if res is not None and start is not None:
            for k2, r2, _, s2, _, _, _, _, _, end2, _, _ in rows:
                if k2 != key and r2 == res and s2 == "failed" and end2 is not None and start - DAY <= end2 < start:
                    hit = True
        out[key] = hit
    return out


def test_flag_boundaries(spark):
    rows = [
        fact_row("f1", "r1", "failed", at(0), at(1)),
        fact_row("p20", "r1", "succeeded", at(21), at(22)),    # 20 hours after the failure: flagged
        fact_row("p30", "r1", "succeeded", at(31), at(32)),    # 30 hours after: not flagged
        fact_row("p24", "r1", "succeeded", at(25), at(26)),    # exactly 24 hours after: flagged
        fact_row("p0", "r1", "succeeded", at(1), at(2)),       # starts at the failure instant: not flagged
        fact_row("self", "r2", "failed", at(5), at(4)),        # resolved before it started: not its own prior failure
        fact_row("n1", None, "failed", at(0), at(1)),
        fact_row("n2", None, "succeeded", at(2), at(3)),       # NULL reservations never match each other
        fact_row("q1", "r3", "succeeded", None, at(3)),
    ]
    got = {r.payment_key: r.had_failed_attempt_prior_24h
           for r in pm.flag_prior_failure(_fact_rows(spark, rows)).collect()}
    assert got == brute_force_flags(rows)
    assert got["p20"] and got["p24"] and not got["p30"] and not got["p0"] and not got["self"] and not got["n2"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["failed", "succeeded", "pending"]),
                          st.integers(0, 120), st.integers(-3, 30)), min_size=1, max_size=40))
def test_flag_agrees_with_brute_force(spark, items):
    rows = [fact_row(f"k{i}", None if r == 0 else f"r{r}", s, T0 + dt.timedelta(hours=h),
                     T0 + dt.timedelta(hours=h + d)) for i, (r, s, h, d) in enumerate(items)]
    df = _fact_rows(spark, rows)
    flags = {r.payment_key: r.had_failed_attempt_prior_24h for r in pm.flag_prior_failure(df).collect()}
    assert flags == brute_force_flags(rows)


def test_flag_on_a_hot_reservation(spark):
    rnd = random.Random(3)
    rows = [fact_row(f"h{i}", "hot" if i % 3 else f"r{i}", rnd.choice(["failed", "succeeded"]),
                     T0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20)),
                     T0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20))) for i in range(600)]
    got = {r.payment_key: r.had_failed_attempt_prior_24h
           for r in pm.flag_prior_failure(_fact_rows(spark, rows)).collect()}
    assert got == brute_force_flags(rows)


def test_flag_plan_has_no_pairwise_join(spark):
    rows = [fact_row("a", "r1", "failed", at(0), at(1)), fact_row("b", "r1", "succeeded", at(2), at(3))]
    plan = pm.flag_prior_failure(_fact_rows(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan and "SortMergeJoin" not in plan


def brute_force_recovery(rows):
    out = {}
    for key, res, _, status, _, _, _, _, _, failed_at, _, _ in rows:
        if status != "failed":
            continue
        best = None
        if res is not None and failed_at is not None:
            for k2, r2, _, s2, _, _, _, _, start2, _, _, _ in rows:
                if r2 == res and s2 == "succeeded" and start2 is not None and failed_at < start2 <= failed_at + DAY:
                    if best is None or (start2, k2) < best:
                        best = (start2, k2)
        out[key] = None if best is None else best[1]
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.sampled_from(["failed", "succeeded"]), st.integers(0, 100),
                          st.integers(0, 5)), min_size=1, max_size=30))
def test_recovery_matches_brute_force(spark, items):
    rows = [fact_row(f"k{i:02d}", None if r == 0 else f"r{r}", s, T0 + dt.timedelta(hours=h),
                     T0 + dt.timedelta(hours=h + d)) for i, (r, s, h, d) in enumerate(items)]
    got = {r.payment_key: r.recovery_payment_key for r in pm.failed_payment_recovery(_fact_rows(spark, rows)).collect()}
    assert got == brute_force_recovery(rows)


def test_fact_scenarios(spark):
    raw = payments_df(spark, [
        # One payment: initiation, callback and resolution; callback and resolution share updated_at.
        payment("py_01", payment_id="pay_a", action="initiation", status="pending", created_at=at(0), updated_at=at(0)),
        payment("py_02", payment_id="pay_a", action="callback", status="processing", created_at=at(0),
                updated_at=at(1)),
        payment("py_03", payment_id="pay_a", action="resolution", status="succeeded", created_at=at(0),
                updated_at=at(1)),
        # A failure, then a new payment on the same reservation 20 hours later.
        payment("py_04", payment_id="pay_b", reservation_id="bkg_2", action="resolution", status="failed",
                created_at=at(0), updated_at=at(1)),
        payment("py_05", payment_id="pay_c", reservation_id="bkg_2", action="resolution", status="succeeded",
                created_at=at(21), updated_at=at(22)),
        # An initiation that never got a payment id.
        payment("py_06", payment_id="", reservation_id="bkg_3", created_at=at(2), updated_at=at(2)),
        # A reservation with no snapshot.
        payment("py_07", payment_id="pay_d", reservation_id="bkg_none", status="succeeded", action="resolution"),
    ])
    snaps = nights_df(spark, [night("bkg_1", 0, "pending", company_id="cmp_a"),
                              night("bkg_2", 0, "approved", company_id="cmp_b"),
                              night("bkg_3", 0, "approved", company_id=None)])
    fact = {r.payment_key: r for r in pm.build_payment_fact(pm.stage_payments(raw), reservation_history(snaps))
            .collect()}
    assert set(fact) == {"pay_a", "pay_b", "pay_c", "unassigned_py_06", "pay_d"}
    assert fact["pay_a"].final_status == "succeeded" and fact["pay_a"].company_id == "cmp_a"
    assert fact["pay_c"].had_failed_attempt_prior_24h and not fact["pay_b"].had_failed_attempt_prior_24h
    assert fact["unassigned_py_06"].is_unresolved and fact["unassigned_py_06"].final_status == "pending"
    assert fact["pay_d"].company_id is None and fact["unassigned_py_06"].company_id is None
    assert fact["pay_a"].initiated_at == at(0) and fact["pay_a"].resolved_at == at(1)


def test_collapse_takes_one_shuffle(spark):
    raw = payments_df(spark, [payment("py_1", payment_id="pay_1")])
    plan = pm.collapse_payments(pm.resolve_payment_key(pm.stage_payments(raw)))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning(payment_key") <= 1
    assert "Join" not in text
    assert plan.where(F.col("payment_key") == "pay_1").count() == 1


def test_final_status_and_start_standalone(spark):
    raw = payments_df(spark, [payment("py_1", payment_id="pay_1", status="pending", created_at=at(1), updated_at=at(1)),
                              payment("py_2", payment_id="pay_1", status="succeeded", created_at=at(0),
                                      updated_at=at(3))])
    keyed = pm.resolve_payment_key(pm.stage_payments(raw))
    assert [r.status for r in pm.final_status(keyed).collect()] == ["succeeded"]
    assert [r.initiated_at for r in pm.payment_start(keyed).collect()] == [at(0)]


def test_payment_attempt_chains(spark):
    rows = [fact_row("a1", "r1", "failed", at(0), at(1)), fact_row("a2", "r1", "failed", at(2), at(3)),
            fact_row("a3", "r1", "succeeded", at(5), at(6)), fact_row("a4", "r1", "failed", at(9), at(9)),
            fact_row("b1", "r2", "failed", at(0), at(1)),
            fact_row("c1", "r3", "succeeded", at(0), at(1)), fact_row("c2", "r3", "failed", at(4), at(5))]
    out = {r.reservation_id: (r.attempts, r.failed_attempts, r.failures_before_first_success, r.hours_to_recover)
           for r in pm.payment_attempt_chains(_fact_rows(spark, rows)).collect()}
    assert out == {"r1": (4, 3, 2, 5.0), "r2": (1, 1, 1, None), "r3": (2, 1, 0, None)}

"""Governed metrics and metric requests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from itinera.operators import metrics as mt
from itinera.schemas import PAYMENT_FACT


def fact(spark):
    t = dt.datetime(2026, 4, 6, 10)
    rows = [
        ("p1", "r1", "c1", "succeeded", "resolution", Decimal("100"), "credit_card", "pay_now", t, t, False, False),
        ("p2", "r1", "c1", "failed", "resolution", Decimal("50"), "credit_card", "pay_now", t, t, False, False),
        ("p3", "r2", "c1", "refunded", "resolution", Decimal("70"), "credit_card", "pay_later",
         t + dt.timedelta(days=7), t, False, True),
        ("p4", "r3", None, "SUCCEEDED", "resolution", Decimal("10"), None, "pay_later", t, t, False, False),
        ("p5", "r3", None, "succeeded", "resolution", None, None, "pay_later", t, t, False, False),
    ]
    return spark.createDataFrame(rows, PAYMENT_FACT)


def test_totals(spark):
    row = mt.query_metrics(fact(spark)).collect()[0]
    assert row.total_revenue == Decimal("100") and row.payment_count == 5 and row.failed_payment_count == 1
    assert row.avg_payment_value == 20.0 and row.failed_payment_rate == 0.2


def test_ratios_are_recomputed_per_group(spark):
    out = {(r.payment_policy, r.week): r for r in mt.query_metrics(fact(spark), by=["payment_policy"], grain="week")
           .collect()}
    assert set(out) == {("pay_now", dt.date(2026, 4, 6)), ("pay_later", dt.date(2026, 4, 6)),
                        ("pay_later", dt.date(2026, 4, 13))}
    assert out[("pay_now", dt.date(2026, 4, 6))].avg_payment_value == 50.0
    assert out[("pay_later", dt.date(2026, 4, 13))].total_revenue is None
    assert out[("pay_later", dt.date(2026, 4, 13))].avg_payment_value is None


def test_filter_and_validation(spark):
    got = mt.query_metrics(fact(spark), ["payment_count"], by=["company_id"],
                           where=F.col("final_status") == "succeeded")
    assert {r.company_id: r.payment_count for r in got.collect()} == {"c1": 1, None: 1}
    with pytest.raises(ValueError):
        mt.query_metrics(fact(spark), ["revenue"])
    with pytest.raises(ValueError):
        mt.query_metrics(fact(spark), by=["traveler_id"])
    with pytest.raises(ValueError):
        mt.query_metrics(fact(spark), grain="hour")


def test_top_companies_and_refunds(spark):
    top = mt.top_companies_by_revenue(fact(spark)).collect()
    assert [(r.revenue_rank, r.company_id, r.payment_count) for r in top] == [(1, "c1", 3)]
    refunds = {r.month: (r.settled_payments, r.refunded_payments, r.refund_rate)
               for r in mt.refund_rate_by_company_month(fact(spark)).where(F.col("company_id") == "c1").collect()}
    assert refunds == {dt.date(2026, 4, 1): (2, 1, 0.5)}

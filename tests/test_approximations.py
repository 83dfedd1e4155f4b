"""Approximate queries against exact answers computed with DuckDB on the same tables."""

from __future__ import annotations

import bisect

import pytest

from itinera.plans import event_jobs
from itinera.plans.event_sql import DEDUPED
from tests.compare import duck_connection


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_travelers_within_five_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r.event_date: r.approx_travelers for r in event_jobs.approx_daily_travelers(spark, tables).collect()}
    exact = dict(duck_connection(tables).execute(
        "SELECT CAST(timezone('UTC', occurred_at) AS DATE), count(DISTINCT subject_user_id) FROM bi_events "
        "WHERE occurred_at IS NOT NULL AND subject_user_id IS NOT NULL AND environment = 'prod' GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_receive_lag_quantiles_within_rank_error(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r.source_service: r for r in event_jobs.approx_receive_lag_quantiles(spark, tables).collect()}
    lags = duck_connection(tables).execute(f"""
        WITH {DEDUPED}
        SELECT source_service, list((epoch_us(received_at) - epoch_us(occurred_at)) / 1000000.0)
        FROM deduped WHERE occurred_at IS NOT NULL AND received_at IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {s for s, _ in lags}
    for service, values in lags:
        values = sorted(values)
        n = len(values)
        row = got[service]
        assert row.events == n
        for q, value in ((0.5, row.p50_seconds), (0.95, row.p95_seconds), (0.99, row.p99_seconds)):
            lo = bisect.bisect_left(values, value - 1e-6) + 1
            hi = bisect.bisect_right(values, value + 1e-6)
            target = q * n
            assert lo <= hi and (lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1), (service, q, value)

"""Snapshot history (SCD-2), gaps, disappearances and as-of lookups on hand-built nights."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from itinera.operators import history as hs
from itinera.operators.quality import check_one_current
from tests.rows import night, nights_df

D0 = dt.date(2026, 4, 1)


def day(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n)


def test_scd2_intervals(spark):
    rows = [night("r1", 0, None), night("r1", 1, "pending"), night("r1", 2, "pending", amount_usd=900.0),
            night("r1", 4, "approved"), night("r1", 5, "pending"), night("r1", 6, "pending"),
            night("r2", 3, "Approved")]
    hist = {(r.reservation_id, r.valid_from): r for r in hs.reservation_history(nights_df(spark, rows)).collect()}
    assert sorted(hist) == [("r1", day(1)), ("r1", day(4)), ("r1", day(5)), ("r2", day(3))]
    first = hist[("r1", day(1))]
    assert (first.previous_status, first.new_status, first.valid_to, first.is_current) == (None, "pending", day(4),
                                                                                           False)
    assert str(first.amount_usd) == "500.000000000"
    assert hist[("r1", day(5))].is_current and hist[("r1", day(5))].previous_status == "approved"
    assert hist[("r2", day(3))].new_status == "Approved" and hist[("r2", day(3))].is_current


def test_history_has_one_current_interval(spark):
    rows = [night(f"r{i}", d, s) for i in range(5) for d, s in enumerate(["pending", "approved", "completed"])]
    assert check_one_current(hs.reservation_history(nights_df(spark, rows))).count() == 0


def test_snapshot_gaps_count_repeated_nights_once(spark):
    rows = [night("r1", 0, "pending"), night("r1", 0, "pending"), night("r1", 3, "pending"), night("r1", 4, "x"),
            night("r2", 7, "pending")]
    gaps = hs.snapshot_gaps(nights_df(spark, rows)).collect()
    assert [(g.reservation_id, g.gap_after, g.gap_before, g.missing_nights) for g in gaps] == [
        ("r1", day(0), day(3), 2)]


def test_disappearances(spark):
    rows = [night("r1", 0, "pending"), night("r1", 5, "completed"), night("r2", 2, "approved"),
            night("r3", 9, "pending"), night("r4", 1, None)]
    out = {r.reservation_id: r for r in hs.disappearances(nights_df(spark, rows)).collect()}
    assert set(out) == {"r1", "r2", "r4"}
    assert out["r1"].nights_absent == 4 and out["r1"].ended_in_terminal
    assert not out["r2"].ended_in_terminal and out["r4"].last_status is None and not out["r4"].ended_in_terminal


def test_status_as_of_and_time_in_status(spark):
    rows = [night("r1", 0, "pending"), night("r1", 3, "approved"), night("r1", 10, "completed"),
            night("r2", 20, "pending")]
    hist = hs.reservation_history(nights_df(spark, rows))
    as_of = {r.reservation_id: r.status for r in hs.status_as_of(hist, day(5)).collect()}
    assert as_of == {"r1": "approved"}
    stays = {r.new_status: (r.intervals, r.closed_intervals, r.avg_observed_days, r.max_observed_days)
             for r in hs.time_in_status_history(hist).collect()}
    assert stays == {"pending": (2, 1, 3.0, 3), "approved": (1, 1, 7.0, 7), "completed": (1, 0, None, None)}


def test_cancellation_rate_weekly(spark):
    rows = [night("r1", 0, "pending"), night("r1", 2, "cancelled"), night("r2", 1, "pending"),
            night("r3", 8, "cancelled")]
    out = {r.week: (r.reservations, r.cancelled_reservations, r.cancellation_rate)
           for r in hs.cancellation_rate_weekly(hs.reservation_history(nights_df(spark, rows))).collect()}
    assert out == {dt.date(2026, 3, 30): (2, 1, 0.5), dt.date(2026, 4, 6): (1, 1, 1.0)}



@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 20),
                          st.sampled_from(["pending", "approved", "cancelled", None])), min_size=1, max_size=40))
def test_intervals_never_overlap(spark, items):
    rows = [night(f"r{r}", d, s) for r, d, s in items]
    hist = hs.reservation_history(nights_df(spark, rows)).collect()
    by_res = {}
    for h in hist:
        by_res.setdefault(h.reservation_id, []).append(h)
    for intervals in by_res.values():
        intervals.sort(key=lambda h: (h.valid_from, h.valid_to is None, h.valid_to))
        assert sum(1 for h in intervals if h.is_current) == 1
        for a, b in zip(intervals, intervals[1:]):
            assert a.valid_to == b.valid_from and a.valid_from <= b.valid_from
        assert all(h.new_status is not None or h.previous_status is not None for h in intervals)

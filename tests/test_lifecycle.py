"""The status census, the booking fact, feed against log, money on three books, and nightly runs of the event log."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from itinera.operators import lifecycle as lc
from itinera.operators.events import current_state
from itinera.schemas import PAYMENT_FACT
from tests.rows import at, event, events_df, night, nights_df

AT = dt.datetime(2026, 5, 31, tzinfo=dt.timezone.utc)
APRIL = dt.date(2026, 4, 1)


def payments_of(spark, rows: list[dict]):
    names = PAYMENT_FACT.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], PAYMENT_FACT)


def test_census_counts_every_day_without_a_row_for_each(spark):
    # b1 changes twice on the first day; nothing happens on the second and third; b2 returns to an earlier status.
    rows = [event("a", entity_id="b1", new_status="initialized"), event("b", entity_id="b1", new_status="requested",
                                                                        occurred_at=at(1)),
            event("c", entity_id="b2", new_status="requested"), event("d", entity_id="b2", new_status="approved",
                                                                      occurred_at=at(72)),
            event("e", entity_id="b2", new_status="requested", occurred_at=at(96))]
    got = {(r.day, r.status): r.entities for r in lc.daily_status_census(events_df(spark, rows)).collect()}
    days = [APRIL + dt.timedelta(days=k) for k in range(5)]
    assert got == {**{(d, "requested"): 2 for d in days}, (days[3], "requested"): 1, (days[3], "approved"): 1}


def test_census_adds_up_to_the_entities_and_ends_at_the_current_state(spark, data_root):
    events = spark.read.parquet(f"{data_root}/sf0.001/bi_events.parquet")
    census = lc.daily_status_census(events).collect()
    last = max(r.day for r in census)
    now = Counter((r.entity_type, r.current_status) for r in current_state(events).collect())
    assert {(r.entity_type, r.status): r.entities for r in census if r.day == last} == now
    totals = Counter()
    for r in census:
        totals[r.day, r.entity_type] += r.entities
    for kind in {r.entity_type for r in census}:
        by_day = [n for (_, k), n in sorted(totals.items()) if k == kind]
        assert by_day == sorted(by_day)


def test_feed_and_log_agree_as_by_pairing_them_also_on_a_busy_reservation(spark):
    pick = random.Random(4)
    feed = [{"payment_key": f"p{k}", "reservation_id": pick.choice(["r1"] * 8 + ["r2", None]),
             "final_status": pick.choice(["pending", "succeeded", "failed", None]),
             "initiated_at": pick.choice([None, *[at(pick.randrange(60))] * 9])} for k in range(80)]
    log = [event(f"e{k}", entity_type="payment", entity_id=f"pay{k % 9}", occurred_at=at(pick.randrange(60)),
                 new_status=pick.choice(["initiated", "processing", "succeeded", "failed"]),
                 sequence_number=pick.choice([None, 1, 2]),
                 payload=f'{{"reservation_id": "r{1 + k % 9 // 7}"}}' if k % 4 else None) for k in range(150)]
    got = {r.payment_key: r for r in lc.feed_log_agreement(payments_of(spark, feed), events_df(spark, log),
                                                           slice_width=7_200_000_000).collect()}
    owner = {f"pay{k}": f"r{1 + k // 7}" for k in range(9)}
    assert len(got) == len(feed)
    for p in feed:
        start, key = p["initiated_at"], p["reservation_id"]
        later = [q["initiated_at"] for q in feed if start and q["initiated_at"] and key and q["reservation_id"] == key
                 and q["initiated_at"] > start]
        own = [(e["occurred_at"], e["sequence_number"] or 0, e["event_id"], e["new_status"]) for e in log
               if start and owner[e["entity_id"]] == key and start <= e["occurred_at"] < min(later, default=at(999))]
        status = max(own)[3] if own else None
        is_open = p["final_status"] == "pending", status in ("initiated", "processing")
        expected = ("missing_in_log" if not own else "agree" if all(is_open) or status == p["final_status"] else
                    "feed_unresolved" if is_open[0] else "log_unresolved" if is_open[1] else "status_differs")
        assert (got[p["payment_key"]].log_status, got[p["payment_key"]].outcome) == (status, expected)


def test_booking_fact_takes_details_from_the_first_start(spark):
    rows = [event("a", entity_id="b1", new_status="initialized", subject_user_id="u1", occurred_at=at(2),
                  payload='{"hotel_id": "h1", "total_usd": "12.50", "payment_policy": 7}'),
            event("b", entity_id="b1", new_status="initialized", subject_user_id="u2", occurred_at=at(3), payload="{"),
            event("c", entity_id="b1", new_status="approved", occurred_at=at(1)),
            event("d", entity_id="b2", new_status="cancelled")]
    history = nights_df(spark, [night("b1", 0, "pending", company_id=None), night("b1", 1, "approved")])
    paid = payments_of(spark, [{"payment_key": k, "reservation_id": "b1", "final_status": s, "amount_usd": Decimal(9)}
                               for k, s in enumerate(["succeeded", "succeeded", "failed"])])
    got = {r.reservation_id: r for r in lc.booking_fact(events_df(spark, rows), history, paid).collect()}
    one, two = got["b1"], got["b2"]
    assert (one.traveler_id, one.company_id, one.hotel_id, one.payment_policy, one.booked_usd) == \
        ("u1", "cmp_1", "h1", None, Decimal("12.5"))
    assert (one.initialized_at, one.approved_at, one.current_status, one.payments, one.revenue) == \
        (at(2), at(1), "initialized", 3, 18)
    assert (two.traveler_id, two.cancelled_at, two.payments, two.revenue) == (None, at(0), 0, None)


def test_charges_count_from_when_they_landed(spark):
    def charge(name, amount, loaded, **fields):
        return event(name, event_name="payment_charged", payload=f'{{"amount_usd": {amount}}}', loaded_at=loaded, **fields)

    rows = [charge("a", 10, at(1)), charge("a", 10, at(99), received_at=at(98)), charge("b", 5, at(12)), charge("c", 1, None),
            charge("d", 2, at(36)), charge("e", '"x"', at(2))]
    (r,) = lc.charge_restatements(events_df(spark, rows)).collect()
    assert (r.charges, r.charged_usd, r.usd_at_close, r.usd_after_1_day, r.usd_after_3_days, r.last_landed_at) == \
        (5, 18, 10, 15, 17, at(36))

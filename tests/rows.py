"""Builders for small hand-made input rows; every id and value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from itinera.schemas import BI_EVENTS, RAW_PAYMENTS, RAW_RESERVATIONS

T0 = dt.datetime(2026, 4, 1, 12, 0, 0)


def at(hours: float = 0.0, seconds: float = 0.0) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours, seconds=seconds)


def event(event_id: str, **fields) -> dict:
    row = {c: None for c in BI_EVENTS.fieldNames()}
    row.update(event_id=event_id, event_domain="booking", event_name="booking_requested", entity_type="booking",
               entity_id="bkg_1", environment="prod", occurred_at=T0, received_at=T0, loaded_at=T0,
               source_service="booking-svc", schema_version=1)
    row.update(fields)
    return row


def events_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in BI_EVENTS.fieldNames()) for r in rows], BI_EVENTS)


def payment(row_id: str, **fields) -> dict:
    row = {c: None for c in RAW_PAYMENTS.fieldNames()}
    row.update(id=row_id, payment_id=None, reservation_id="bkg_1", action="initiation", status="pending",
               amount_usd=100.0, payment_method="credit_card", payment_policy="pay_now", created_at=T0, updated_at=T0)
    row.update(fields)
    return row


def payments_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in RAW_PAYMENTS.fieldNames()) for r in rows], RAW_PAYMENTS)


def night(reservation_id: str, day: int, status: str | None, **fields) -> dict:
    row = {"reservation_id": reservation_id, "status": status, "company_id": "cmp_1", "traveler_id": "usr_1",
           "amount_usd": 500.0, "snapshot_date": dt.date(2026, 4, 1) + dt.timedelta(days=day)}
    row.update(fields)
    return row


def nights_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in RAW_RESERVATIONS.fieldNames()) for r in rows],
                                 RAW_RESERVATIONS)

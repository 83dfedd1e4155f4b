"""Each data-quality check passes on clean rows and catches a planted fault."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from itinera.operators import quality as dq
from tests.rows import at, event, events_df


def test_row_checks_on_planted_faults(spark):
    df = spark.createDataFrame([("a", "x", 1.0, "initiation", None), ("a", None, -2.0, "callback", None),
                                ("b", "y", None, None, None), (None, "z", 0.0, "refund", "p")],
                               "id string, res string, amount double, action string, payment_id string")
    assert {r.id: r.occurrences for r in dq.check_unique(df, "id").collect()} == {"a": 2}
    assert dq.check_not_null(df, "res").count() == 1
    assert [r.amount for r in dq.check_range(df, "amount", lo=0).collect()] == [-2.0]
    assert {r.action for r in dq.check_accepted_values(df, "action", ["initiation", "callback"]).collect()} == {
        "refund"}
    assert [r.id for r in dq.payment_id_unassigned(df.withColumnRenamed("id", "payment_event_id")
                                                      .withColumnRenamed("payment_event_id", "id")).collect()] == ["a"]
    assert dq.check_unique_combination(df.select(F.lit(None).cast("string").alias("k"), "id"), ["k", "id"]).count() == 1


def test_relationship_and_envelope(spark):
    child = spark.createDataFrame([("c1", "r1"), ("c2", "r9"), ("c3", None)], "id string, rid string")
    parent = spark.createDataFrame([("r1",)], "rid string")
    assert [r.id for r in dq.check_relationship(child, "rid", parent, "rid").collect()] == ["c2"]
    rows = [event("e1"), event("e2", event_name=None, occurred_at=None), event(None, entity_id="")]
    out = {r.event_id: r.missing_fields for r in dq.check_envelope(events_df(spark, rows)).collect()}
    assert out == {"e2": ["event_name", "occurred_at"], None: ["event_id"]}


def test_illegal_transitions(spark):
    matrix = spark.createDataFrame([("booking", "initialized", "requested")],
                                   "entity_type string, previous_status string, new_status string")
    rows = [event("t1", previous_status="initialized", new_status="requested"),
            event("t2", previous_status="requested", new_status="completed", occurred_at=at(1)),
            event("t3", previous_status=None, new_status="initialized", occurred_at=at(2)),
            event("t4", entity_type="hotel", previous_status="initialized", new_status="requested")]
    assert sorted(r.event_id for r in dq.illegal_transitions(events_df(spark, rows), matrix).collect()) == ["t2", "t4"]


def test_payload_contract_problems(spark):
    contracts = spark.createDataFrame([
        ("booking_requested", 1, "$.approval_required", "boolean", True),
        ("booking_requested", 1, "$.approver_group", "string", False),
        ("booking_requested", 1, "$.n", "integer", False),
        ("booking_requested", 1, "$.d", "date", False),
    ], "event_name string, schema_version bigint, field_path string, field_type string, is_required boolean")
    rows = [event("ok", payload='{"approval_required": true, "n": 12.0, "d": "2026-04-01", "extra": 1}'),
            event("miss", payload='{"approver_group": "eu"}'),
            event("bad", payload='{"approval_required": "true", "n": 1.5, "d": "01/04/2026"}'),
            event("nul", payload='{"approval_required": null}'),
            event("inv", payload='{"approval_required": tr'),
            event("arr", payload='[1]'),
            event("unk", schema_version=2, payload='{}')]
    out = sorted((r.event_id, r.field_path, r.problem)
                 for r in dq.check_payload_contract(events_df(spark, rows), contracts).collect())
    assert out == sorted([("miss", "$.approval_required", "missing"), ("bad", "$.approval_required", "wrong_type"),
                          ("bad", "$.n", "wrong_type"), ("bad", "$.d", "wrong_type"),
                          ("nul", "$.approval_required", "missing"), ("inv", None, "invalid_payload"),
                          ("arr", None, "invalid_payload"), ("unk", None, "unknown_contract")])


def test_freshness_uses_explicit_as_of(spark):
    feed = spark.createDataFrame([(dt.datetime(2026, 5, 30, 6, 0),), (None,)], "ts timestamp")
    as_of = dt.datetime(2026, 5, 31, tzinfo=dt.timezone.utc)
    out = dq.check_freshness({"f": (feed, "ts")}, as_of, dt.timedelta(hours=12), dt.timedelta(hours=24)).collect()[0]
    assert (out.age_hours, out.status) == (18.0, "warn")


def test_report_outcomes(spark):
    df = spark.createDataFrame([("a", None), ("a", "x")], "id string, v string")
    tests = [dq.unique_test("u", "t", "id"), dq.not_null_test("n", "t", "v", severity=dq.WARN),
             dq.not_null_test("n2", "t", "id")]
    rows = {r.test_name: (r.violations, r.outcome) for r in dq.data_test_report({"t": df}, tests).collect()}
    assert rows == {"u": (1, "error"), "n": (1, "warn"), "n2": (0, "pass")}
    assert dq.report_failed([{"outcome": "warn"}]) is False
    assert dq.report_failed([{"outcome": "warn"}, {"outcome": "error"}]) is True


def test_unregistered_payload_fields(spark):
    contracts = spark.createDataFrame([("booking_requested", 1, "$.filters.stars", "integer", False)],
                                      "event_name string, schema_version bigint, field_path string, field_type string, "
                                      "is_required boolean")
    rows = [event("u1", payload='{"filters": {"stars": 1}, "new_field": 1, "other": null}'),
            event("u2", payload='{"new_field": 2}', occurred_at=at(-1)),
            event("u3", schema_version=9, payload='{"new_field": 3}'),
            event("u4", payload='{"new_field": 4')]
    out = {(r.field_name, r.deliveries, r.first_seen)
           for r in dq.unregistered_payload_fields(events_df(spark, rows), contracts).collect()}
    assert out == {("new_field", 2, at(-1)), ("other", 1, at(0))}

"""Table sources and sinks: incremental staging, upserts, the event log, scans, captures, CSV and exports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from itinera.operators.payments import stage_payments
from itinera.schemas import RAW_PAYMENTS
from itinera.sources.export import export_raw, partition_counts
from itinera.sources.snapshots import capture_snapshot, read_snapshots
from itinera.sources.tables import read_table, read_typed_csv
from tests.rows import at, event, night, nights_df


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


STAGED_KEY = ("payment_event_id", "status", "updated_at")


def test_capture_is_rerunnable(spark, scratch):
    path = f"{scratch}/snapshots"
    nights_df(spark, [night("r1", 0, "pending")]).write.partitionBy("snapshot_date").parquet(path)
    tonight = nights_df(spark, [night("r1", 1, "approved"), night("r2", 1, "pending")]).drop("snapshot_date")
    capture_snapshot(tonight, path, dt.date(2026, 4, 2))
    capture_snapshot(tonight, path, dt.date(2026, 4, 2))
    got = rows_of(read_snapshots(spark, path), "reservation_id", "snapshot_date", "status")
    assert got == [("r1", dt.date(2026, 4, 1), "pending"), ("r1", dt.date(2026, 4, 2), "approved"),
                   ("r2", dt.date(2026, 4, 2), "pending")]


def test_typed_csv_round_trip_and_failfast(spark, scratch):
    with open(f"{scratch}/good.csv", "w") as fh:
        fh.write("id,payment_id,reservation_id,action,status,amount_usd,payment_method,payment_policy,created_at,"
                 "updated_at\n"
                 'py_1,"",bkg_1,initiation,pending,NaN,credit_card,pay_now,2026-04-01T12:00:00.000000Z,'
                 "2026-04-01T12:00:00.000001Z\n"
                 'py_2,pay_2,"bkg,2",callback,"a ""quoted""\nstatus",12.5,,pay_later,2026-04-01T12:00:00.000000Z,\n')
    df = read_typed_csv(spark, f"{scratch}/good.csv", RAW_PAYMENTS).collect()
    assert df[0].amount_usd != df[0].amount_usd and df[0].payment_id in (None, "")
    assert df[1].reservation_id == "bkg,2" and df[1].status == 'a "quoted"\nstatus' and df[1].updated_at is None
    assert df[0].updated_at == dt.datetime(2026, 4, 1, 12, 0, 0, 1)
    with open(f"{scratch}/bad.csv", "w") as fh:
        fh.write("id,payment_id,reservation_id,action,status,amount_usd,payment_method,payment_policy,created_at,"
                 "updated_at\npy_1,,bkg_1,initiation,pending,twelve,credit_card,pay_now,,\n")
    bad = read_typed_csv(spark, f"{scratch}/bad.csv", RAW_PAYMENTS)
    for read in (bad.collect, bad.count, bad.select("id").collect):
        with pytest.raises(Exception, match="MALFORMED"):
            read()


def test_export_keeps_every_row(spark, scratch, data_root):
    events = read_table(spark, f"{data_root}/odd", "bi_events")
    export_raw(events, f"{scratch}/bi_events", F.to_date("occurred_at"))
    counts = partition_counts(spark, f"{scratch}/bi_events", "bi_events")
    assert counts.agg(F.sum("row_count")).first()[0] == events.count()
    assert counts.where(F.col("partition_date").isNull()).count() == 1


def test_materialize_view_and_table(spark, scratch):
    from itinera.sources.tables import materialize

    df = spark.createDataFrame([(1,)], "x int")
    assert materialize(df, "itinera_test_view").collect()[0].x == 1
    assert materialize(df, "t", "table", f"{scratch}/t").collect()[0].x == 1
    with pytest.raises(ValueError):
        materialize(df, "t", "index")

"""Streams over files landing in two waves match the batch operators, across a restart from the checkpoint."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from itinera.operators.events import current_state
from itinera.operators.payments import stage_payments
from itinera.sources.tables import read_table
from itinera.streaming.dedup import start_dedup
from itinera.streaming.sources import event_stream
from itinera.streaming import state
from itinera.streaming.state import compact_changes, read_current_state, start_current_state


def land_in_waves(table, landing, start):
    for wave in table.randomSplit([0.5, 0.5], 11):
        wave.repartition(3).write.mode("append").parquet(landing)
        start().awaitTermination()


def multiset(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def test_stream_dedup_emits_each_event_once(spark, scratch, data_root):
    events = read_table(spark, f"{data_root}/odd", "bi_events")
    landing, out, ckpt = (f"{scratch}/{n}" for n in ("landing", "out", "ckpt"))
    land_in_waves(events, landing, lambda: start_dedup(event_stream(spark, landing, 1), out, ckpt))
    got = spark.read.parquet(out)
    ids = events.where(F.col("occurred_at").isNotNull()).select("event_id").distinct()
    assert got.count() == got.select("event_id").distinct().count() == ids.count()


def test_stream_state_matches_batch(spark, scratch, data_root):
    # The odd table reuses event ids across unrelated events; batch state keeps one delivery per id
    # table-wide, which a stream cannot know in advance, so equality is checked where ids are not reused.
    events = read_table(spark, f"{data_root}/sf0.001", "bi_events")
    landing, changes, ckpt = (f"{scratch}/{n}" for n in ("landing", "changes", "ckpt"))
    land_in_waves(events, landing, lambda: start_current_state(event_stream(spark, landing, 1), changes, ckpt))
    cols = ["entity_type", "entity_id", "status_since"]
    assert multiset(read_current_state(spark, changes), cols) == multiset(current_state(events), cols)


def test_merged_changes_give_the_same_state_and_are_not_read_again(spark, scratch, data_root, monkeypatch):
    events = read_table(spark, f"{data_root}/sf0.001", "bi_events")
    landing, changes, ckpt = (f"{scratch}/{n}" for n in ("landing", "changes", "ckpt"))
    land_in_waves(events, landing, lambda: start_current_state(event_stream(spark, landing, 1), changes, ckpt,
                                                               compact_every=4))
    cols = ["entity_type", "entity_id", "status_since"]
    expected = multiset(current_state(events), cols)

    def batches_read():
        later = state._later_changes(spark, changes, state._current_version(spark, changes))
        assert "PartitionFilters: []" not in later._jdf.queryExecution().executedPlan().toString()
        return {r.state_batch for r in later.select("state_batch").distinct().collect()}

    assert batches_read() == {f"state-{k:012d}" for k in (4, 5)}
    assert multiset(read_current_state(spark, changes), cols) == expected
    # A run that ends before it has named its snapshot changes nothing.
    with monkeypatch.context() as stopped:
        stopped.setattr(state, "_VERSION", "not a schema")
        stopped.setattr(state, "_current_version", lambda *_: None)
        with pytest.raises(Exception, match="(?i)syntax|parse"):
            compact_changes(spark, changes)
    assert len(batches_read()) == 2 and multiset(read_current_state(spark, changes), cols) == expected
    for _ in range(2):
        compact_changes(spark, changes)
        assert not batches_read() and multiset(read_current_state(spark, changes), cols) == expected

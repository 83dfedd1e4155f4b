"""The generic cores: neighbours, numbering and last-before agree with brute force."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import Window
from pyspark.sql import functions as F

from itinera.operators.core import last_before, neighbour_value, number_in_order

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 6),
                          st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=60)


def frame(spark, items):
    rows = [(k, t, i, v) for i, (k, t, v) in enumerate(items)]
    return spark.createDataFrame(rows, "k string, t int, i int, v int").repartition(3), rows


def expected(rows):
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    prev, nxt, number, last = {}, {}, {}, {}
    for group in by_key.values():
        seen = None
        for pos, r in enumerate(group):
            prev[r[2]] = group[pos - 1][3] if pos else None
            nxt[r[2]] = group[pos + 1][3] if pos + 1 < len(group) else None
            number[r[2]] = pos + 1
            last[r[2]] = seen
            if r[3] is not None:
                seen = r[3]
    return prev, nxt, number, last


@settings(max_examples=12, deadline=None)
@given(ROWS, st.sampled_from([1, 3, 1000]))
def test_cores_match_brute_force(spark, items, width):
    df, rows = frame(spark, items)
    prev, nxt, number, last = expected(rows)
    order = ["t", "i"]
    got_prev = {r.i: r.p for r in neighbour_value(df, ["k"], order, "v", "p", "previous", width).collect()}
    got_next = {r.i: r.n for r in neighbour_value(df, ["k"], order, "v", "n", "next", width).collect()}
    got_num = {r.i: r.no for r in number_in_order(df, ["k"], order, "no", width).collect()}
    got_last = {r.i: r.lb for r in last_before(df, ["k"], order, "v", "lb", width).collect()}
    assert got_prev == prev and got_next == nxt and got_num == number and got_last == last


def test_a_key_with_most_rows_matches_plain_windows(spark):
    rows = spark.range(500_000).select(
        F.when(F.col("id") % 5 < 4, 0).otherwise(F.col("id") % 1000).alias("k"), F.col("id").alias("i"),
        F.timestamp_micros(F.pmod(F.xxhash64("id"), F.lit(40)) * 21_600_000_000).alias("t"),
        F.when(F.col("id") % 3 == 0, F.col("id")).alias("v"))
    w = Window.partitionBy("k").orderBy("t", "i")
    plain = rows.select("i", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"),
                        F.row_number().over(w).alias("no"),
                        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("lb"))
    order = ["t", "i"]
    split = neighbour_value(neighbour_value(rows, ["k"], order, "v", "p"), ["k"], order, "v", "n", "next")
    split = last_before(number_in_order(split, ["k"], order, "no"), ["k"], order, "v", "lb").select(plain.columns)
    assert split.exceptAll(plain).count() == 0 and split.count() == 500_000

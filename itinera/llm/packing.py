"""Packing documents into as few training sequences as possible, by bin completion.

Lengths are whole numbers up to the capacity, so a histogram of at most
``capacity`` counts says all there is to know about the packing, however many
documents there are. A branch-and-bound search over that histogram fills one
kind of sequence after another around the longest remaining length; each
kind is used as often as its lengths last. Spark then deals the pieces to the
places of the plan.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itinera.llm.staging import staged
from itinera.llm.tokens import token_pieces
from itinera.sources.tables import read_table

CAPACITY = 2048
# Search effort: partial packings expanded, partial fillings tried for each, and fillings kept for each.
MAX_STATES = 2500
MAX_TRIES = 200
BRANCHES = 3
PLAN = "length long, __first long, __last long, __copies long, __sequence long, __place long"

Filling = tuple[int, ...]


def _maximal(lengths: list[int], counts: dict[int, int], room: int) -> Iterator[Filling]:
    """Fillings of ``room``, larger lengths first, to which no remaining length can be added."""
    stack: list[tuple[int, int, Filling]] = [(0, room, ())]
    while stack:
        at, left, chosen = stack.pop()
        while at < len(lengths) and (lengths[at] > left or chosen.count(lengths[at]) >= counts[lengths[at]]):
            at += 1
        if at == len(lengths):
            yield chosen
            continue
        stack.append((at + 1, left, chosen))
        stack.append((at, left - lengths[at], (*chosen, lengths[at])))


def fillings(counts: dict[int, int], room: int) -> list[Filling]:
    """The undominated ways to fill ``room`` with the least waste, best first; the best fit is the incumbent.

    A filling is dominated when one of its lengths could give way to a larger
    one that still fits, or when another wastes no more with fewer documents.
    """
    lengths = sorted((x for x, n in counts.items() if n and x <= room), reverse=True)
    if not lengths:
        return [()]
    found: list[tuple[int, int, Filling]] = []
    for tried, filling in enumerate(_maximal(lengths, counts, room)):
        waste = room - sum(filling)
        found.append((waste, len(filling), filling))
        if waste == 0 or tried >= MAX_TRIES:
            break
    kept: list[Filling] = []
    for waste, _, filling in heapq.nsmallest(4 * BRANCHES, found):
        larger = any(y <= x + waste for x in set(filling) for y in lengths if y > x and filling.count(y) < counts[y])
        if not larger or not kept:
            kept.append(filling)
    return kept[:BRANCHES]


def plan_packing(histogram: dict[int, int], capacity: int) -> list[tuple[int, Filling]]:
    """Kinds of sequences as (how many, lengths) that together use up the histogram.

    Depth-first: the first way down takes the best filling each time. The search
    then goes back over the choices made last and drops every partial packing
    whose waste already rules out a packing with fewer sequences. It ends at the
    lower bound (tokens divided by capacity) or when its effort is spent.
    """
    total = sum(x * n for x, n in histogram.items())
    bound = -(-total // capacity)
    best, best_bins = None, float("inf")
    # A state: remaining counts, waste so far, sequences so far, and the plan as a linked list.
    stack = [({x: n for x, n in histogram.items() if n}, 0, 0, None)]
    expanded = 0
    while stack and best_bins > bound and (best is None or expanded < MAX_STATES):
        counts, waste, bins, plan = stack.pop()
        if waste > (best_bins - 1) * capacity - total:
            continue
        if not counts:
            best, best_bins = plan, bins
            continue
        expanded += 1
        largest = max(counts)
        rest = {**counts, largest: counts[largest] - 1}
        branches = []
        for filling in fillings(rest, capacity - largest):
            kind = (largest, *filling)
            times = min(counts[x] // kind.count(x) for x in set(kind))
            left = {x: n for x, n in ((x, n - times * kind.count(x)) for x, n in counts.items()) if n}
            branches.append((left, waste + times * (capacity - sum(kind)), bins + times, ((times, kind), plan)))
        stack.extend(reversed(branches))
    out = []
    while best:
        kind, best = best
        out.append(kind)
    return out[::-1]


def _places(plan: list[tuple[int, Filling]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each kind of sequence and length: which pieces of that length it takes, and where they go."""
    rows, used, sequence = [], {}, 0
    for times, kind in plan:
        place = 0
        for length in sorted(set(kind), reverse=True):
            copies = kind.count(length)
            first = used.get(length, 0)
            used[length] = first + times * copies
            rows.append((length, first, used[length], copies, sequence, place))
            place += copies * length
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``; other columns stay.

    ``pieces`` is read twice, so it should be a stored table. Pieces of one
    length are numbered in many small groups whose sizes are then added up, so a
    length that a third of all documents share is no task's burden.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # At most a few rows for each length up to the capacity, whatever the input.
    places = F.broadcast(spark.createDataFrame(_places(plan_packing(histogram, capacity)), PLAN))

    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in pieces.columns if c != "length"]
    dealt = pieces.withColumn("__group", F.pmod(F.xxhash64(*others), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (dealt.groupBy("length", "__group").agg(F.count(F.lit(1)).alias("__size"))
             .select("length", "__group", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__before")))
    within = Window.partitionBy("length", "__group").orderBy(*others)
    numbered = (dealt.withColumn("__number", F.row_number().over(within) - 1).join(sizes, ["length", "__group"])
                .withColumn("__number", F.col("__number") + F.col("__before")))
    return (numbered.join(places, "length").where("__number >= __first AND __number < __last")
            .select(*[c for c in pieces.columns if c not in ("sequence_id", "offset")],
                    F.expr("__sequence + (__number - __first) DIV __copies").alias("sequence_id"),
                    F.expr("__place + (__number - __first) % __copies * length").alias("offset")))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents, cut the long ones and pack all pieces; an empty table gives an empty result."""
    return pack(staged(token_pieces(docs, capacity, tokenizer_dir), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in sequences of 2048 tokens: where each of its pieces lies."""
    return pack_documents(read_table(spark, tables_dir, "documents"))

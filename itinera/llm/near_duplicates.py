"""Near-duplicate documents by MinHash and an LSH forest.

Documents are compared by their sets of word shingles. Copies with the same set
are first folded into one representative. Each representative gets 64 minimum
hashes; every tree of the forest sorts them by its own sequence of these hashes,
so that similar documents come to lie next to each other. In each sorted order,
a region of documents that agree on a few leading hashes is compared within
itself. A crowded region is first split by further hashes, which joins near
copies but can part other pairs, as documents that share a long passage agree on
many hashes without being alike. So the documents of crowded regions are also
joined exactly: blocks of similar documents that share shingles rare among them
are compared as a whole. All links are confirmed on full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.llm.components import connected_components
from itinera.llm.staging import staged
from itinera.llm.words import WordHasher, mix
from itinera.sources.tables import read_table

HASHES = 64
TREES = 12
# Hashes in a tree's key, and how many must agree at least: with 3 of them and 12 trees, a pair of
# similarity 0.8 shares no region with probability 0.0002.
DEPTH = 8
MIN_DEPTH = 3
# Regions with more documents are split by the next hash of the key.
REGION = 32
# Direct pairs from this many trees are confirmed first; of the others, only those not yet in one component remain.
FIRST_TREES = 2
# A pair is a candidate when its estimated similarity is no lower than the threshold by more than this,
# four standard deviations of the estimate; it counts as sure when higher by half as much.
MARGIN = 0.2
# Counters for how common a shingle is in crowded regions. They only order shingles, so sharing one does no harm.
COUNTERS = 1 << 20
# Shingles in a block of similar documents of crowded regions: 1 MB. Two blocks are compared by so many shingles at a time.
BLOCK = 1 << 17
COLUMNS = 1 << 12
# Size of the filter of candidate documents that every task holds: 8 MB. Its bits are stored in maps of 2^15.
FILTER_BITS = 1 << 26
MAP_BITS = 1 << 15

_SEEDS = np.random.default_rng(7).integers(0, 1 << 63, (2, HASHES), dtype=np.uint64)
_SEEDS[1] |= np.uint64(1)


def minimum_hashes(shingles: np.ndarray) -> bytes:
    """A byte of each of the ``HASHES`` minima over a non-empty set, then a second byte of each."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 4096):
        part = shingles[k:k + 4096, None]
        np.minimum(least, ((part ^ _SEEDS[0]) * _SEEDS[1]).min(axis=0), out=least)
    return mix(least).astype("<u2").view(np.uint8).reshape(HASHES, 2).T.tobytes()


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per row: doc_id, n_shingles, a 128-bit key of the set and its minimum hashes (NULL for an empty set)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = hasher.shingles(text, width)
                key = hashlib.blake2b(found, digest_size=16).digest() if len(found) else None
                rows.append((doc_id, len(found), key, minimum_hashes(found) if len(found) else None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "hashes"])

    return (docs.select("doc_id", "text")
            .mapInPandas(sign, f"doc_id {kind}, n_shingles long, set_key binary, hashes binary"))


def _tree_key(tree: int) -> Column:
    """The hashes a tree sorts by; the leading ones of the trees differ."""
    order = [(MIN_DEPTH * tree + k) % HASHES for k in range(MIN_DEPTH)]
    order += [(MIN_DEPTH * TREES + 5 * tree + k) % HASHES for k in range(DEPTH - MIN_DEPTH)]
    return F.concat(*[F.substring("hashes", p + 1, 1) for k in order for p in (k, HASHES + k)])


def _regions(keys: np.ndarray) -> Iterator[tuple[int, int, bool]]:
    """Slices of sorted keys to compare within, and whether each is part of a crowded region.

    Equal leading hashes make a region; a crowded one is split by further hashes.
    """
    todo = [(0, len(keys), 0)]
    while todo:
        a, b, depth = todo.pop()
        if depth >= MIN_DEPTH and b - a <= REGION:
            yield a, b, depth > MIN_DEPTH
        elif depth == DEPTH:
            yield from ((k, min(k + REGION, b), True) for k in range(a, b, REGION))
        else:
            cuts = np.flatnonzero(keys[a + 1:b, depth] != keys[a:b - 1, depth]) + a + 1
            todo.extend((x, y, depth + 1) for x, y in zip([a, *cuts], [*cuts, b], strict=True) if y - x > 1)


def _pairs(ids: np.ndarray, keys: np.ndarray, sketches: np.ndarray, threshold: float) -> Iterator[tuple]:
    """Candidate pairs of one sorted batch, and whether each is direct: not already joined by a path of sure pairs.

    Of crowded regions only direct pairs that are probably alike are given.
    """
    least = np.where(_crowded(keys, at_start=False), threshold + MARGIN / 4, threshold - MARGIN)
    near = np.flatnonzero((keys[1:, :MIN_DEPTH] == keys[:-1, :MIN_DEPTH]).all(axis=1))
    alike = (sketches[near] == sketches[near + 1]).mean(axis=1)
    for k in near[alike >= least[near]].tolist():
        yield ids[k], ids[k + 1], True
    for a, b, crowded in _regions(keys):
        if b - a < 3:
            continue  # neighbours are compared above
        own = sketches[a:b]
        alike = (own[:, None] == own[None]).mean(axis=2)
        x, y = np.nonzero(np.triu(alike >= least[a], 1))
        group = list(range(b - a))
        for k in np.argsort(-alike[x, y], kind="stable").tolist():
            i, j = int(x[k]), int(y[k])
            direct = group[i] != group[j]
            if direct or not crowded:
                yield ids[a + i], ids[a + j], direct
            if direct and alike[i, j] >= threshold + MARGIN / 2:  # sure enough to stand for every other path
                old, new = group[j], group[i]
                group = [new if g == old else g for g in group]


def _crowded(keys: np.ndarray, at_start: bool) -> np.ndarray:
    """Which rows of a sorted batch lie in a crowded region, or in one that may have begun in another task."""
    region = np.concatenate([[0], (keys[1:, :MIN_DEPTH] != keys[:-1, :MIN_DEPTH]).any(axis=1).cumsum()])
    return (np.bincount(region)[region] > REGION) | (at_start & (region == 0))


def candidate_pairs(signatures: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of ids whose estimated similarity may reach ``threshold``, with whether to confirm them ``early``.

    Documents of crowded regions, and of regions cut by the border of a task, are
    also listed as pairs with themselves.

    ``signatures`` (doc_id, hashes) is read twice and should be a stored table.
    The sorted orders are cut into tasks by key and id, so a large group of
    near copies is spread over many tasks; each task also looks at the last rows
    of the batch before.
    """
    kind = signatures.schema["doc_id"].dataType.simpleString()
    trees = F.explode(F.array(*[F.struct(F.lit(t).alias("tree"), _tree_key(t).alias("key")) for t in range(TREES)]))
    # One byte of each hash is enough to estimate a similarity.
    rows = (signatures.select("doc_id", F.substring("hashes", 1, HASHES).alias("sketch"), trees.alias("t"))
            .select("t.tree", "t.key", "doc_id", "sketch"))
    n = int(signatures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(n, "tree", "key", "doc_id").sortWithinPartitions("tree", "key", "doc_id")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            at_start = last is None
            batch = batch if at_start else pd.concat([last, batch])
            last = batch.tail(REGION)
            found = []
            for tree, part in batch.groupby("tree"):
                ids = part["doc_id"].to_numpy()
                keys = np.frombuffer(b"".join(part["key"]), ">u2").reshape(-1, DEPTH)
                sketches = np.frombuffer(b"".join(part["sketch"]), np.uint8).reshape(-1, HASHES)
                found += [(a, b, direct and tree < FIRST_TREES) for a, b, direct in _pairs(ids, keys, sketches, threshold)]
                found += [(x, x, False) for x in ids[_crowded(keys, at_start)]]
                at_start = False
            yield pd.DataFrame(found, columns=["a", "b", "early"])
        if last is not None and len(last):  # the next task may go on with the last region
            region = list(zip(last["tree"], last["key"].str[:2 * MIN_DEPTH], strict=True))
            found = [(x, x, False) for x, r in zip(last["doc_id"], region, strict=True) if r == region[-1]]
            yield pd.DataFrame(found, columns=["a", "b", "early"])

    return rows.mapInPandas(compare, f"a {kind}, b {kind}, early boolean")


def _commonness(texts: DataFrame, width: int) -> np.ndarray:
    """For each counter the number of its shingles' occurrences, in steps of a quarter of a power of two."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            for text in batch["text"]:
                counter, n = np.unique(hasher.shingles(text, width) % np.uint64(COUNTERS), return_counts=True)
                yield pd.DataFrame({"counter": counter.astype(np.int64), "n": n})

    counts = (texts.mapInPandas(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
              .where("n > 1").toArrow())  # a few MB at most
    steps = np.zeros(COUNTERS, np.uint8)
    steps[counts["counter"].to_numpy()] = 4 * np.log2(counts["n"].to_numpy())
    return steps


def crowd_blocks(texts: DataFrame, width: int) -> DataFrame:
    """Documents in blocks of similar ones: doc_id, group, size, block and shingles, those rare among ``texts`` first.

    ``texts`` has doc_id, text and group. Near copies have their most common
    shingle in common, or one of a few. A block holds about ``BLOCK`` shingles,
    however many documents there are of a kind.
    """
    kind, group_kind = (texts.schema[c].dataType.simpleString() for c in ("doc_id", "group"))
    steps = _commonness(texts, width)

    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            found = [hasher.shingles(text, width) for text in batch["text"]]
            found = [x[np.lexsort((x, steps[x % np.uint64(COUNTERS)]))] for x in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "group": batch["group"], "size": [len(x) for x in found],
                                "common": [x[-1:].view(np.int64).sum() for x in found],
                                "shingles": [x.tobytes() for x in found]})

    rows = staged(texts.select("doc_id", "group", "text").mapInPandas(
        order, f"doc_id {kind}, group {group_kind}, size long, common long, shingles binary")
        .where("size > 0").withColumn("length", F.floor(4 * F.log2("size"))), "rare-shingles")
    large = rows.groupBy("common", "length").agg(F.ceil(F.sum("size") / BLOCK).alias("blocks")).where("blocks > 1")
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce("blocks", F.lit(1)))
    return (rows.join(F.broadcast(large), ["common", "length"], "left")
            .select("doc_id", "group", "size", F.xxhash64("common", "length", part).alias("block"), "shingles"))


def block_pairs(blocks: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of blocks that may hold similar documents of different groups, a block with itself included.

    Two similar sets share a shingle among their first, rare ones: the first
    fifth or so of the larger set (at 80 percent), and an even shorter part of
    the smaller one. A passage that many documents share comes last in their
    order, so it makes no pairs of blocks whose documents are too different.
    """
    group_kind = blocks.schema["group"].dataType.simpleString()

    def first_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["size"].to_numpy()
            n = size + percent * size // -100 + 1
            row = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            first = b"".join(x[:8 * k] for x, k in zip(batch["shingles"], n.tolist(), strict=True))
            yield pd.DataFrame({"shingle": np.frombuffer(first, np.int64), "size": size[row], "room": size[row] - place,
                                "block": batch["block"].to_numpy()[row], "group": batch["group"].to_numpy()[row]})

    rows = blocks.select("group", "size", "block", "shingles").mapInPandas(
        first_shingles, f"shingle long, size long, room long, block long, group {group_kind}")
    # As the smaller set of a pair, a document needs only the places that leave room for the shared part.
    smaller = (100 + percent) * F.col("room") >= 2 * percent * F.col("size")
    rows = staged(rows.groupBy("shingle", "block").agg(
        F.min("size").alias("least"), F.max("size").alias("most"), F.max("room").alias("room"),
        F.min("group").alias("low"), F.max("group").alias("high"), F.max(smaller).alias("smaller")), "shingles-of-blocks")
    apart = rows.groupBy("shingle").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low <> high")
    x, y = rows.where("smaller").join(apart.select("shingle"), "shingle").alias("x"), rows.alias("y")
    return (x.join(y, "shingle").where("least(x.low, y.low) <> greatest(x.high, y.high) AND x.least <= y.most")
            .where((100 + percent) * F.least("x.room", "y.room") >= percent * (F.col("x.least") + F.col("y.least")))
            .select(F.least("x.block", "y.block").alias("a"), F.greatest("x.block", "y.block").alias("b")).distinct())


def shared_counts(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    sides = [np.frombuffer(b"".join(side), np.uint64) for side in (left, right)]
    rows = [np.repeat(np.arange(len(side)), [len(x) // 8 for x in side]) for side in (left, right)]
    shared = np.intersect1d(*sides)
    total = np.zeros((len(left), len(right)), np.float32)
    if not len(shared):
        return total
    places = [np.minimum(np.searchsorted(shared, x), len(shared) - 1) for x in sides]
    known = [shared[at] == x for at, x in zip(places, sides, strict=True)]
    for k in range(0, len(shared), COLUMNS):
        parts = []
        for side, row, at, found in zip((left, right), rows, places, known, strict=True):
            here = found & (at >= k) & (at < k + COLUMNS)
            parts.append(np.zeros((len(side), min(COLUMNS, len(shared) - k)), np.float32))
            parts[-1][row[here], at[here] - k] = 1
        total += parts[0] @ parts[1].T
    return total


def spanning_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Some of the links between rows and columns, which join all that the links join."""
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    for start in np.flatnonzero(rows).tolist():
        todo = [start] if rows[start] else []
        rows[start] = False
        while todo:
            i = todo.pop()
            for j in np.flatnonzero(linked[i] & columns).tolist():
                yield i, j
                more = np.flatnonzero(linked[:, j] & rows).tolist()
                yield from ((k, j) for k in more)
                rows[more] = columns[j] = False
                todo += more


def links_between_groups(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that join all groups with documents at least ``percent`` hundredths alike on their full sets.

    Blocks of documents are compared as a whole, so a large group of near copies
    makes few rows, and only as many links are given as it takes to join the groups.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()
    blocks = staged(crowd_blocks(texts, width), "blocks")
    pairs = staged(block_pairs(blocks, percent), "block-pairs")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        x, y = part[part["block"] == part["a"]], part[part["block"] == part["b"]]
        both = shared_counts(x["shingles"].tolist(), y["shingles"].tolist())
        size = x["size"].to_numpy()[:, None] + y["size"].to_numpy()
        linked = (100 + percent) * both.astype(np.int64) >= percent * size
        linked &= x["group"].to_numpy()[:, None] != y["group"].to_numpy()
        ids, others = x["doc_id"].to_numpy(), y["doc_id"].to_numpy()
        return pd.DataFrame([(ids[i], others[j]) for i, j in spanning_links(linked)], columns=["a", "b"])

    members = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block")).join(blocks, "block")
    return members.groupBy("a", "b").applyInPandas(compare, f"a {kind}, b {kind}")


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the documents whose distinct ids are listed in ``ids``.

    A bit map of hashed ids drops most other documents before the join, so that
    their texts are not shuffled. Its size is fixed; with very many ids it lets
    more documents through, which the join then drops.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    number, place = F.floor(bit / MAP_BITS).alias("map"), bit % MAP_BITS
    maps = ids.groupBy(number).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    likely = (docs.select("doc_id", "text", number).join(F.broadcast(maps), "map")
              .where(F.getbit(byte, (place % 8).cast("int")) == 1).select("doc_id", "text"))
    return likely.join(ids, "doc_id")  # a semi-join would be moved below the filter


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have a Jaccard similarity of at least ``percent`` hundredths."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hasher = WordHasher()
        for first, second in batches:
            out = []
            for x, y in zip(first, second, strict=True):
                p, q = hasher.shingles(x, width), hasher.shingles(y, width)
                both = len(p) + len(q) - len(np.unique(np.concatenate([p, q])))
                out.append(100 * both >= percent * (len(p) + len(q) - both))
            yield pd.Series(out)

    return pairs.join(left, "a").join(right, "b").where(similar("text_a", "text_b")).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``/100.

    Returns a row for each input row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links, itself included) and kept (doc_id =
    component_id). Texts without words link with nothing. Rows that repeat a
    doc_id are compared as one document; a NULL doc_id is always kept.
    """
    signatures = staged(_signatures(docs, width), "signatures")
    texts = staged(signatures.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key")
                   .agg(F.min("doc_id").alias("doc_id"), F.min("hashes").alias("hashes")), "distinct-sets")
    found = staged(candidate_pairs(texts, percent / 100)
                   .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .agg(F.max("early").alias("early")), "candidates")
    involved = found.select(F.col("a").alias("doc_id")).union(found.select("b")).distinct()
    bodies = staged(texts_of(docs, involved), "candidate-texts")

    first = staged(confirmed(found.where("early AND a <> b"), bodies, width, percent), "links")
    known = connected_components(first, "a", "b")
    rest = (found.where("NOT early AND a <> b")
            .join(known.select(F.col("id").alias("a"), F.col("component").alias("of_a")), "a", "left")
            .join(known.select(F.col("id").alias("b"), F.col("component").alias("of_b")), "b", "left")
            .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")))
    more = staged(confirmed(rest.select("a", "b"), bodies, width, percent), "links")
    known = connected_components(known.toDF("a", "b").unionByName(more), "a", "b")

    crowd = found.where("a = b").select(F.col("a").alias("doc_id"))
    crowd = staged(bodies.join(crowd, "doc_id").join(known.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                   .select("doc_id", "text", F.coalesce("component", "doc_id").alias("group")), "crowd")
    more = staged(links_between_groups(crowd, width, percent), "links")
    joined = connected_components(known.toDF("a", "b").unionByName(more), "a", "b")

    groups = staged(texts.select("set_key", F.col("doc_id").alias("id")).join(joined, "id", "left")
                    .select("set_key", F.coalesce("component", "id").alias("component")), "groups")
    return (signatures.join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4)

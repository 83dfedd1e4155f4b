"""Near-duplicate vectors by NN-descent over a neighbour graph.

Identical vectors are first folded into one with a weight. In every round, blocks
of vectors that lie on the same side of some random planes are compared, then the
neighbours of a common neighbour. Links above the threshold join components. Each
vector keeps its nearest in its own component and its nearest outside, so however
many links it has, they never hide one to another component. The rounds end when
no components were joined and an audit, which compares a few vectors with all
others, finds the links within components. Links are then counted within whole
components: vectors close to a component's centre are linked with each other by
the triangle inequality, and only the others are compared, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itinera.llm.components import connected_components
from itinera.llm.learning import unit_hash
from itinera.llm.staging import staged
from itinera.llm.topk import usable
from itinera.sources.tables import read_table

# Neighbours that a vector keeps within its component, and as many outside.
NEIGHBOURS = 5
PLANE_SETS = 8
# Vectors compared with each other at a time.
BLOCK = 256
# Vectors compared with all others to audit the components, the recall to reach, and rounds before giving up.
AUDITED = 256
RECALL = 0.999
ROUNDS = 40
FOUND = "id long, near long, cosine double, inside boolean"


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column)).reshape(len(column), -1)


def _nearest(ids: np.ndarray, components: np.ndarray, unit: np.ndarray) -> pd.DataFrame:
    """For each vector of a block its nearest others within its component, and outside it."""
    cosine = unit @ unit.T
    inside = components[:, None] == components[None]
    most, found = min(NEIGHBOURS, len(ids) - 1), []
    for same, wanted in ((True, inside & (ids[:, None] != ids[None])), (False, ~inside)):
        if most and wanted.any():
            value = np.where(wanted, cosine, -2)
            best = np.argpartition(-value, most - 1, axis=1)[:, :most]
            value = np.take_along_axis(value, best, axis=1)
            real = value > -2
            found.append(pd.DataFrame({"id": np.repeat(ids, most).reshape(best.shape)[real], "near": ids[best][real],
                                       "cosine": value[real], "inside": same}))
    return pd.concat(found) if found else pd.DataFrame(columns=["id", "near", "cosine", "inside"])


def _seeded(members: DataFrame, planes: int, seed: int) -> DataFrame:
    """Neighbours among vectors on the same sides of ``planes`` random planes, for several sets of planes."""

    def side(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["unit"].map(len)):
                unit = _matrix(part["unit"])
                for table in range(PLANE_SETS):
                    normal = np.random.default_rng([seed, table, width]).normal(size=(unit.shape[1], planes))
                    key = (unit @ normal > 0) @ (1 << np.arange(planes))
                    yield pd.DataFrame({"block": key * PLANE_SETS + table, "width": width, "id": part["id"],
                                        "component": part["component"], "unit": part["unit"]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(["width", "block"], sort=False):
                for k in range(0, len(part), BLOCK):
                    some = part.iloc[k:k + BLOCK]
                    yield _nearest(some["id"].to_numpy(), some["component"].to_numpy(), _matrix(some["unit"]))

    # A crowded block is cut differently in every set and round.
    order = ["width", "block", F.xxhash64(F.lit(seed), "id", "block"), "id"]
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sides = members.mapInPandas(side, "block long, width long, id long, component long, unit binary")
    return sides.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInPandas(compare, FOUND)


def _best(found: DataFrame) -> DataFrame:
    """The nearest of each vector, inside and outside; equal ones in an order of their own for each vector."""
    order = Window.partitionBy("id", "inside").orderBy(F.desc("cosine"), F.xxhash64("id", "near"))
    return (found.groupBy("id", "near", "inside").agg(F.max("cosine").alias("cosine"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= NEIGHBOURS)
            .select("id", "near", "cosine", "inside"))


def _refined(graph: DataFrame, members: DataFrame) -> DataFrame:
    """One NN-descent round: compare the neighbours that each vector has, or is one of, with each other and itself."""
    back = graph.select(F.col("near").alias("id"), F.col("id").alias("near"), "cosine", "inside")
    around = graph.unionByName(_best(back)).select("id", "near").distinct()
    itself = members.select("id", F.col("id").alias("near"))
    held = (around.unionByName(itself).join(members.select(F.col("id").alias("near"), "component", "unit"), "near")
            .groupBy("id", F.length("unit")).agg(F.collect_list(F.struct("near", "component", "unit")).alias("held"))
            .select("held"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_nearest(np.array([x["near"] for x in held]), np.array([x["component"] for x in held]),
                              _matrix([x["unit"] for x in held])) for held in batch["held"] if len(held) > 1]
            if found:
                yield pd.concat(found)

    return _best(held.mapInPandas(compare, FOUND))


def _audit(members: DataFrame, threshold: float) -> float:
    """Share of a vector's links with others that lie within its component, averaged over some vectors with links."""
    share = AUDITED / max(members.count(), 1)
    picked = members.where(unit_hash("id", seed=21) < share).toPandas()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["unit"].map(len)):
                some = picked[picked["unit"].map(len) == width]
                if len(some):
                    linked = _matrix(some["unit"]) @ _matrix(part["unit"]).T >= threshold
                    linked &= some["id"].to_numpy()[:, None] != part["id"].to_numpy()[None]
                    same = some["component"].to_numpy()[:, None] == part["component"].to_numpy()[None]
                    yield pd.DataFrame({"id": some["id"], "links": linked.sum(axis=1),
                                        "held": (linked & same).sum(axis=1)})

    sums = members.mapInPandas(compare, "id long, links long, held long").groupBy("id").agg(
        F.sum("links").alias("links"), F.sum("held").alias("held"))
    recall = sums.where("links > 0").agg(F.avg(F.col("held") / F.col("links"))).first()[0]
    return 1.0 if recall is None else recall


def _counts(members: DataFrame, threshold: float) -> DataFrame:
    """Links of every vector within its component, as (id, n_links); ``weight`` identical ones stand behind each."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for component, part in batch.groupby("component"):
                total = part["weight"].to_numpy(float) @ _matrix(part["unit"])
                yield pd.DataFrame({"component": component, "axis": np.arange(len(total)), "total": total})

    sums = members.mapInPandas(add, "component long, axis int, total double").groupBy("component", "axis").agg(
        F.sum("total").alias("total"))
    centres = staged(sums.groupBy("component").agg(F.transform(F.array_sort(F.collect_list(F.struct("axis", "total"))),
                                                               lambda x: x["total"]).alias("centre")), "centres")

    @F.pandas_udf("boolean")
    def central(unit: pd.Series, centre: pd.Series) -> pd.Series:
        """Within half the angle that the threshold allows; two such vectors are linked."""
        least = math.cos(math.acos(threshold) / 2) + 1e-9
        return pd.Series([float(np.frombuffer(u) @ c) >= least * max(float(np.linalg.norm(c)), 1e-12)
                          for u, c in zip(unit, centre, strict=True)], dtype=bool)

    placed = staged(members.join(centres, "component").select("id", "component", "unit", "weight",
                                                              central("unit", "centre").alias("central")), "placed")
    sizes = placed.groupBy("component").agg(F.sum(F.when(F.col("central"), F.col("weight")).otherwise(0))
                                            .alias("n_central"), F.sum("weight").alias("weights"),
                                            F.count(F.lit(1)).alias("n"))
    sizes = staged(sizes, "component-sizes")

    def blocks(rows: DataFrame, size: str, name: str) -> DataFrame:
        part = F.floor(unit_hash("id", seed=22) * F.ceil(F.col(size) / BLOCK)).alias("part")
        return (rows.join(sizes, "component").select("component", part, "id", "unit", "weight", "central")
                .groupBy("component", "part")
                .agg(F.collect_list(F.struct("id", "unit", "weight", "central")).alias(name))
                .drop("part"))

    outer = sizes.where("n_central < weights").select("component")
    outside = blocks(placed.where(~F.col("central")), "n", "outer")
    around = blocks(placed.join(outer, "component", "left_semi"), "n", "members")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, counts = [], []
            for some, others in zip(batch["outer"], batch["members"], strict=True):
                a, b = (np.array([x["id"] for x in rows]) for rows in (some, others))
                of_a, of_b = (np.array([x["weight"] for x in rows]) for rows in (some, others))
                linked = _matrix([x["unit"] for x in some]) @ _matrix([x["unit"] for x in others]).T >= threshold
                linked &= a[:, None] != b[None]
                middle = np.array([x["central"] for x in others], bool)
                ids += [*a.tolist(), *b[middle].tolist()]
                counts += [*(linked @ of_b).tolist(), *(of_a @ linked[:, middle]).tolist()]
            yield pd.DataFrame({"id": ids, "more": counts})

    more = (outside.join(around, "component").mapInPandas(compare, "id long, more long")
            .groupBy("id").agg(F.sum("more").alias("more")))
    near = F.when(F.col("central"), F.col("n_central")).otherwise(F.col("weight")) - 1
    return (placed.join(sizes, "component").join(more, "id", "left")
            .select("id", (near + F.coalesce("more", F.lit(0))).alias("n_links")))


def link_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors (id long, vector array<double>) whose cosine is at least ``threshold``.

    Returns id, n_links and component_id, the smallest id reachable over links,
    for every distinct id. NULL and zero vectors, and vectors with NULL or
    non-finite components, link with nothing. Of rows that repeat an id one is used.
    """
    @F.pandas_udf("binary")
    def unit(vector: pd.Series) -> pd.Series:
        out = []
        for v in vector:
            v = np.asarray(v, float)
            v = v / (np.abs(v).max() or 1.0)  # first, so that squares neither overflow nor vanish
            out.append((v / np.linalg.norm(v) + 0.0).tobytes())  # the sum turns -0.0 into 0.0
        return pd.Series(out)

    fit = vectors.where(usable("vector") & F.exists("vector", lambda x: x != 0)).dropDuplicates(["id"])
    units = staged(fit.select("id", unit("vector").alias("unit")).withColumn("key", F.md5("unit")), "unit-vectors")
    folded = staged(units.groupBy("key").agg(F.min("id").alias("id"), F.first("unit").alias("unit"),
                                             F.count(F.lit(1)).alias("weight")), "distinct-vectors")
    members, graph = folded.select("id", "unit", "weight", F.col("id").alias("component")), None
    n = before = members.count()
    planes = max(1, round(math.log2(max(n, 1) / 64 + 1)))
    for seed in range(ROUNDS):
        near = _best(_seeded(members, planes, seed))
        graph = staged(near if graph is None else graph.unionByName(near), "neighbours")
        graph = staged(_refined(graph, members), "neighbours")
        links = graph.where(F.col("cosine") >= threshold).select("id", "near")
        groups = connected_components(links.union(members.select("id", "component")), "id", "near")
        members = staged(folded.join(groups, "id", "left")
                         .select("id", "unit", "weight", F.coalesce("component", "id").alias("component")), "members")
        n = members.where("id = component").count()
        if n == before and _audit(members, threshold) >= RECALL:
            break
        before = n
    else:
        raise RuntimeError(f"vectors still lack links to their components after {ROUNDS} rounds")
    counts = _counts(members, threshold)
    found = staged(folded.select("key", "id").join(members.select("id", "component"), "id").join(counts, "id")
                   .select("key", "component", "n_links"), "components")
    placed = units.select("id", "key").join(found, "key").drop("key")
    return (vectors.select("id").distinct().join(placed, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id")))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, grouped: links, component and whether a vector stands for it."""
    rows = read_table(spark, tables_dir, "embeddings")
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    found = link_vectors(rows.select(F.col("vec_id").cast("long").alias("id"), numbers.alias("vector")))
    return (rows.select(F.col("vec_id").cast("long").alias("vec_id"))
            .join(found.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                    F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))

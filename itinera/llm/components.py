"""Connected components of a graph given as links, by repeated star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm.staging import staged


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of each batch by links from every node to the smallest one it is joined to."""
    for batch in batches:
        parent: dict = {}

        def root(x):
            while parent.setdefault(x, x) != x:
                parent[x] = x = parent[parent[x]]
            return x

        for u, v in zip(batch["u"].tolist(), batch["v"].tolist(), strict=True):
            a, b = root(u), root(v)
            parent[max(a, b)] = min(a, b)
        rows = [(x, root(x)) for x in list(parent)]
        yield pd.DataFrame([r for r in rows if r[0] != r[1]], columns=["u", "v"])


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked node with the smallest node it can reach, as (id, component).

    Large-star and small-star rounds: every node links its larger neighbours,
    then its smaller ones, to the smallest node it knows of. The rounds end when
    the links no longer change, after a number of rounds logarithmic in the size
    of the largest component. Tables of minima are written before they are
    joined, so that Spark can split the join where one node has very many links.
    """
    kind = links.schema[a].dataType.simpleString()
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .mapInPandas(_contract, f"u {kind}, v {kind}").distinct())
    edges, before = staged(edges, "components"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = staged(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "components")
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = staged(large, "components")
        least = staged(large.groupBy("u").agg(F.min("v").alias("m")), "components")
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "components")

"""Exact search for the largest inner products, by buckets of similar vector length.

Vectors are sorted by length and packed into buckets. The bucket of the longest
vectors gives every query a first bound for its k-th best score. For any other
bucket this bound, divided by the query's length and the bucket's largest length,
is the cosine a candidate needs there: above 1 the whole bucket is skipped;
otherwise the query's largest coordinate limits the same coordinate of every
candidate. Products are computed only for candidates within those limits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itinera.llm.staging import staged
from itinera.sources.tables import read_table

TOP = 5
# Vectors in a bucket, and in a block of queries.
BUCKET = 2048
BLOCK_SCHEMA = "longest double, size long, width long, ids array<long>, vectors binary"


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack (id, vector) rows, longest first, into blocks of at most ``rows`` vectors of one width."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for width, part in batch.groupby("width", sort=False):
                for k in range(0, len(part), rows):
                    block = part.iloc[k:k + rows]
                    values = np.array(block["vector"].tolist(), float).reshape(len(block), -1)
                    out.append((block["length"].max(), len(block), width, block["id"].tolist(), values.tobytes()))
            yield pd.DataFrame(out, columns=["longest", "size", "width", "ids", "vectors"])

    sized = vectors.withColumns({
        "width": F.size("vector").cast("long"),
        "length": F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))})
    order = [F.col("length").desc(), F.col("id")]
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sized.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInPandas(pack, BLOCK_SCHEMA)


def _best(query: np.ndarray, bound: float, longest: float, values: np.ndarray) -> np.ndarray:
    """Positions of the candidates whose product with ``query`` may reach ``bound``."""
    size = float(np.linalg.norm(query))
    if not np.isfinite(bound) or bound <= 0 or size == 0 or longest == 0:
        return np.arange(len(values))
    cosine = bound / (size * longest)
    if cosine > 1 + 1e-9:
        return np.arange(0)
    focus = int(np.argmax(np.abs(query)))
    share = abs(query[focus]) / size
    # A candidate of length l reaches the bound only with a coordinate of at least this times l; l is at most longest.
    least = share * min(cosine, 1.0) - np.sqrt(max(0.0, (1 - min(cosine, 1.0) ** 2) * (1 - share ** 2)))
    if least <= 0:
        return np.arange(len(values))
    lengths = np.linalg.norm(values, axis=1)
    return np.flatnonzero(values[:, focus] * np.sign(query[focus]) >= least * lengths * (1 - 1e-9) - 1e-9)


def _search(pairs: DataFrame, top: int) -> DataFrame:
    """The ``top`` candidates of each query within each pair of blocks."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples():
                queries = np.frombuffer(row.q_vectors).reshape(row.q_size, -1)
                values = np.frombuffer(row.vectors).reshape(row.size, -1)
                ids = np.asarray(row.ids)
                for query_id, query, bound in zip(row.q_ids, queries, row.bounds, strict=True):
                    near = _best(query, bound, row.longest, values)
                    near = near[ids[near] != query_id]
                    scores = values[near] @ query if len(near) < len(values) // 2 else (values @ query)[near]
                    if len(near) > top:
                        least = np.partition(scores, len(scores) - top)[len(scores) - top]
                        near, scores = near[scores >= least], scores[scores >= least]
                    best = np.lexsort((ids[near], -scores))[:top]
                    found += zip([query_id] * len(best), ids[near[best]].tolist(), scores[best].tolist(), strict=True)
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return pairs.mapInPandas(search, "query_id long, vec_id long, score double")


def top_products(queries: DataFrame, vectors: DataFrame, top: int = TOP) -> DataFrame:
    """For each query its ``top`` largest inner products with other vectors, ties to the smaller id.

    Both inputs have ``id`` (long) and ``vector`` (array of whole numbers as
    doubles, exact while products stay below 2^53). A candidate with the query's
    own id is left out, as are candidates of another width. Of rows that repeat an
    id, the one with the least vector counts. Returns query_id, rank (from 1),
    vec_id and score.
    """
    queries, vectors = (rows.groupBy("id").agg(F.min("vector").alias("vector")) for rows in (queries, vectors))
    buckets = staged(_blocks(vectors, BUCKET), "buckets")
    asked = staged(_blocks(queries, BUCKET).select(*[F.col(c).alias(f"q_{c}") for c in
                                                     ("size", "width", "ids", "vectors")]), "query-blocks")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    first = buckets.orderBy(F.desc("longest")).limit(1)
    unbounded = F.transform("q_ids", lambda _: F.lit(float("-inf")))
    begun = _search(asked.withColumn("bounds", unbounded).join(F.broadcast(first), F.expr("q_width = width")), top)
    bounds = (begun.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("bound"))
              .where(F.col("n") == top))
    blocks = asked.select("*", F.monotonically_increasing_id().alias("block"))
    blocks = staged(blocks, "query-blocks")
    by_block = (blocks.select("block", F.posexplode("q_ids").alias("place", "query_id")).join(bounds, "query_id", "left")
                .groupBy("block").agg(F.array_sort(F.collect_list(F.struct(
                    "place", F.coalesce("bound", F.lit(float("-inf"))).alias("bound")))).alias("bounds")))
    bounded = blocks.join(by_block, "block").withColumn("bounds", F.col("bounds.bound"))
    # A stated set of queries against all vectors: every pair of blocks, never of rows.
    found = _search(bounded.drop("block").join(buckets, F.expr("q_width = width")), top)
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def usable(vector: str = "embedding"):
    """True for a vector that is not NULL and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite


def top_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others, in units of 1/256."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    rows = read_table(spark, tables_dir, "embeddings").where(usable() & F.col("vec_id").isNotNull())
    vectors = rows.select(F.col("vec_id").cast("long").alias("id"), scaled.alias("vector"))
    found = top_products(vectors.where(F.col("id") % 50 == 0), vectors)
    return found.withColumn("score", F.col("score").cast("long"))

"""Mixing sources for training: temperature weights, dealt out as permuted blocks of documents.

With exponent ``a``, a source that holds the share ``p`` of all tokens gets a
weight in proportion to ``p ** a``: 1 keeps the shares, 0 makes all sources
equal. The exponent is searched for, so that the weights reach a given entropy
or no source repeats more than a given number of times. The token budget is the
smallest at which every document is used at least once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itinera.llm.learning import unit_hash
from itinera.llm.staging import staged
from itinera.sources.tables import read_table

# How often the documents of the smallest source may be used.
MAX_REPEATS = 2.0
# Documents of a source are dealt into this many blocks; each epoch takes them in another order.
BLOCKS = 64
# Exponents tried in one pass over the sources, and passes; each pass narrows the interval 16-fold.
SECTIONS = 16
PASSES = 5


def token_count(text: str = "text") -> Column:
    """Words of a text; an empty or NULL text counts as one, for the token that ends it."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def _search(totals: DataFrame, measure: Callable[[float], Column], limit: float) -> float:
    """The largest exponent in [0, 1] at which ``measure``, which falls towards 0, is at least ``limit``."""
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * k / SECTIONS for k in range(SECTIONS + 1)]
        values = totals.agg(*[measure(a).alias(str(k)) for k, a in enumerate(tried)]).first()
        good = [k for k, v in enumerate(values) if v is not None and v >= limit - 1e-12]
        k = max(good, default=0)
        if k == SECTIONS:
            return high
        low, high = tried[k], tried[k + 1]
    return low


def temperature(totals: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None) -> float:
    """The exponent for sources with ``tokens`` each.

    With ``entropy`` (in nats) the weights are as close to the shares as that
    entropy allows; else they are as even as ``max_repeats`` allows, and equal
    when it is None.
    """
    if entropy is not None:
        total = totals.agg(F.sum("tokens")).first()[0] or 1
        share = F.col("tokens") / total

        def spread(a: float) -> Column:
            power = F.pow(share, F.lit(a))
            return F.log(F.sum(power)) - a * F.sum(power * F.log(share)) / F.sum(power)

        return _search(totals, spread, entropy)

    if max_repeats is None:
        return 0.0

    def headroom(a: float) -> Column:
        # Of the exponent 1 - a: uses of the smallest source for one use of the largest, as a negative logarithm.
        return -a * F.log(F.max("tokens") / F.min("tokens"))

    return 1 - _search(totals, headroom, -math.log(max_repeats))


def mix_sources(docs: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None) -> DataFrame:
    """The documents of each epoch, with all their columns and ``mix_epoch`` (from 0) and ``mix_position``.

    Sorting by ``mix_position`` (0 to 1) gives the training order: each source is
    spread evenly over the run. Every row is in epoch 0; of a later epoch that a
    source's weight fills only in part, whole blocks are taken in permuted order,
    and a hashed part of the last one. Documents without a source are one source.
    Columns that ``docs`` has under the two new names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("mix_epoch", "mix_position")]
    sized = docs.withColumns({"__source": F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("")),
                              "__block": F.floor(unit_hash("doc_id", seed=11) * BLOCKS)})
    blocks = staged(sized.groupBy("__source", "__block").agg(F.sum(token_count()).alias("tokens")), "mixing-blocks")
    totals = staged(blocks.groupBy("__source").agg(F.sum("tokens").alias("tokens")), "mixing-sources")
    exponent = temperature(totals, max_repeats, entropy)
    largest = totals.agg(F.max("tokens")).first()[0] or 1

    # weight / share is lowest for the largest source, which is therefore used exactly once.
    uses = F.pow(F.lit(float(largest)) / F.col("tokens"), F.lit(1 - exponent))
    epochs = (totals.withColumn("__uses", uses).withColumnRenamed("tokens", "__total")
              .withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("__uses") - 1e-9).cast("int") - 1))))
    order = Window.partitionBy("__source", "mix_epoch").orderBy(F.xxhash64("__source", "mix_epoch", "__block"))
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = F.least(F.lit(1.0), F.col("__uses") - F.col("mix_epoch")) * F.col("__total")
    deal = (blocks.join(epochs, "__source")
            .withColumns({"__before": before, "__part": (wanted - before) / F.col("tokens")})
            .withColumn("__part", F.when(F.col("mix_epoch") == 0, 1.0).otherwise(F.col("__part")))
            .where("__part > 0")
            .select("__source", "__block", F.col("mix_epoch").alias("__epoch"), "__part", "__uses", "__total", "__before",
                    F.col("tokens").alias("__tokens")))
    deal = staged(deal, "mixing-plan")

    place = unit_hash("doc_id", "__epoch", seed=12)
    done = F.col("__epoch") + (F.col("__before") + place * F.col("__tokens")) / F.col("__total")
    return (sized.join(deal, ["__source", "__block"]).where(place < F.col("__part"))
            .select(*kept, F.col("__epoch").alias("mix_epoch"), F.least(done / F.col("__uses"), F.lit(1.0)).alias("mix_position")))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mixture of all documents: which are used in which epoch, and where in the run."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "mix_epoch", "mix_position")

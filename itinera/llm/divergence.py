"""Where the wording of a source departs from that of other sources and of its whole language.

Word counts become smoothed shares in whole billionths, and every value is exact
integer arithmetic. Terms with equal counts have equal values, so they are worked
on as cells of (count in the source, count in the language): the cells are ranked
by value with their numbers of terms added up, and only those that reach the
ranks asked for are opened to name their terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itinera.llm.staging import staged
from itinera.llm.tokens import distinct, slices
from itinera.sources.tables import read_table

# Terms are runs of the characters not listed here: ASCII letters and everything beyond ASCII.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 10
TOP_TERMS = 10
SHARE_UNITS = 1_000_000_000
GROUP = ["lang", "source"]
# Texts whose terms are counted together.
SLICE_BYTES = 1 << 22


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each term and of the documents holding it, by group; the empty term stands for the group itself."""
    for part in chain.from_iterable(slices(b, most=SLICE_BYTES) for b in batches):
        words = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(part["text"], "")), BETWEEN_TERMS)
        sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        terms, term = distinct(words.flatten())
        groups, group = distinct(pc.binary_join_element_wise(pc.cast(_codes(part["lang"]), pa.string()),
                                                             pc.cast(_codes(part["source"]), pa.string()), " "))
        doc = np.repeat(np.arange(len(part), dtype=np.int64), sizes)
        # One row for each term of each document, then one for each term of each group.
        own, counts = np.unique(doc * len(terms) + term, return_counts=True)
        key, at = np.unique(group[own // len(terms)].astype(np.int64) * len(terms) + own % len(terms), return_inverse=True)
        first_row = np.unique(group, return_index=True)[1]
        row, text = first_row[key // len(terms)], terms.take(pa.array(key % len(terms)))
        count, documents = np.bincount(at, counts).astype(np.int64), np.bincount(at)
        named = pc.not_equal(text, "")
        # Every group has a row, with or without terms.
        row, none = np.concatenate([row[named.to_numpy(zero_copy_only=False)], first_row]), np.zeros(len(groups), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pc.fill_null(part["lang"], "").take(pa.array(row)), pc.fill_null(part["source"], "").take(pa.array(row)),
             pa.concat_arrays([text.filter(named), pa.array([""] * len(groups), text.type)]),
             pa.concat_arrays([pa.array(count).filter(named), pa.array(none)]),
             pa.concat_arrays([pa.array(documents.astype(np.int64)).filter(named), pa.array(none)])],
            [*GROUP, "term", "count", "documents"])


def _codes(values: pa.Array) -> pa.Array:
    return pc.fill_null(values, "").dictionary_encode().indices


def _share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """1 + floor(units * (count + 2) / (total + 2 * terms)), without rounding or overflow at any size."""
    count, total, terms = (F.col(c).cast("decimal(20,0)") if isinstance(c, str) else c for c in (count, total, terms))
    above, below = F.lit(SHARE_UNITS).cast("decimal(10,0)") * (count + 2), total + terms * 2
    return F.call_function("div", above, F.nullif(below, F.lit(0))) + 1


def _distance(p: Column | str, q: Column | str) -> Column:
    """floor((p - q)^2 / (p + q)) of two shares."""
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), p + q)


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """The terms kept in each language with their counts by source, and one row for each group.

    The first table has lang, term, lang_count and ``own``, the counts of the
    sources that use the term; the second has lang, source, total (of its kept
    terms) and terms (kept in the language). Counting is done within map tasks first.
    """
    schema = "lang string, source string, term string, count long, documents long"
    counted = (docs.select("text", *GROUP).mapInArrow(_count_terms, schema)
               .groupBy(*GROUP, "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))
    # At most one entry for each source of the language. The empty term lists them all.
    kept = staged(counted.groupBy("lang", "term")
                  .agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"),
                       F.collect_list(F.struct("source", "count")).alias("own"))
                  .where((F.col("documents") >= min_documents) | (F.col("term") == "")).drop("documents"), "kept-terms")
    terms = kept.where("term <> ''")
    vocabulary = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = by_source(terms).groupBy(*GROUP).agg(F.sum("count").alias("total"))
    groups = (by_source(kept.where("term = ''")).select(*GROUP).join(totals, GROUP, "left").join(vocabulary, "lang", "left")
              .select(*GROUP, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms")]))
    return terms, staged(groups, "term-groups")


def by_source(terms: DataFrame) -> DataFrame:
    """One row for each term and source that uses it: lang, term, lang_count, source and count."""
    return terms.select("lang", "term", "lang_count", F.inline("own"))


def _sum_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances between every two sources, summed over the terms of each batch."""
    for batch in batches:
        langs, lang = distinct(batch["lang"])
        for k in range(len(langs)):
            part = batch.filter(pa.array(lang == k))
            shares = part["none"].flatten().to_numpy().reshape(len(part), -1).T.copy()
            used = part["own"].flatten()
            row = np.repeat(np.arange(len(part)), pc.list_value_length(part["own"]).to_numpy())
            shares[used.field("place").to_numpy(), row] = used.field("share").to_numpy()
            for a in range(len(shares) - 1):
                p, q = shares[a], shares[a + 1:]
                value = ((p - q) ** 2 // (p + q)).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(langs[k], len(value)), pa.repeat(pa.scalar(a, pa.int32()), len(value)),
                     pa.array(np.arange(a + 1, len(shares), dtype=np.int32)), pa.array(value)], ["lang", "a", "b", "value"])


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """For every two sources of a language, the distance of their shares summed over all kept terms.

    Each task adds up its own terms, so only one number for two sources leaves it.
    """
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = groups.withColumn("none", _share(F.lit(0), "total", "terms")).withColumn("place", number)
    unused = sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "none")))["none"].alias("none"))
    own = (by_source(terms).join(sources, GROUP).select("lang", "term", "place", _share("count", "total", "terms").alias("share"))
           .groupBy("lang", "term").agg(F.collect_list(F.struct("place", "share")).alias("own")))
    sums = (own.join(unused, "lang").select("lang", "none", "own")
            .mapInArrow(_sum_distances, "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = sums.unionByName(sums.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    item = sources.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = sources.select(*GROUP, F.col("place").alias("a")).join(item, "lang").where("a <> b")
    return (pairs.join(both, ["lang", "a", "b"], "left")
            .select(*GROUP, "item", F.coalesce("value", F.lit(0)).alias("value")))


def leading_terms(terms: DataFrame, groups: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """The ``top`` terms that each source uses most beyond their share in the language, with value and rank."""
    kept = by_source(terms)
    lang_totals = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    cells = (kept.groupBy(*GROUP, "count", "lang_count").agg(F.count(F.lit(1)).alias("n"))
             .join(groups, GROUP).join(lang_totals, "lang")
             .withColumn("p", _share("count", "total", "terms")).withColumn("q", _share("lang_count", "lang_total", "terms"))
             .where("p > q").select(*GROUP, "count", "lang_count", "n", _distance("p", "q").alias("value")))
    # Cells of one value share their ranks; a value counts if fewer than ``top`` terms have a greater one.
    above = Window.partitionBy(*GROUP).orderBy(F.col("value").desc()).rowsBetween(Window.unboundedPreceding, -1)
    values = (cells.groupBy(*GROUP, "value").agg(F.sum("n").alias("n"))
              .withColumn("greater", F.coalesce(F.sum("n").over(above), F.lit(0))).where(F.col("greater") < top)
              .select(*GROUP, "value"))
    opened = cells.join(values, [*GROUP, "value"]).select(*GROUP, "count", "lang_count", "value")
    order = Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), "item")
    return (kept.join(opened, [*GROUP, "count", "lang_count"]).select(*GROUP, F.col("term").alias("item"), "value")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    Returns lang, source, part, item, value and rank (from 1; ties by item in
    UTF-8 order). Part ``pair`` has a row for each other source of the language,
    part ``term`` the ``top`` leading terms. NULL texts, languages and sources are
    read as empty strings; repeated rows count each time; without any kept term
    all distances are 0.
    """
    terms, groups = term_counts(docs, min_documents)
    order = Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), "item")
    pairs = source_distances(terms, groups).withColumn("rank", F.row_number().over(order))
    columns = [*GROUP, "part", "item", F.col("value").cast("long").alias("value"), "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(leading_terms(terms, groups, top).withColumn("part", F.lit("term")).select(*columns)))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(read_table(spark, tables_dir, "documents"))

"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes ``(spark, docs, tables_dir)``; its result is written as Parquet
and read again as the next one's ``docs``. All but the last return the columns
of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.llm.learning import DECISION_SCORE
from itinera.llm.mixing import mix_sources
from itinera.llm.near_duplicates import near_duplicates
from itinera.llm.packing import pack_documents
from itinera.llm.quality import fit_quality
from itinera.llm.staging import staged
from itinera.llm.toxicity import fit_toxicity
from itinera.operators.core import first_per_key
from itinera.sources.tables import read_table


def drop_poor_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the compression classifier takes for good text."""
    score = fit_quality(docs, read_table(spark, tables_dir, "labels")).score()
    return docs.where(score >= DECISION_SCORE)


def drop_toxic_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose wording is no nearer to toxic text than to ordinary text."""
    score = fit_toxicity(docs, read_table(spark, tables_dir, "labels")).score()
    return docs.where(score < DECISION_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies; of rows with the same id, the first by text; rows without an id all stay."""
    kept = near_duplicates(docs).where("kept AND doc_id IS NOT NULL").select("doc_id")
    order = [F.col(c) for c in ("text", *docs.columns)]
    one = first_per_key(docs.join(kept, "doc_id", "left_semi"), ["doc_id"], order).select(docs.columns)
    return one.unionByName(docs.where("doc_id IS NULL"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice, to bring the sources closer together."""
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", drop_poor_text),
    ("toxicity", drop_toxic_text),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

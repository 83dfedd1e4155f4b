"""Operators on tables whose columns or rows clash with what they add, and the whole pipeline on such documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from itinera.llm.mixing import mix_sources
from itinera.llm.packing import pack
from itinera.llm.topk import top_products

SCHEMA = "doc_id long, text string, lang string, source string, tokens int, place int, length int, mix_epoch int, label int"


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up prose with an exact copy, a repeated id, and texts that are missing or empty.
    pick = random.Random(3)
    words = [f"word{k}" for k in range(300)]
    texts = [" ".join(pick.choices(words, k=80)) for _ in range(40)]
    rows = [(k, t, "en", f"s{k % 3}", 1, 2, 3, 4, 5) for k, t in enumerate([*texts, texts[0], None, ""])]
    return spark.createDataFrame([*rows, (1, "another text", None, None, 1, 2, 3, 4, 5)], SCHEMA)


def test_mixing_keeps_columns_named_like_its_own(docs):
    mixed = mix_sources(docs, max_repeats=None)
    assert sorted(mixed.columns) == sorted([*docs.columns, "mix_position"])
    assert {r.doc_id for r in mixed.where("mix_epoch = 0").collect()} == {r.doc_id for r in docs.collect()}
    assert mixed.where("tokens <> 1").count() == 0


def test_packing_keeps_columns_named_like_its_own(spark):
    pieces = spark.createDataFrame([(k, 1 + k % 5, "a", "b", "c") for k in range(50)],
                                   "doc_id long, length long, place string, first string, sequence string")
    packed = pack(pieces, 10)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed.collect())
    assert len(places) == 50 and all(b[1] == a[1] + a[2] for a, b in zip(places, places[1:]) if a[0] == b[0])


def test_a_repeated_row_is_one_vector(spark):
    vectors = spark.createDataFrame([(k % 20, [float(k % 20), 1.0]) for k in range(60)], "id long, vector array<double>")
    found = top_products(vectors.where("id = 0"), vectors, 5).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(k, k, 1.0) for k in range(1, 6)]


@pytest.mark.parametrize("rows", [None, 0])
def test_the_pipeline_runs_end_to_end(spark, docs, scratch, rows):
    docs = docs if rows is None else docs.limit(rows)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(10)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    ids = {r.doc_id for r in packed}
    assert (ids and not {0, 40} <= ids) if rows is None else not ids

"""Toxic text found by compression distance.

Two zstandard dictionaries are built from labelled text: one of ordinary text,
and one that puts the passages typical of toxic text before the same ordinary
text. Each window of a document is compressed with both. A window that only the
toxic dictionary shortens holds toxic wording; how strongly and how often that
happens is calibrated to a probability.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.llm.learning import DECISION_SCORE, Logistic, id_remainder, labelled_sample, slices
from itinera.llm.staging import staged
from itinera.sources.tables import read_table

WINDOW_BYTES = 96
# Windows overlap by this much, so that a word cut by one window is whole in the next.
OVERLAP_BYTES = 16
SLICE_CHARS = 2000
# Labelled documents to learn from, for each class: half feed the dictionaries, half the calibration.
ROWS_PER_CLASS = 6000
ORDINARY_BYTES = 48 << 10
TOXIC_BYTES = 32 << 10
GRAM = 5
# A gram is typical of toxic text when at least this many toxic slices hold it, this many times as often as
# ordinary slices do, and by this many standard deviations more often than they would lead one to expect.
MIN_SLICES = 3
MIN_RATIO = 4.0
MIN_DEVIATIONS = 4.0
# Gains in bytes whose frequency among the windows of a text is a feature of it.
GAINS = (1, 2, 3, 5)
WIDTH = 3 + 2 * len(GAINS)
# Matches from four bytes on: a single insult in a window already changes the size.
PARAMETERS = {"window_log": 17, "hash_log": 15, "chain_log": 15, "search_log": 4, "min_match": 4, "target_length": 32,
              "strategy": zstandard.STRATEGY_LAZY2}


def _grams(data: bytes) -> np.ndarray:
    """Every run of ``GRAM`` bytes as a number."""
    a = np.frombuffer(data, np.uint8).astype(np.uint64)
    n = max(len(a) - GRAM + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(GRAM):
        out = out * np.uint64(256) + a[k:k + n]
    return out


def _slice_counts(samples: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The grams of the samples, and how many samples hold each."""
    each = [np.unique(_grams(s)) for s in samples]
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *each]), return_counts=True)


def toxic_passages(toxic: list[bytes], ordinary: list[bytes]) -> bytes:
    """Passages that hold every gram typical of toxic text, the most frequent last, where matches are cheapest."""
    grams, count = _slice_counts(toxic)
    known, known_count = _slice_counts(ordinary)
    if not len(known) or not len(grams):
        return b"".join(toxic)[-TOXIC_BYTES:]
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    expected = (np.where(known[at] == grams, known_count[at], 0) + 0.5) / len(ordinary) * len(toxic)
    typical = grams[(count >= MIN_SLICES) & (count >= MIN_RATIO * expected)
                    & (count - expected >= MIN_DEVIATIONS * np.sqrt(expected + 1))]
    passages: Counter[bytes] = Counter()
    for sample in toxic:
        hit = np.isin(_grams(sample), typical).astype(np.int8)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
        passages.update(sample[a:b + GRAM - 1] for a, b in zip(edges[::2], edges[1::2], strict=True))
    covered: set[int] = set()
    chosen = []
    for passage, _ in sorted(passages.items(), key=lambda x: (-x[1], x[0])):
        own = set(_grams(passage).tolist())
        if own - covered:
            chosen.append(passage)
            covered |= own
    return b"".join(reversed(chosen))[-TOXIC_BYTES:]


class WindowDistance:
    """Features of a text from how much shorter the toxic dictionary makes each of its windows."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes]) -> None:
        # In an order set by hashes, so that cutting to size leaves out no script or language.
        toxic, ordinary = (sorted((s.lower() for s in some), key=lambda s: hashlib.blake2b(s).digest())
                           for some in (toxic, ordinary))
        plain = b"\n".join(ordinary[:: max(1, len(ordinary) // 64)])[:ORDINARY_BYTES].ljust(8)
        self.dictionaries = (plain, toxic_passages(toxic, ordinary) + plain)

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters(write_content_size=0, write_checksum=0, write_dict_id=0,
                                                       **PARAMETERS)
        out = []
        for data in self.dictionaries:
            dictionary = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            out.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))
        return out

    def features(self, texts: list[str | None], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
        plain, toxic = (c.compress for c in compressors)
        step = WINDOW_BYTES - OVERLAP_BYTES
        gains = np.array(GAINS)[:, None]
        rows = np.zeros((len(texts), WIDTH))
        for i, text in enumerate(texts):
            data = (text or "").encode("utf-8", "surrogatepass").lower()
            windows = [data[k:k + WINDOW_BYTES] for k in range(0, max(len(data) - OVERLAP_BYTES, 1), step)]
            gain = np.array([len(plain(w)) - len(toxic(w)) for w in windows], float)
            reached = gain >= gains
            rows[i] = (min(gain.max(), 20), np.clip(gain, -2, 20).mean(), np.log(len(windows)),
                       *reached.mean(axis=1), *np.log1p(reached.sum(axis=1)))
        return rows


class ToxicityModel:
    """``score(text)`` is a column with the probability that a text is toxic."""

    def __init__(self, distance: WindowDistance, calibration: Logistic) -> None:
        self.distance, self.calibration = distance, calibration

    def score(self, text: str = "text") -> Column:
        distance, calibration = self.distance, self.calibration

        @F.pandas_udf("double")
        def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            compressors = distance.compressors()
            for batch in batches:
                yield pd.Series(calibration.score(distance.features(batch.tolist(), compressors)))

        return toxicity(F.col(text))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Learn from documents whose ``labels.toxic`` is 1 (toxic) or 0 (ordinary), a bounded sample of each.

    Without any labelled text every document gets the score 0.5.
    """
    sample = staged(labelled_sample(docs, labels, "toxic", rows_per_class), "toxicity-sample")
    text = slices(sample.where("part < 0.5"), SLICE_CHARS)
    distance = WindowDistance(text[1], text[0])

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressors = distance.compressors()
        for batch in batches:
            found = distance.features(batch["text"].tolist(), compressors)
            yield pd.DataFrame({"label": batch["label"], "features": list(found)})

    rows = (sample.where("part >= 0.5").mapInPandas(measure, "label int, features array<double>")
            .collect())
    return ToxicityModel(distance, Logistic.on_rows(rows, WIDTH))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out quarter.

    Returns doc_id, held_out, score (0 to 1, higher is more toxic) and predicted (1 from a score of 0.3).
    """
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(id_remainder("doc_id", 4) != 2)
    model = fit_toxicity(docs, labels)
    return (docs.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= DECISION_SCORE).cast("int")))

"""Document quality from compressibility: how much better good text explains a document than bad text does.

Two zstandard dictionaries are trained, one on text labelled good and one on
text labelled bad. A document is compressed whole with each; the difference of
the two sizes, divided by its length, is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.llm.learning import DECISION_SCORE, Logistic, id_remainder, labelled_sample, slices
from itinera.llm.staging import staged
from itinera.sources.tables import read_table

LEVEL = 3
DICTIONARY_BYTES = 64 << 10
SLICE_CHARS = 1500
# Labelled documents to learn from, for each class: half feed the dictionaries, half the calibration.
ROWS_PER_CLASS = 4000


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the plain text where there are too few samples to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


class SizeDifference:
    """Features of a text from its sizes under the good and the bad dictionary."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self.dictionaries = (good, bad)

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for data in self.dictionaries:
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary))
        return out

    def features(self, texts: list[str | None], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
        rows = np.zeros((len(texts), 4))
        for i, text in enumerate(texts):
            data = (text or "").encode("utf-8", "surrogatepass")
            good, bad = (len(c.compress(data)) for c in compressors)
            size = len(data) + 16
            best = np.log(min(good, bad) / size)
            rows[i] = (bad - good) / size, (bad - good) / max(good, bad), best, best * best
        return rows


class QualityModel:
    """``score(text)`` is a column with the probability that a text is good."""

    def __init__(self, sizes: SizeDifference, calibration: Logistic) -> None:
        self.sizes, self.calibration = sizes, calibration

    def score(self, text: str = "text") -> Column:
        sizes, calibration = self.sizes, self.calibration

        @F.pandas_udf("double")
        def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            compressors = sizes.compressors()
            for batch in batches:
                yield pd.Series(calibration.score(sizes.features(batch.tolist(), compressors)))

        return quality(F.col(text))


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> QualityModel:
    """Learn from documents whose ``labels.quality`` is 1 (good) or 0 (bad), a bounded sample of each.

    Without any labelled text every document gets the score 0.5.
    """
    sample = staged(labelled_sample(docs, labels, "quality", rows_per_class), "quality-sample")
    text = slices(sample.where("part < 0.5"), SLICE_CHARS)
    sizes = SizeDifference(_dictionary(text[1]), _dictionary(text[0]))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressors = sizes.compressors()
        for batch in batches:
            found = sizes.features(batch["text"].tolist(), compressors)
            yield pd.DataFrame({"label": batch["label"], "features": list(found)})

    rows = (sample.where("part >= 0.5").mapInPandas(measure, "label int, features array<double>")
            .collect())
    return QualityModel(sizes, Logistic.on_rows(rows, 4))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents outside the held-out fifth.

    Returns doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from a score of 0.3).
    """
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(id_remainder("doc_id", 5) != 0)
    model = fit_quality(docs, labels)
    return (docs.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= DECISION_SCORE).cast("int")))

"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter 3-gram is the product of
its letters' vectors, each shifted by its place; a text is the weighted sum of
its 3-grams. A language is the sum of its texts, and a new text has the language
whose vector is at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.llm.learning import id_remainder, unit_hash
from itinera.llm.staging import staged
from itinera.sources.tables import read_table

DIMENSIONS = 1024
GRAM = 3
# Documents to learn each language from.
ROWS_PER_LANGUAGE = 1500
UNKNOWN = "und"
_CODES = 0x110000
# 3-grams, and texts, worked on at a time.
BLOCK = 4096
TEXTS = 128


class TextVectors:
    """Turns texts into vectors; the same letters have the same vectors in every process."""

    def __init__(self) -> None:
        self.is_letter = np.zeros(_CODES, bool)
        self.checked = np.zeros(_CODES, bool)
        self.row_of = np.full(_CODES, -1)
        self.letters = np.zeros((0, DIMENSIONS), np.int8)

    def _learn(self, codes: np.ndarray) -> None:
        new = np.unique(codes[~self.checked[codes]])
        self.checked[new] = True
        self.is_letter[new] = [chr(c).isalpha() for c in new]

    def _rows(self, codes: np.ndarray) -> np.ndarray:
        new = np.unique(codes[self.row_of[codes] < 0])
        if len(new):
            self.row_of[new] = np.arange(len(self.letters), len(self.letters) + len(new))
            made = [np.random.default_rng(int(c)).integers(0, 2, DIMENSIONS) * 2 - 1 for c in new]
            self.letters = np.vstack([self.letters, np.array(made, np.int8)])
        return self.row_of[codes]

    def _grams(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The distinct letter 3-grams of a text as numbers, and their weights; none without letters."""
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        self._learn(codes)
        codes = np.where(self.is_letter[codes], codes, 0)
        if not codes.any():
            return np.zeros(0, np.int64), np.zeros(0)
        codes = np.concatenate([[0], codes, [0]])
        codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
        n = len(codes) - GRAM + 1
        numbers = sum(codes[k:k + n] << (21 * (GRAM - 1 - k)) for k in range(GRAM))
        grams, counts = np.unique(numbers, return_counts=True)
        return grams, np.sqrt(counts)

    def vectors(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The unit vectors of some texts, and which of them have letters. Other characters only separate words."""
        found = [self._grams(t) for t in texts]
        grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
        weights = np.concatenate([w for _, w in found])
        text = np.repeat(np.arange(len(texts)), [len(g) for g, _ in found])
        total = np.zeros((len(texts), DIMENSIONS), np.float32)
        for k in range(0, len(grams), BLOCK):
            part = grams[k:k + BLOCK]
            bound = np.ones((len(part), DIMENSIONS), np.int8)
            for place in range(GRAM):
                rows = self._rows(part >> (21 * place) & (1 << 21) - 1)
                bound *= np.roll(self.letters, place, axis=1)[rows]
            own = (at >= k) & (at < k + BLOCK)
            share = np.zeros((len(texts), len(part)), np.float32)
            share[text[own], at[own] - k] = weights[own]
            total += share @ bound.astype(np.float32)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        return total / np.maximum(size, 1e-9), np.array([len(g) > 0 for g, _ in found], bool)


class LanguageModel:
    """``predict(text)`` is a column with the language and its cosine, between 0 and 1."""

    def __init__(self, names: list[str], profiles: np.ndarray) -> None:
        self.names = names
        # What all languages share says nothing about which one it is.
        self.common = profiles.mean(axis=0) if len(names) > 1 else np.zeros(DIMENSIONS)
        centred = profiles - self.common
        self.profiles = (centred / np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def predict(self, text: str = "text") -> Column:
        names, common, profiles = self.names, self.common.astype(np.float32), self.profiles

        def predict_some(vectors: TextVectors, texts: list[str | None]) -> pd.DataFrame:
            found, has_letters = vectors.vectors(texts)
            found = found - common
            cosines = found @ profiles.T / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
            known = has_letters & bool(names)
            best = np.argmax(cosines, axis=1)
            return pd.DataFrame({"lang_pred": [names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)],
                                 "score": np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0).astype(float)})

        @F.pandas_udf("lang_pred string, score double")
        def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            vectors = TextVectors()
            for batch in batches:
                parts = [predict_some(vectors, batch.iloc[k:k + TEXTS].tolist()) for k in range(0, len(batch), TEXTS)]
                yield pd.concat(parts) if parts else pd.DataFrame({"lang_pred": [], "score": []})

        return language(F.col(text))


def fit_languages(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn a profile of each non-NULL ``lang`` from about ``rows_per_language`` of its texts, picked by hash."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    rates = known.groupBy("lang").agg((F.lit(float(rows_per_language)) / F.count(F.lit(1))).alias("rate"))
    # One row for each language, of which every task later holds a whole profile.
    sample = staged(known.join(F.broadcast(rates), "lang").where(unit_hash("doc_id", seed=5) < F.col("rate"))
                    .select("lang", "text"), "language-sample")

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors = TextVectors()
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                texts = texts.tolist()
                total = sum(vectors.vectors(texts[k:k + TEXTS])[0].sum(axis=0) for k in range(0, len(texts), TEXTS))
                yield pd.DataFrame({"lang": [name], "total": [total.astype(float)]})

    totals: dict[str, np.ndarray] = {}
    for row in sample.coalesce(16).mapInPandas(bundle, "lang string, total array<double>").collect():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.array(row["total"])
    names = sorted(totals)
    profiles = np.array([totals[n] / max(np.linalg.norm(totals[n]), 1e-9) for n in names]).reshape(-1, DIMENSIONS)
    return LanguageModel(names, profiles if names else np.zeros((1, DIMENSIONS)))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out quarter.

    Returns doc_id, held_out, lang_pred (``und`` without letters) and score.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(id_remainder("doc_id", 4) != 2))
    return (docs.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), model.predict().alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))

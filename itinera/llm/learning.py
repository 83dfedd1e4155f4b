"""What the text classifiers share: choosing labelled rows to learn from, and logistic calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Predicted 1 at or above this score.
DECISION_SCORE = 0.3


def id_remainder(doc_id: str | Column, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a fixed split into folds (NULL ids: fold 0)."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % divisor, F.lit(0))


def unit_hash(*columns: str | Column, seed: int = 0) -> Column:
    """A repeatable number in [0, 1) for the given columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 30)) / float(1 << 30)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """About ``rows_per_class`` documents of each class, as (text, label, part), with ``part`` in [0, 1).

    Rows are picked by a hash of their id at a rate that follows from the class
    counts, so the sample stays bounded and is the same on every run. Ids
    labelled more than once take their largest label; NULL texts are left out.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    rate = F.lit(0.0)
    for value, count in counts.items():
        rate = F.when(F.col("label") == value, rows_per_class / count).otherwise(rate)
    # At most a few times rows_per_class ids, each a few bytes: small enough for every task.
    picked = F.broadcast(known.where(unit_hash("doc_id", seed=1) < rate))
    return (docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(picked, "doc_id")
            .select("text", "label", unit_hash("doc_id", seed=2).alias("part")))


def slices(sample: DataFrame, chars: int) -> dict[int, list[bytes]]:
    """By label, one slice of at most ``chars`` characters of each sampled text, from a position set by its hash."""
    room = F.greatest(F.length("text") - chars, F.lit(0)) + 1
    start = (unit_hash("text", seed=3) * room).cast("int") + 1
    cut = sample.select("label", F.substring(F.col("text"), start, F.lit(chars)).alias("slice"))
    out: dict[int, list[bytes]] = {0: [], 1: []}
    for row in cut.orderBy("label", "slice").collect():
        out[row["label"]].append(row["slice"].encode())
    return out


class Logistic:
    """Logistic regression on standardised features; ``score`` is the probability of label 1."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> None:
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-9
        x, y = self._design(features), labels.astype(float)
        # One more row of each class, with average features, keeps the weights finite when a class is absent.
        x, y = np.vstack([x, np.eye(1, x.shape[1], x.shape[1] - 1).repeat(2, axis=0)]), np.append(y, [0.0, 1.0])
        self.weights = np.zeros(x.shape[1])
        penalty = ridge * len(y) * np.eye(x.shape[1])
        penalty[-1, -1] = 0
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty + 1e-6 * np.eye(x.shape[1])
            self.weights -= np.linalg.solve(hessian, x.T @ (p - y) + penalty @ self.weights)

    @classmethod
    def on_rows(cls, rows: list, width: int) -> Logistic:
        """Fit to collected rows of (label, features); no rows leave every score at 0.5."""
        if not rows:
            return cls(np.zeros((1, width)), np.array([0.5]))
        rows = sorted(rows, key=lambda r: (r["label"], r["features"]))  # so that every run sums in the same order
        return cls(np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows]))

    def _design(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.scale, -8, 8)
        return np.hstack([z, np.ones((len(z), 1))])

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._design(features) @ self.weights, -30, 30)))

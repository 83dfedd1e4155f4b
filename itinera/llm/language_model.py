"""Scoring documents with a hashed maximum-entropy language model.

The probability of a word has two factors. A softmax over word classes sees the
words and classes before it: the last word, the last two, and the one before the
last alone (a skip feature), each hashed to a row of weights. Within its class, a
word has its smoothed relative frequency in the whole training corpus. Classes
follow from spelling, so unknown words have one too; one more class stands for
repeating the last word. Classes and weights start from a sample; then all
training texts are read whole, once for the classes and once, in large batches,
for gradient steps whose sums Spark adds up over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.llm.learning import id_remainder, unit_hash
from itinera.llm.staging import staged
from itinera.llm.words import WordHasher, mix
from itinera.sources.tables import read_table

# Spelling groups, and kinds of word endings; a class is a pair of them.
GROUPS = 8
ENDINGS = 4
REPEATED = GROUPS * ENDINGS
CLASSES = REPEATED + 1
ROWS = 1 << 14
# Training documents that give classes and weights to start from, and gradient steps over them.
STARTING_TEXTS = 3000
STEPS = 12
# Batches that all training documents are then dealt into, for one step each.
BATCHES = 12
# Tasks that sum over the texts of a step, 2 MB each, and tasks that add these sums up.
SUMS = 96
ADDERS = 8
RATE = 1.0
# Documents in a block that is scored together, and bytes of text worked on at a time.
BLOCK_DOCS = 3000
BUFFER = 1 << 20
# Buffers whose words are counted together before they are sent on.
BUFFERS_COUNTED = 12
# The end of a text as a word: a byte that UTF-8 never uses.
END = b" \xff "

_ENDING = np.zeros(256, np.int64)
_ENDING[list(b".!?")] = 1
_ENDING[list(b",;:")] = 2
_ENDING[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".!?,;:"]] = 3


class Reader:
    """Turns texts into word hashes and classes."""

    def __init__(self, spelling: np.ndarray) -> None:
        self.hasher, self.spelling = WordHasher(), spelling
        self.end = self.hasher.spans(END)[0][0]

    def tokens(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Hash and class of each word. Spelling is looked at once for each distinct word."""
        words, codes, starts, ends = self.hasher.spans(data)
        _, first, which = np.unique(words, return_index=True, return_inverse=True)
        starts, ends = starts[first], ends[first]
        sizes = ends - starts + 1  # pairs of bytes, with the spaces around the word
        at = np.repeat(starts - 1 - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        pairs = codes[at].astype(np.int64) << 8 | codes[at + 1]
        fit = np.add.reduceat(self.spelling[pairs], np.cumsum(sizes) - sizes, axis=0)
        return words, (fit.argmax(axis=1) * ENDINGS + _ENDING[codes[ends - 1]])[which]

    def buffers(self, texts: list[str | None]) -> Iterator[bytes]:
        """Texts, each closed by ``END``, joined up to about ``BUFFER`` bytes."""
        some, size = [], 0
        for text in texts:
            some.append((text or "").encode("utf-8", "surrogatepass"))
            size += len(some[-1])
            if size >= BUFFER:
                yield END.join(some) + END
                some, size = [], 0
        if some:
            yield END.join(some) + END

    def features(self, words: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of weights for each word, from the words before it in its text, and its class."""
        start = np.concatenate([[True], (words == self.end)[:-1]])
        last = np.where(start, np.uint64(1), np.concatenate([words[:1], words[:-1]]))
        skip = np.where(start, np.uint64(2), np.concatenate([last[:1], last[:-1]]))
        kind = np.where(start, CLASSES, np.concatenate([classes[:1], classes[:-1]])).astype(np.uint64)
        before = np.where(start, np.uint64(CLASSES), np.concatenate([kind[:1], kind[:-1]]))
        both = kind * np.uint64(64) + before
        again = (last == skip).astype(np.uint64)
        keys = [last, skip ^ np.uint64(0x5555), both * np.uint64(4) + again + np.uint64(1 << 20), mix(last) + skip]
        rows = np.stack([mix(k + np.uint64(n)) % np.uint64(ROWS) for n, k in enumerate(keys)]).astype(np.int64)
        return rows, np.where(~start & (words == last), REPEATED, classes)


def class_log_probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    logits = weights[rows[0]]
    for r in rows[1:]:
        logits = logits + weights[r]
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _log_spelling(centres: np.ndarray, prior: np.ndarray) -> np.ndarray:
    return np.log((centres + 50 * prior) / (centres.sum(axis=1, keepdims=True) + 50) / prior)


def spelling_groups(texts: list[bytes]) -> np.ndarray:
    """Log-probabilities of byte pairs in ``GROUPS`` groups of texts, found by k-means with likelihoods."""
    counts = np.zeros((max(len(texts), GROUPS), 1 << 16), np.float32)
    for row, text in zip(counts, texts, strict=False):
        codes = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.int64)
        np.add.at(row, codes[:-1] << 8 | codes[1:], 1)
    everywhere = counts.sum(axis=0) + 0.01
    prior = everywhere / everywhere.sum()
    chosen = [0]  # start from texts that are far apart
    for _ in range(GROUPS - 1):
        fit = [counts @ np.log((counts[c] + 50 * prior) / (counts[c].sum() + 50) / prior) for c in chosen]
        chosen.append(int(np.argmin(np.max(fit, axis=0) / np.maximum(counts.sum(axis=1), 200))))
    centres = counts[chosen]
    for _ in range(8):
        spelling = _log_spelling(centres, prior)
        group = (counts @ spelling.T).argmax(axis=1)
        centres = np.array([counts[group == g].sum(axis=0) for g in range(GROUPS)])
    return spelling.T.astype(np.float32).copy()


def _sum_rows(matrix: np.ndarray, n: int = 0) -> pd.DataFrame:
    """A task's sums as one record for each row of ``matrix``, with the number of words they are from."""
    return pd.DataFrame({"row": range(len(matrix)), "n": n, "total": [r.astype(np.float32).tobytes() for r in matrix]})


def _added(sums: DataFrame, rows: int, width: int) -> tuple[int, np.ndarray]:
    """The total of all tasks' sums, added up by Spark, so that the driver gets a single matrix."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        words: dict[int, int] = {}
        for batch in batches:
            for row, n, total in zip(batch["row"], batch["n"], batch["total"], strict=True):
                words[row] = words.get(row, 0) + n
                totals[row] = totals.get(row, 0) + np.frombuffer(total, np.float32).astype(float)
        yield pd.DataFrame({"row": list(totals), "n": list(words.values()), "total": [t.tobytes() for t in totals.values()]})

    matrix, n = np.zeros((rows, width)), 0
    for r in sums.repartition(ADDERS, "row").mapInPandas(add, "row int, n long, total binary").collect():
        matrix[r["row"]], n = np.frombuffer(r["total"]), r["n"]
    return n, matrix


def regrouped(texts: DataFrame, spelling: np.ndarray) -> np.ndarray:
    """The spelling of each group, from all texts that fit it best."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres = np.zeros((GROUPS, 1 << 16))
        for batch in batches:
            for text in batch["text"]:
                codes = np.frombuffer(b" " + text.encode("utf-8", "surrogatepass").lower() + b" ", np.uint8)
                pairs = np.bincount(codes[:-1].astype(np.int64) << 8 | codes[1:], minlength=1 << 16)
                centres[(pairs.astype(np.float32) @ spelling).argmax()] += pairs
        yield _sum_rows(centres)

    sums = texts.coalesce(SUMS).mapInPandas(count, "row int, n long, total binary")
    _, centres = _added(sums, GROUPS, 1 << 16)
    everywhere = centres.sum(axis=0) + 0.01
    return _log_spelling(centres, everywhere / everywhere.sum()).T.astype(np.float32).copy()


def train_weights(steps: list[DataFrame], spelling: np.ndarray) -> np.ndarray:
    """A gradient step over each of the tables of texts, with a step size for each weight.

    Every task returns the sum over its texts.
    """
    weights = np.zeros((ROWS, CLASSES), np.float32)
    squares = np.full_like(weights, 1e-8)
    for texts in steps:
        # Executors keep what they were sent until it is destroyed.
        sent = texts.sparkSession.sparkContext.broadcast(weights)

        def gradient(batches: Iterator[pd.DataFrame], sent: Broadcast = sent) -> Iterator[pd.DataFrame]:
            weights = sent.value
            reader, total, n = Reader(spelling), np.zeros(ROWS * CLASSES), 0
            for batch in batches:
                for data in reader.buffers(batch["text"].tolist()):
                    rows, classes = reader.features(*reader.tokens(data))
                    error = np.exp(class_log_probabilities(weights, rows))
                    error[np.arange(len(classes)), classes] -= 1
                    n += len(classes)
                    for k in range(CLASSES):
                        for r in rows:
                            total[k * ROWS:(k + 1) * ROWS] += np.bincount(r, error[:, k], ROWS)
            yield _sum_rows(total.reshape(CLASSES, ROWS), n)

        sums = texts.coalesce(SUMS).mapInPandas(gradient, "row int, n long, total binary")
        n, slope = _added(sums, CLASSES, ROWS)
        sent.destroy()
        slope = slope.T.astype(np.float32) / max(n, 1)
        squares += slope ** 2
        weights = weights - RATE * slope / np.sqrt(squares)
    return weights


def word_counts(docs: DataFrame, spelling: np.ndarray) -> DataFrame:
    """How often each word occurs in all documents, as (word, class, n); words are 64-bit hashes."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(spelling)
        for batch in batches:
            buffers = reader.buffers(batch["text"].tolist())
            while found := [reader.tokens(data) for data in islice(buffers, BUFFERS_COUNTED)]:
                words, classes = (np.concatenate(x) for x in zip(*found, strict=True))
                words, first, n = np.unique(words, return_index=True, return_counts=True)
                yield pd.DataFrame({"word": words.view(np.int64), "class": classes[first], "n": n})

    return docs.select("text").mapInPandas(count, "word long, class int, n long").groupBy("word").agg(
        F.min("class").alias("class"), F.sum("n").alias("n"))


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of whole texts under a model learned from ``training`` (same columns).

    Returns for each row doc_id, n_tokens (words and one end), n_known (of them in
    the training corpus), train_tokens, base_score (by word frequency alone) and
    score. A NULL text is empty; an empty text is its end alone.

    Documents are dealt into blocks by their id. Only the words of a block travel
    to the table of counts and back, so no task holds the whole vocabulary.
    """
    share = STARTING_TEXTS / max(training.count(), 1)
    whole = training.where(F.col("text").isNotNull())
    sample = staged(whole.where(unit_hash("doc_id", seed=31) < share).select("text"), "model-sample")
    pieces = [r[0].encode() for r in sample.select(F.substring("text", 1, 2000).alias("t")).orderBy("t").collect()]
    spelling = regrouped(whole.select("text"), spelling_groups(pieces[::max(1, len(pieces) // 1000)]))
    steps = [sample.coalesce(12)] * STEPS
    if share < 1:  # otherwise the sample is all there is
        batch = F.floor(unit_hash("doc_id", seed=33) * BATCHES)
        steps += [whole.where(batch == k).select("text") for k in range(BATCHES)]
    weights = train_weights(steps, spelling)

    counts = staged(word_counts(training, spelling), "word-counts")
    by_class = {r["class"]: (r["n"], r["v"]) for r in
                counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()}
    total, distinct = (sum(x[k] for x in by_class.values()) for k in (0, 1))
    class_size = np.array([by_class.get(k, (0, 0))[0] + 0.5 * (by_class.get(k, (0, 0))[1] + 1) for k in range(CLASSES)])

    blocks = max(1, -(-docs.count() // BLOCK_DOCS))
    kind = docs.schema["doc_id"].dataType.simpleString()
    dealt = docs.select(F.floor(unit_hash("doc_id", seed=32) * blocks).alias("block"), "doc_id", "text")
    dealt = dealt.repartition("block")  # one shuffle of the texts serves both uses below

    def vocabulary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(spelling)
        for batch in batches:
            for block, texts in batch.groupby("block")["text"]:
                found = [np.unique(reader.hasher.spans(data)[0]) for data in reader.buffers(texts.tolist())]
                yield pd.DataFrame({"block": block, "word": np.unique(np.concatenate(found)).view(np.int64)})

    known = dealt.mapInPandas(vocabulary, "block long, word long").join(counts.select("word", "n"), "word")

    def score(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        reader = Reader(spelling)
        table = words.drop_duplicates("word")
        lexicon, n = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
        order = np.argsort(lexicon)
        lexicon, n = np.append(lexicon[order], np.uint64(0)), np.append(n[order], 0)
        parts = []
        for data in reader.buffers(texts["text"].tolist()):
            tokens, spelled = reader.tokens(data)
            at = np.searchsorted(lexicon[:-1], tokens)
            c = np.where(lexicon[at] == tokens, n[at], 0)
            rows, classes = reader.features(tokens, spelled)
            chosen = np.concatenate([
                class_log_probabilities(weights, rows[:, k:k + 20_000])[np.arange(len(some)), some]
                for k in range(0, len(classes), 20_000) for some in [classes[k:k + 20_000]]])
            within = np.where(classes == REPEATED, 0.0, np.log((c + 0.5) / class_size[spelled]))
            ends = np.flatnonzero(tokens == reader.end)
            starts = np.concatenate([[0], ends[:-1] + 1])
            parts.append(np.stack([ends - starts + 1, np.add.reduceat(c > 0, starts, dtype=float),
                                   np.add.reduceat(np.log10((c + 0.5) / (total + 0.5 * (distinct + 1))), starts),
                                   np.add.reduceat(chosen + within, starts) / np.log(10)]))
        found = np.concatenate(parts, axis=1) if parts else np.zeros((4, 0))
        return pd.DataFrame({"doc_id": texts["doc_id"], "n_tokens": found[0].astype(int),
                             "n_known": found[1].astype(int), "train_tokens": int(total),
                             "base_score": found[2], "score": found[3]})

    return dealt.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learned from the documents outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score_documents(docs, docs.where(id_remainder("doc_id", 5) != 1))
    return scores.select("doc_id", (id_remainder("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")

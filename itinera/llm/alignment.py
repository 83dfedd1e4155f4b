"""Aligning the tokens of two tokenizers over the same bytes, and counting which tokens meet.

Byte offsets where tokens of both tokenizers end cut a text into groups; every
token of the one is linked with every token of the other in its group.

Most texts are aligned word by word, each distinct word once. A very long text is
cut into byte ranges that separate tasks encode. As the tokenizers can be cut at
different places only, such a range gives a fragment: tokens still open at its
start, closed groups, tokens still open at its end. Fragments of neighbouring
ranges combine into one, in any grouping, so a tree of Spark tasks puts the text
together again.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.llm.staging import staged
from itinera.llm.tokens import (TOKENIZER_FILE, Ragged, byte_level_encoder, distinct, slices, sums_by_run,
                                tokenizer_path, words_of)
from itinera.sources.tables import read_table

PIECE_FILE = "piece_bpe_32k.model"
# Longer texts are cut into ranges of this many characters.
RANGE_CHARS = 1 << 16
# Fragments that one task puts together.
FAN_IN = 16
SLICE_BYTES = 1 << 21
_ID_BITS = 32
_NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies, and that byte.

    Visible characters of Latin-1 stand for their own code; the other bytes, in
    order, are the characters from 256 on.
    """
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenizerPair:
    """Both tokenizers, and the bytes that each of their tokens stands for."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.encode_a = byte_level_encoder(byte_path, special_text=False, most=150_000)
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        byte_of, vocabulary = byte_alphabet(), self.encode_a.tokenizer
        names = [vocabulary.id_to_token(i) or "" for i in range(vocabulary.get_vocab_size())]
        self.bytes_a = self._table([bytes(byte_of.get(c, 32) for c in n) for n in names])
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_b = self._table([bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode()
                                    for i, n in enumerate(names)])
        # Characters found in no longer piece: a text can be cut on both sides of them.
        self.joined = {c for n in names if len(n) > 1 for c in n}
        self.line_end = self.pieces.encode("\n")

    @staticmethod
    def _table(tokens: list[bytes]) -> Ragged:
        return Ragged(np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens], np.int64))

    def encode_b(self, strings: list[str]) -> Ragged:
        """Ids of strings that follow a space."""
        return Ragged.of(self.pieces.encode(strings, num_threads=1))

    def place_a(self, text: str, at: int) -> int:
        """The first place from ``at`` on where the byte-level tokenizer always starts a token."""
        while at < len(text) and not (text[at - 1].isalpha() and not text[at].isalpha() and text[at].isascii()):
            at += 1
        return at

    def place_b(self, text: str, at: int) -> int:
        """The first place from ``at`` on where the piece tokenizer always starts a token."""
        def apart(x: str, y: str) -> bool:
            return x != " " and (y == " " or x not in self.joined or y not in self.joined)

        while at < len(text) and not apart(text[at - 1], text[at]):
            at += 1
        return at


@lru_cache(maxsize=1)
def tokenizer_pair(byte_path: str, piece_path: str) -> TokenizerPair:
    return TokenizerPair(byte_path, piece_path)


@dataclass
class Groups:
    """Closed groups in order: as text, their numbers of tokens, groups and links, and how often each id pair is linked."""

    text: list[str] = field(default_factory=list)
    numbers: np.ndarray = field(default_factory=lambda: np.zeros(4, np.int64))
    links: Counter = field(default_factory=Counter)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.text.append(",".join(map(str, a.tolist())) + "|" + ",".join(map(str, b.tolist())))
        self.numbers = self.numbers + [len(a), len(b), 1, len(a) * len(b)]
        self.links.update(((a.astype(np.int64) << _ID_BITS)[:, None] | b).ravel().tolist())

    def __add__(self, other: Groups) -> Groups:
        return Groups(self.text + other.text, self.numbers + other.numbers, self.links + other.links)


@dataclass
class Tokens:
    """Tokens of both tokenizers by id, with the byte offsets in the document where they end."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*[np.concatenate(x) for x in zip(self.parts(), other.parts(), strict=True)])

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.a, self.a_ends, self.b, self.b_ends

    def cut(self) -> list[Tokens]:
        """Parts between the offsets where tokens of both end; the last part is what follows the last of them."""
        common = np.intersect1d(self.a_ends, self.b_ends)
        at_a, at_b = np.searchsorted(self.a_ends, common, "right"), np.searchsorted(self.b_ends, common, "right")
        a, a_ends, b, b_ends = (np.split(x, at) for x, at in zip(self.parts(), (at_a, at_a, at_b, at_b), strict=True))
        return [Tokens(*x) for x in zip(a, a_ends, b, b_ends, strict=True)]


NO_TOKENS = Tokens(*[np.empty(0, np.int64)] * 4)


@dataclass
class Fragment:
    """A byte range: the open tokens at its start, closed groups, and the open tokens at its end.

    Without ``closed``, no group border is known yet and all tokens are in ``prefix``.
    """

    prefix: Tokens = field(default_factory=lambda: NO_TOKENS)
    closed: Groups | None = None
    suffix: Tokens = field(default_factory=lambda: NO_TOKENS)
    exact: bool = True

    def __add__(self, other: Fragment) -> Fragment:
        """The fragment of both ranges, of which ``other`` is the later one. This is associative."""
        *groups, rest = ((self.prefix if self.closed is None else self.suffix) + other.prefix).cut()
        exact = self.exact and other.exact
        if not groups:
            if other.closed is not None:
                return Fragment(self.prefix, (self.closed or Groups()) + other.closed, other.suffix, exact)
            return Fragment(rest, None, NO_TOKENS, exact) if self.closed is None else \
                Fragment(self.prefix, self.closed, rest, exact)
        prefix, closed = self.prefix, Groups()
        if self.closed is None:
            prefix, *groups = groups
        for g in groups:
            closed.add(g.a, g.b)
        closed = (self.closed or Groups()) + closed
        if other.closed is None:
            return Fragment(prefix, closed, rest, exact)
        return Fragment(prefix, closed + other.closed, other.suffix, exact)


START = Fragment(closed=Groups())


def fragment_of(pair: TokenizerPair, text_a: str, start_a: int, text_b: str, start_b: int) -> Fragment:
    """The fragment of a range that starts at byte ``start_a`` for the one tokenizer and at ``start_b`` for the other."""
    a = pair.encode_a(pa.array([text_a], pa.string())).values.astype(np.int64)
    # A line end keeps the tokenizer from putting a space before the text.
    b = np.array(pair.pieces.encode("\n" + text_b)[len(pair.line_end):], np.int64)
    exact = (pair.bytes_a.take(a).tobytes(), pair.bytes_b.take(b).tobytes()) == (text_a.encode(), text_b.encode())
    tokens = Tokens(a, start_a + np.cumsum(pair.bytes_a.lengths[a]), b, start_b + np.cumsum(pair.bytes_b.lengths[b]))
    return Fragment(exact=exact) + Fragment(tokens)


def ranges_of(pair: TokenizerPair, text: str, chars: int) -> Iterator[tuple[str, int, str, int]]:
    """The text after a space in ranges of about ``chars`` characters, as arguments of ``fragment_of``."""
    text, at, bytes_before = " " + text, (0, 0), (0, 0)
    for border in range(chars, len(text) + chars, chars):
        to = pair.place_a(text, max(border, at[0])), pair.place_b(text, max(border, at[1]))
        if border >= len(text):
            to = len(text), len(text)
        part_a, part_b = text[at[0]:to[0]], text[at[1]:to[1]]
        yield part_a, bytes_before[0], part_b, bytes_before[1]
        at, bytes_before = to, (bytes_before[0] + len(part_a.encode()), bytes_before[1] + len(part_b.encode()))


# ----------------------------------------------------------------------------- blocks of documents

# One row for many documents: their numbers, the id pairs linked in any of them with the number of documents that
# hold each, and for every document its pairs (places in that list) with the number of links of each.
BLOCK = ("block string, doc_id array<{id_type}>, " + "".join(f"{n} array<long>, " for n in _NUMBERS)
         + "groups_sha256 array<string>, pairs array<long>, held array<long>, own binary")


def _block(name: str, doc_ids: pa.Array, numbers: np.ndarray, texts: list[str], pairs: np.ndarray, doc: np.ndarray,
           place: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    own = np.concatenate([np.bincount(doc, minlength=len(texts)), place, times]).astype("<u4")
    packed = zstandard.ZstdCompressor(level=1).compress(own.view(np.uint8).reshape(-1, 4).T.tobytes())
    hashes = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts]
    lists = [doc_ids, *map(pa.array, numbers), pa.array(hashes, pa.string()), pa.array(pairs),
             pa.array(np.bincount(place, minlength=len(pairs)))]
    columns = [pa.array([name]), *[pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists],
               pa.array([packed], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in BLOCK.split(", ")])


def _joined_text(ids: np.ndarray, sizes: np.ndarray, between: str) -> pa.Array:
    return _joined(pa.array(ids).cast(pa.string()), sizes, between)


def _joined(strings: pa.Array, sizes: np.ndarray, between: str) -> pa.Array:
    """Runs of strings joined, with the lengths of the runs in ``sizes``."""
    edges = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(edges, strings), between)


def align_batch(pair: TokenizerPair, part: pa.RecordBatch, name: str) -> pa.RecordBatch:
    """The block of documents whose texts are aligned word by word."""
    words, counts = words_of(part["text"])
    words, at = distinct(words)
    strings = words.to_pylist()
    a = pair.encode_a(pc.binary_join_element_wise(pa.scalar("", words.type), words, pa.scalar(" ", words.type)))
    b = pair.encode_b(strings)
    # Words whose tokens do not give back their bytes leave their whole document without tokens.
    size = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    data = Ragged(np.frombuffer((" " + " ".join(strings)).encode(), np.uint8), size)
    good = np.array(strings) != ""
    for ids, table in ((a, pair.bytes_a), (b, pair.bytes_b)):
        good &= sums_by_run(table.lengths[ids.values], ids.lengths) == size
        same = np.flatnonzero(good)
        differs = table.take(ids.take(same)) != data.take(same)
        good[same] = sums_by_run(differs, size[same]) == 0
    a, b = (Ragged(x.values[np.repeat(good, x.lengths)].astype(np.int64), x.lengths * good) for x in (a, b))

    ends_a, ends_b = np.cumsum(pair.bytes_a.lengths[a.values]), np.cumsum(pair.bytes_b.lengths[b.values])
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
    in_a, in_b = np.bincount(group_a, minlength=len(common)), np.bincount(group_b, minlength=len(common))
    groups = np.bincount(np.searchsorted(np.cumsum(size * good), common), minlength=len(good))
    group_text = pc.binary_join_element_wise(_joined_text(a.values, in_a, ","), _joined_text(b.values, in_b, ","), "|")
    word_text = _joined(group_text, groups, ";")

    times = in_b[group_a]
    linked = Ragged(b.values, in_b).take(group_a) | (np.repeat(a.values, times) << _ID_BITS)
    pairs, place = np.unique(linked, return_inverse=True)
    links = Ragged(place, sums_by_run(times, a.lengths))

    whole = sums_by_run(~good[at], counts) == 0
    at, counts = at[np.repeat(whole, counts)], counts * whole
    numbers = np.array([sums_by_run(x[at], counts) for x in (a.lengths, b.lengths, groups, links.lengths)])
    texts = _joined(word_text.take(pa.array(at)), counts, ";").to_pylist()
    key = np.repeat(np.arange(len(counts)), numbers[3]) * max(len(pairs), 1) + links.take(at)
    key, times = np.unique(key, return_counts=True)
    return _block(name, part["doc_id"], numbers, texts, pairs, key // max(len(pairs), 1), key % max(len(pairs), 1), times)


def _align_long_texts(docs: DataFrame, paths: tuple[str, str], chars: int, schema: str) -> DataFrame:
    """Blocks of one document each, whose byte ranges are encoded and put together by separate tasks."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, task, number = tokenizer_pair(*paths), TaskContext.get().partitionId(), 0
        for batch in batches:
            for k, text in enumerate(batch["text"]):
                number += 1
                for place, part in enumerate(ranges_of(pair, text.as_py(), chars)):
                    columns = [batch["doc_id"].slice(k, 1), pa.array([f"{task}-{number}"]), pa.array([place]),
                               *[pa.array([x]) for x in part]]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "place", "a", "at_a", "b", "at_b"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*paths)
        for batch in batches:
            for k, row in enumerate(batch.select(["a", "at_a", "b", "at_b"]).to_pylist()):
                found = fragment_of(pair, row["a"], row["at_a"], row["b"], row["at_b"])
                yield pa.RecordBatch.from_arrays([*[batch[c].slice(k, 1) for c in ("doc_id", "text", "place")],
                                                  pa.array([pickle.dumps(found)])], ["doc_id", "text", "place", "fragment"])

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        found = reduce(lambda x, y: x + y, map(pickle.loads, group.sort_values("place")["fragment"]))
        first = group.iloc[:1]
        return first.assign(place=first["place"] // FAN_IN, fragment=[pickle.dumps(found)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (name, data) in enumerate(zip(batch["text"].to_pylist(), batch["fragment"].to_pylist(), strict=True)):
                found = START + pickle.loads(data)
                groups = found.closed if found.exact else Groups()
                code = np.array(sorted(groups.links), np.int64)
                times = np.array([groups.links[c] for c in code.tolist()], np.int64)
                yield _block(f"long-{name}", batch["doc_id"].slice(k, 1), groups.numbers[:, None], [";".join(groups.text)],
                             code, np.zeros(len(code), np.int64), np.arange(len(code)), times)

    kind = docs.schema["doc_id"].dataType.simpleString()
    ranges = staged(docs.mapInArrow(cut, f"doc_id {kind}, text string, place long, a string, at_a long, b string, at_b long"),
                    "text-ranges")
    last = ranges.agg(F.max("place")).first()[0]
    fragment = f"doc_id {kind}, text string, place long, fragment binary"
    # Few bytes, but much work: a fixed number keeps Spark from joining the tasks.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fragments = ranges.repartition(tasks, "text", "place").mapInArrow(encode, fragment)
    while last:
        fragments = staged(fragments, "text-fragments")
        fragments = fragments.groupBy("text", (F.col("place") / FAN_IN).cast("long")).applyInPandas(combine, fragment)
        last //= FAN_IN
    return fragments.mapInArrow(finish, schema)


def align_tokenizers(docs: DataFrame, tokenizer_dir: str | None = None, range_chars: int = RANGE_CHARS) -> DataFrame:
    """How the tokens of two tokenizers meet in each document, and how common these meetings are.

    Returns doc_id, the numbers of tokens, groups and links (n_a, n_b, n_groups,
    n_links), n_best (links to the partner that the first token is linked with in
    most documents, ties included), count_sum (over all links, the documents that
    hold the same id pair linked) and groups_sha256 of the groups written as
    ``a1,a2|b1;a3|b2,b3``. Documents without text, and texts that a tokenizer
    does not give back exactly, have zeros and an empty hash. Repeated rows are
    documents of their own.

    Only id pairs and their counts are shuffled one by one, once for each block of
    documents; what the documents hold stays packed.
    """
    paths = tokenizer_path(tokenizer_dir, TOKENIZER_FILE), tokenizer_path(tokenizer_dir, PIECE_FILE)
    schema = BLOCK.format(id_type=docs.schema["doc_id"].dataType.simpleString())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, task = tokenizer_pair(*paths), TaskContext.get().partitionId()
        parts = chain.from_iterable(slices(b, most=SLICE_BYTES) for b in batches)
        for number, part in enumerate(parts):
            yield align_batch(pair, part, f"{task}-{number}")

    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text") > range_chars, F.lit(False))
    blocks = staged(docs.where(~is_long).mapInArrow(align, schema), "aligned-blocks").unionByName(
        staged(_align_long_texts(docs.where(is_long), paths, range_chars, schema), "aligned-blocks"))

    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "of"))
    pairs = pairs.select("block", "place", F.col("of.pairs").alias("pair"), F.col("of.held").alias("held"))
    totals = pairs.groupBy("pair").agg(F.sum("held").alias("documents")).withColumn("a", F.shiftright("pair", _ID_BITS))
    totals = staged(totals, "pair-counts")
    most = totals.groupBy("a").agg(F.max("documents").alias("most"))
    known = totals.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    # As many entries as the block has id pairs.
    known = (pairs.join(known, "pair").groupBy("block")
             .agg(F.array_sort(F.collect_list(F.struct("place", "documents", "best"))).alias("known"))
             .select("block", F.col("known.documents").alias("documents"), F.col("known.best").alias("best")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                one = {c: batch[c][k] for c in batch.schema.names}
                documents, best = ([] if one[c].values is None else one[c].values.to_numpy(zero_copy_only=False)
                                   for c in ("documents", "best"))
                n = len(one["doc_id"])
                packed = np.frombuffer(zstandard.ZstdDecompressor().decompress(one["own"].as_py()), np.uint8)
                own = np.ascontiguousarray(packed.reshape(4, -1).T).view("<u4").ravel().astype(np.int64)
                sizes, (place, times) = own[:n], own[n:].reshape(2, -1)
                sums = [sums_by_run(times * np.asarray(x, np.int64)[place], sizes) for x in (best, documents)]
                yield pa.RecordBatch.from_arrays(
                    [one["doc_id"].values, *[one[c].values for c in _NUMBERS], *map(pa.array, sums),
                     one["groups_sha256"].values], names)

    names = ["doc_id", *_NUMBERS, "n_best", "count_sum", "groups_sha256"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, " + "".join(f"{n} long, " for n in names[1:-1]) + "groups_sha256 string"
    return blocks.drop("pairs", "held").join(known, "block", "left").mapInArrow(count, result)


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alignment of a byte-level and a piece tokenizer over all documents."""
    return align_tokenizers(read_table(spark, tables_dir, "documents"))

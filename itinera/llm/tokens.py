"""Token ids of whole texts, worked out once for each distinct word of a batch of texts."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TOKENIZER_FILE = "byte_bpe_50k.json"
# Closes every document.
END_ID = 0
PIECES = "doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
# Texts are worked on in groups of about this many bytes; a worker's memory grows by some 30 times as much.
SLICE_BYTES = 1 << 21
WORDS_AT_ONCE = 1_000
# White space as any of the tokenizers may see it.
_WHITE = r"\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_UNEVEN = f"^ | $|[{_WHITE}] | [{_WHITE}]"
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_path(folder: str | None, name: str) -> str:
    """A tokenizer's file in ``folder``, or else in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Ragged:
    """Lists of numbers stored one after another."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self.values, self.lengths = values, lengths
        self.starts = np.cumsum(lengths) - lengths

    @classmethod
    def of(cls, lists: list[list[int]], kind: str = "<u4") -> Ragged:
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        return cls(np.fromiter(chain.from_iterable(lists), kind, int(lengths.sum())), lengths)

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The lists with these numbers, joined."""
        lengths = self.lengths[rows]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.starts[rows] - ends + lengths, lengths)
        return self.values[shift + np.arange(len(shift))]


def sums_by_run(values: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, whose lengths are ``runs``."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(runs)
    return total[ends] - total[ends - runs]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most ``most`` bytes of text, or of one row."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(size):
        room = most + (size[at - 1] if at else 0)
        to = max(at + 1, int(np.searchsorted(size, room, "right")))
        yield batch.slice(at, to - at)
        at = to


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut at each single space between two other characters, and the number of words of each.

    A tokenizer that puts a space before the word after it gives such words the
    same ids alone (with that space) as in their text. All other white space
    stays inside a word. NULL is read as an empty text, which is one empty word.
    """
    texts = pc.fill_null(texts, "")
    uneven = pc.match_substring_regex(texts, _UNEVEN).to_numpy(zero_copy_only=False)
    lists = pc.split_pattern(texts, " ")
    if uneven.any():
        cut = [_BETWEEN_WORDS.split(t) for t in texts.filter(pa.array(uneven)).to_pylist()]
        lists = pc.replace_with_mask(pa.array(np.arange(len(texts))), pa.array(uneven),
                                     pa.array(np.arange(len(texts), len(texts) + len(cut))))
        lists = pa.concat_arrays([pc.split_pattern(texts, " "), pa.array(cut, pa.list_(texts.type))]).take(lists)
    return lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)


def distinct(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words, and which of them stands at each place."""
    found = words.dictionary_encode()
    return found.dictionary, found.indices.to_numpy(zero_copy_only=False)


class ByteLevelEncoder:
    """Encodes strings with the tokenizer in a file, without adding special tokens.

    The spelling of a special token inside a text gives that token, or ordinary
    ids when ``special_text`` is False. Ids of the first ``most`` strings are
    remembered, which include the common ones.
    """

    def __init__(self, path: str, special_text: bool, most: int) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_text
        # In a byte-level vocabulary, each character of a token stands for one byte.
        self.bytes_of = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.most = most
        self.rows: dict[str, int] = {}
        self.ids = Ragged.of([])

    def _encoded(self, strings: list[str]) -> Ragged:
        """The ids of each string. Words after a space are encoded together, and told apart by the bytes of their ids."""
        after_space = np.array([len(s) > 1 and s[0] == " " and s[1:] == s.strip() for s in strings], bool)
        joined, alone = np.flatnonzero(after_space), np.flatnonzero(~after_space)
        found, lengths = [], []
        for k in range(0, len(joined), WORDS_AT_ONCE):
            words = [strings[i] for i in joined[k:k + WORDS_AT_ONCE].tolist()]
            ids = np.array(self.tokenizer.encode("".join(words), add_special_tokens=False).ids, "<u4")
            ends = np.cumsum([len(w.encode()) for w in words])
            lengths.append(np.diff(np.searchsorted(np.cumsum(self.bytes_of[ids]), ends, "right"), prepend=0))
            found.append(ids)
        for k in alone.tolist():
            found.append(np.array(self.tokenizer.encode(strings[k], add_special_tokens=False).ids, "<u4"))
            lengths.append([len(found[-1])])
        if not len(strings):
            return Ragged.of([])
        ids = Ragged(np.concatenate(found), np.concatenate(lengths).astype(np.int64))
        place = np.argsort(np.concatenate([joined, alone]))
        return Ragged(ids.take(place), ids.lengths[place])

    def _looked_up(self, strings: list[str]) -> tuple[Ragged, np.ndarray]:
        """Lists of ids, and which of them belongs to each string."""
        rows = np.fromiter((self.rows.get(s, -1) for s in strings), np.int64, len(strings))
        missing = np.flatnonzero(rows < 0)
        new = [strings[k] for k in missing.tolist()]
        more, held = self._encoded(new), len(self.ids.lengths)
        rows[missing] = np.arange(held, held + len(new))
        ids = Ragged(np.concatenate([self.ids.values, more.values]), np.concatenate([self.ids.lengths, more.lengths]))
        if held + len(new) <= self.most:
            self.rows.update(zip(new, range(held, held + len(new)), strict=True))
            self.ids = ids
        return ids, rows

    def __call__(self, strings: pa.Array) -> Ragged:
        """The ids of each string. Closing punctuation after a letter or digit is always a token of its own."""
        stems = pc.utf8_rtrim(strings, characters=".,;:!?")
        whole = pc.invert(pc.utf8_is_alnum(pc.utf8_slice_codeunits(stems, -1)))
        stems = pc.if_else(whole, strings, stems)
        kept = pc.utf8_length(stems).to_numpy(zero_copy_only=False)
        cut = np.flatnonzero(kept < pc.utf8_length(strings).to_numpy(zero_copy_only=False))
        ends = pa.array([s[k:] for s, k in zip(strings.take(pa.array(cut)).to_pylist(), kept[cut].tolist(), strict=True)],
                        strings.type)
        units, at = distinct(pa.concat_arrays([stems, ends]))
        parts = np.ones(len(strings), np.int64)
        parts[cut] = 2
        order = np.empty(len(at), np.int64)
        last = np.cumsum(parts) - 1
        order[last - parts + 1] = at[:len(strings)]
        order[last[cut]] = at[len(strings):]
        ids, rows = self._looked_up(units.to_pylist())
        return Ragged(ids.take(rows[order]), sums_by_run(ids.lengths[rows[order]], parts))


@lru_cache(maxsize=2)
def byte_level_encoder(path: str, special_text: bool = True, most: int = 400_000) -> ByteLevelEncoder:
    """The encoder of this Python worker, which later tasks find with the words it remembers."""
    return ByteLevelEncoder(path, special_text, most)


def encode_texts(texts: pa.Array, encode: Callable[[pa.Array], Ragged]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, joined, and the number of ids of each: the same as from encoding every text whole."""
    words, counts = words_of(texts)
    spaced = pc.binary_join_element_wise(pa.scalar("", words.type), words, pa.scalar(" ", words.type))
    first = np.zeros(len(words), bool)
    first[np.cumsum(counts) - counts] = True
    strings, at = distinct(pc.if_else(pa.array(first), words, spaced))
    ids = encode(strings)
    return ids.take(at), sums_by_run(ids.lengths[at], counts)


def token_pieces(docs: DataFrame, capacity: int, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Every document as pieces of at most ``capacity`` tokens, its last token being ``END_ID``.

    Only longer documents are cut; all their pieces are full except perhaps the
    first. Returns doc_id, piece (from 0), start (tokens before it), length and
    ids_crc32, the CRC-32 of its ids as little-endian unsigned 32-bit numbers;
    ``with_ids`` adds the ids themselves. A NULL text is an empty document of
    one token; repeated rows are documents of their own.
    """
    path = tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    schema = PIECES.format(id_type=docs.schema["doc_id"].dataType.simpleString())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(path)
        end = np.array([END_ID], "<u4")
        for part in chain.from_iterable(map(slices, batches)):
            ids, lengths = encode_texts(part["text"], encode)
            rows, own_ids = [], []
            for doc, own in enumerate(np.split(ids, np.cumsum(lengths)[:-1])):
                own = np.append(own, end)
                first = (len(own) - 1) % capacity + 1
                edges = [0, *range(first, len(own) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append((doc, piece, a, b - a, zlib.crc32(own[a:b])))
                    if with_ids:
                        own_ids.append(own[a:b].astype(np.int64))
            doc, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [part["doc_id"].take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                       pa.array(length), pa.array(crc)] + [pa.array(own_ids, pa.list_(pa.int64()))] * with_ids
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32",
                                                       *["ids"] * with_ids])

    return docs.select("doc_id", "text").mapInArrow(cut, schema + ", ids array<long>" * with_ids)

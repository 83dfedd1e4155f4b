"""Token alignment against a direct computation, for whole texts and for texts put together from fragments."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from itinera.llm.alignment import PIECE_FILE, START, TokenizerPair, align_tokenizers, byte_alphabet, fragment_of, ranges_of
from itinera.llm.tokens import TOKENIZER_FILE

PARTS = [" ", " ", " ", " ", "\n", "\t", "a", "river", "'s", ".", "12", "é", "<|endoftext|>", "<s>", "日本語", "です。", "　",
         "word,", "(x).", "😀", "ﬁ", "x́"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    # Made-up texts with odd spacing, special tokens and several scripts.
    pick = random.Random(11)
    return [None, "", " ", "  ", "a ▁ b", "x▁", *["".join(pick.choices(PARTS, k=pick.randrange(40))) for _ in range(300)],
            "".join(pick.choices(PARTS, k=3000)), "日本語です。" * 300]


class Direct:
    """Whole texts encoded and aligned in plain Python."""

    def __init__(self) -> None:
        folder = os.environ["TOKENIZER_DIR"]
        self.a = Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
        self.byte_of = byte_alphabet()

    def groups(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        ids = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)
        data = ([bytes(self.byte_of[c] for c in self.a.id_to_token(i)) for i in ids[0]],
                [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                 for i, p in ((i, self.b.id_to_piece(i)) for i in ids[1])])
        if any(b"".join(d) != (" " + text).encode() for d in data):
            return []
        ends = [list(accumulate(map(len, d))) for d in data]
        common = sorted(set(ends[0]) & set(ends[1]))
        return [tuple([i for i, e in zip(own, end, strict=True) if a < e <= b] for own, end in zip(ids, ends, strict=True))
                for a, b in zip([0, *common], common, strict=False)]


def written(groups) -> str:
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


@pytest.mark.parametrize("range_chars", [10**6, 50])
def test_alignment_equals_direct_computation(spark, texts, range_chars):
    rows = [(k, t, "x", 1) for k, t in enumerate([*texts, texts[-1], texts[20]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, pairs int").repartition(3)
    got = {r.doc_id: r for r in align_tokenizers(docs, range_chars=range_chars).collect()}
    direct = Direct()
    groups = {k: direct.groups(t) for k, t, *_ in rows}
    links = {k: Counter((x, y) for a, b in g for x in a for y in b) for k, g in groups.items()}
    holding = Counter(p for own in links.values() for p in own)
    most = {}
    for (x, _), n in holding.items():
        most[x] = max(most.get(x, 0), n)
    assert len(got) == len(rows) and sum(map(bool, groups.values())) > 250
    for k, g in groups.items():
        text = written(g)
        assert got[k].asDict() == {
            "doc_id": k, "n_a": sum(len(a) for a, _ in g), "n_b": sum(len(b) for _, b in g), "n_groups": len(g),
            "n_links": links[k].total(), "n_best": sum(n for p, n in links[k].items() if holding[p] == most[p[0]]),
            "count_sum": sum(n * holding[p] for p, n in links[k].items()),
            "groups_sha256": hashlib.sha256(text.encode()).hexdigest() if text else ""}, rows[k]


def test_fragments_combine_in_any_grouping(texts):
    folder, pick, direct = os.environ["TOKENIZER_DIR"], random.Random(2), Direct()
    pair = TokenizerPair(os.path.join(folder, TOKENIZER_FILE), os.path.join(folder, PIECE_FILE))
    for text in texts[200:]:
        parts = [fragment_of(pair, *r) for r in ranges_of(pair, text, 7)] if text else []
        while len(parts) > 1:
            k = pick.randrange(len(parts) - 1)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        if parts and parts[0].exact:
            whole = START + parts[0]
            assert ";".join(whole.closed.text) == written(direct.groups(text)) and not len(whole.suffix.a)


def test_no_documents_give_no_rows(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).count() == 0

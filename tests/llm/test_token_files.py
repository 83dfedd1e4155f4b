"""Token ids and token files: the same ids as plain tokenizer calls, and exact round trips."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from itinera.llm.token_files import TokenFile, from_planes, read_token_files, to_planes, write_token_files
from itinera.llm.tokens import TOKENIZER_FILE, ByteLevelEncoder, encode_texts, slices

PARTS = [" ", " ", " ", "\n", "\t", "a", "bc", "'s", ".", "1", "é", "<|endoftext|>", "日本", "　", "word,", "(x)."]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    # Made-up texts with odd spacing, special tokens and several scripts.
    pick = random.Random(7)
    return [None, "", " ", "a  b", *["".join(pick.choices(PARTS, k=pick.randrange(30))) for _ in range(500)], "x y" * 9000]


def test_ids_equal_plain_calls_however_words_are_remembered(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    encode = ByteLevelEncoder(path, special_text=True, most=50)
    for _ in range(2):
        ids, lengths = encode_texts(pa.array(texts, pa.string()), encode)
        for text, own in zip(texts, np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
            assert own.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_slices_cover_a_batch():
    batch = pa.RecordBatch.from_pydict({"text": ["abc", None, "x" * 50, "", "ab"]})
    assert [b["text"].to_pylist() for b in slices(batch, most=5)] == [["abc", None], ["x" * 50], ["", "ab"]]


def test_encoding_a_large_batch_takes_little_memory():
    # Made-up texts of 6 MB, most of whose words differ.
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{d}x{k}" for k in range(1000)) for d in range(650)]})
    encode = ByteLevelEncoder(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), special_text=True, most=1000)
    tracemalloc.start()
    for part in slices(batch):
        encode_texts(part["text"], encode)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 110e6


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("ids", [[], [0], [0, 0, 0], [1, 2, 3, 70_000], [2**32 - 1, 5], list(range(1000))])
def test_planes_round_trip(ids, plane_bits):
    own = np.array(ids, "<u4")
    planes = to_planes(own, plane_bits)
    assert from_planes(planes, len(own), plane_bits).tolist() == ids
    assert len(planes) == -(-max(ids, default=0).bit_length() // plane_bits)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_files_give_back_every_document_in_order(spark, scratch, texts, plane_bits):
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)]
    random.Random(3).shuffle(rows)
    rows += [(None, "no id", "x", 1), (3, "again", "x", 1), (3, "a  b", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(5)
    folder = f"file://{scratch}/tokens"
    write_token_files(docs, folder, plane_bits=plane_bits, block_ids=64, file_ids=2000)
    got = sorted(read_token_files(spark, folder, with_ids=True).collect(), key=lambda r: r.start)
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer, start = Tokenizer.from_file(path), 0
    assert len(got) == len(expected)
    for r, (doc_id, text, *_) in zip(got, expected, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (doc_id, start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)


def test_a_range_of_ids_is_read_through_the_chunk_index(spark, scratch):
    docs = spark.createDataFrame([(1, "one two three " * 200)], "doc_id long, text string")
    folder = f"file://{scratch}/tokens"
    write_token_files(docs, folder, block_ids=32)
    ids = read_token_files(spark, folder, with_ids=True).first().ids
    store, base = fs.FileSystem.from_uri(f"{folder}/data")
    (info,) = store.get_file_info(fs.FileSelector(base))
    with store.open_input_file(info.path) as source:
        file = TokenFile(source)
        for a, b in [(0, 1), (31, 33), (64, 64), (100, 400), (0, len(ids))]:
            assert file.ids(a, b).tolist() == ids[a:b]
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.PythonFile(pa.BufferReader(b"x" * 100), "r"))


def test_no_documents_give_no_files(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, f"file://{scratch}/tokens")
    assert read_token_files(spark, f"file://{scratch}/tokens").count() == 0

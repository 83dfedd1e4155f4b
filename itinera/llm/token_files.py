"""Token ids in compact binary files: blocks of ids as separately compressed bit or byte planes.

Ids of one block are stored as planes: all lowest bytes (or bits) together, then
all second ones, and so on. High planes hold little information and shrink to
almost nothing. A file is laid out as::

    MAGIC | planes of block 0 | planes of block 1 | ... | chunk index | documents | trailer | MAGIC

The chunk index names, for every block, its place in the file and the compressed
size of each plane, so that a reader can fetch any range of ids alone. Index and
documents (their ids and lengths) are Arrow streams. The trailer holds their
sizes, the number of ids in a full block and the bits of a plane.

Files go to ``<folder>/data`` under names never used twice. The table
``<folder>/files`` lists those of the tasks that succeeded, so what a lost
executor leaves behind is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itinera.llm.tokens import TOKENIZER_FILE, byte_level_encoder, encode_texts, slices, tokenizer_path
from itinera.session import run_folder
from itinera.sources.tables import read_table

MAGIC = b"IDPLANE1"
TRAILER = struct.Struct("<QQII")
BLOCK_IDS = 1 << 16
# A task starts a new file after this many ids, so that files and their document lists stay small.
FILE_IDS = 1 << 26
# Closes every document.
END_ID = 2
FILES = "file string, part int, number int, documents long, ids long, bytes long"


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Planes of unsigned 32-bit ids, the lowest first; those above the highest bit in use are left out."""
    if plane_bits not in (1, 8):
        raise ValueError("planes hold 1 or 8 bits of every id")
    columns = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 1:
        columns = np.unpackbits(columns, axis=1, bitorder="little")
    used = -(-int(ids.max(initial=0)).bit_length() // plane_bits)
    planes = np.ascontiguousarray(columns[:, :used].T)
    return [(np.packbits(p) if plane_bits == 1 else p).tobytes() for p in planes]


def from_planes(planes: list[bytes], count: int, plane_bits: int) -> np.ndarray:
    """The ``count`` ids whose planes these are."""
    columns = np.zeros((count, 32 // plane_bits), np.uint8)
    for k, plane in enumerate(planes):
        own = np.frombuffer(plane, np.uint8)
        columns[:, k] = np.unpackbits(own, count=count) if plane_bits == 1 else own
    if plane_bits == 1:
        columns = np.packbits(columns, axis=1, bitorder="little")
    return columns.view("<u4").ravel()


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


class TokenFileWriter:
    """Writes one file; only the ids of an unfinished block are held in memory."""

    def __init__(self, sink, plane_bits: int, block_ids: int) -> None:
        self.sink, self.plane_bits, self.block_ids = sink, plane_bits, block_ids
        self.packer = zstandard.ZstdCompressor(level=3)
        self.chunks: list[tuple[int, int, list[int]]] = []
        self.documents: list[tuple[pa.Array, np.ndarray]] = []
        self.rest = np.empty(0, "<u4")
        self.ids = self.size = 0
        self._write(MAGIC)

    def _write(self, data: bytes) -> None:
        self.sink.write(data)
        self.size += len(data)

    def _block(self, ids: np.ndarray) -> None:
        planes = [self.packer.compress(p) for p in to_planes(ids, self.plane_bits)]
        self.chunks.append((len(ids), self.size, [len(p) for p in planes]))
        for p in planes:
            self._write(p)

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Add documents with these ids and numbers of tokens, and all their tokens joined."""
        self.documents.append((doc_ids, lengths))
        self.ids += len(ids)
        ids = np.concatenate([self.rest, ids])
        full = len(ids) - len(ids) % self.block_ids
        for k in range(0, full, self.block_ids):
            self._block(ids[k:k + self.block_ids])
        self.rest = ids[full:]

    def close(self) -> int:
        """Write the last block and the index; the number of documents."""
        if len(self.rest):
            self._block(self.rest)
        counts, places, sizes = zip(*self.chunks, strict=True) if self.chunks else ((), (), ())
        index = _stream(pa.table({"ids": pa.array(counts, pa.int64()), "place": pa.array(places, pa.int64()),
                                  "planes": pa.array(sizes, pa.list_(pa.int64()))}))
        documents = _stream(pa.table({"doc_id": pa.chunked_array([d for d, _ in self.documents]),
                                      "length": np.concatenate([n for _, n in self.documents])}))
        self._write(index + documents + TRAILER.pack(len(index), len(documents), self.block_ids, self.plane_bits) + MAGIC)
        self.sink.close()
        return sum(len(d) for d, _ in self.documents)


class TokenFile:
    """Reads one file, as a whole or any range of its ids."""

    def __init__(self, source) -> None:
        self.source = source
        tail = TRAILER.size + len(MAGIC)
        end = source.size() - tail
        found = source.read_at(tail, end)
        if found[TRAILER.size:] != MAGIC or source.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a complete token file")
        index, documents, self.block_ids, self.plane_bits = TRAILER.unpack(found[:TRAILER.size])
        self.chunks = pa.ipc.open_stream(source.read_at(index, end - documents - index)).read_all().to_pylist()
        self.documents = pa.ipc.open_stream(source.read_at(documents, end - documents)).read_all()
        self.unpacker = zstandard.ZstdDecompressor()

    def block(self, number: int) -> np.ndarray:
        chunk = self.chunks[number]
        data, planes = self.source.read_at(sum(chunk["planes"]), chunk["place"]), []
        for size in chunk["planes"]:
            planes.append(self.unpacker.decompress(data[:size]))
            data = data[size:]
        return from_planes(planes, chunk["ids"], self.plane_bits)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` up to, not including, ``stop``; only their blocks are read."""
        first = start // self.block_ids
        blocks = [self.block(k) for k in range(first, -(-stop // self.block_ids))] if stop > start else []
        return np.concatenate([np.empty(0, "<u4"), *blocks])[start - first * self.block_ids:][:stop - start]


def write_token_files(docs: DataFrame, folder: str, end_id: int = END_ID, plane_bits: int = 8,
                      block_ids: int = BLOCK_IDS, file_ids: int = FILE_IDS, tokenizer_dir: str | None = None) -> None:
    """Encode the texts of ``docs`` and write their ids to ``folder`` in ascending order of doc_id.

    Each document ends with ``end_id``. A NULL text is an empty one, NULL ids come
    first, and repeated ids follow each other in the order of their texts. An
    empty table gives an empty list of files. Texts are dealt out by ranges of
    doc_id before they are encoded, so a task writes its files as it reads.
    ``folder`` is a path or address that pyarrow can open on every executor.
    """
    path = tokenizer_path(tokenizer_dir, TOKENIZER_FILE)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(path)
        store, base = fs.FileSystem.from_uri(f"{folder}/data")
        store.create_dir(base)
        part, number, out = TaskContext.get().partitionId(), 0, None

        def finished() -> pa.RecordBatch:
            row = (name, part, number, out.close(), out.ids, out.size)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds, strict=True)], names)

        names = [c.split()[0] for c in FILES.split(", ")]
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        for batch in chain.from_iterable(map(slices, batches)):
            if out is None:
                name = f"{part:06d}-{number:04d}-{uuid.uuid4().hex}.ids"
                out = TokenFileWriter(store.open_output_stream(f"{base}/{name}"), plane_bits, block_ids)
            ids, lengths = encode_texts(batch["text"], encode)
            out.add(batch["doc_id"], lengths + 1, np.insert(ids, np.cumsum(lengths), end_id))
            if out.ids >= file_ids:
                yield finished()
                number, out = number + 1, None
        if out is not None:
            yield finished()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, FILES).write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str, id_type: str = "long", with_ids: bool = False) -> DataFrame:
    """Every document in ``folder``: doc_id, start, n_tokens and ids_crc32, and with ``with_ids`` its ids.

    ``start`` counts the ids of all documents before it, over all files in order.
    """
    files = spark.read.schema(FILES).parquet(f"{folder}/files")
    # One row for each file of up to FILE_IDS ids.
    before = F.sum("ids").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(f"{folder}/data")
        for row in chain.from_iterable(b.to_pylist() for b in batches):
            with store.open_input_file(f"{base}/{row['file']}") as source:
                file, at = TokenFile(source), 0
                for part in file.documents.to_batches(max_chunksize=5_000):
                    lengths = part["length"].to_numpy()
                    ends = np.cumsum(lengths)
                    ids = file.ids(at, at + int(ends[-1]))
                    own = np.split(ids, ends[:-1])
                    columns = [part["doc_id"], pa.array(row["start"] + at + ends - lengths), part["length"],
                               pa.array([zlib.crc32(x) for x in own], pa.int64())]
                    if with_ids:
                        columns.append(pa.array([x.astype(np.int64) for x in own], pa.list_(pa.int64())))
                    at += int(ends[-1])
                    yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]
    schema = f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return files.repartition(max(files.count(), 1), "file").mapInArrow(read, schema)


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files in the shared work folder, and list them from these files."""
    folder = run_folder(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    write_token_files(docs, folder)
    return read_token_files(spark, folder, docs.schema["doc_id"].dataType.simpleString())

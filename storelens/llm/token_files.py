"""Token ids in binary files of patched frame-of-reference blocks.

A file holds the ids of consecutive documents in blocks of BLOCK ids. A block stores its smallest
id and the differences from it, packed at the width that fits PERCENTILE of them; the rest go to
an exception list of places and high bits. An index of block starts lets a reader fetch any
block alone. All numbers are little-endian.

    file     blocks, index, documents, tail
    block    minimum u4, ids u2, exceptions u2, width u1,
             packed low bits, exception places u2 each, exception high bits u4 each
    index    start of each block u8
    document id i8, has an id u1, tokens u8
    tail     blocks u8, documents u8, start of the index u8, MAGIC
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.word_codes import encode, load_tokenizer
from storelens.session import Scratch

BLOCK = 1024
PERCENTILE = 90
MAGIC = b"PFORIDS1"
HEAD = struct.Struct("<IHHB")
TAIL = struct.Struct("<QQQ8s")
DOCUMENT = np.dtype([("id", "<i8"), ("has_id", "u1"), ("tokens", "<u8")])


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at most BLOCK ids."""
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype("<u4")
    middle = (len(rest) - 1) * PERCENTILE // 100
    width = int(np.partition(rest, middle)[middle]).bit_length()
    places = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    high = rest[places] >> np.uint32(width) if len(places) else np.empty(0, "<u4")
    return (HEAD.pack(low, len(ids), len(places), width) + np.packbits(bits, bitorder="little").tobytes()
            + places.astype("<u2").tobytes() + high.astype("<u4").tobytes())


def unpack_block(block: bytes) -> np.ndarray:
    """The ids of a block."""
    low, n, exceptions, width = HEAD.unpack_from(block)
    packed = np.frombuffer(block, np.uint8, (n * width + 7) // 8, HEAD.size)
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=n * width, bitorder="little").reshape(n, width)
    rest = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    if exceptions:
        at = HEAD.size + len(packed)
        places = np.frombuffer(block, "<u2", exceptions, at)
        rest[places] |= np.frombuffer(block, "<u4", exceptions, at + 2 * exceptions) << np.uint32(width)
    return rest + np.uint32(low)


class TokenWriter:
    """Appends documents to a file."""

    def __init__(self, file):
        self.file, self.at, self.starts, self.documents = file, 0, [], []
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def _block(self, ids: np.ndarray) -> None:
        packed = pack_block(ids)
        self.starts.append(self.at)
        self.file.write(packed)
        self.at += len(packed)

    def add(self, key: int | None, ids: bytes) -> None:
        self.documents.append((key or 0, key is not None, len(ids) // 4))
        self.waiting.append(np.frombuffer(ids, "<u4"))
        self.held += len(ids) // 4
        if self.held >= BLOCK:
            ids = np.concatenate(self.waiting)
            full = len(ids) // BLOCK * BLOCK
            for start in range(0, full, BLOCK):
                self._block(ids[start : start + BLOCK])
            self.waiting, self.held = [ids[full:]], len(ids) - full

    def close(self) -> None:
        if self.held:
            self._block(np.concatenate(self.waiting))
        self.file.write(np.array(self.starts, "<u8").tobytes())
        self.file.write(np.array(self.documents, DOCUMENT).tobytes())
        self.file.write(TAIL.pack(len(self.starts), len(self.documents), self.at, MAGIC))
        self.file.close()


class TokenReader:
    """Reads a file's documents, or any of its blocks."""

    def __init__(self, file):
        self.file = file
        file.seek(file.size() - TAIL.size)
        blocks, documents, index, magic = TAIL.unpack(file.read(TAIL.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        file.seek(index)
        self.starts = np.append(np.frombuffer(file.read(8 * blocks), "<u8"), np.uint64(index)).astype(np.int64)
        self.documents = np.frombuffer(file.read(DOCUMENT.itemsize * documents), DOCUMENT)

    def block(self, n: int) -> np.ndarray:
        self.file.seek(int(self.starts[n]))
        return unpack_block(self.file.read(int(self.starts[n + 1] - self.starts[n])))

    def pieces(self) -> Iterator[tuple[int, np.ndarray]]:
        """(place of the document, ids) in order; a document may come in several pieces."""
        ends, at, doc = np.cumsum(self.documents["tokens"]).astype(np.int64), 0, 0
        for n in range(len(self.starts) - 1):
            ids = self.block(n)
            used = 0
            while used < len(ids):
                take = min(len(ids) - used, int(ends[doc]) - at)
                yield doc, ids[used : used + take]
                used, at = used + take, at + take
                doc += at == ends[doc]


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer) -> Iterator[pa.RecordBatch]:
    """Write the partition's documents to a new file; the row that names it commits the file."""
    writer = None
    for batch in batches:
        if batch.num_rows and writer is None:
            place, top = fs.FileSystem.from_uri(folder)
            part = TaskContext.get().partitionId()
            name = f"part-{part:05d}-{uuid.uuid4().hex}.ids"
            place.create_dir(top, recursive=True)
            writer = TokenWriter(place.open_output_stream(f"{top}/{name}"))
        for key, ids in encode(batch, tokenizer):
            writer.add(key, ids)
    if writer is not None:
        writer.close()
        tokens = sum(d[2] for d in writer.documents)
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "tokens": [tokens], "documents": [len(writer.documents)]})


def write_token_files(docs: DataFrame, tokenizer_path: str, scratch: Scratch, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Write all documents' ids in the order of their document ids; returns the table of files.

    A task that runs twice writes two files, of which only the one in the table counts."""
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)
    folder = scratch.path("tokens")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    text = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    ordered = text.repartitionByRange("id").sortWithinPartitions("id")
    schema = "part long, file string, tokens long, documents long"
    files = scratch.store(ordered.mapInArrow(lambda batches: _write(batches, folder, tokenizer), schema), "files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.select(F.concat(F.lit(folder + "/"), "file").alias("file"), "tokens", "documents",
                        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, start in zip(*(batch.column(c).to_pylist() for c in ("file", "start")), strict=True):
            place, path = fs.FileSystem.from_uri(file)
            with place.open_input_file(path) as opened:
                reader = TokenReader(opened)
                checksums = [0] * len(reader.documents)
                for doc, ids in reader.pieces():
                    checksums[doc] = zlib.crc32(ids.astype("<u4"), checksums[doc])
                tokens = reader.documents["tokens"].astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(reader.documents["id"], pa.int64(), mask=reader.documents["has_id"] == 0),
                    "start": pa.array(start + np.cumsum(tokens) - tokens, pa.int64()),
                    "n_tokens": pa.array(tokens, pa.int64()),
                    "ids_crc32": pa.array(checksums, pa.int64()),
                })


def read_documents(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row for each document in the files: id, start, n_tokens, ids_crc32.

    `start` counts the ids of all documents before it, over all files."""
    schema = "id long, start long, n_tokens long, ids_crc32 long"
    return files.select("file", "start").repartition(max(files.count(), 1)).mapInArrow(_read, schema).withColumnRenamed("id", id_column)

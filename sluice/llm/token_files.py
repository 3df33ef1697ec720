"""Files of token ids that can be read one document at a time.

A file holds one independent zstandard frame for each document: its ids as unsigned
32-bit integers, lowest byte first.  Behind them stand a skippable frame with the
documents' keys and the seek table of the zstandard seekable format: compressed size,
size and checksum of every frame.  Any zstandard reader can unpack such a file.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.graph import written
from sluice.llm.word_pieces import TextEncoder
from sluice.session import work_dir

#: Numbers that mark the frames of the seekable format.
KEYS_FRAME, TABLE_FRAME, TABLE_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


class TokenFileWriter:
    """Writes documents to an open file, one frame each."""

    def __init__(self, file):
        self.file, self.table, self.keys = file, [], []
        self.compressor = zstandard.ZstdCompressor(level=1)

    def add(self, key: int, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.file.write(frame)
        self.table.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.keys.append(key)

    def finish(self) -> None:
        keys = np.array(self.keys, "<i8").tobytes()
        table = np.array(self.table, "<u4").tobytes()
        self.file.write(struct.pack("<II", KEYS_FRAME, len(keys)) + keys)
        self.file.write(struct.pack("<II", TABLE_FRAME, len(table) + 9) + table)
        self.file.write(struct.pack("<IBI", len(self.keys), WITH_CHECKSUMS, TABLE_END))


class TokenFile:
    """Reads single documents of a file; only the seek table and their frames are touched."""

    def __init__(self, file):
        self.file = file
        end = file.size()
        count, _, mark = struct.unpack("<IBI", file.read_at(9, end - 9))
        if mark != TABLE_END:
            raise ValueError("not a file of token ids: it has no seek table")
        self.table = np.frombuffer(file.read_at(12 * count, end - 9 - 12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.keys = np.frombuffer(file.read_at(8 * count, end - 9 - 20 * count - 8), "<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0])])

    def ids(self, i: int) -> bytes:
        """The ids of the document at place ``i``."""
        frame = self.file.read_at(int(self.table[i, 0]), int(self.starts[i]))
        found = zstandard.ZstdDecompressor().decompress(frame, max_output_size=max(int(self.table[i, 1]), 1))
        if xxhash.xxh64_intdigest(found) & 0xFFFFFFFF != self.table[i, 2]:
            raise ValueError(f"document {self.keys[i]}: its frame doesn't match its checksum")
        return found


@cache
def _encoder(tokenizer: str) -> TextEncoder:
    return TextEncoder(tokenizer)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts and write them to new files in ``folder``, in ascending order of ``key``.

    ``tokenizer`` is the content of a tokenizer file whose tokens end at white space;
    ``folder`` has to be one that all executors share.  Each document gets the end id
    behind its own; null and empty texts consist of it alone.  Rows without a key are
    left out.  Returns the files in order: ``part``, ``path``, ``n_docs``, ``n_tokens``.
    A task that runs again writes a new file, and only the finished one is listed.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        path, encoder, writer = f"{path}/tokens-{uuid4().hex}.zst", _encoder(tokenizer), None
        for batch in batches:
            for number, ids in zip(batch.column(0).to_pylist(), encoder.encoded(batch.column(1)), strict=True):
                if writer is None:
                    system.create_dir(os.path.dirname(path))
                    writer = TokenFileWriter(system.open_output_stream(path, compression=None))
                writer.add(number, ids + end)
        if writer:
            writer.finish()
            writer.file.close()
            total = sum(size for _, size, _ in writer.table) // 4
            yield pa.RecordBatch.from_pydict(
                {"part": [TaskContext.get().partitionId()], "path": [path], "n_docs": [len(writer.keys)], "n_tokens": [total]}
            )

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text")).where("key is not null")
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text")
    return written(ordered.mapInArrow(write, "part long, path string, n_docs long, n_tokens long"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """All documents of the listed files: ``key``, ``start``, ``n_tokens`` and ``ids`` (little-endian bytes).

    ``start`` counts the ids of all documents before it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with system.open_input_file(path) as opened:
                    file = TokenFile(opened)
                    size = file.table[:, 1] // 4
                    start = before + np.cumsum(size) - size
                    for i in range(0, len(size), 1000):
                        ids = [file.ids(j) for j in range(i, min(i + 1000, len(size)))]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x[i : i + 1000], pa.int64()) for x in (file.keys, start, size)] + [pa.array(ids, pa.binary())],
                            ["key", "start", "n_tokens", "ids"],
                        )

    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    placed = files.select("path", before.alias("before")).repartition(max(files.count(), 1), "path")
    return placed.mapInArrow(read, "key long, start long, n_tokens long, ids binary")


def token_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files, read them back, and tell place, length and checksum of each."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = work_dir(spark)
    files = write_token_files(spark.read.parquet(f"{base}/documents.parquet"), folder, tokenizer)
    found = read_token_files(files, folder)
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

"""Byte-level BPE: texts to token ids by ranked merges, and back to bytes.

The merges are folded over the bytes of each distinct word once; a bounded memory of
words already folded serves all further texts of a task.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

#: How the vocabulary's texts were split into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
MOST_WORDS = 200_000
UNKNOWN = 1 << 40
#: From this length on, a word's pairs are kept in a heap.
LONG_WORD = 200


class WordMemory:
    """Encodes texts word by word and remembers the words, about ``most`` of them.

    When there are more, those of the latest texts stay.
    """

    def __init__(self, encode: Callable[[list], Iterable[bytes]], most: int = MOST_WORDS):
        self.encode, self.most, self.known = encode, most, {}

    def encoded(self, texts: list, split: Callable[[Any], list]) -> list[bytes]:
        """The joined codes of each text's words; ``split`` gives the words of a text."""
        out, i = [], 0
        while i < len(texts):
            parts, size = [], 0
            while i < len(texts) and size < 1 << 20:
                parts.append(split(texts[i]) if texts[i] else [])
                size += len(texts[i] or "")
                i += 1
            used = set().union(*parts)
            if len(self.known) > self.most:
                self.known = {word: self.known[word] for word in used & self.known.keys()}
            new = list(used - self.known.keys())
            self.known.update(zip(new, self.encode(new), strict=True))
            out += [b"".join(map(self.known.__getitem__, words)) for words in parts]
        return out


def fold_merges(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge neighbouring pieces, the pair of the lowest rank first, until no pair has a rank."""
    if word in ranks:
        return [ranks[word]]
    if len(word) >= LONG_WORD:
        return fold_long_word(word, ranks)
    pieces = [word[i : i + 1] for i in range(len(word))]
    rank = ranks.get
    joined = [rank(word[i : i + 2], UNKNOWN) for i in range(len(word) - 1)]
    while joined and (least := min(joined)) < UNKNOWN:
        i = joined.index(least)
        merged = pieces[i] + pieces.pop(i + 1)
        pieces[i] = merged
        del joined[i]
        if i:
            joined[i - 1] = rank(pieces[i - 1] + merged, UNKNOWN)
        if i < len(joined):
            joined[i] = rank(merged + pieces[i + 1], UNKNOWN)
    return [ranks[p] for p in pieces]


def fold_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for long words, in time that hardly grows faster than their length.

    Pieces are known by where they start.  A pair in the heap is out of date when one of
    its pieces has changed since.
    """
    size = len(word)
    end, before = list(range(1, size + 1)), list(range(-1, size))
    pairs = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
    heapify(pairs)
    while pairs:
        _, i, until = heappop(pairs)
        middle = end[i]
        if not middle or middle == size or end[middle] != until:
            continue
        end[i], end[middle] = until, 0
        if until < size:
            before[until] = i
        for a, b in ((before[i], until), (i, end[until] if until < size else 0)):
            if a >= 0 and b and (rank := ranks.get(word[a:b])) is not None:
                heappush(pairs, (rank, a, b))
    return [ranks[word[i : end[i]]] for i in range(size) if end[i]]


def read_ranks(lines: str) -> dict[bytes, int]:
    """Ranks by piece, from lines of a piece in base 64 and its rank."""
    return {b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines.splitlines() if line.strip())}


@cache
def _rank_table(lines: str) -> dict[bytes, int]:
    return read_ranks(lines)


def _replaced(docs: DataFrame, column: str, source: str, kind, convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``docs`` with ``column`` made from ``source``; other columns stay as they are."""
    others = [c for c in docs.columns if c != column]
    schema = docs.select(*others).schema.add(column, kind)
    at = docs.columns.index(source)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = convert(batch.column(at))
            yield pa.RecordBatch.from_arrays([batch.column(docs_at[c]) for c in others] + [made], [*others, column])

    docs_at = {c: i for i, c in enumerate(docs.columns)}
    return docs.mapInArrow(read, schema)


def encode_texts(docs: DataFrame, rank_lines: str, text: str = "text", ids: str = "ids", split: str = SPLIT) -> DataFrame:
    """Add the token ids of each whole text as ``ids``, an array of int.

    ``rank_lines`` is the content of a rank file.  There are no special tokens: their
    names are ordinary text.  Null and empty texts have no ids.
    """

    def convert(texts: pa.Array) -> pa.Array:
        found = _memory(rank_lines).encoded(texts.to_pylist(), regex.compile(split).findall)
        offsets = np.concatenate([[0], np.cumsum([len(f) // 4 for f in found])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return _replaced(docs, ids, text, ArrayType(IntegerType()), convert)


@cache
def _memory(rank_lines: str) -> WordMemory:
    ranks = _rank_table(rank_lines)
    return WordMemory(lambda words: (np.array(fold_merges(w.encode(), ranks), np.int32).tobytes() for w in words))


@cache
def _pieces(rank_lines: str) -> dict[int, bytes]:
    return {rank: piece for piece, rank in _rank_table(rank_lines).items()}


def decode_ids(docs: DataFrame, rank_lines: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that each array of token ids stands for as ``decoded``.

    Null and empty arrays give empty bytes.  An id outside the vocabulary is an error.
    """

    def convert(arrays: pa.Array) -> pa.Array:
        values, ends = arrays.flatten().to_numpy(), np.cumsum(arrays.value_lengths().fill_null(0).to_numpy())
        piece = _pieces(rank_lines).__getitem__
        texts = (b"".join(map(piece, values[a:b].tolist())) for a, b in zip([0, *ends[:-1]], ends, strict=False))
        return pa.array(texts, pa.binary())

    return _replaced(docs, decoded, ids, BinaryType(), convert)


def rank_lines(folder: str | None = None) -> str:
    """Content of the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), encoding="ascii") as file:
        return file.read()


def byte_pair_report(spark: SparkSession, base: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    lines = rank_lines()
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = decode_ids(encode_texts(docs, lines).drop("text"), lines)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

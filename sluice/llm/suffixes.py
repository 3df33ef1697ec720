"""Removal of substrings that earlier documents hold.

Strings of a fixed length are found again by the hashes of content-chosen samples and of
the text around them, sorted in buckets (``windows``).  Suffixes themselves aren't sorted:
the samples are a twentieth of all positions, and only these pass through a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from sluice.llm.hashing import BYTE_VALUES, text_bytes
from sluice.llm.windows import mark_repeats

LENGTH = 50
#: Longer samples lie closer together, shorter ones occur more often by chance.
SAMPLE = 22
SPANS = ArrayType(StructType().add("start", "long").add("end", "long"))


def runs(marked: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal marked runs within each text: start, end, and how many begin before each text."""
    edge = np.diff(np.concatenate([[0], marked.view(np.int8), [0]]))
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(marked))]
    cut = np.unique(inner[marked[inner - 1] & marked[inner]])
    start = np.sort(np.concatenate([np.flatnonzero(edge == 1), cut]))
    end = np.sort(np.concatenate([np.flatnonzero(edge == -1), cut]))
    return start, end, np.searchsorted(start, offsets)


def span_lists(start: np.ndarray, end: np.ndarray, first: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The runs of each text as a list of spans counted from its beginning."""
    base = np.repeat(offsets[:-1], np.diff(first))
    spans = pa.StructArray.from_arrays([pa.array(start - base, pa.int64()), pa.array(end - base, pa.int64())], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans)


def remove_repeated_substrings(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, whole_characters: bool = False
) -> DataFrame:
    """Mark the bytes of each text that stand in an earlier document too.

    A byte is removed if any string of ``length`` UTF-8 bytes around it also starts
    in a document with a smaller ``key``.  Strings are judged on the input, and none
    reaches over the end of a text.  Adds ``removed`` (maximal runs of removed bytes,
    ``end`` exclusive) and ``kept`` (the other bytes, joined); columns of these names
    are replaced, all others stay.  With ``whole_characters`` a character is removed
    only as a whole, so that ``kept`` is valid UTF-8.

    A null text counts as empty: nothing removed, ``kept`` empty.  Documents with
    equal keys don't remove each other's text; null keys come after all others.
    """

    def finish(rows: pa.Table, offsets: np.ndarray, marked: np.ndarray) -> dict[str, pa.Array]:
        data = text_bytes(rows[text])[0]
        if whole_characters:
            character = np.cumsum((data & 0xC0) != 0x80) - 1
            marked = (np.bincount(character, ~marked) == 0)[character] if len(data) else marked
        start, end, first = runs(marked, offsets)
        left = np.concatenate([[0], np.cumsum(~marked)])[offsets]
        kept = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~marked])]
        )
        return {"removed": span_lists(start, end, first, offsets), "kept": kept.cast(pa.binary())}

    schema = StructType().add("removed", SPANS).add("kept", "binary")
    return mark_repeats(
        docs, key, text, text_bytes, BYTE_VALUES.__getitem__, length, min(SAMPLE, length), False, finish, schema
    )


def repeated_substring_report(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that earlier documents hold."""
    found = remove_repeated_substrings(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

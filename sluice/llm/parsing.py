"""Removal of word sequences that occur earlier in the corpus.

Every window of consecutive words is looked up among the windows of all earlier blocks of
documents (``windows``), and the windows found join into repeated spans.  A span may
therefore hold pieces that no single earlier document has in sequence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.llm.hashing import text_bytes, word_hashes, word_spans
from sluice.llm.suffixes import SPANS, runs, span_lists
from sluice.llm.windows import mark_repeats

LENGTH = 20
SAMPLE = 6


def _words(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    return word_hashes(data, starts, ends), first


def remove_repeated_words(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Mark the words of each text that repeat an earlier sequence of ``length`` words.

    Words are separated by space and 0x09-0x0D and compared unchanged.  A word is
    removed if a window of ``length`` consecutive words around it starts earlier too:
    in a document with a smaller ``key``, or before this place in the same document.
    Windows are judged on the input.  Adds ``n_words``, ``removed`` (the repeated
    spans, as word positions, ``end`` exclusive) and ``kept`` (the other words, joined by one
    space); columns of these names are replaced, all others stay.

    A null text counts as one without words.  Null keys come after all others, and
    among equal keys the order is that of the rows as they were read.
    """

    def finish(rows: pa.Table, first: np.ndarray, marked: np.ndarray) -> dict[str, pa.Array]:
        data, offsets = text_bytes(rows[text])
        starts, ends, _ = word_spans(data, offsets)
        begin, end, before = runs(marked, first)
        # The kept words one after the other, each with a space behind it but for the last of a text.
        starts, ends, left = starts[~marked], ends[~marked], np.concatenate([[0], np.cumsum(~marked)])[first]
        until = np.cumsum(ends - starts + 1)
        source = np.arange(until[-1] if len(until) else 0) + np.repeat(ends + 1 - until, ends - starts + 1)
        joined = np.append(data, np.uint8(32))[source]
        joined[until - 1] = 32
        some = np.diff(left) > 0
        joined = np.delete(joined, until[left[1:][some] - 1] - 1)
        size = np.concatenate([[0], until])[left] - np.concatenate([[0], np.cumsum(some)])
        kept = pa.Array.from_buffers(
            pa.large_string(), len(first) - 1, [None, pa.py_buffer(size.astype(np.int64)), pa.py_buffer(joined)]
        )
        return {
            "n_words": pa.array(np.diff(first), pa.int64()),
            "removed": span_lists(begin, end, before, first),
            "kept": kept.cast(pa.string()),
        }

    schema = StructType().add("n_words", "long").add("removed", SPANS).add("kept", "string")
    return mark_repeats(docs, key, text, _words, lambda x: x, length, min(SAMPLE, length), True, finish, schema)


def repeated_words_report(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without sequences of 20 words that occur earlier."""
    found = remove_repeated_words(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))

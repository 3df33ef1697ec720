"""Packing token sequences: pieces of documents into as few full sequences as possible.

Only how many pieces there are of each length matters for the plan, so the driver solves
a configuration linear program over that histogram (at most ``capacity`` numbers).  A
configuration is a set of lengths that fit one sequence.  Multiplicative weights price
the lengths: a knapsack by dynamic programming finds the configuration of the highest
price, which is used as often as its scarcest length allows, and lengths that it served
get cheaper.  Whole sequences are taken at every step, which rounds the program down, and
what is left after the last step goes into sequences by best fit.

The plan is a short table: which sequences hold pieces of a length, and where.  Spark
numbers the pieces of each length and looks their places up in it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.graph import written
from sluice.llm.word_pieces import TextEncoder

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 2048
END_ID = 0
#: Configurations that the program prices; best fit places what they leave.
ROUNDS = 200
#: How much the weights may add to the price of a whole sequence, in tokens: below one, so
#: that no configuration with room to spare beats a full one.
SPREAD = 0.4


def best_configuration(prices: np.ndarray) -> np.ndarray:
    """The lengths, repeats counted, of the highest total price that fit one sequence.

    ``prices[i]`` belongs to length ``i + 1``; lengths that must not be used cost ``-inf``.
    """
    capacity = len(prices)
    # best[capacity - room] is the highest price in that room, so each step reads neighbours.
    best, last, sums = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64), np.empty(capacity)
    for room in range(1, capacity + 1):
        found = np.add(prices[:room], best[capacity - room + 1 :], out=sums[:room])
        i = int(found.argmax())
        if found[i] > best[capacity - room + 1]:
            best[capacity - room], last[room] = found[i], i + 1
        else:
            best[capacity - room], last[room] = best[capacity - room + 1], -1
    chosen, room = [], capacity
    while room > 0:
        if last[room] > 0:
            chosen.append(last[room])
        room -= abs(last[room])
    return np.array(chosen, np.int64)


def _filled(lengths: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given lengths as far as there are pieces left, then the longest ones that still fit."""
    use, room = {}, len(left) - 1
    for length in lengths.tolist():
        if use.get(length, 0) < left[length]:
            use[length] = use.get(length, 0) + 1
            room -= length
    some = np.flatnonzero(left)
    at = int(np.searchsorted(some, room, "right")) - 1
    while at >= 0 and room > 0:
        length = int(some[at])
        more = min(room // length, int(left[length]) - use.get(length, 0))
        if more > 0:
            use[length] = use.get(length, 0) + more
            room -= more * length
        at = min(at - 1, int(np.searchsorted(some, room, "right")) - 1)
    return np.array(list(use), np.int64), np.array(list(use.values()), np.int64)


def packing_plan(histogram: np.ndarray, rounds: int = ROUNDS) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Configurations for all pieces: lengths, how many of each, and in how many sequences.

    ``histogram[length]`` counts the pieces; its last length is the capacity.
    """
    total, left, plan = np.maximum(histogram, 1), histogram.astype(np.int64), []
    left[0] = 0
    sizes = np.arange(1, len(left)) / (len(left) - 1)
    long_first = 1 + SPREAD * sizes / (len(left) - 1)
    for step in range(len(left) * int(left.sum() + 1)):
        if not left.any():
            break
        wanted = np.zeros(0, np.int64)
        if step < rounds:
            weight = long_first * np.exp(SPREAD / (len(left) - 1) * left[1:] / total[1:])
            wanted = best_configuration(np.where(left[1:] > 0, sizes * weight, -np.inf))
        lengths, counts = _filled(wanted, left)
        times = int((left[lengths] // counts).min())
        left[lengths] -= counts * times
        plan.append((lengths, counts, times))
    return plan


@cache
def _encoder(tokenizer: str) -> TextEncoder:
    return TextEncoder(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """The token ids of all texts in pieces of at most ``capacity``, as a written table.

    ``tokenizer`` is the content of a tokenizer file whose tokens end at white space.  Each
    document gets the end id behind its own; a null or empty text consists of it alone.
    Only longer documents are cut.  Returns ``key``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids`` (little-endian bytes) and the number of
    the piece among those of its length in its ``part`` of the table, ``seat``.
    """
    end, width = np.array([END_ID], "<u4").tobytes(), 4 * capacity
    kinds = [docs.schema[key].dataType.simpleString(), "int", "long", "long", "binary", "long", "long"]
    names = ["key", "piece", "start", "length", "ids", "part", "seat"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seats = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, size = [], 0
            fields = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            made = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), fields, strict=True)], names)
            for name, ids in zip(batch.column(0).to_pylist(), _encoder(tokenizer).encoded(batch.column(1)), strict=True):
                ids += end
                for i in range(0, len(ids), width):
                    piece = ids[i : i + width]
                    rows.append((name, i // width, i // 4, len(piece) // 4, piece, part, seats[len(piece) // 4]))
                    seats[len(piece) // 4] += 1
                size += len(ids)
                if size > 1 << 24:
                    yield made(rows)
                    rows, size = [], 0
            if rows:
                yield made(rows)

    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return written(texts.mapInArrow(cut, ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True))))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, rounds: int = ROUNDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the place of each piece in a sequence without gaps.

    ``pieces`` are rows of :func:`token_pieces`; further columns stay, ``part`` and
    ``seat`` go.  The driver gets one number per length, and the plan that goes to the
    tasks has a few entries per length and configuration, however many pieces there are.
    """
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, number in counts.groupBy("length").agg(F.sum("pieces")).collect():
        histogram[length] = number

    first, entries = 0, [(0, 0, 1, 0, 0)]
    taken = np.zeros(capacity + 1, np.int64)
    for lengths, numbers, times in packing_plan(histogram, rounds):
        offset = 0
        for length, number in zip(lengths.tolist(), numbers.tolist(), strict=True):
            entries.append((length, taken[length], number, first, offset))
            taken[length] += number * times
            offset += number * length
        first += times
    table = np.array(sorted(entries), np.int64)
    # Seats stay below 2**50, so length and seat make one number to search for.
    search = (table[:, 0] << 50) + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, seat):
        import pandas as pd

        length, seat = length.to_numpy(), seat.to_numpy()
        _, start, number, sequence, offset = table[np.searchsorted(search, (length << 50) + seat, "right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (seat - start) // number, "offset": offset + (seat - start) % number * length})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    own = [c for c in pieces.columns if c not in ("part", "seat")]
    placed = pieces.join(before, ["part", "length"]).select(*own, place("length", F.col("seat") + F.col("before")).alias("place"))
    return placed.select(*own, "place.sequence_id", "place.offset")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``length`` and ``ids`` of all its pieces in order."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    found = placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), pieces.alias("pieces"))
    return found.select("sequence_id", "length", joined.alias("ids"))


def packing_report(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        pieces = token_pieces(spark.read.parquet(f"{base}/documents.parquet"), file.read())
    placed = pack_pieces(pieces.withColumn("ids", F.crc32("ids")))
    return placed.select(F.col("key").alias("doc_id"), "piece", "start", "length", F.col("ids").alias("ids_crc32"), "sequence_id", "offset")

"""Packing: every piece has its place, sequences have no gaps, and there are hardly more than needed."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm import packing, word_pieces


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def test_words_get_the_ids_of_the_library(tokenizer):
    # Invented words, with letters whose lower case or normal form is special among them.
    words = ["Hello,", "don't", "I'LL", "a1b22", "ÀÉî", "ΑΣ", "İx", "é", "ﬁ", "水位", "<|endoftext|>", "\x01", "x\x02y", "a\xa0b", "²", "'S'", "ß", "z" * 40_000]
    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True
    expected = [np.array(library.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]
    assert list(word_pieces.word_encoder(tokenizer)(words)) == expected


def test_a_full_memory_changes_nothing(tokenizer):
    import pyarrow as pa

    texts = pa.array(["one two", None, "", " three  one\n", "two four"])
    large, small = (word_pieces.TextEncoder(tokenizer, most=most) for most in (1000, 1))
    assert [list(small.encoded(texts)) for _ in range(3)] == [list(large.encoded(texts)) for _ in range(3)]


def test_remembered_words_take_little_memory(tokenizer):
    import tracemalloc

    import pyarrow as pa

    number = 50_000
    texts, encoder = pa.array([" ".join(f"w{i}" for i in range(number))]), word_pieces.TextEncoder(tokenizer)
    list(encoder.encoded(pa.array(["one"])))
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for _ in encoder.encoded(texts):
            pass
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert held < 100 * number


def test_plan_places_all_pieces_in_few_sequences():
    draw = np.random.default_rng(3)
    for size, rounds in ((0, 5), (1, 5), (300, 0), (300, 40), (20_000, 40)):
        lengths = np.minimum(draw.exponential(30, size).astype(int) + 1, 100)
        histogram, placed, used = np.bincount(lengths, minlength=101), np.zeros(101, int), 0
        for some, counts, times in packing.packing_plan(histogram, rounds):
            assert (some * counts).sum() <= 100
            placed[some] += counts * times
            used += times
        assert (placed == histogram).all()
        assert used <= 1.02 * lengths.sum() / 100 + 1


def test_pieces_make_up_their_documents_and_sequences(spark, tokenizer):
    # Invented texts; two rows are equal, and further columns have names that the operator uses.
    texts = [None, "", "a b c", "a b c", *(f"word{i} " * (i % 41) for i in range(200)), "long text, " * 500]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(2, "a b c", "x", "y")], "doc_id long, text string, part string, seat string").repartition(3)
    pieces = packing.token_pieces(docs, tokenizer, capacity=64)
    placed = packing.pack_pieces(pieces, capacity=64, rounds=10)
    rows, library = placed.collect(), Tokenizer.from_str(tokenizer)
    for i, text in enumerate(texts):
        own = sorted({(r.piece, r.start, bytes(r.ids)) for r in rows if r.key == i})
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(p[2] for p in own) == ids
        assert [p[1] for p in own] == list(range(0, len(ids) // 4, 64))
    sequences = {r.sequence_id: r for r in packing.packed_sequences(placed).collect()}
    for number, sequence in sequences.items():
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == number), key=lambda r: r.offset):
            assert r.offset == at and bytes(sequence.ids)[4 * at :].startswith(bytes(r.ids))
            at += r.length
        assert at == sequence.length <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 64 + 1
    assert packing.pack_pieces(packing.token_pieces(docs.limit(0), tokenizer)).count() == 0


def test_report_covers_all_documents(spark, data_dir):
    base = f"{data_dir}/odd"
    found = packing.packing_report(spark, base)
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    total = found.agg(F.count_distinct("doc_id"), F.sum("length"), F.count_distinct("sequence_id")).first()
    assert total[0] == spark.read.parquet(f"{base}/documents.parquet").count()
    assert total[2] <= -(-total[1] // packing.CAPACITY) + 2
    empty = zlib.crc32(bytes(4))
    assert found.where(f"length = 1 and ids_crc32 <> {empty}").count() == 0

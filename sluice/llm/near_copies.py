"""Near copies by MinHash with tensored tables, confirmed on full shingle sets.

Two small collections of hash keys are computed for each text; every pair of one key
of each collection names a table.  16 + 16 keys of three minhashes so give 256 tables
of six, for 96 minhashes instead of 1,536.  Texts that meet in a table form rough
groups; within those the shingle sets themselves decide.  A pair at the threshold of
0.8 is missed by all tables with a probability of 2 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.graph import components, written
from sluice.llm.hashing import FOLDED_VALUES, gram_hashes, mix, prefix, span_hash, text_bytes, word_hashes, word_spans
from sluice.llm.windows import unused

SHINGLE = 4
#: In hundredths.
SIMILARITY = 80
KEYS, HASHES = 16, 3
FACTORS = mix(np.arange(1, 2 * KEYS * HASHES + 1, dtype=np.uint64)) | np.uint64(1)
#: Texts whose words are held at a time.
ROWS = 500
#: Texts of one rough group that are compared at a time; larger groups meet part by part.
PART = 1500


def shingle_sets(column: pa.ChunkedArray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    hashed = word_hashes(data, starts, ends, FOLDED_VALUES)
    for a, b in zip(first[:-1], first[1:], strict=True):
        prefixes = prefix(hashed[a:b])
        yield np.unique(gram_hashes(prefixes, words if b - a >= words else int(b - a))) if b > a else hashed[:0]


def minhashes(shingles: np.ndarray) -> np.ndarray:
    out = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(out, (shingles[i : i + 4096, None] * FACTORS).min(axis=0), out=out)
    return out


def _signatures(words: int):
    weight = FACTORS[: 2 * KEYS * HASHES].reshape(-1, HASHES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            size, same, keys = [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                size.append(len(shingles))
                same.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                found = mix((minhashes(shingles).reshape(-1, HASHES) * weight).sum(axis=1, dtype=np.uint64))
                keys.append(found.view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(same, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "same", "keys"],
            )

    return read


def _rough_groups(nodes: DataFrame) -> DataFrame:
    """Group the nodes that share a table: one key of the first and one of the second collection."""
    keys = nodes.select("node", F.posexplode("keys").alias("i", "key"))
    shared = keys.groupBy("i", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    side = [F.collect_list(F.when(c, F.col("key"))) for c in (F.col("i") < KEYS, F.col("i") >= KEYS)]
    met = keys.join(shared, ["i", "key"]).groupBy("node").agg(side[0].alias("left"), side[1].alias("right"))
    tables = met.select("node", "right", F.explode("left").alias("l")).select("node", "l", F.explode("right").alias("r"))
    tables = written(tables.select("node", F.xxhash64("l", "r").alias("table")))
    first = tables.groupBy("table").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = tables.join(first, "table").select(F.col("node").alias("a"), "b").distinct()
    return components(links)


def _confirmed(texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """Enough confirmed links of the texts in each task to connect all that are linked there."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("component", "ascending"), ("node", "ascending")])
        group, node = rows["component"].to_numpy(), rows["node"].to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
        found = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            sets = list(shingle_sets(rows["text"].slice(a, b - a), words))
            found += [(int(node[a + i]), int(node[a + j])) for i, j in _links(sets, similarity)]
        return pa.table([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return texts.groupBy("task", "one", "other").applyInArrow(compare, "a long, b long")


def _links(sets: list[np.ndarray], similarity: int) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets; pairs already connected aren't looked at.

    Minhashes rule out pairs five standard deviations below the threshold.
    """
    size = np.array([len(s) for s in sets])
    sketch = np.array([minhashes(s) >> np.uint64(48) for s in sets]).astype(np.uint16)
    n, share = sketch.shape[1], similarity / 100
    least = n * share - 5 * np.sqrt(n * share * (1 - share))
    label = np.arange(len(sets))
    for i in range(1, len(sets)):
        near = np.flatnonzero((label[:i] != label[i]) & (100 * np.minimum(size[:i], size[i]) >= similarity * np.maximum(size[:i], size[i])))
        agree = (sketch[near] == sketch[i]).sum(axis=1)
        near = near[agree >= least][np.argsort(-agree[agree >= least], kind="stable")]
        while len(near):
            j, near = near[0], near[1:]
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= similarity * (size[i] + size[j] - common):
                yield j, i
                label[label == label[j]] = label[i]
                near = near[label[near] != label[i]]


def near_copy_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE, similarity: int = SIMILARITY
) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or over others.

    Words are runs of bytes other than space and 0x09-0x0D, with A-Z in lower case.  A
    text's set holds its distinct sequences of ``words`` words, or all its words as one
    sequence if it has fewer.  Two texts are linked if 100 * intersection >=
    ``similarity`` * union.  Returns ``key``, ``n_shingles`` and ``component_id``, the
    smallest ``key`` that can be reached over links.

    Texts without words, null ones too, are linked with nothing.  ``key`` must be an
    integer and unique; rows without a key are left out, as nothing could name them.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = written(
        texts.mapInArrow(_signatures(words), "id long, n_shingles long, same binary, keys array<long>")
    )
    nodes = signed.where("n_shingles > 0").groupBy("same").agg(F.min("id").alias("node"))
    distinct = signed.join(nodes.select(F.col("node").alias("id")), "id").select(F.col("id").alias("node"), "keys")
    rough = written(_rough_groups(distinct))

    sizes = rough.groupBy("component").agg(F.count("*").alias("size"))
    parts = F.ceil(F.col("size") / PART).cast("int")
    bins = max(1, rough.count() // PART)
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    placed = (
        rough.join(sizes, "component")
        .withColumn("parts", parts)
        .select("node", "component", "parts", own.alias("own"), F.explode(F.expr("sequence(0, greatest(parts - 2, 0))")).alias("step"))
        .withColumn("with", F.when(F.col("parts") > 1, F.col("step") + (F.col("step") >= F.col("own")).cast("int")).otherwise(0))
        .select(
            "node",
            "component",
            F.when(F.col("parts") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(bins))).alias("task"),
            F.least("own", "with").alias("one"),
            F.greatest("own", "with").alias("other"),
        )
    )
    # Texts are too large to be sent everywhere, whatever the size of the other side.
    chosen = texts.hint("merge").join(placed.hint("merge"), texts["id"] == placed["node"]).drop("id")
    linked = components(written(_confirmed(chosen, words, similarity)))
    named = nodes.join(linked, "node", "left").select("same", F.coalesce("component", "node").alias("component_id"))
    return signed.join(named, "same", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near copies, that of the smallest ``key``."""
    name = unused(docs, "copy_of")
    groups = near_copy_groups(docs, key, text, words, similarity)
    copies = groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias(name))
    return docs.join(copies, docs[key] == copies[name], "left_anti")


def near_copy_report(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies of each document, and whether it stands for the group."""
    groups = near_copy_groups(spark.read.parquet(f"{base}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))

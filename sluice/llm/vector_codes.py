"""Product quantisation: vectors as short codes, from codebooks fitted by Lloyd's rounds.

Vectors are cut into equal parts with a codebook each.  The vectors lie in blocks of some
thousand, and every block holds a cover tree for each part: below a node are points within
its radius, its children have half of it and keep their distance from each other, and all
points below a node are neighbours in one order, so that cumulative sums give their total.
In a round, a node goes to an entry as a whole when the triangle inequality rules out all
others; only ambiguous nodes are opened, down to exact comparisons of single points.
All arithmetic on points is done in whole numbers, so results don't depend on the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.graph import written

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Steps per unit, and the largest number of steps that counts.
SCALE, LIMIT = 4096, 1 << 27
#: Nodes with fewer points aren't divided.
LEAF = 24
#: Rows with equal labels are joined with their sum in so many parts.
SALTS = 32


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the points, the nodes, and their radii.

    A node is a row of its centre (a point), the range of its points in the order, and the
    range of its children among the nodes.
    """
    exact = points.astype(np.float64)
    order, nodes, radii = np.arange(len(points)), [[0, 0, len(points), 0, 0]], [0.0]
    if len(points):
        radii[0] = float(np.sqrt(((exact - exact[0]) ** 2).sum(1).max()))
    at = 0
    while at < len(nodes):
        centre, start, end = nodes[at][:3]
        if end - start > LEAF and radii[at] > 0:
            left, place = order[start:end].copy(), start
            left = np.concatenate([[centre], left[left != centre]])
            nodes[at][3] = len(nodes)
            while len(left):
                away = np.sqrt(((exact[left] - exact[left[0]]) ** 2).sum(1))
                near = away <= radii[at] / 2
                own = left[near]
                order[place : place + len(own)] = own
                nodes.append([int(left[0]), place, place + len(own), 0, 0])
                radii.append(float(away[near].max()))
                place, left = place + len(own), left[~near]
            nodes[at][4] = len(nodes)
        at += 1
    return order, np.array(nodes, np.int64), np.array(radii)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Of every point from every entry."""
    return ((points[:, None, :] - entries[None]) ** 2).sum(2)


def assign(points: np.ndarray, tree: tuple[np.ndarray, np.ndarray, np.ndarray], entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point (the first of equally near ones), and each entry's sum and count."""
    order, nodes, radii = tree
    ordered = points[order]
    sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(ordered, 0)])
    found = np.empty(len(points), np.int64)
    total, count = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    open_nodes = np.zeros(min(len(points), 1), np.int64)
    while len(open_nodes):
        away = np.sqrt(squared_distances(points[nodes[open_nodes, 0]], entries).astype(np.float64))
        best = away.argmin(1)
        nearest = away[np.arange(len(best)), best]
        away[np.arange(len(best)), best] = np.inf
        # Rounding of the roots is far below the margin of a billionth.
        whole = nearest + 2 * radii[open_nodes] < away.min(1) * (1 - 1e-9)
        _, start, end, first, last = nodes[open_nodes].T
        np.add.at(total, best[whole], sums[end[whole]] - sums[start[whole]])
        np.add.at(count, best[whole], (end - start)[whole])
        for a, b, entry in zip(start[whole], end[whole], best[whole], strict=True):
            found[order[a:b]] = entry
        leaf = ~whole & (last == 0)
        if leaf.any():
            single = _ranges(start[leaf], end[leaf])
            exact = squared_distances(ordered[single], entries).argmin(1)
            found[order[single]] = exact
            np.add.at(total, exact, ordered[single])
            np.add.at(count, exact, 1)
        inner = ~whole & (last > 0)
        open_nodes = _ranges(first[inner], last[inner])
    return found, total, count


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    size = end - start
    return np.repeat(end - np.cumsum(size), size) + np.arange(size.sum())


def _packed(tree: tuple[np.ndarray, np.ndarray, np.ndarray]) -> bytes:
    order, nodes, radii = tree
    return np.array([len(order), len(nodes)]).tobytes() + order.tobytes() + nodes.tobytes() + radii.tobytes()


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n, m = np.frombuffer(data, np.int64, 2)
    numbers = np.frombuffer(data, np.int64, n + 5 * m, 16)
    return numbers[:n], numbers[n:].reshape(m, 5), np.frombuffer(data, np.float64, m, 16 + 8 * (n + 5 * m))


def _block(row: dict, parts: int) -> Iterator[tuple[np.ndarray, tuple]]:
    """Points and tree of each part of a block."""
    points = np.frombuffer(row["points"], np.int64).reshape(len(row["keys"]), -1)
    return zip(np.split(points, parts, 1), map(_unpacked, row["trees"]), strict=True)


class VectorBlocks:
    """Vectors of a table as whole numbers, in blocks with their cover trees.

    Rows without a vector, or with a null, infinite or undefined component, are left out,
    and so are vectors of another length than that of the smallest key (null first).  The
    length has to be a multiple of ``parts``.  Components beyond 32,768 count as that.
    ``label`` may be any column; it comes out with the codes.
    """

    def __init__(self, vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS):
        step = lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * SCALE))).cast("long")
        usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = vectors.where(usable & (F.size(vector) > 0))
        rows = rows.select(F.col(key).alias("key"), F.col(label).alias("label"), F.transform(vector, step).alias("vector"))
        self.parts, self.first = parts, [r.vector for r in rows.orderBy("key", "vector").select("vector").limit(ENTRIES).collect()]
        self.size = len(self.first[0]) if self.first else parts
        if self.size % parts:
            raise ValueError(f"vectors of {self.size} components can't be cut into {parts} equal parts")
        self.first = [v for v in self.first if len(v) == self.size]
        self.kinds = [rows.schema[c].dataType.simpleString() for c in ("key", "label")]

        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                points = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1)
                trees = [_packed(cover_tree(p)) for p in np.split(points, parts, 1)]
                whole = pa.array([0, batch.num_rows], pa.int32())
                lists = [pa.ListArray.from_arrays(whole, batch.column(i)) for i in (0, 1)]
                made = [pa.array([points.tobytes()], pa.binary()), pa.array([trees], pa.list_(pa.binary()))]
                yield pa.RecordBatch.from_arrays([*lists, *made], ["keys", "labels", "points", "trees"])

        schema = f"keys array<{self.kinds[0]}>, labels array<{self.kinds[1]}>, points binary, trees array<binary>"
        self.table = written(rows.where(F.size("vector") == self.size).mapInArrow(build, schema))

    def fit(self, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
        """Codebooks by part, entry and place, starting from the vectors of the smallest keys.

        After every round, entries move to the mean of their points, rounded down; unused
        ones stay.  A table with fewer vectors than ``entries`` has as many entries as those.
        """
        start = np.array(self.first[:entries], np.int64).reshape(-1, self.parts, self.size // self.parts)
        codebooks = start.transpose(1, 0, 2).copy()
        for _ in range(rounds if len(start) else 0):
            for part, entry, count, sums in self._totals(codebooks).collect():
                codebooks[part, entry] = [s // count for s in sums]
        return codebooks

    def _totals(self, codebooks: np.ndarray) -> DataFrame:
        parts, width = self.parts, self.size // self.parts

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(codebooks.shape, np.int64)
            count = np.zeros(codebooks.shape[:2], np.int64)
            for batch in batches:
                for row in batch.to_pylist():
                    for part, (points, tree) in enumerate(_block(row, parts)):
                        _, sums, counts = assign(points, tree, codebooks[part])
                        total[part] += sums
                        count[part] += counts
            part, entry = np.nonzero(count)
            columns = [pa.array(part, pa.int64()), pa.array(entry, pa.int64()), pa.array(count[part, entry]), pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "points", "sums"])

        own = self.table.select(F.array_repeat(F.lit(0), F.size("keys")).alias("keys"), "points", "trees")
        partial = own.mapInArrow(add, "part long, entry long, points long, sums array<long>")
        sums = F.array(*[F.sum(F.col("sums")[i]) for i in range(width)])
        return partial.groupBy("part", "entry").agg(F.sum("points").alias("points"), sums.alias("sums"))

    def encode(self, codebooks: np.ndarray) -> DataFrame:
        """``key``, ``label``, ``code`` (two hexadecimal digits for each part) and the squared ``error``."""
        parts = self.parts

        def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, row in enumerate(batch.to_pylist()):
                    codes, error = [], np.zeros(len(row["keys"]), np.int64)
                    for part, (points, tree) in enumerate(_block(row, parts)):
                        found, _, _ = assign(points, tree, codebooks[part])
                        codes.append(found.astype(np.uint8))
                        error += ((points - codebooks[part][found]) ** 2).sum(1)
                    texts = [c.tobytes().hex() for c in np.stack(codes, 1)]
                    own = [batch.column(c)[i].values for c in (0, 1)]
                    yield pa.RecordBatch.from_arrays([*own, pa.array(texts, pa.string()), pa.array(error)], ["key", "label", "code", "error"])

        return self.table.mapInArrow(code, f"key {self.kinds[0]}, label {self.kinds[1]}, code string, error long")


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas between them."""
    return sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of the errors of all rows with the same label; nulls are one label."""
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    totals = totals.select(F.struct("label").alias("_of"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    salt = F.pmod(F.xxhash64("key"), F.lit(SALTS)) == F.col("_salt")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_of.label")) & salt).drop("_of", "_salt")


def vector_code_report(spark: SparkSession, base: str) -> DataFrame:
    """Codes of all embeddings, how far they are off, and a digest of the codebooks."""
    blocks = VectorBlocks(spark.read.parquet(f"{base}/embeddings.parquet"))
    codebooks = blocks.fit()
    codes = with_label_error(written(blocks.encode(codebooks)))
    digest = F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    return codes.select(F.col("key").alias("vec_id"), "code", "error", "label_error", digest)

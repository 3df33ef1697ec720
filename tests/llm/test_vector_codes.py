"""Codes of vectors against plain Lloyd's rounds without trees."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from sluice.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, entries=16, rounds=6, parts=8):
    """Codes, errors and codebooks by comparing every point with every entry."""
    kept = sorted((k, [math.floor(4096 * float(np.float32(x))) for x in v]) for k, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    books = [[v[p * width : (p + 1) * width] for _, v in kept[:entries]] for p in range(parts)]
    nearest = lambda part, book: min(((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), i) for i, e in enumerate(book)))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, v in kept:
                part = v[p * width : (p + 1) * width]
                groups.setdefault(nearest(part, book)[1], []).append(part)
            for i, points in groups.items():
                book[i] = [sum(c) // len(points) for c in zip(*points, strict=True)]
    found = {}
    for k, v in kept:
        best = [nearest(v[p * width : (p + 1) * width], books[p]) for p in range(parts)]
        found[k] = "".join(f"{i:02x}" for _, i in best), sum(d for d, _ in best)
    return found, books


@pytest.fixture(scope="module")
def rows():
    # Invented vectors: clusters, a vector that a third of the rows share, and rows without a usable one.
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(6, 16))
    made = [(centres[i % 6] + 0.1 * draw.normal(size=16)).tolist() if i % 3 else [0.25] * 16 for i in range(600)]
    rows = [(900 - i, v, None if i % 4 == 0 else i % 2) for i, v in enumerate(made)]
    odd = [None, [], [None] * 16, [math.nan] + [0.0] * 15, [math.inf] * 16]
    return rows + [(i, v, 1) for i, v in enumerate(odd)]


def test_codes_match_plain_rounds(spark, rows):
    blocks = vector_codes.VectorBlocks(spark.createDataFrame(rows, SCHEMA).repartition(4))
    books = blocks.fit()
    found = vector_codes.with_label_error(blocks.encode(books)).collect()
    expected, plain_books = plain(rows)
    assert books.tolist() == plain_books
    assert {r.key: (r.code, r.error) for r in found} == expected
    totals = Counter()
    for r in found:
        totals[r.label] += r.error
    assert all(r.label_error == totals[r.label] for r in found)


def test_trees_cover_their_points():
    points = np.random.default_rng(2).integers(-50, 50, (3000, 4))
    points[:500] = 7
    order, nodes, radii = vector_codes.cover_tree(points)
    assert sorted(order) == list(range(3000))
    for (centre, start, end, first, last), radius in zip(nodes, radii, strict=True):
        away = np.sqrt(((points[order[start:end]] - points[centre]) ** 2).sum(1))
        assert away.max() <= radius
        assert last == 0 or (nodes[first, 1], nodes[last - 1, 2]) == (start, end)
    entries = points[:40:4].copy()
    found, total, count = vector_codes.assign(points, (order, nodes, radii), entries)
    assert (found == vector_codes.squared_distances(points, entries).argmin(1)).all()
    assert (total.sum(0) == points.sum(0)).all() and count.sum() == 3000


def test_most_points_are_assigned_with_their_node(monkeypatch):
    # Far clusters: hardly any single point has to be compared.
    draw = np.random.default_rng(4)
    points = (draw.integers(0, 5, (4000, 1)) * 10_000 + draw.integers(-9, 9, (4000, 8))).astype(np.int64)
    compared, exact = [], vector_codes.squared_distances
    monkeypatch.setattr(vector_codes, "squared_distances", lambda p, e: compared.append(len(p)) or exact(p, e))
    vector_codes.assign(points, vector_codes.cover_tree(points), np.arange(5)[:, None] * np.full((1, 8), 10_000))
    assert sum(compared) < 100


def test_few_vectors_and_none(spark, rows):
    few = vector_codes.VectorBlocks(spark.createDataFrame(rows[1:4] + rows[-5:], SCHEMA))
    assert {r.key: (r.code, r.error) for r in few.encode(few.fit()).collect()} == plain(rows[1:4])[0]
    none = vector_codes.VectorBlocks(spark.createDataFrame(rows[-5:], SCHEMA))
    assert vector_codes.with_label_error(none.encode(none.fit())).count() == 0

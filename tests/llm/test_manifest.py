"""The manifest against a plain one, with groups of many sizes."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sluice.llm import manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of the nodes, and each one's digests before and after it, from its own run up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for path, i in zip(paths, at, strict=True):
            run = runs[i // 8]
            path.append(("".join(run[: i % 8]), "".join(run[i % 8 + 1 :])))
        nodes, at = [digest("".join(run)) for run in runs], [i // 8 for i in at]
    return nodes[0], paths


@pytest.fixture(scope="module")
def rows():
    # Invented rows: groups of 1, 8, 9, 65 and 600 records, a null and an empty group, repeated rows.
    sizes = {None: 9, "": 1, "a": 8, "b": 65, "ß": 600, "Z": 1, "水": 2, "c": 3, "d": 1, "e": 1, "f": 1}
    names = [name for name, size in sizes.items() for _ in range(size)]
    made = [((i * 7919) % len(names) - 5, name, None if i % 5 == 0 else "é" * (i % 4)) for i, name in enumerate(names)]
    return made + [r for r in made if r[1] == "b"][:20]


def test_proofs_match_a_plain_tree(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, place string").repartition(4)
    built = manifest.build_manifest(table, manifest.record_digest(F.col("doc_id"), F.col("text")))
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for key, lang, text in rows:
        trees.setdefault(b"" if lang is None else b"1" + lang.encode(), []).append((key, digest(field(key) + field(text))))
    ordered = [sorted(trees[name]) for name in sorted(trees)]
    climbed = [climb([leaf for _, leaf in tree]) for tree in ordered]
    root, tops = climb([subroot for subroot, _ in climbed])
    expected = sorted(
        (key, leaf, subroot, path + top)
        for tree, (subroot, paths), top in zip(ordered, climbed, tops, strict=True)
        for (key, leaf), path in zip(tree, paths, strict=True)
    )
    found = manifest.proofs(built).withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("path")))
    found = found.withColumn("beside", manifest.siblings(F.col("path"))).collect()
    assert built.root == root
    assert sorted((r.row.doc_id, r.leaf, r.subroot, [tuple(s) for s in reversed(r.path)]) for r in found) == expected
    assert {r.folded for r in found} == {root} and {r.row.place for r in found} == {"x"}
    assert all(r.beside == "".join(s.before + s.after for s in reversed(r.path)) for r in found)

    some = built.leaves.where("row.doc_id % 50 = 0")
    asked = {(r.row.doc_id, r.leaf): r.path for r in manifest.proofs(built, some).collect()}
    assert asked == {(r.row.doc_id, r.leaf): r.path for r in found if r.row.doc_id % 50 == 0}


def test_changed_records_lead_to_another_root(spark):
    table = spark.range(20).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("lang"))
    built = manifest.build_manifest(table, manifest.record_digest(F.col("doc_id")))
    changed = manifest.folded_root(manifest.record_digest(F.col("row.doc_id") + 1), F.col("path"))
    assert manifest.proofs(built).where(changed == F.lit(built.root)).count() == 0


def test_one_record_and_none(spark):
    table = spark.createDataFrame([(None, "en")], "doc_id long, lang string")
    built = manifest.build_manifest(table, manifest.record_digest(F.col("doc_id")))
    row = manifest.proofs(built).first()
    assert built.root == row.leaf == row.subroot == digest("-") and row.path == []
    none = manifest.build_manifest(table.limit(0), manifest.record_digest(F.col("doc_id")))
    assert none.root is None and manifest.proofs(none).count() == 0

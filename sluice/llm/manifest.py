"""A Merkle manifest of a dataset: one digest that stands for all records, and proofs for each.

Each record becomes a leaf, the digest of its fields.  The leaves of a group (such as a
language) are put in order, and runs of eight become their common digest, level by level,
until one is left; the groups' digests make up the dataset's root in the same way.

What is stored are the tables of each level: a digest and the digests of its children.  A
proof is found from the root down: a leaf's place in base eight says which child leads to
it, the other children go into the path, and the path is read backwards in the end.  Leaves
below the same node descend together, so a level costs one join of as many rows as it has
nodes, and whole paths only meet their leaves at the last step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.graph import written

#: Children of a node; a power of two.
BITS = 3
PATH = "array<struct<before:string,after:string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 in hexadecimal digits over all fields, each with its length; a null is no empty text."""
    texts = [f.cast("string") for f in fields]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized).cast("binary"), 256)


@dataclass
class Manifest:
    """``leaves`` (``tree``, ``place``, ``digest`` and further columns), the levels above them, and the root."""

    leaves: DataFrame
    levels: list[DataFrame]
    groups: DataFrame
    group_levels: list[DataFrame]
    group_roots: DataFrame
    root: str | None


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, the number of a row in its ``tree``, and the tree's ``size``.

    Rows are sorted over all tasks; their numbers within a task and the tasks' sizes tell
    the place, so that a tree may hold any share of the rows.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = written(ordered.withColumn("at", F.monotonically_increasing_id())).withColumn("task", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    tasks = ordered.groupBy("tree", "task").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    before = F.sum("rows").over(tree.orderBy("task")) - F.col("rows")
    tasks = tasks.select("tree", "task", F.sum("rows").over(tree).alias("size"), (before - F.col("first")).alias("shift"))
    return ordered.join(tasks, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes above the leaves by height, and the last one of each tree with its height."""
    most, nodes = leaves.agg(F.max("size")).first()[0] or 0, leaves.select("tree", "place", "size", "digest")
    levels, roots = [], nodes.where("size = 1").select("tree", "digest", F.lit(0).alias("height"))
    while most > 1:
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))
        runs = nodes.where("size > 1").groupBy("tree", "size", F.shiftright("place", BITS).alias("run")).agg(run.alias("nodes"))
        children = F.transform("nodes", lambda n: n["digest"])
        size = F.shiftright(F.col("size") + (1 << BITS) - 1, BITS)
        nodes = runs.select("tree", F.col("run").alias("place"), size.alias("size"), children.alias("children"))
        nodes = written(nodes.withColumn("digest", F.sha2(F.array_join("children", "").cast("binary"), 256)))
        levels.append(nodes)
        roots = roots.union(nodes.where("size = 1").select("tree", "digest", F.lit(len(levels))))
        most = -(-most >> BITS)
    return levels, roots


def build_manifest(rows: DataFrame, digest: Column, group: str = "lang", key: str = "doc_id") -> Manifest:
    """The manifest of ``rows``, whose leaves are their ``digest``, for example :func:`record_digest`.

    Groups follow each other in the order of their UTF-8 bytes, a null group first; within
    a group rows are ordered by ``key`` (null first), then by digest.  All columns of
    ``rows`` stay with the leaves, so drop what isn't needed.  Equal rows are leaves of
    their own.  Without rows, there is no root.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    named = written(rows.select(F.struct(*rows.columns).alias("row"), F.col(key).alias("key"), tree.alias("tree"), digest.alias("digest")))
    leaves = _placed(named, "key", "digest").drop("key")
    levels, roots = _levels(leaves)
    groups = _placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", "height"), "name")
    group_levels, top = _levels(groups)
    found = top.first()
    return Manifest(leaves, levels, groups, group_levels, top, found and found["digest"])


def _segment(children: Column, digit: Column) -> Column:
    """The digests before and after a child."""
    before = F.array_join(F.slice(children, F.lit(1), digit), "")
    after = F.array_join(F.slice(children, digit + 2, F.lit(1 << BITS)), "")
    return F.array(F.struct(before.alias("before"), after.alias("after"))).cast(PATH)


def _descend(leaves: DataFrame, roots: DataFrame, levels: list[DataFrame], asked: bool) -> DataFrame:
    """Add to the leaves the ``path`` from the root of their tree, and that ``root``.

    ``roots`` have ``tree``, ``digest``, ``height`` and the ``path`` that leads to them.
    With ``asked``, only nodes above the given leaves are opened.
    """
    digit = F.col("place").bitwiseAND((1 << BITS) - 1).cast("int")
    known = [level.select("digest", "children").dropDuplicates(["digest"]) for level in levels]
    wanted, above = [], leaves
    for _ in levels if asked else ():
        above = above.select("tree", F.shiftright("place", BITS).alias("place")).distinct()
        wanted.append(above)
    nodes = roots.select("tree", F.lit(0).cast("long").alias("place"), "digest", "height", "path", F.col("digest").alias("root"))
    for height in range(len(levels), 1, -1):
        opened = nodes.where(F.col("height") == height).join(known[height - 1], "digest")
        opened = opened.select("tree", "place", "path", "root", "children", F.posexplode("children").alias("child", "digest"))
        place = F.shiftleft("place", BITS) + F.col("child")
        path = F.concat("path", _segment(F.col("children"), F.col("child")))
        opened = opened.select("tree", place.alias("place"), "digest", F.lit(height - 1).alias("height"), path.alias("path"), "root")
        if asked:
            opened = opened.join(wanted[height - 2], ["tree", "place"], "left_semi").select(*nodes.columns)
        nodes = written(nodes.where(F.col("height") < height).union(opened))
    lone = nodes.where("height = 0").withColumn("children", F.lit(None).cast("array<string>"))
    runs = nodes.where("height = 1").join(known[0], "digest").select(*lone.columns).union(lone) if levels else lone
    runs = runs.select("tree", F.col("place").alias("run"), "path", "root", "children")
    last = F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", _segment(F.col("children"), digit)))
    found = leaves.withColumn("run", F.shiftright("place", BITS)).join(runs, ["tree", "run"])
    return found.select(*leaves.columns, "root", last.alias("path"))


def proofs(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """The leaves' rows with ``leaf``, ``subroot`` (their group's digest) and ``path``.

    ``leaves`` may be some of ``manifest.leaves``.  ``path`` lists, from the root down, the
    digests ``before`` and ``after`` the child that leads to the leaf.  The rows' own
    columns come as one, ``row``.
    """
    top = manifest.group_roots.withColumn("path", F.array().cast(PATH))
    groups = _descend(manifest.groups, top, manifest.group_levels, asked=False)
    groups = written(groups.select(F.col("name").alias("tree"), "digest", "height", "path"))
    some = manifest.leaves if leaves is None else leaves
    found = _descend(some, groups, manifest.levels, asked=leaves is not None)
    return found.select("row", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), "path")


def siblings(path: Column) -> Column:
    """All digests of a path in one text, from the leaf's own run up to the root."""
    return F.array_join(F.transform(F.reverse(path), lambda s: F.concat(s["before"], s["after"])), "")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to; it is the manifest's only for an unchanged record."""
    return F.aggregate(F.reverse(path), leaf, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]).cast("binary"), 256))

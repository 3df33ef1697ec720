"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents in a shuffled order and is served in proportion to
its target.  A document's virtual time is what its source has sent until its middle,
divided by the source's target; in the order of virtual time all sources advance
alike, and at time 1 each has reached its target, which is the total budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.windows import unused

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: How often a document may be taken.
MOST_COPIES = 3
#: Each source's shuffled order is added up in so many parts.
PARTS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to the sources (``source``, ``missing``, ``source_size``).

    The sum of all sizes is shared out by weight.  A target stops at ``most_copies``
    times its source's size, and the others share the excess by weight.  Going through
    the sources by how soon they reach that limit, the level (words per weight) that is
    left for the others rises as long as sources are cut, so its maximum is the true one.
    """
    number = F.row_number().over(Window.orderBy("missing", "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(number, F.lit(len(weights))) + 1)
    limit = F.col("source_size") * most_copies
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "missing", "source")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after).cast("double")
    return (
        sizes.withColumns({"weight": weight, "limit": limit})
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("level") * F.col("weight"), F.col("limit")).cast("double"))
        .drop("weight", "limit", "level")
    )


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 7) -> DataFrame:
    """Add to each document how often the mix takes it, and its place there.

    A document's ``size`` is its number of words (null: 0).  Adds ``size``,
    ``source_size``, ``target``, ``copies`` (0 to 3), ``taken`` (words, repeats counted)
    and ``virtual_time`` of the first copy; later copies follow one round of the source
    (``source_size`` / ``target``) behind.  Columns of these names are replaced.

    A null source is one of its own, the last by name.  The shuffle depends on ``key``
    and ``seed`` alone, so reruns agree; rows with equal keys follow each other by size.
    """
    added = ["size", "source_size", "target", "copies", "taken", "virtual_time"]
    own = [F.col(c) for c in docs.columns if c not in added]
    row = F.struct(*own).alias("row")
    name = F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source")
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    drawn = F.xxhash64(F.lit(seed), F.col(key)).alias("drawn")
    rows = docs.select(row, name, F.col(source).isNull().alias("missing"), size, drawn)
    rows = rows.withColumn("part", F.pmod("drawn", F.lit(PARTS)))
    group = ["missing", "source", "part"]

    light = docs.select(name, F.col(source).isNull().alias("missing"), size, drawn)
    parts = light.groupBy("missing", "source", F.pmod("drawn", F.lit(PARTS)).alias("part")).agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("missing", "source").agg(F.sum("part_size").alias("source_size")))
    in_order = Window.partitionBy("missing", "source").orderBy("part")
    parts = parts.withColumn("sent", F.sum("part_size").over(in_order) - F.col("part_size")).drop("part_size")
    parts = parts.join(targets, ["missing", "source"])

    within = Window.partitionBy(*group).orderBy("drawn", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("sent") + F.col("until") - F.col("size") / 2
    # A source without words has nothing to send.
    copies = F.coalesce(F.ceil(F.try_divide(F.col("target") - F.col("middle"), "source_size")), F.lit(0))
    return (
        rows.withColumn("until", F.sum("size").over(within))
        .join(parts, group)
        .withColumn("middle", middle)
        .withColumn("copies", F.greatest(F.lit(0), F.least(F.lit(MOST_COPIES), copies)).cast("int"))
        .select(
            "row.*",
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("size") * F.col("copies")).alias("taken"),
            F.try_divide("middle", "target").alias("virtual_time"),
        )
    )


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as they are taken, in order of virtual time."""
    mixed = mix_sources(docs, key, text, source)
    again, time = unused(mixed, "again"), unused(mixed, "time")
    copies = mixed.where("copies > 0").withColumn(again, F.explode(F.expr("sequence(0, copies - 1)")))
    late = F.coalesce(F.col("virtual_time") + F.col(again) * F.col("source_size") / F.col("target"), F.lit(0.0))
    return copies.withColumn(time, late).orderBy(time, key).select(*docs.columns)


def mixing_report(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return mix_sources(docs.select("doc_id", "text", "source")).select("doc_id", "size", "source_size", "target", "taken")

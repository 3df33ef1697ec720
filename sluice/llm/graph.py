"""Connected components of a graph of links, and tables that cut lineage."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import work_dir


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table under the shared work folder: computed once, safe from lost executors."""
    path = f"{work_dir(df.sparkSession)}/corpus-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all nodes of ``links(a, b)``.

    Alternates two steps that keep all components as they are: every node hangs its
    larger neighbours, then its smaller ones, onto the smallest node next to it.  The
    trees flatten to stars in about log(n) rounds.  Smallest neighbours are summed up
    before the shuffle, and a node with many links is joined as a skewed key.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        hung = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(hung.union(least).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())

"""From raw documents to token ids, one stage after the other.

Each stage takes the documents that the one before it left, as a table, and the
folder of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.byte_pairs import decode_ids, encode_texts, rank_lines
from sluice.llm.graph import written
from sluice.llm.mixing import mixed_documents
from sluice.llm.near_copies import drop_near_copies
from sluice.llm.quality import drop_poor_texts
from sluice.llm.suffixes import remove_repeated_substrings


def good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return drop_poor_texts(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document holds."""
    cut = remove_repeated_substrings(docs, whole_characters=True).withColumn("text", F.decode("kept", "UTF-8"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take documents so that the sources come near their target weights."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode the texts, and mark whether the ids decode to the text again."""
    lines = rank_lines()
    found = decode_ids(encode_texts(docs, lines), lines)
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return found.withColumn("round_trip", same).select("doc_id", "lang", "source", "ids", "round_trip")


STAGES = [
    ("quality rules", good_texts),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table, writing the result of each before the next."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, base))
    return STAGES[-1][1](spark, docs, base)

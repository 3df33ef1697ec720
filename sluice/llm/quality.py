"""Quality rules: repetition, length, and divergence from the language's usual text.

A document's histograms of character classes and of common words are compared with
those of all text in its language by Jensen-Shannon distance.  Short texts, whose
histograms say little, are judged by the other rules alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.graph import written
from sluice.llm.windows import unused

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5
LEAST_WORDS = 10
#: Hundredths of the words that may stand in repeated windows.
MOST_REPEATED = 20
#: From so many words on the histograms count.
COMPARED_WORDS = 50
#: Largest Jensen-Shannon distances (0 to 1) from the language's reference.
MOST_CHARACTER_DISTANCE = 0.3
MOST_WORD_DISTANCE = 0.5
#: A text with fewer common words than usual may go this part of the way to one without any.
MOST_WORDS_MISSED = 0.8
#: Common words that a text of its length usually has, from which on their lack counts.
EXPECTED_COMMON = 5
#: Copies of each language's reference, so that a common language is joined in as many parts.
PARTS = 64
#: Characters that aren't counted in a class of their own are letters.
CLASSES = {"digits": "[0-9]+", "capitals": r"\p{Lu}+", "marks": r"[.,;:!?'\"()\[\]{}/\\_=+@~^`-]+", "symbols": "[#*$%&|<>]+"}
#: Frequent words of each language, the bins of the word histogram.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "it", "was"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las"],
}


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words stand in windows that occur twice or more among ``words``, the first included."""
    starts = F.sequence(F.lit(0), F.size(words) - window)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def counted(ordered: Column) -> Column:
            same = F.filter(
                ordered,
                lambda x, k: x["h"].eqNullSafe(F.get(ordered, k - 1)["h"]) | x["h"].eqNullSafe(F.get(ordered, k + 1)["h"]),
            )
            return _spread(F.sort_array(F.transform(same, lambda x: x["i"])), window)

        return _with(placed, counted)

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered(found))

    return F.when(F.size(words) <= window, F.lit(0)).otherwise(_with(hashes, count)).cast("long")


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spread(starts: Column, window: int) -> Column:
    """Words under windows at the given places, in ascending order."""
    return _with(
        starts,
        lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(s, k + 1) - x, F.lit(window)))),
            F.lit(0),
            lambda total, x: total + x,
        ),
    )


def distance(one: Column, other: Column) -> Column:
    """Jensen-Shannon distance of two histograms given as arrays of counts (0 to 1; null if one is empty)."""

    def total(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)

    def shares(counts: Column) -> Column:
        return F.transform(counts, lambda x: F.try_divide(x.cast("double"), total(counts)))

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(F.when(p.isNotNull(), 0.0))

    terms = F.zip_with(shares(one), shares(other), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(total(terms) / 2, F.when(total(terms).isNotNull(), 0.0)))


def text_features(docs: DataFrame, key: str, text: str, language: str) -> DataFrame:
    """Counts of each text that the rules use; ``classes`` and ``common`` are its histograms."""
    words = F.array_remove(F.split(F.col("text"), SPACES), "")
    listed = sorted({w for known in COMMON_WORDS.values() for w in known})
    bins = F.coalesce(
        *[F.when(F.col("language") == name, F.array(*map(F.lit, known))) for name, known in COMMON_WORDS.items()],
        F.array().cast("array<string>"),
    )
    common = F.filter("words", lambda w: w.isin(listed))
    length = F.length("text")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    read = docs.select(
        F.col(key).alias("key"), F.col(language).cast("string").alias("language"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    counted = (
        read.withColumns({"words": words, "lines": lines, "bins": bins})
        .withColumn("common", common)
        .withColumns({name: (length - F.length(F.regexp_replace("text", kind, ""))).cast("long") for name, kind in CLASSES.items()})
    )
    word_chars = F.aggregate("words", F.lit(0).cast("long"), lambda total, w: total + F.length(w))
    return counted.select(
        "key",
        "language",
        F.size("words").cast("long").alias("n_words"),
        word_chars.alias("word_chars"),
        F.col("symbols").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        *[c for c in CLASSES if c != "symbols"],
        F.transform("bins", lambda b: F.size(F.filter("common", lambda w: w == b)).cast("long")).alias("common"),
    )


def _count(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda s, x: s + x)


def _histograms(prefix: str = "") -> tuple[Column, Column]:
    """Character classes and common words, each with the rest as the last bin."""
    classes = F.array(*[F.col(prefix + c) for c in ("digits", "capitals", "marks", "n_symbols")])
    common = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda i: F.coalesce(F.get(prefix + "common", i), F.lit(0)).cast("long"))

    def completed(parts: Column, total: str) -> Column:
        return F.concat(parts, F.array(F.greatest(F.col(prefix + total) - _count(parts), F.lit(0))))

    return completed(classes, "word_chars"), completed(common, "n_words")


def quality_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Judge every whole text: its counts, ``base_failed`` and ``kept``.

    ``base_failed``: under 10 words, or over 20 % of them in windows of five words that
    occur again in the text.  Others are kept unless they have 50 words or more and
    diverge from all text of their language, be it in their characters, in which common
    words they use, or in having hardly any of them.  A null text has no words and fails; a null
    or unknown language has a reference of its own, without common words.  Repeated rows
    are judged one by one.
    """
    features = written(text_features(docs, key, text, language))
    known = F.coalesce("language", F.lit("")).alias("named")
    sums = ["digits", "capitals", "marks", "n_symbols", "word_chars", "n_words"]
    reference = features.groupBy(known).agg(
        *[F.sum(c).alias(f"all_{c}") for c in sums],
        F.array(*[F.sum(F.coalesce(F.get("common", F.lit(i)), F.lit(0))) for i in range(10)]).alias("all_common"),
    )
    without_common = F.array(*[F.lit(0)] * 10, F.lit(1))
    reference = reference.withColumns(
        {
            "usual_share": F.try_divide(_count(F.col("all_common")), "all_n_words"),
            "least_common": MOST_WORDS_MISSED * distance(without_common, _histograms("all_")[1]),
        }
    )
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    part = F.pmod(F.xxhash64("key", "n_words", "word_chars"), F.lit(PARTS)).cast("int")
    copies = reference.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    joined = features.withColumns({"named": F.coalesce("language", F.lit("")), "part": part}).join(copies, ["named", "part"])
    own, usual = _histograms(), _histograms("all_")
    measured = joined.withColumns({"own": F.array(*own), "usual": F.array(*usual)}).withColumns(
        {name: distance(F.get("own", F.lit(i)), F.get("usual", F.lit(i))) for i, name in enumerate(["character_distance", "word_distance"])}
    )
    expected = F.col("usual_share") * F.col("n_words")
    lacking = (expected >= EXPECTED_COMMON) & (_count(F.col("common")) < expected) & (F.col("word_distance") > F.col("least_common"))
    near = (
        (F.coalesce("character_distance", F.lit(0.0)) <= MOST_CHARACTER_DISTANCE)
        & (F.coalesce("word_distance", F.lit(0.0)) <= MOST_WORD_DISTANCE)
        & ~F.coalesce(lacking, F.lit(False))
    )
    return measured.select(
        F.col("key").alias(key),
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        base_failed.alias("base_failed"),
        (~base_failed & ((F.col("n_words") < COMPARED_WORDS) | near)).alias("kept"),
        "character_distance",
        "word_distance",
    )


def drop_poor_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """``docs`` without the documents that the quality rules reject."""
    name = unused(docs, "good")
    kept = quality_verdicts(docs, key, text, language).where("kept").select(F.col(key).alias(name))
    return docs.join(kept, docs[key].eqNullSafe(kept[name]), "left_semi")


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_verdicts(spark.read.parquet(f"{base}/documents.parquet"))

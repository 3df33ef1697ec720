"""Toxicity scores from two Kneser-Ney character models, one for each class.

Both models predict the next letter of a word from the letters before it, back to
the space before the word; so they know insults in every inflection.  Each
discounts its own counts and gives the rest to one distribution learned from both
classes together: an expression that is rare in a class is judged as it is in
general, and speaks neither for nor against.  A toxic text is taken to be ordinary
for the most part: each letter comes from the toxic model with a small probability.
The mean log-likelihood ratio over a text's letters is then turned into a
probability by a curve fitted to labelled texts that the models haven't seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.llm.graph import written
from sluice.llm.hashing import CHUNK, FOLDED_VALUES, prefix, span_hash, text_bytes

#: Bytes of context before each letter.
CONTEXT = 7
DISCOUNT = 0.75
#: Weight of the shared distribution against a class's own counts.
PRIOR = 1.0
#: Likelihood-ratio statistic from which on a class has a distribution of its own.
EVIDENCE = 8.0
#: How much of a toxic text the toxic model writes.
TOXIC_PART = 0.1
#: Grams of a model that are sent to the executors at a time; a larger model takes several passes over the texts.
MOST_SENT = 8_000_000
#: Grams that a task adds up at a time.
MOST_HELD = 2_000_000
#: Labelled texts that the models learn from, at most half of them of one class.
MOST_LABELLED = 1_000_000
THRESHOLD = 0.3
#: Of the curve from mean log-likelihood ratios to probabilities.
OFFSET, BINS = 5e-4, 200
LETTERS = np.array([97 <= b <= 122 or 65 <= b <= 90 or b >= 128 for b in range(256)])


def letter_grams(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Position, context hash and gram hash of every letter and word end, a part at a time.

    Each text has to begin with a space.
    """
    for low in range(0, len(data), CHUNK):
        begin = max(low - CONTEXT - 1, 0)
        part = data[begin : low + CHUNK]
        letter = LETTERS[part]
        prefixes = prefix(np.where(letter, FOLDED_VALUES[part], np.uint64(1)))
        place = np.arange(len(part))
        space = np.maximum.accumulate(np.where(letter, 0, place))
        counted = letter.copy()
        counted[1:] |= letter[:-1]
        counted[: max(low - begin, 1)] = False
        at = np.flatnonzero(counted)
        start = np.maximum(space[at - 1], at - CONTEXT)
        yield at + begin, span_hash(prefixes, start, at), span_hash(prefixes, start, at + 1)


def log_ratios(context: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log of how much likelier each gram's last letter is in toxic text, given its context.

    Zero where the two classes' counts don't differ by more than chance explains: both
    models then use the shared distribution.
    """
    _, group = np.unique(context, return_inverse=True)
    counts = np.array([toxic, ordinary], float)
    both = np.maximum(counts.sum(axis=0), 1e-9)
    shared = both / np.bincount(group, both)[group]
    found, surprise = [], np.zeros(len(both))
    for own in counts:
        total = np.bincount(group, own)[group]
        rest = PRIOR + np.bincount(group, np.minimum(own, DISCOUNT))[group]
        found.append((np.maximum(own - DISCOUNT, 0) + rest * shared) / (total + PRIOR))
        for part, expected in ((own, total * shared), (total - own, total * (1 - shared))):
            surprise += 2 * part * np.log(np.maximum(part, 1e-9) / np.maximum(expected, 1e-9))
    return np.where(surprise >= EVIDENCE, np.log1p(TOXIC_PART * (found[0] / found[1] - 1)), 0.0)


class Model:
    """The grams whose log ratio isn't zero, with a small table that rules most others out."""

    def __init__(self, grams: np.ndarray, ratios: np.ndarray):
        order = np.argsort(grams)
        order = order[ratios[order] != 0]
        self.grams, self.ratios = grams[order], ratios[order]
        self.known = np.zeros(1 << 20, bool)
        self.known[self._short(self.grams)] = True

    @staticmethod
    def _short(grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(44)).astype(np.int64)

    def means(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean log ratio over the letters and word ends of each text (none: 0)."""
        total, letters = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for at, _, gram in letter_grams(data):
            letters += np.diff(np.searchsorted(at, offsets))
            hit = np.flatnonzero(self.known[self._short(gram)])
            if len(hit) and len(self.grams):
                place = np.minimum(np.searchsorted(self.grams, gram[hit]), len(self.grams) - 1)
                value = np.where(self.grams[place] == gram[hit], self.ratios[place], 0.0)
                total += np.bincount(np.searchsorted(offsets, at[hit], "right") - 1, value, len(total))
        return total / np.maximum(letters, 1)


def _spaced(text: str) -> Column:
    return F.concat(F.lit(" "), F.coalesce(F.lower(text), F.lit("")), F.lit(" "))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each group (two classes by two folds) every gram stands.

    A text counts once for each part of half a million bytes that it reaches into.
    """
    held, size = [], 0
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        group = batch.column(0).to_numpy()
        for at, context, gram in letter_grams(data):
            text = np.searchsorted(offsets, at, "right") - 1
            order = np.lexsort((gram, text))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(text[order]) != 0) | (gram[order][1:] != gram[order][:-1])
            held.append((context[order[new]], gram[order[new]], group[text[order[new]]]))
            size += len(held[-1][0])
            if size > MOST_HELD:
                yield _summed(held)
                held, size = [], 0
    if held:
        yield _summed(held)


def _summed(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    context, gram, group = (np.concatenate(x) for x in zip(*parts, strict=True))
    _, first, same = np.unique(gram, return_index=True, return_inverse=True)
    counts = [np.bincount(same[group == g], minlength=len(first)) for g in range(4)]
    columns = [context[first].view(np.int64), gram[first].view(np.int64), *counts]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["context", "gram", "n0", "n1", "n2", "n3"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Log ratios of all grams that tell the classes apart, from counts in the order of their contexts.

    ``first`` leaves out the texts that the curve is fitted to; ``final`` has them all.
    """
    rest = np.zeros((6, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        whole = np.searchsorted(rows[0], rows[0, -1]) if rows.size else 0
        rest = rows[:, whole:]
        if whole:
            yield _told_apart(*rows[:, :whole])
    if rest.size:
        yield _told_apart(*rest)


def _told_apart(context: np.ndarray, gram: np.ndarray, *n: np.ndarray) -> pa.RecordBatch:
    first, final = log_ratios(context, n[1], n[0]), log_ratios(context, n[1] + n[3], n[0] + n[2])
    found = (first != 0) | (final != 0)
    return pa.RecordBatch.from_arrays([pa.array(c[found]) for c in (gram, first, final)], ["gram", "first", "final"])


def _curve(bins: list[tuple[float, float, float]]) -> tuple[float, float]:
    """Logistic curve over the logs of the ratios, by Newton's method: (level, slope)."""
    x, toxic, count = (np.array(c, float) for c in zip(*bins, strict=True))
    rows, weights = np.stack([np.ones(len(x)), x / BINS * 10]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(weights @ rows, -30, 30)))
        slope = rows @ (toxic - count * p) - 0.1 * weights
        weights += np.linalg.solve((rows * (count * p * (1 - p))) @ rows.T + 0.1 * np.eye(2), slope).clip(-2, 2)
    return float(weights[0]), float(weights[1])


def _position(mean: Column) -> Column:
    """Place of a mean ratio on the curve's axis."""
    return F.log(F.greatest(mean, F.lit(0.0)) / OFFSET + 1) * 0.1 * BINS


def _means(model) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = model.value.means(*text_bytes(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(means, pa.float64())], ["id", "mean"])

    return read


def _read(texts: DataFrame, ratios: DataFrame, name: str) -> DataFrame:
    """``id`` and ``mean``, the mean log ratio, of each of ``texts`` by the model in column ``name``."""
    model = ratios.where(F.col(name) != 0).select("gram", name)
    parts = max(1, -(-model.count() // MOST_SENT))

    def means(rows: DataFrame, part: int) -> DataFrame:
        table = model.where(F.pmod(F.xxhash64("gram"), F.lit(parts)) == part).toArrow()
        sent = Model(table["gram"].to_numpy().view(np.uint64), table[name].to_numpy())
        schema = StructType().add("id", rows.schema["id"].dataType).add("mean", "double")
        return rows.mapInArrow(_means(rows.sparkSession.sparkContext.broadcast(sent)), schema)

    if parts == 1:
        return means(texts, 0)
    rows = texts.select(F.struct("id", F.xxhash64("text").alias("hash")).alias("id"), "text")
    passes = reduce(DataFrame.union, [means(rows, p).withColumn("part", F.lit(p)) for p in range(parts)])
    found = [F.max(F.when(F.col("part") == p, F.col("mean"))) for p in range(parts)]
    summed = passes.groupBy("id").agg(reduce(Column.__add__, found).alias("mean"), F.count_if(F.col("part") == 0).cast("int").alias("copies"))
    return summed.select(F.col("id.id").alias("id"), F.explode(F.array_repeat("mean", F.col("copies"))).alias("mean"))


def _learned_from(labels: DataFrame, most: int) -> DataFrame:
    """``id``, ``toxic`` and ``weight`` of about ``most`` labels, at most half of them of one class.

    A class with more is drawn from by the hash of its ids, and each of its rows stands for
    as many as its ``weight`` says.
    """
    sizes = dict(labels.groupBy("toxic").count().collect())
    weight = {c: max(1.0, 2 * n / most) for c, n in sizes.items()}
    drawn = F.pmod(F.xxhash64(F.lit("drawn"), F.col("id").cast("string")), F.lit(1 << 40)) / float(1 << 40)
    labels = labels.withColumn("weight", F.when(F.col("toxic") == 1, weight.get(1, 1.0)).otherwise(weight.get(0, 1.0)))
    return labels.where(drawn * F.col("weight") < 1)


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", most: int = MOST_LABELLED
) -> DataFrame:
    """Score every text of ``docs``: ``key`` and ``score``, from 0 to 1.

    Learns from the rows of ``labels`` (``key``, ``toxic`` as 0 or 1; other values are
    passed over) whose document is in ``docs``, about ``most`` of them: toxic ones are rare, so
    all of them usually count.  That many ids can be sent to all tasks, and no text has to
    travel to its label.  A third of them fits the curve, and all
    of them train the final models.  Scores depend on the text alone, so equal texts
    have equal scores.  Null and empty texts get the score of a text without evidence.
    Without labelled texts of both classes every score is 0.
    """
    texts = docs.select(F.col(key).alias("id"), _spaced(text).alias("text"))
    marked = labels.where(F.col(toxic).isin(0, 1)).groupBy(F.col(key).alias("id")).agg(F.max(toxic).cast("long").alias("toxic"))
    marked = F.broadcast(_learned_from(marked, most))
    fold = (F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(3)) == 0).cast("long")
    known = texts.join(marked, "id").withColumn("fold", fold)
    counts = (
        known.select((F.col("toxic") + 2 * F.col("fold")).alias("group"), "text")
        .mapInArrow(_count, "context long, gram long, n0 long, n1 long, n2 long, n3 long")
        .groupBy("context", "gram")
        .agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(4)])
    )
    seen = Observation()
    counts = counts.observe(seen, F.max(F.col("n0") + F.col("n2")).alias("ordinary"), F.max(F.col("n1") + F.col("n3")).alias("toxic"))
    ordered = counts.repartition("context").sortWithinPartitions("context")
    ratios = written(ordered.mapInArrow(_compared, "gram long, first double, final double"))
    if not (seen.get.get("ordinary") and seen.get.get("toxic")):
        return docs.select(key, F.lit(0.0).alias("score"))

    unseen = _read(known.where("fold = 1").select(F.struct("id", "toxic", "weight").alias("id"), "text"), ratios, "first")
    bins = unseen.groupBy(F.least(F.round(_position(F.col("mean"))), F.lit(BINS)).alias("bin")).agg(F.sum(F.col("id.toxic") * F.col("id.weight")), F.sum("id.weight"))
    level, slope = _curve([tuple(r) for r in bins.collect()] or [(0, 0, 1)])
    scored = _read(texts, ratios, "final")
    logit = F.lit(level) + slope * _position(F.col("mean")) / BINS * 10
    return scored.select(F.col("id").alias(key), (1 / (1 + F.exp(-logit))).alias("score"))


def toxicity_report(spark: SparkSession, base: str) -> DataFrame:
    """Score of every document; a quarter of the labels is held out to measure them."""
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = toxicity_scores(docs, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

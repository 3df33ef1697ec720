"""Document fingerprints from prefix polynomial hashes.

One array of prefix hashes for each text answers whether any two spans are equal,
and so finds the longest common extension of two places by binary search.  The
fingerprint samples the hashes of all short spans, so that the likeness of two texts
can be read off their fingerprints alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.hashing import mix
from sluice.llm.windows import in_blocks

#: Code points of the sampled spans; shorter texts are one span.
SPAN = 16
#: Samples in a fingerprint, a power of two.
SAMPLES = 128
#: Ranges of documents that are compared side by side; each has one neighbour from outside.
MOST_RANGES = 4096
#: Prime moduli with the base of each.  Modulo a power of two, texts that repeat in the pattern
#: of the Thue-Morse sequence would get equal hashes whatever the base.
MODULI = ((2147483647, 1103515245), (2147483629, 1664525127))

_powers: dict[int, np.ndarray] = {}


def powers(base: int, modulus: int, n: int) -> np.ndarray:
    """The powers 0..n-1 of a base below a 31-bit modulus."""
    found = _powers.get(base, np.ones(1, np.uint64))
    while len(found) < n:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), modulus)) % np.uint64(modulus)])
    _powers[base] = found
    return found[:n]


class PrefixHashes:
    """Prefix hashes of a text's code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.size, values = len(codes), mix(codes.astype(np.uint64) + np.uint64(1))
        self.prefixes = []
        for modulus, base in MODULI:
            terms = values % np.uint64(modulus) * powers(base, modulus, self.size) % np.uint64(modulus)
            self.prefixes.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64) % np.uint64(modulus)]))

    def span(self, start: int, length: int) -> int:
        """Hash of a span, equal for equal spans of any text."""
        found = 0
        for (modulus, base), prefixes in zip(MODULI, self.prefixes, strict=True):
            moved = int(prefixes[start + length]) - int(prefixes[start])
            found = found << 31 | moved * pow(base, -start, modulus) % modulus
        return found

    def spans(self, length: int) -> np.ndarray:
        """Hashes of the spans of one length from each place on."""
        n, found = self.size - length + 1, np.uint64(0)
        for (modulus, base), prefixes in zip(MODULI, self.prefixes, strict=True):
            moved = prefixes[length:] + np.uint64(modulus) - prefixes[:n]
            moved = moved % np.uint64(modulus) * powers(pow(base, -1, modulus), modulus, n) % np.uint64(modulus)
            found = found << np.uint64(31) | moved
        return mix(found)

    def common_extension(self, start: int, other: PrefixHashes, at: int) -> int:
        """How many code points from ``start`` on equal those of ``other`` from ``at`` on."""
        low, high = 0, min(self.size - start, other.size - at)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(at, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def samples(self) -> np.ndarray:
        """The smallest span hash of each of ``SAMPLES`` classes, 16 bits of it (0: none)."""
        hashes = self.spans(min(SPAN, self.size)) if self.size else np.zeros(0, np.uint64)
        least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, (hashes % np.uint64(SAMPLES)).astype(np.int64), hashes)
        found = (least >> np.uint64(8)) % np.uint64(65535) + np.uint64(1)
        return np.where(least == np.iinfo(np.uint64).max, 0, found).astype(">u2")


def fingerprint(hashes: PrefixHashes) -> str:
    """Hash of the whole text and the samples, in hexadecimal digits."""
    return f"{hashes.span(0, hashes.size):016x}{hashes.samples().tobytes().hex()}"


def likeness(one: str, other: str) -> float:
    """Share of spans that two texts have in common, as their fingerprints tell (0 to 1)."""
    if one[:16] == other[:16]:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x[16:]), ">u2") for x in (one, other))
    filled = np.count_nonzero((a > 0) | (b > 0))
    same = np.count_nonzero((a == b) & (a > 0)) / filled if filled else 0.0
    return 2 * same / (1 + same)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next one of its range; the last of a range is only compared with."""
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "same_start"]
    kinds = [None, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64()]
    held = None
    for batch in batches:
        rows, kinds[0] = [], batch.schema.field(0).type
        for key, text, group, guest in zip(*(batch.column(i) for i in range(4)), strict=True):
            text, group = text.as_py() or "", group.as_py()
            hashes = PrefixHashes(text)
            own = fingerprint(hashes)
            if held and held[2] == group and not held[5]:
                before, start, _, mark, first, _ = held
                half = len(before) // 2
                edited = before[: len(before) - half] + text[:half]
                changed = fingerprint(PrefixHashes(edited))
                rows.append((
                    start, len(before), sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), mark, changed,
                    likeness(mark, changed), likeness(mark, own), first.common_extension(0, hashes, 0),
                ))
            held = text, key.as_py(), group, own, hashes, guest.as_py()
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def neighbour_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all texts, compared with an edited text and the next document.

    The next document is the one with the next smaller ``key``, after the last one the
    first; it may be the document itself.  In the edited text the last half of the code
    points gives way to as many from the start of the next document.  Returns ``key``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited``, ``near_next`` and ``same_start``, the number of code points with
    which both this and the next document begin.

    Null texts count as empty; two empty texts are alike, an empty and another one
    aren't.  Null keys come before all others, and rows with equal keys follow each
    other in order of their texts.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    placed, block, place, _ = in_blocks(texts, "id", "text", most=MOST_RANGES)
    heads = sorted(tuple(r) for r in placed.groupBy(block).agg(F.max(place)).collect())
    if not heads:
        heads = [(0, 0)]
    guests = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    guests = docs.sparkSession.createDataFrame(guests, "head long, range long")
    own = F.struct(F.col(block).alias("range"), F.lit(False).alias("guest"))
    away = F.struct("range", F.lit(True).alias("guest"))
    rows = (
        placed.join(F.broadcast(guests), F.col(place) == F.col("head"), "left")
        .withColumn("in", F.explode(F.when(F.col("range").isNull(), F.array(own)).otherwise(F.array(own, away))))
        .select("id", "text", "in.range", "in.guest", place)
        .repartition("range")
        .sortWithinPartitions("range", "guest", F.desc(place), "text")
        .select("id", "text", "range", "guest")
    )
    made = rows.mapInArrow(
        _compare,
        f"id {texts.schema['id'].dataType.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double, same_start long",
    )
    return made.withColumnRenamed("id", key)


def fingerprint_report(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents, and how they tell an edited text from another one."""
    return neighbour_fingerprints(spark.read.parquet(f"{base}/documents.parquet"))

"""Token windows that occur earlier in a corpus, found exactly.

Every window of ``length`` tokens contains a *sample*: the position whose gram of
``gram`` tokens hashes lowest.  The choice depends on the window's tokens alone, so
equal windows are sampled at the same place, and neighbouring windows mostly share
one sample (a *cell*: the windows with one sample, and the text they cover).

1. The cells of all texts are sorted in buckets by sample, which tells for each cell
   whether an earlier block of documents has it too (then all its windows repeat),
   and whether its sample also stands in other surroundings.
2. Only the windows of cells of that second kind are sorted one by one, again in
   buckets.

Texts lie in blocks, ranges of document ids of a few megabytes.  A block sends each
of its cells once, however many copies it holds, so a passage that a third of all
documents share costs one entry a block and no bucket holds more than its share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.llm.hashing import CHUNK, gram_hashes, prefix, span_hash

BLOCK_BYTES = 3 << 20
#: Id ranges read off the data; each is divided further by even steps.
RANGES = 128
LAST_ID = (1 << 63) - 1
PLACES = np.uint64((1 << 22) - 1)
SEEN, MIXED, SEEN_WINDOW = 0, 1, 2


def unused(df: DataFrame, name: str) -> str:
    """A column name that ``df`` lacks."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_blocks(
    docs: DataFrame, key: str, text: str, block_bytes: int = BLOCK_BYTES, most: int | None = None
) -> tuple[DataFrame, str, str, int]:
    """Add the block of each document and its place in the order.

    Blocks follow the order of ``key`` (null: after all others) and hold about
    ``block_bytes`` each, or more where that made over ``most`` blocks.  Returns the frame, the two columns' names and the number
    of blocks.  Reads the ids and text sizes once; 128 ids reach the driver.
    """
    block, place = unused(docs, "block"), unused(docs, "place")
    order = F.coalesce(F.col(key).cast("long"), F.lit(LAST_ID))
    steps = [i / RANGES for i in range(1, RANGES)]
    size, bounds, low, high = docs.agg(
        F.sum(F.octet_length(text)), F.percentile_approx(key, steps, 10_000), F.min(key), F.max(key)
    ).first()
    wanted = max(1, -(-(size or 0) // block_bytes))
    wanted = min(wanted, most or wanted)
    if wanted == 1 or low is None:
        return docs.withColumns({block: F.lit(0).cast("long"), place: order}), block, place, 1
    edges = sorted({low, *bounds, high + 1})
    if wanted < len(edges):
        edges = [edges[i * (len(edges) - 1) // wanted] for i in range(wanted)] + [high + 1]
    parts = -(-wanted // (len(edges) - 1))
    known = F.array(*[F.lit(int(x)).cast("long") for x in edges])
    rank = F.size(F.filter(known, lambda x: x <= order))
    found = F.when(order > high, F.lit((len(edges) - 1) * parts)).otherwise(
        (rank - 1) * parts + _step(order, F.element_at(known, rank), F.try_element_at(known, rank + 1), parts)
    )
    return docs.withColumns({block: found.cast("long"), place: order}), block, place, wanted


def _step(order: Column, low: Column, high: Column, parts: int) -> Column:
    return F.least(F.floor((order - low).cast("double") / (high - low) * parts), F.lit(parts - 1))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the values stand in the sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


class Block:
    """The cells of one block of texts, in order of document and place.

    ``within``: an earlier start in the same document counts as earlier too.
    """

    def __init__(self, tokens, offsets, order, value: Callable, length: int, gram: int, within: bool):
        self.length, self.within, self.size = length, within, len(tokens)
        self.pieces, cells = [], []
        for base, lengths, owner in self._runs(offsets):
            prefixes = prefix(value(tokens[base]))
            found = self._cells(prefixes, lengths, gram)
            if found is not None:
                first, last, sample, content = found
                document = order[np.repeat(owner, lengths)[first]]
                cells.append((np.full(len(first), len(self.pieces)), first, last, sample, content, document))
                self.pieces.append((prefixes, base))
        empty = np.zeros(0, np.int64)
        columns = [np.concatenate(x) for x in zip(*cells, strict=True)] or [empty] * 6
        self.piece, self.first, self.last, self.sample, self.content, self.document = columns
        self.sample, self.content = self.sample.astype(np.uint64), self.content.astype(np.uint64)

    def _runs(self, offsets) -> Iterator[tuple[np.ndarray | slice, np.ndarray, np.ndarray]]:
        """Neighbouring texts of half a million tokens together; longer ones in overlapping parts."""
        lengths, i = np.diff(offsets), 0
        while i < len(lengths):
            if lengths[i] > CHUNK:
                for start in range(0, int(lengths[i]) - self.length + 1, CHUNK):
                    end = min(start + CHUNK + self.length - 1, int(lengths[i]))
                    yield slice(offsets[i] + start, offsets[i] + end), np.array([end - start]), np.array([i])
                i += 1
                continue
            j = i + 1
            while j < len(lengths) and lengths[j] <= CHUNK and offsets[j + 1] - offsets[i] <= CHUNK:
                j += 1
            yield slice(offsets[i], offsets[j]), lengths[i:j], np.arange(i, j)
            i = j

    def _cells(self, prefixes, lengths, gram):
        n, width = len(prefixes) - 1, self.length - gram + 1
        if n < self.length:
            return None
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(n)
        starts = np.flatnonzero(left >= self.length)
        if not len(starts):
            return None
        grams = gram_hashes(prefixes, gram)
        ranked = (grams & ~PLACES) | np.arange(len(grams), dtype=np.uint64)
        at = (_sliding_min(ranked, width)[starts] & PLACES).astype(np.int64)
        head = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        first, last = starts[head], starts[np.concatenate([head[1:], [len(starts)]]) - 1]
        return first, last, grams[at[head]], span_hash(prefixes, first, last + self.length)

    def _earlier(self, keys: np.ndarray, document: np.ndarray) -> np.ndarray:
        """Which keys stand earlier in this block."""
        _, first, same = np.unique(keys, return_index=True, return_inverse=True)
        if self.within:
            return first[same] < np.arange(len(keys))
        return document[first[same]] < document

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        content, first = np.unique(self.content, return_index=True)
        return self.sample[first], content

    def decide(self, seen: np.ndarray, mixed: np.ndarray) -> None:
        """Split the cells into those that repeat as a whole and those to look into."""
        self.repeated = member(self.content, seen) | self._earlier(self.content, self.document)
        chosen = np.flatnonzero(~self.repeated & member(self.content, mixed))
        count = self.last[chosen] - self.first[chosen] + 1
        cell = np.repeat(chosen, count)
        self.window_start = self.first[cell] + np.arange(len(cell)) - np.repeat(np.cumsum(count) - count, count)
        self.window_piece, self.window_document = self.piece[cell], self.document[cell]
        self.window = np.empty(len(cell), np.uint64)
        for i, (prefixes, _) in enumerate(self.pieces):
            a, b = np.searchsorted(self.window_piece, [i, i + 1])
            self.window[a:b] = span_hash(prefixes, self.window_start[a:b], self.window_start[a:b] + self.length)

    def covered(self, seen_windows: np.ndarray) -> np.ndarray:
        """Which tokens lie in a window that occurs earlier."""
        again = member(self.window, seen_windows) | self._earlier(self.window, self.window_document)
        base = np.array([run.start for _, run in self.pieces] or [0], np.int64)
        first, last = self.first[self.repeated], self.last[self.repeated]
        start, piece = self.window_start[again], self.piece[self.repeated]
        edge = np.zeros(self.size + 1, np.int32)
        for opened, closed in (
            (first + base[piece], last + base[piece]),
            (start + base[self.window_piece[again]],) * 2,
        ):
            edge += np.bincount(opened, minlength=self.size + 1).astype(np.int32)
            edge -= np.bincount(closed + self.length, minlength=self.size + 1).astype(np.int32)
        return np.cumsum(edge[:-1], dtype=np.int32) > 0


def _packed(owner: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """The columns' values of each owner as bytes."""
    if not len(owner):
        return
    order = np.argsort(owner, kind="stable")
    owner = owner[order]
    cuts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    columns = [c[order] for c in columns]
    for a, b in zip(cuts, [*cuts[1:], len(owner)], strict=True):
        yield int(owner[a]), [c[a:b].tobytes() for c in columns]


def _numbers(column, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _owners(table: pa.Table, column: str) -> np.ndarray:
    return np.repeat(table["block"].to_numpy(), [len(x) // 8 for x in table[column].to_pylist()])


def _sort_samples(table: pa.Table) -> pa.Table:
    """Sort one bucket of cells by sample and surroundings; tell each block what it has to know."""
    sample, content, owner = _numbers(table["sample"], np.uint32), _numbers(table["content"]), _owners(table, "content")
    order = np.lexsort((owner, content, sample))
    sample, content, owner = sample[order], content[order], owner[order]
    new_sample = np.concatenate([[True], sample[1:] != sample[:-1]])
    new = new_sample | np.concatenate([[True], content[1:] != content[:-1]])
    group = np.cumsum(new_sample) - 1
    mixed = new & (np.bincount(group, new)[group] > 1)
    return _told([(SEEN, owner[~new], content[~new]), (MIXED, owner[mixed], content[mixed])])


def _sort_windows(table: pa.Table) -> pa.Table:
    """Sort one bucket of windows; tell each block which of its windows an earlier block has."""
    window, owner = _numbers(table["window"]), _owners(table, "window")
    order = np.lexsort((owner, window))
    window, owner = window[order], owner[order]
    again = np.concatenate([[False], window[1:] == window[:-1]])
    return _told([(SEEN_WINDOW, owner[again], window[again])])


def _told(messages) -> pa.Table:
    rows = [(block, kind, keys) for kind, owner, keys in messages for block, (keys,) in _packed(owner, keys)]
    kinds = pa.int64(), pa.int32(), pa.binary()
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["block", "kind", "keys"])


def mark_repeats(
    docs: DataFrame,
    key: str,
    text: str,
    read: Callable,
    value: Callable,
    length: int,
    gram: int,
    within: bool,
    finish: Callable[[pa.Table, np.ndarray, np.ndarray], dict[str, pa.Array]],
    schema: StructType,
) -> DataFrame:
    """``docs`` with the columns that ``finish`` makes of the marked tokens.

    ``read`` gives a text column's tokens and where each text begins in them,
    ``value`` their hash values, ``finish`` the new columns (of ``schema``) from the
    rows, those beginnings and the mark of each token.
    """
    placed, block, place, count = in_blocks(docs, key, text)
    added = schema.names
    own = [c for c in docs.columns if c not in added]

    def opened(rows: pa.Table) -> tuple[pa.Table, np.ndarray, Block]:
        rows = rows.sort_by(place)
        tokens, offsets = read(rows[text])
        return rows, offsets, Block(tokens, offsets, rows[place].to_numpy(), value, length, gram, within)

    def told(messages: pa.Table, kind: int) -> np.ndarray:
        chosen = np.flatnonzero(messages["kind"].to_numpy() == kind)
        return np.sort(_numbers(messages["keys"].take(chosen)))

    def send_cells(rows: pa.Table) -> pa.Table:
        number = rows[block][0].as_py()
        sample, content = opened(rows)[2].distinct()
        # Within a bucket 32 bits name a sample; two that share them only cost a closer look.
        short = (sample >> np.uint64(32)).astype(np.uint32)
        sent = list(_packed((sample % np.uint64(count)).astype(np.int64), short, content))
        return pa.table(
            [pa.array([s[0] for s in sent], pa.int64()), pa.array([number] * len(sent), pa.int64())]
            + [pa.array([s[1][i] for s in sent], pa.binary()) for i in (0, 1)],
            ["bucket", "block", "sample", "content"],
        )

    def send_windows(rows: pa.Table, messages: pa.Table) -> pa.Table:
        sent, number = [], None
        if rows.num_rows and len(mixed := told(messages, MIXED)):
            number, found = rows[block][0].as_py(), opened(rows)[2]
            found.decide(told(messages, SEEN), mixed)
            windows = np.unique(found.window)
            sent = list(_packed((windows % np.uint64(count)).astype(np.int64), windows))
        return pa.table(
            [pa.array([s[0] for s in sent], pa.int64()), pa.array([number] * len(sent), pa.int64()), pa.array([s[1][0] for s in sent], pa.binary())],
            ["bucket", "block", "window"],
        )

    def mark(rows: pa.Table, messages: pa.Table) -> pa.Table:
        rows, offsets, found = opened(rows)
        found.decide(told(messages, SEEN), told(messages, MIXED))
        made = finish(rows, offsets, found.covered(told(messages, SEEN_WINDOW)))
        return pa.table([rows[c] for c in own] + [made[c] for c in added], own + added)

    message = "block long, kind int, keys binary"
    cells = placed.groupBy(block).applyInArrow(send_cells, "bucket long, block long, sample binary, content binary")
    known = cells.groupBy("bucket").applyInArrow(_sort_samples, message)
    windows = (
        placed.groupBy(block).cogroup(known.groupBy("block")).applyInArrow(send_windows, "bucket long, block long, window binary")
    )
    known = known.unionAll(windows.groupBy("bucket").applyInArrow(_sort_windows, message))
    fields = StructType(docs.select(*own).schema.fields + schema.fields)
    return placed.groupBy(block).cogroup(known.groupBy("block")).applyInArrow(mark, fields)

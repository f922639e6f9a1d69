"""Finds benchmark passages in a corpus, copied exactly or with small edits.

A passage of m characters that reaches another by e edits keeps at least m - q + 1 - q * e of its q-grams, all on nearly
one diagonal. So shared q-grams are counted in overlapping bands of diagonals, bands below that bound are dropped, and
the rest is verified by an alignment confined to the band.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.llm.textbatch import SpanHasher, flat_bytes, lower_ascii, slices

QGRAM = 12
SEGMENT_BYTES = 100
MIN_ITEM_BYTES = 32
EDIT_SHARE = 0.05
BLOCK_BYTES = 1 << 23
FILTER_BITS = 22


def plain_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A-Z in lower case and one blank for each run of ASCII white space and punctuation.

    Returns the bytes, the starts of the rows and each byte's place in the input.
    """
    low = lower_ascii(data)
    wordy = (low >= 128) | ((low >= 97) & (low <= 122)) | ((low >= 48) & (low <= 57))
    after = np.ones(len(low), bool)
    after[1:] = wordy[:-1]
    place = np.flatnonzero(wordy | after)
    return np.where(wordy, low, 32).astype(np.uint8)[place], np.searchsorted(place, offsets), place


class PassageIndex:
    """Segments of benchmark items and where their q-grams stand."""

    def __init__(self, items: Iterable[tuple[int, str]]):
        ids, bodies = zip(*items, strict=True)
        data, starts, _ = plain_bytes(*flat_bytes(pa.array(bodies, pa.string())))
        self.item, self.body = [], []
        short: dict[int, list[tuple[int, int]]] = {}
        hasher = SpanHasher(data)
        for item, a, b in zip(ids, starts[:-1], starts[1:], strict=True):
            text = data[a:b]
            if len(text) and text[-1] == 32:
                text, b = text[:-1], b - 1
            if len(text) < MIN_ITEM_BYTES:
                a += len(text) and text[0] == 32
                if a < b:
                    short.setdefault(int(b - a), []).append((int(hasher.spans(np.array([a]), np.array([b]))[0]), item))
                continue
            last = max(0, len(text) - SEGMENT_BYTES)
            for at in sorted({*range(0, last, SEGMENT_BYTES // 2), last}):
                self.item.append(item)
                self.body.append(text[at:at + SEGMENT_BYTES])
        self.short = {size: tuple(np.array(column, kind) for column, kind in zip(zip(*sorted(own)), (np.uint64, np.int64), strict=True))
                      for size, own in short.items()}
        self.size = np.array([len(b) for b in self.body], np.int64)
        self.budget = (self.size * EDIT_SHARE).astype(np.int64)
        self.bound = self.size - QGRAM + 1 - QGRAM * self.budget
        ends = np.cumsum(self.size)
        joined = np.concatenate([*self.body, np.zeros(0, np.uint8)])
        at = np.arange(len(joined))
        segment = np.searchsorted(ends, at, side="right")
        whole = at + QGRAM <= ends[segment] if len(ends) else at > 0
        at, segment = at[whole], segment[whole]
        code = SpanHasher(joined).spans(at, at + QGRAM)
        order = np.argsort(code, kind="stable")
        self.code, self.segment = code[order], segment[order]
        self.place = (at - (ends - self.size)[segment])[order] if len(ends) else at
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.code >> np.uint64(64 - FILTER_BITS)] = True

    def short_items(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Row, item, begin and end of every short item that stands in a text as whole words."""
        found = [np.zeros((4, 0), np.int64)]
        if self.short and len(data):
            hasher, word, border = SpanHasher(data), data != 32, np.zeros(len(data) + 1, bool)
            border[starts] = True
            border[1:] |= ~word
            border[:-1] |= ~word
            begins = np.flatnonzero(word & border[:-1])
            ends = starts[np.searchsorted(starts, begins, side="right")]
            for size, (codes, items) in self.short.items():
                at = begins[begins + size <= ends]
                at = at[border[at + size] & word[at + size - 1]]
                code = hasher.spans(at, at + size)
                left = np.searchsorted(codes, code, "left")
                n = np.searchsorted(codes, code, "right") - left
                hit, at = np.repeat(left - np.cumsum(n) + n, n) + np.arange(n.sum()), np.repeat(at, n)
                found.append(np.stack([np.searchsorted(starts, at, side="right") - 1, items[hit], at, at + size]))
        return np.concatenate(found, axis=1)

    def regions(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Row, segment and first diagonal of the bands that hold enough shared q-grams."""
        at = np.arange(max(0, len(data) - QGRAM + 1))
        if not len(self.size) or not len(at):
            return np.zeros((3, 0), np.int64)
        code = SpanHasher(data).spans(at, at + QGRAM)
        at = np.flatnonzero(self.seen[code >> np.uint64(64 - FILTER_BITS)])
        code = code[at]
        left, right = np.searchsorted(self.code, code, "left"), np.searchsorted(self.code, code, "right")
        n = right - left
        hit = np.repeat(left - np.cumsum(n) + n, n) + np.arange(n.sum())
        at = np.repeat(at, n)
        row = np.searchsorted(starts, at, side="right") - 1
        inside = at + QGRAM <= starts[row + 1]
        at, row, segment = at[inside], row[inside], self.segment[hit[inside]]
        band = (at - self.place[hit[inside]] + SEGMENT_BYTES) // (self.budget[segment] + 1)
        bands = len(data) + 2 * SEGMENT_BYTES + 2
        pair = (row * len(self.size) + segment) * bands + band + 1
        codes, counts = np.unique(np.concatenate([pair, pair - 1]), return_counts=True)
        row, segment, band = codes // bands // len(self.size), codes // bands % len(self.size), codes % bands - 1
        keys = np.stack([row, segment, band * (self.budget[segment] + 1)])[:, counts >= self.bound[segment]]
        keys[2] -= SEGMENT_BYTES
        return keys

    def align(self, data: np.ndarray, starts: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The fewest edits between each region's segment and a string in its band, and where that string ends."""
        row, segment, diagonal = regions
        size, budget = self.size[segment], self.budget[segment]
        width = int(4 * budget.max(initial=0) + 4)
        first = diagonal - budget
        lane = np.arange(width)
        cost = np.zeros((len(row), width), np.int64)
        best, end = np.full(len(row), 1 << 30), np.zeros(len(row), np.int64)
        bodies = np.zeros((len(row), int(size.max(initial=0))), np.uint8)
        for i, s in enumerate(segment):
            bodies[i, :size[i]] = self.body[s]
        for k in range(bodies.shape[1]):
            at = first[:, None] + k + lane
            inside = (at >= starts[row][:, None]) & (at < starts[row + 1][:, None])
            same = inside & (data[np.clip(at, 0, len(data) - 1)] == bodies[:, k:k + 1])
            step = cost + ~same
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(step - lane, axis=1) + lane
            done = size == k + 1
            best[done] = cost[done].min(axis=1)
            end[done] = (first + k + 1)[done] + cost[done].argmin(axis=1)
        return best, np.clip(end, starts[row], starts[row + 1])


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item, text in items.toLocalIterator():
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    if block:
        yield block


def find_passages(df: DataFrame, benchmark: DataFrame, keep: list[str | Column], text: str = "text", item: str = "item_id",
                  passage: str = "text") -> DataFrame:
    """One row for each passage of a benchmark item in a text: the columns ``keep``, ``item``, ``begin``, ``end``, ``edits``.

    Items are compared in segments of 100 characters, half overlapping, so a part of an item is found as well; each may
    differ by 5 % edits. Case, punctuation and spacing don't count. ``begin`` and ``end`` are byte positions in the text,
    from the first to the last segment found; ``edits`` are those of the best one. Items under 32 characters count
    only as whole words without edits; those without a letter or digit are never found. The benchmark is broadcast in blocks of bounded size, each against all texts; an item
    in two blocks is two items. Null and empty texts give no row.
    """
    rows = df.select(F.struct(*keep).alias("_keep"), df[text].alias("_text"))
    schema = rows.select("_keep").limit(0).selectExpr(
        "_keep", "0L as item", "0 as begin", "0 as end", "0 as edits").schema
    found = None
    for block in _blocks(benchmark.select(F.col(item).cast("long"), passage).dropna()):
        shared = df.sparkSession.sparkContext.broadcast(PassageIndex(block))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for part in slices(batches, "_text"):
                data, starts, place = plain_bytes(*(raw := flat_bytes(part.column("_text"))))
                regions = index.regions(data, starts)
                edits, end = index.align(data, starts, regions)
                near = edits <= index.budget[regions[1]]
                (row, segment, _), edits, end = regions[:, near], edits[near], end[near]
                leaks: dict[tuple[int, int], list[int]] = {}
                for r, s, n, e in zip(row.tolist(), segment.tolist(), edits.tolist(), end.tolist(), strict=True):
                    a = max(int(starts[r]), e - len(index.body[s]))
                    span = int(place[a] - raw[1][r]), int(place[e - 1] + 1 - raw[1][r]), n
                    old = leaks.setdefault((r, index.item[s]), list(span))
                    old[:] = min(old[0], span[0]), max(old[1], span[1]), min(old[2], n)
                for r, item, a, e in index.short_items(data, starts).T.tolist():
                    span = int(place[a] - raw[1][r]), int(place[e - 1] + 1 - raw[1][r])
                    old = leaks.setdefault((r, item), [*span, 0])
                    old[:] = min(old[0], span[0]), max(old[1], span[1]), 0
                keys, values = list(leaks), list(leaks.values())
                yield pa.RecordBatch.from_arrays(
                    [part.column("_keep").take(pa.array([k[0] for k in keys], pa.int64())), pa.array([k[1] for k in keys], pa.int64()),
                     *(pa.array([v[i] for v in values], pa.int32()) for i in range(3))],
                    names=["_keep", "item", "begin", "end", "edits"])

        own = rows.mapInArrow(search, schema)
        found = own if found is None else found.union(own)
    return (found if found is not None else df.sparkSession.createDataFrame([], schema)).select(
        "_keep.*", "item", "begin", "end", "edits")


def drop_contaminated(df: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` without a benchmark passage. Null and empty texts have none and stay."""
    leaks = find_passages(df, benchmark, [F.xxhash64(text).alias("_code"), F.md5(text).alias("_digest")], text)
    leaks = leaks.select("_code", "_digest").distinct()
    rows = df.select(F.struct("*").alias("_row"), F.xxhash64(text).alias("_code"), F.md5(text).alias("_digest"))
    return rows.join(leaks, ["_code", "_digest"], "left_anti").select("_row.*")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark passages in all documents."""
    return find_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"), ["doc_id"])

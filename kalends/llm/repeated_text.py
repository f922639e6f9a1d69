"""Exact long repeats in a corpus, found with run-length compressed Burrows-Wheeler indexes.

A string of 400 bytes names an anchor: the least of the hashes of its 128-byte substrings. Equal strings have equal
anchors wherever they stand, so stretches of text that share an anchor are indexed together and no others need to be.
Where too many different stretches share one, as around a passage in countless texts, longer substrings tell them apart.
An index holds the Burrows-Wheeler transform of its stretches as runs. Longest matches change only at the ends of runs,
so they are sampled there and streamed along the text: one byte on, a match is at most one byte shorter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kalends.llm.textbatch import SMALL_CHUNK_BYTES, SpanHasher, flat_bytes, slices
from kalends.session import shared_dir

MIN_BYTES = 400
#: Shortest repeated passage: some 50 short words, with the spaces between them.
PASSAGE_BYTES = 256
ANCHOR_BYTES = 128
#: Different stretches that one index takes from an anchor. Those of larger groups are grouped again by longer anchors.
GROUP_STRETCHES = 1000
INDEX_BYTES = 1 << 16
HIGH = np.uint64(0xFFFFFFFF00000000)


def repeated_starts(data: np.ndarray, offsets: np.ndarray, length: int = MIN_BYTES) -> np.ndarray:
    """For each byte of the rows laid end to end, whether the ``length`` bytes from it on occur elsewhere too.

    Strings never cross rows. The rows' suffixes are sorted by ever longer prefixes: several names of short prefixes in a
    row make the next key. Matches are measured at the ends of runs of equal preceding bytes only.
    """
    size = len(data)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    left = ends - np.arange(size)
    padded = np.append(data.astype(np.int64) + 1, np.zeros(7, np.int64))
    key = np.zeros(size, np.int64)
    for k in range(7):
        key = (key << 9) + np.where(left > k, padded[k:k + size], 0)
    bits = max(size.bit_length(), 1)
    joined = 63 // bits
    width, names = 7, []
    longest = int(np.diff(offsets).max(initial=0))
    while True:
        order = np.argsort(key)
        ordered = key[order]
        step = np.ones(size, np.int64)
        step[1:] = ordered[1:] != ordered[:-1]
        name = np.empty(size, np.int64)
        name[order] = np.cumsum(step)
        names.append((width, name))
        if width >= longest or name[order[-1:]].sum() == size:
            break
        key = name.copy()
        for k in range(1, joined):
            key <<= bits
            near = max(size - k * width, 0)
            key[:near] += np.where(left[:near] > k * width, name[size - near:], 0)
        width *= joined
    before = np.append(-1, data.astype(np.int64))[order]
    first = np.zeros(size + 1, bool)
    first[offsets] = True
    before = np.where(first[order], -1 - order, before)
    border = np.flatnonzero(before[1:] != before[:-1])
    one, two = order[border], order[border + 1]
    match = np.zeros(len(border), np.int64)
    most = np.minimum(left[one], left[two])
    for width, name in reversed(names):
        for _ in range(joined - 1):
            fits = np.flatnonzero(match + width <= most)
            match[fits[name[one[fits] + match[fits]] == name[two[fits] + match[fits]]]] += width
    for _ in range(6):
        fits = np.flatnonzero(match < most)
        match[fits[data[one[fits] + match[fits]] == data[two[fits] + match[fits]]]] += 1
    reach = np.zeros(size, np.int64)
    np.maximum.at(reach, one, one + match)
    np.maximum.at(reach, two, two + match)
    return np.maximum.accumulate(reach) - np.arange(size) >= length


def _runs(flags: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of true flags within a row."""
    at = np.flatnonzero(flags)
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (np.diff(at) > 1) | (np.diff(row[at]) > 0)
    return at[new[:-1]], at[new[1:]]


def _stretches(batches: Iterator[pa.RecordBatch], length: int, anchor_bytes: int) -> Iterator[pa.RecordBatch]:
    """The stretches of each piece of text: neighbouring strings of ``length`` bytes with one anchor."""
    for part in slices(batches, "text", SMALL_CHUNK_BYTES):
        data, offsets = flat_bytes(part.column("text"))
        if len(data) < length:
            continue
        hasher = SpanHasher(data)
        gram = np.arange(len(data) - anchor_bytes + 1)
        code = hasher.spans(gram, gram + anchor_bytes)
        # Half a hash above its place: the least of a window is the first of its least strings.
        least, span, count = code & HIGH | gram.astype(np.uint64), 1, length - anchor_bytes + 1
        while span < count:
            step = min(span, count - span)
            least = np.minimum(least[step:], least[:-step])
            span += step
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
        start = np.flatnonzero(np.arange(len(least)) + length <= offsets[1:][row])
        place, row = (least[start] & ~HIGH).view(np.int64), row[start]
        head = np.ones(len(start) + 1, bool)
        head[1:-1] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
        first, last, row = start[head[:-1]], start[head[1:]], row[head[:-1]]
        piece = part.column("piece").to_numpy()[row]
        yield pa.RecordBatch.from_pydict({
            "doc": part.column("doc").take(pa.array(row)), "piece": piece, "start": (piece + first - offsets[row]).astype(np.int32),
            "size": (last - first + length).astype(np.int32), "anchor": code[place[head[:-1]]].view(np.int64),
            "stretch": hasher.spans(first, last + length).view(np.int64)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches of each piece of text."""
    for batch in batches:
        for text, wanted in zip(batch.column("text"), batch.column("wanted"), strict=True):
            data, own = text.as_py(), wanted.as_py()
            data = data.encode("utf-8") if isinstance(data, str) else data
            places = [(w["start"] - w["piece"], w["size"]) for w in own]
            yield pa.RecordBatch.from_pydict({
                "anchor": [w["anchor"] for w in own], "part": pa.array([w["part"] for w in own], pa.int32()),
                "parts": pa.array([w["parts"] for w in own], pa.int32()), "doc": [w["doc"] for w in own],
                "start": pa.array([w["start"] for w in own], pa.int32()),
                "body": pa.array([data[at:at + size] for at, size in places], pa.binary())})


def _match(batches: Iterator[pa.RecordBatch], length: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Repeated byte ranges of the stretches, one index at a time; rows of a group come together, in text order.

    Stretches of groups in several parts come back whole with their ``body``, to be grouped anew. With ``keep_first``, the
    first of equal strings isn't a repeat.
    """
    def search(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        bodies = table.column("body").to_pylist()
        data = np.frombuffer(b"".join(bodies), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(b) for b in bodies])])
        row = np.repeat(np.arange(len(bodies)), np.diff(offsets))
        again = repeated_starts(data, offsets, length)
        if keep_first and again.any():
            at = np.flatnonzero(again)
            again[at[np.unique(SpanHasher(data).spans(at, at + length), return_index=True)[1]]] = False
        first, last = _runs(again, row)
        own = row[first]
        shift = table.column("start").to_numpy()[own] - offsets[own]
        return pa.RecordBatch.from_arrays(
            [table.column("doc").combine_chunks().take(pa.array(own)), pa.array(first + shift, pa.int32()),
             pa.array(last + shift + length, pa.int32()), pa.nulls(len(own), pa.binary())], names=["doc", "begin", "end", "body"])

    held, size, group = [], 0, None
    for batch in batches:
        crowded = pc.greater(batch.column("parts"), 1)
        apart, batch = batch.filter(crowded), batch.filter(pc.invert(crowded))
        if apart.num_rows:
            start, body = apart.column("start"), apart.column("body")
            yield pa.RecordBatch.from_arrays([apart.column("doc"), start, pc.add(start, pc.binary_length(body)), body],
                                             names=["doc", "begin", "end", "body"])
        keys = batch.column("anchor").to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            if size >= INDEX_BYTES and keys[a] != group:
                yield search(held)
                held, size = [], 0
            group = keys[a]
            held.append(batch.slice(a, b - a))
            size += pc.sum(pc.binary_length(held[-1].column("body"))).as_py()
    if held:
        yield search(held)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", SMALL_CHUNK_BYTES):
        bodies, spans = [], []
        for text, ranges in zip(part.column("text").to_pylist(), part.column("ranges").to_pylist(), strict=True):
            data, own = (text or "").encode("utf-8"), []
            for r in sorted(ranges or [], key=lambda r: r["begin"]):
                if own and r["begin"] <= own[-1]["end"]:
                    own[-1]["end"] = max(own[-1]["end"], r["end"])
                else:
                    own.append(dict(r))
            edges = [0, *(x for r in own for x in (r["begin"], r["end"])), len(data)]
            bodies.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans.append(own)
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays([part.column("_keep"), pa.array(spans, kind), pa.array(bodies, pa.binary())],
                                         names=["_keep", "removed", "kept"])


def _repeats(pieces: DataFrame, length: int, anchor_bytes: int, keep_first: bool) -> tuple[DataFrame, DataFrame]:
    """Repeated byte ranges of the texts, and the stretches of groups too large for an index, as new pieces.

    All stretches are moved once, by anchor, and those alone on theirs are dropped at once. Of equal stretches, the first
    place alone goes into an index; the others repeat as a whole.
    """
    group, copies = Window.partitionBy("anchor"), Window.partitionBy("anchor", "stretch")
    place = F.struct("doc", "start")
    shared = pieces.where(F.octet_length("text") >= length).mapInArrow(
        partial(_stretches, length=length, anchor_bytes=anchor_bytes),
        "doc binary, piece int, start int, size int, anchor long, stretch long").withColumn(
        "n", F.count("*").over(group)).where("n > 1").withColumns(
        {"n": F.count("*").over(copies), "first": F.min(place).over(copies) == place}).checkpoint()
    whole = shared.where("n > 1 and not first" if keep_first else "n > 1").select(
        "doc", F.col("start").alias("begin"), (F.col("start") + F.col("size")).alias("end"))
    distinct = shared.where("first").drop("n", "first").distinct()
    sizes = distinct.groupBy("anchor").agg(F.count("*").alias("d")).where("d > 1").select(
        "anchor", F.ceil(F.col("d") / GROUP_STRETCHES).cast("int").alias("parts"))
    wanted = distinct.join(sizes, "anchor").groupBy("doc", "piece").agg(F.collect_list(F.struct(
        "anchor", F.pmod("stretch", "parts").cast("int").alias("part"), "parts", "doc", "piece", "start", "size")).alias("wanted"))
    bodies = pieces.join(wanted, ["doc", "piece"]).dropDuplicates(["doc", "piece"]).select("text", "wanted")
    cut = bodies.mapInArrow(_cut, "anchor long, part int, parts int, doc binary, start int, body binary")
    found = cut.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "doc", "start").mapInArrow(
        partial(_match, length=length, keep_first=keep_first), "doc binary, begin int, end int, body binary").checkpoint()
    return whole.union(found.where("body is null").drop("body")), found.where("body is not null").select(
        "doc", F.col("begin").alias("piece"), F.col("body").alias("text"))


def _repeated_ranges(df: DataFrame, text: str, length: int, keep_first: bool = False) -> DataFrame:
    """The repeated byte ranges (``ranges``, which may overlap) of each distinct text that has any, by its digest ``doc``."""
    if length < ANCHOR_BYTES:
        raise ValueError(f"length must be at least {ANCHOR_BYTES}")
    shared_dir(df.sparkSession)
    pieces = df.select(_digest(df[text]).alias("doc"), F.lit(0).alias("piece"), df[text].alias("text"))
    anchor_bytes, ranges = ANCHOR_BYTES, None
    while True:
        repeats, crowded = _repeats(pieces, length, anchor_bytes, keep_first)
        ranges = repeats if ranges is None else ranges.union(repeats)
        if crowded.isEmpty():
            break
        pieces, anchor_bytes = crowded, length - (length - anchor_bytes) // 4
    return ranges.distinct().groupBy("doc").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _covered(ranges: Column) -> Column:
    """How many bytes lie in any of the ranges."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(F.array_sort(ranges), start, lambda a, r: F.struct(
        F.greatest(a.end, r.end).alias("end"),
        (a.total + F.greatest(F.lit(0), r.end - F.greatest(a.end, r.begin))).alias("total")), lambda a: a.total)


def cut_repeats(df: DataFrame, keep: list[str | Column], text: str = "text", length: int = MIN_BYTES,
                keep_first: bool = False) -> DataFrame:
    """The columns ``keep`` of every row, ``removed`` and ``kept``: the byte ranges of repeats and the bytes left over.

    A byte goes if any string of ``length`` bytes over it also starts elsewhere, in the same text or another; all its
    places go, the first one too. With ``keep_first`` the first place of each string stays, in an order of the texts that
    depends on their bytes only; texts that are equal as a whole then keep the same bytes. Strings never cross texts and are judged on the input. Null and short texts lose nothing
    unless they hold such a string; null gives no bytes. A cut may split a character of several bytes.
    """
    rows = df.select(F.struct(*keep).alias("_keep"), df[text].alias("text"), _digest(df[text]).alias("doc"))
    marked = rows.join(_repeated_ranges(df, text, length, keep_first), "doc", "left").select("_keep", "text", "ranges")
    schema = marked.select("_keep").limit(0).selectExpr(
        "_keep", "cast(null as array<struct<begin:int,end:int>>) as removed", "cast(null as binary) as kept").schema
    return marked.mapInArrow(_remove, schema).select("_keep.*", "removed", "kept")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest.

    ``n_passage_bytes`` counts the bytes of shorter repeats too, from ``PASSAGE_BYTES`` on; only the longer ones are cut.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    cut = cut_repeats(docs, ["doc_id", size, _digest(F.col("text")).alias("doc")]).select(
        "doc", "doc_id", "n_bytes", _covered(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
    passages = _repeated_ranges(docs, "text", PASSAGE_BYTES).select("doc", _covered(F.col("ranges")).alias("n"))
    return cut.join(passages, "doc", "left").drop("doc").withColumn(
        "n_passage_bytes", F.coalesce("n", F.lit(0)).cast("long")).drop("n")

"""Near-duplicate texts by weighted MinHash from hashed darts (after Christiani, DartMinHash, 2020).

A text is a bag of five-word shingles. Hashed darts fall on each shingle's weight at increasing ranks, the same for
every text that has the shingle at that weight, and only so far as a text of its size needs them. Each dart belongs to
one coordinate; the earliest dart of each is the signature. Two signatures agree in a coordinate with the probability of
the bags' weighted Jaccard similarity, and a text of n words costs O(n) plus a fixed number of darts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from kalends.llm.graph import connected_components
from kalends.llm.sized import in_few_tasks
from kalends.llm.textbatch import SMALL_CHUNK_BYTES, SpanHasher, flat_bytes, lower_ascii, mix, slices, words
from kalends.session import shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_WIDTH = 32, 6
COORDINATES = BANDS * BAND_WIDTH
#: Estimates from signatures decide outside these limits (over three standard deviations off); the bags do between them.
SURELY_LESS, SURELY_MORE = 0.7, 0.88
#: Centres are tried again while this share of the comparisons with them finds a link; the rest is compared in blocks.
WORTHWHILE = 0.05
#: Elements of the bags that are compared at once, each with each; a bag counts as ``LEAST_BAG`` at least.
BLOCK, LEAST_BAG = 1 << 20, 1 << 11


def bag_elements(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each shingle of each text; the k-th copy of a shingle in a text is an element of its own.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text of one to four words is one shingle.
    """
    data, offsets = flat_bytes(column)
    starts, ends, row = words(data, offsets)
    code = SpanHasher(lower_ascii(data)).spans(starts, ends)
    total, count = np.zeros(len(code), np.uint64), len(code)
    full = np.zeros(count, bool)
    for k in range(SHINGLE_WORDS):
        same = np.zeros(count, bool)
        same[:max(count - k, 0)] = row[k:] == row[:max(count - k, 0)]
        at = np.flatnonzero(same)
        total[at] += mix(code[at + k] + np.uint64(k + 1))
        full = same
    first = np.zeros(count, bool)
    first[:1] = True
    first[1:] = row[1:] != row[:-1]
    short = first & ~full
    row, shingle = row[full | short], mix(total[full | short])
    order = np.argsort(shingle ^ mix(row.astype(np.uint64)), kind="stable")
    row, shingle = row[order], shingle[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    place = np.arange(len(row))
    copy = place - np.maximum.accumulate(np.where(new, place, 0))
    return row, mix(shingle + copy.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def throw_darts(row: np.ndarray, element: np.ndarray, rows: int) -> np.ndarray:
    """The rank of the earliest dart in each coordinate as an array of (rows, coordinates); ranks identify darts."""
    out = np.full(rows * COORDINATES, np.iinfo(np.uint32).max, np.uint32)
    reach = COORDINATES * (np.log(COORDINATES) + 2) / np.maximum(np.bincount(row, minlength=rows), 1)
    while len(row):
        found, at, rank, seed = [], np.arange(len(row)), np.zeros(len(row)), element
        while len(at):
            seed = mix(seed + np.uint64(0xD1B54A32D192ED03))
            rank = rank - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            near = rank < reach[row[at]]
            at, rank, seed = at[near], rank[near], seed[near]
            cell = row[at] * COORDINATES + (mix(seed) % np.uint64(COORDINATES)).astype(np.int64)
            found.append(cell.astype(np.uint64) << np.uint64(32) | rank.astype(np.float32).view(np.uint32))
        darts = np.sort(np.concatenate(found))
        cells = (darts >> np.uint64(32)).astype(np.int64)
        head = np.ones(len(cells), bool)
        head[1:] = cells[1:] != cells[:-1]
        out[cells[head]] = darts[head].astype(np.uint32)
        missing = (out.reshape(rows, -1) == np.iinfo(np.uint32).max).any(axis=1)
        again = missing[row]
        row, element, reach = row[again], element[again], reach * 2
    return out.reshape(rows, COORDINATES)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "_text", SMALL_CHUNK_BYTES):
        row, element = bag_elements(part.column("_text"))
        sums = np.zeros(part.num_rows, np.uint64)
        np.add.at(sums, row, mix(element))
        darts = throw_darts(row, element, part.num_rows).astype(np.uint16)
        filled = np.bincount(row, minlength=part.num_rows) > 0
        node = pa.array(mix(sums).view(np.int64), mask=~filled)
        signature = pa.array([d.tobytes() if f else None for d, f in zip(darts, filled, strict=True)], pa.binary())
        yield pa.RecordBatch.from_arrays([part.column("_keep"), node, signature], names=["_keep", "_node", "_signature"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "_text", SMALL_CHUNK_BYTES):
        row, element = bag_elements(part.column("_text"))
        sums = np.zeros(part.num_rows, np.uint64)
        np.add.at(sums, row, mix(element))
        order = np.lexsort((element.astype(np.uint32), row))
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=part.num_rows))]).astype(np.int32)
        bags = pa.ListArray.from_arrays(pa.array(ends), pa.array(element[order].astype(np.uint32).view(np.int32)))
        yield pa.RecordBatch.from_arrays([pa.array(mix(sums).view(np.int64)), bags], names=["node", "bag"])


@F.pandas_udf(DoubleType())
def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of coordinates in which two signatures agree."""
    one, two = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, COORDINATES) for x in (a, b))
    return pd.Series((one == two).mean(axis=1))


@F.pandas_udf(DoubleType())
def _jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    """The similarity of two bags given as element hashes."""
    both = [len(np.intersect1d(x, y, assume_unique=False)) for x, y in zip(a, b, strict=True)]
    return pd.Series([n / (len(x) + len(y) - n) for n, x, y in zip(both, a, b, strict=True)])


def _similar_pairs(bags: pa.ListArray) -> np.ndarray:
    """Which of the bags, each with each, are similar."""
    count, sizes = len(bags), np.diff(bags.offsets.to_numpy())
    _, element, seen = np.unique(bags.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = seen[element] > 1
    row, column = np.repeat(np.arange(count), sizes)[shared], (np.cumsum(seen > 1) - 1)[element[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((count, count))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        begin, end = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((count, column[end - 1] - start + 1), np.float32)
        has[row[begin:end], column[begin:end] - start] = 1
        both += has @ has.T
    return both / (sizes[:, None] + sizes - both) >= SIMILARITY


def _block_links(block: pa.Table) -> pa.Table:
    """Links that join all similar texts of a block, no more than it has texts, without those inside a component."""
    node, component = block.column("node").to_numpy(), block.column("component").to_numpy()
    similar = _similar_pairs(pa.concat_arrays(block.column("bag").chunks)) | (component[:, None] == component)
    left, links = np.ones(len(node), bool), []
    for first in range(len(node)):
        reached = [first] if left[first] else []
        left[first] = False
        while reached:
            at = reached.pop()
            near = np.flatnonzero(similar[at] & left)
            left[near] = False
            reached.extend(near.tolist())
            links.extend((at, to) for to in near if component[at] != component[to])
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": node[a], "b": node[b]})


def _links_between(shared: DataFrame, classes: DataFrame, bags: DataFrame) -> DataFrame:
    """Links between similar texts of one bucket that ``classes`` keep apart, from whole bags.

    Texts outside the largest component of a bucket are compared with all its texts. Both sides are cut into parts of
    bounded size, and each two parts make a block, so a large bucket is spread over many tasks. Buckets with the same
    texts are compared once. Two texts alone in a bucket have met already.
    """
    size = bags.select("node", F.greatest(F.size("bag"), F.lit(LEAST_BAG)).cast("long").alias("size"))
    members = shared.where("n > 2").select("bucket", "node").join(classes, "node", "left").join(size, "node").select(
        "bucket", "node", "size", F.coalesce("component", "node").alias("component"))
    parts = members.groupBy("bucket", "component").agg(F.sum("size").alias("size"), F.bit_xor(F.xxhash64("node")).alias("texts"))
    mixed = parts.groupBy("bucket").agg(
        F.sum("size").alias("all"), F.max(F.struct("size", "component")).alias("main"), F.bit_xor("texts").alias("texts"),
        F.count("*").alias("components")).where("components > 1")
    once = mixed.groupBy("texts", "all").agg(F.min(F.struct("bucket", "main")).alias("one")).select(
        "one.bucket", F.col("one.main.component").alias("main"),
        F.ceil((F.col("all") - F.col("one.main.size")) / BLOCK).alias("rows"), F.ceil(F.col("all") / BLOCK).alias("columns"))
    own = F.xxhash64("node")
    as_column = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1), lambda r: F.struct(
        r.alias("r"), F.pmod(own, "columns").alias("c")))
    as_row = F.transform(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1), lambda c: F.struct(
        F.pmod(own, "rows").alias("r"), c.alias("c")))
    blocks = members.join(once, "bucket").select("bucket", "node", "component", F.explode(
        F.when(F.col("component") == F.col("main"), as_column).otherwise(F.array_union(as_column, as_row))).alias("block"))
    return blocks.join(bags, "node").groupBy("bucket", "block").applyInArrow(_block_links, "a long, b long").distinct()


def near_duplicate_classes(df: DataFrame, keep: list[str | Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row and ``class_key``, equal for texts linked by similarities of 0.8 or more.

    Texts with the same bag are one node from the start, so copies cost nothing more. Nodes that share a band of their
    signature meet in a bucket. There all are compared with one of them, the one that shares most buckets with others;
    those it isn't linked to meet again around the next, while rounds find links enough. That joins large classes with
    a row for each member and round. Texts of a bucket that are still apart are then compared each with each, in
    blocks, so all similar texts that share a bucket end in one class. A text without words (null, empty, blank) has a null key
    and belongs to no other.
    """
    shared_dir(df.sparkSession)
    rows = df.select(F.struct(*keep).alias("_keep"), df[text].alias("_text"))
    schema = rows.select("_keep").limit(0).selectExpr(
        "_keep", "cast(null as long) as _node", "cast(null as binary) as _signature").schema
    signed = rows.mapInArrow(_signatures, schema).checkpoint()
    texts = signed.count()
    nodes = in_few_tasks(signed, texts).where("_node is not null").select(F.col("_node").alias("node"), "_signature").dropDuplicates(["node"])
    width = 2 * BAND_WIDTH
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                        lambda b: F.xxhash64(b, F.substring("_signature", b * width + 1, F.lit(width))))
    buckets = nodes.select("node", F.explode(bands).alias("bucket"))
    shared = buckets.join(buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket").checkpoint()
    shared = in_few_tasks(shared, texts)
    known = shared.groupBy("node").agg(F.sum("n").alias("met"))
    open_ = shared.join(known, "node").select("bucket", "node", "met", F.col("node").alias("component"))
    signatures = in_few_tasks(nodes.join(known, "node", "left_semi").checkpoint(), texts)
    bags = df.select(df[text].alias("_text")).mapInArrow(_bags, "node long, bag array<int>").join(
        known, "node", "left_semi").dropDuplicates(["node"]).checkpoint()
    bags = in_few_tasks(bags, texts)
    classes = shared.select("node", F.col("node").alias("component")).limit(0)
    while True:
        hubs = open_.groupBy("bucket").agg(F.max(F.struct("met", "node", "component")).alias("hub"))
        met = open_.join(hubs, "bucket").where("component != hub.component").select(
            "bucket", "node", "met", F.col("hub.node").alias("hub")).checkpoint()
        new = _linked(met.select("node", "hub").distinct(), signatures, bags).checkpoint()
        found = new.count()
        if found:
            classes = connected_components(classes.toDF("a", "b").union(new))
        if found <= WORTHWHILE * met.count():
            break
        own = classes.select("node", F.col("component").alias("_own"))
        hub = classes.select(F.col("node").alias("hub"), F.col("component").alias("_hub"))
        left = met.join(own, "node", "left").join(hub, "hub", "left").withColumns(
            {"component": F.coalesce("_own", "node"), "_hub": F.coalesce("_hub", "hub")})
        open_ = left.where("component != _hub").select("bucket", "node", "met", "component")
    between = _links_between(shared, classes, bags).checkpoint()
    if not between.isEmpty():
        classes = connected_components(classes.toDF("a", "b").union(between))
    return signed.join(classes.withColumnRenamed("node", "_node"), "_node", "left").select(
        "_keep.*", F.coalesce("component", "_node").alias("class_key"))


def _linked(pairs: DataFrame, signatures: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs (``node``, ``hub``) of similar texts as links (``a``, ``b``)."""
    def beside(left: DataFrame, table: DataFrame) -> DataFrame:
        return left.join(table.toDF("node", "_a"), "node").join(table.toDF("hub", "_b"), "hub")

    guessed = beside(pairs, signatures).select("node", "hub", _agreement("_a", "_b").alias("s")).where(
        F.col("s") >= SURELY_LESS).checkpoint()
    unsure = beside(guessed.where(F.col("s") < SURELY_MORE).select("node", "hub"), bags)
    checked = unsure.select("node", "hub", _jaccard("_a", "_b").alias("s")).where(F.col("s") >= SIMILARITY)
    return guessed.where(F.col("s") >= SURELY_MORE).union(checked).select(F.col("node").alias("a"), F.col("hub").alias("b"))


def drop_near_duplicates(df: DataFrame, order: str, text: str = "text") -> DataFrame:
    """One row of each class, that with the smallest ``order`` (then text), and every row without words."""
    place = F.struct(F.col(order), F.xxhash64(text), F.monotonically_increasing_id())
    rows = df.select(F.struct("*").alias("_doc"), df[text].alias("_text"), place.alias("_row"))
    classes = near_duplicate_classes(rows, ["_row"], "_text")
    best = classes.where("class_key is not null").groupBy("class_key").agg(F.min("_row").alias("_row")).select("_row")
    kept = best.union(classes.where("class_key is null").select("_row"))
    return rows.join(kept, "_row", "left_semi").select("_doc.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest document id, and its size."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    classes = near_duplicate_classes(docs, ["doc_id"])
    named = classes.groupBy("class_key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    alone = F.col("class_key").isNull()
    return classes.join(named, "class_key", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, 1).otherwise(F.col("class_size")).alias("class_size"))

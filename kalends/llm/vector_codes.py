"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The nearest entry is found by slicing. For each dimension the entries' coordinates are sorted, and a prefix mask holds, in
64-bit words, which entries are among the first so many. Two prefix masks give the entries whose coordinate lies within
a radius, and the masks of all dimensions are ANDed. What is left are exactly the entries in a box around the vector's
part; only to those are distances computed. An entry outside the box is further away than the radius, so the nearest one
in it counts once its distance is no larger than the radius. Otherwise the radius grows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.llm.sized import sized_side
from kalends.llm.vectors import first_rows, grid_vectors, group_sums
from kalends.session import shared_dir

FAR = np.iinfo(np.int64).max


class Slices:
    """Finds the nearest of a few whole-number vectors, the first one on ties."""

    def __init__(self, entries: np.ndarray):
        count, self.size = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.entries = entries
        self.sorted = np.ascontiguousarray(np.take_along_axis(entries, order, axis=0).T)
        self.words = -(-count // 64)
        bits = np.zeros((self.size, count + 1, self.words), np.uint64)
        at = np.arange(count)
        for dimension in range(self.size):
            entry = order[:, dimension]
            bits[dimension, at + 1, entry // 64] = np.uint64(1) << (entry % 64).astype(np.uint64)
        self.prefixes = np.bitwise_or.accumulate(bits, axis=1)
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        np.fill_diagonal(gaps, FAR)
        # Most parts lie about as far from the entries as these lie from each other.
        self.radius = int(np.sqrt(np.median(gaps.min(axis=1)))) if count > 1 else 1

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries that differ from each part by no more than its radius in every dimension."""
        mask = np.full((len(parts), self.words), np.uint64(0xFFFFFFFFFFFFFFFF))
        for values, prefixes, x in zip(self.sorted, self.prefixes, parts.T, strict=True):
            below = np.searchsorted(values, x - radius, side="left")
            upto = np.searchsorted(values, x + radius, side="right")
            mask &= prefixes[upto] ^ prefixes[below]
        return mask

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry of each part."""
        best, number = np.full(len(parts), FAR), np.full(len(parts), len(self.entries))
        seen = np.zeros((len(parts), self.words), np.uint64)
        radius = np.full(len(parts), max(self.radius, 1))
        waiting = np.arange(len(parts))
        entries = self.entries
        if max(np.abs(parts).max(initial=0), np.abs(entries).max()) < 1 << 22:  # sums of squares are exact, and faster
            parts, entries = parts.astype(np.float64), entries.astype(np.float64)
        while len(waiting):
            mask = self.within(parts[waiting], radius[waiting])
            fresh = mask & ~seen[waiting]
            seen[waiting] = mask
            inside = np.unpackbits(fresh.astype("<u8").view(np.uint8), axis=1, bitorder="little").T
            distances = np.full((len(entries), len(waiting)), FAR)
            for entry, near in enumerate(np.ascontiguousarray(inside[:len(entries)])):
                rows = np.flatnonzero(near)
                gap = parts.take(waiting.take(rows), axis=0)
                gap -= entries[entry]
                distances[entry, rows] = np.einsum("ij,ij->i", gap, gap)
            entry = distances.argmin(axis=0)
            distance = distances[entry, np.arange(len(waiting))]
            closer = (distance < best[waiting]) | ((distance == best[waiting]) & (entry < number[waiting]))
            best[waiting[closer]], number[waiting[closer]] = distance[closer], entry[closer]
            found = best[waiting] < FAR
            done = found & (best[waiting] <= radius[waiting] ** 2)
            reach = np.ceil(np.sqrt(best[waiting].astype(np.float64))).astype(np.int64) + 1
            radius[waiting] = np.where(found, reach, 2 * radius[waiting])
            waiting = waiting[~done]
        return number, best


def _sum_parts(df: DataFrame, vector: str, books: np.ndarray) -> list:
    """Row counts and component sums of the parts nearest to each entry (one row per entry in use)."""
    parts, entries, width = books.shape
    names = [f"c{i}" for i in range(width)]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(book) for book in books]
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            _, values = grid_vectors(batch.column(0), parts * width)
            for part, search in enumerate(slices):
                piece = np.ascontiguousarray(values[:, part * width:(part + 1) * width])
                more, rows = group_sums(piece, search.nearest(piece)[0], entries)
                sums[part] += more
                counts[part] += rows
        used = np.flatnonzero(counts)
        columns = [used, counts.ravel()[used], *sums.reshape(-1, width)[used].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["slot", "rows", *names])

    schema = ", ".join(f"{n} long" for n in ["slot", "rows", *names])
    return df.select(vector).mapInArrow(tally, schema).groupBy("slot").agg(*[F.sum(n) for n in ["rows", *names]]).collect()


def learn_codebooks(df: DataFrame, order: str, vector: str, size: int, parts: int = 4, entries: int = 256,
                    rounds: int = 4) -> np.ndarray:
    """Codebooks (parts x entries x size / parts) learnt from all vectors by exact whole-number k-means.

    They start as the parts of the first vectors by ``order``; with fewer vectors than ``entries`` there are fewer
    entries. An entry to which no part is nearest stays as it is. Only one row per entry reaches the driver in a round.
    """
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(grid_vectors(batch.column(1), size)[0]))

    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    narrow = df.select(df[order].alias("place"), df[vector].alias("vector"))
    starts = first_rows(narrow.mapInArrow(whole, narrow.schema), F.struct("place", "vector"), entries).toArrow()
    values = grid_vectors(starts.column(1).combine_chunks(), size)[1]
    books = np.ascontiguousarray(values.reshape(len(values), parts, size // parts).transpose(1, 0, 2))
    for _ in range(rounds if len(values) else 0):
        for row in _sum_parts(df, vector, books):
            slot, rows, *sums = row
            books[slot // books.shape[1], slot % books.shape[1]] = np.array(sums) // rows
    return books


def encode_vectors(df: DataFrame, vector: str, books: np.ndarray, keep: list[str]) -> DataFrame:
    """``keep``, ``code`` (two hex digits for each part) and ``error`` (squared distance to the entries) of each vector.

    Vectors that are null, have another length or hold a component that is null, not finite or beyond 2^17 in size are
    left out. Columns named ``code`` and ``error`` in ``keep`` are replaced. Equal vectors have equal codes.
    """
    kept = [name for name in keep if name not in ("code", "error")]
    parts, _, width = books.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(book) for book in books] if books.size else []
        for batch in batches if slices else ():
            rows, values = grid_vectors(batch.column(len(kept)), parts * width)
            code, error = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
            for part, search in enumerate(slices):
                number, distance = search.nearest(np.ascontiguousarray(values[:, part * width:(part + 1) * width]))
                code[:, part] = number
                error += distance
            digits = code.tobytes().hex()
            codes = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            columns = [batch.column(i).take(pa.array(rows)) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(codes, pa.string()), pa.array(error)],
                                             names=[*kept, "code", "error"])

    source = df.select(*[df[name].alias(f"kept{i}") for i, name in enumerate(kept)], df[vector].alias("vector"))
    schema = df.select(*kept).withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}).schema
    return source.mapInArrow(encode, schema)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas: by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all 64-component embeddings, with their error and that of their label.

    A null label counts as a label of its own. No usable vector gives an empty result.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    books = learn_codebooks(vectors, "vec_id", "embedding", size=64)
    shared_dir(spark)
    codes = encode_vectors(vectors, "embedding", books, ["vec_id", "label"]).checkpoint()
    totals = sized_side(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))

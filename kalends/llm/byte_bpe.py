"""Byte-level BPE encoding and decoding as a reduction over a balanced tree.

Encodings of neighbouring byte strings form a monoid. ``encode(a + b)`` differs from ``encode(a) + encode(b)`` only near
the border, and a token sequence is the encoding of its bytes exactly if each neighbouring pair of tokens is the
encoding of the pair's bytes. So a string is halved until its parts are known, and two halves are joined by encoding a
growing window around their border again until both of its ends fit the untouched tokens next to it.

Most pieces of a text are short. Those of a batch are merged side by side, one pair of each at a time, with numpy.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kalends.llm.textbatch import flat_bytes, slices

#: Cuts a text into the pieces that are encoded separately; it belongs to the published vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_ENTRIES = 150_000
#: Bytes of the longest piece that is merged side by side with others; the tree takes longer ones.
SHORT_BYTES = 32
#: Stands for no token; greater than every rank.
NO_RANK = (1 << 31) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file on the driver: one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _make_room(cache: dict) -> None:
    """Forget the older half of a full cache."""
    if len(cache) >= CACHE_ENTRIES:
        for key in list(islice(cache, CACHE_ENTRIES // 2)):
            del cache[key]


class BytePairTree:
    """Encodes byte strings by joining the encodings of their halves."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._known: dict[bytes, tuple[int, ...]] = {}
        self._pairs: dict[tuple[int, int], tuple[int, ...]] = {}

    def merge(self, data: bytes) -> tuple[int, ...]:
        """The encoding of a window, remembered if it is short."""
        if len(data) > 16:
            return self._merge(data)
        known = self._known.get(data)
        return known if known is not None else self._remember(data, self._merge(data))

    def _remember(self, data: bytes, ids: tuple[int, ...]) -> tuple[int, ...]:
        _make_room(self._known)
        self._known[data] = ids
        return ids

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Merge neighbours, the lowest rank first and the leftmost of equals, until no pair is in the vocabulary."""
        ranks, end = self.ranks, len(data)
        after, before = list(range(1, end + 2)), list(range(-1, end + 1))
        heap = [(ranks[pair], i, i + 2) for i in range(end - 1) if (pair := data[i:i + 2]) in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = after[i]
            if middle < 0 or middle >= end or after[middle] != stop:
                continue
            after[i], before[stop], after[middle] = stop, i, -1
            if stop < end and (rank := ranks.get(data[i:after[stop]])) is not None:
                heapq.heappush(heap, (rank, i, after[stop]))
            if i and (rank := ranks.get(data[before[i]:stop])) is not None:
                heapq.heappush(heap, (rank, before[i], stop))
        out, i = [], 0
        while i < end:
            out.append(ranks[data[i:after[i]]])
            i = after[i]
        return tuple(out)

    def beside(self, a: int, b: int) -> tuple[int, ...]:
        """The encoding of the bytes of two tokens that stand side by side: the two themselves if they are stable."""
        known = self._pairs.get((a, b))
        if known is None:
            _make_room(self._pairs)
            known = self._pairs[a, b] = self.merge(self.tokens[a] + self.tokens[b])
        return known

    def fits(self, a: int, b: int) -> bool:
        """Whether two tokens stay as they are when they stand side by side."""
        return self.beside(a, b) == (a, b)

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two neighbouring strings from their own encodings."""
        if not left or not right:
            return left + right
        border = left[-1], right[0]
        window = self._pairs.get(border) or self.beside(*border)
        if window == border:
            return left + right
        width = 1
        while True:
            i, j = max(0, len(left) - width), min(width, len(right))
            if width > 1:
                window = self.merge(self.decode(left[i:] + right[:j]))
            if (not i or self.fits(left[i - 1], window[0])) and (j == len(right) or self.fits(window[-1], right[j])):
                return left[:i] + window + right[j:]
            width *= 2

    def reduce(self, data: bytes) -> tuple[int, ...]:
        """The encoding of a string of any length from those of its halves."""
        known = self._known.get(data)
        if known is not None:
            return known
        if len(data) < 2:
            return self._remember(data, (self.ranks[data],))
        half = len(data) // 2
        ids = self.join(self.reduce(data[:half]), self.reduce(data[half:]))
        return self._remember(data, ids) if len(data) <= 16 else ids

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece; a piece in the vocabulary is one token."""
        rank = self.ranks.get(piece)
        return (rank,) if rank is not None else self.reduce(piece) if piece else ()

    def decode(self, ids: tuple[int, ...]) -> bytes:
        """The bytes of the tokens, halves first, then joined up the tree."""
        if len(ids) > 4096:
            half = len(ids) // 2
            return self.decode(ids[:half]) + self.decode(ids[half:])
        return b"".join(map(self.tokens.__getitem__, ids))


class PairRanks:
    """The rank of the token that two neighbouring tokens make, for many pairs at once.

    A hash table of several levels: pairs whose slot is taken go to the next one.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 2
        found = [(left * self.size + right, rank) for token, rank in ranks.items() for i in range(1, len(token))
                 if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None]
        pairs, made = np.array(found, np.int64).reshape(-1, 2).T
        self.levels: list[tuple[np.uint64, np.uint64, np.ndarray, np.ndarray]] = []
        rng = np.random.default_rng(0)
        while len(pairs) or not self.levels:
            bits = len(pairs).bit_length() + 2
            factor, shift = np.uint64(rng.integers(1 << 62, 1 << 63) | 1), np.uint64(64 - bits)
            slots, first = np.unique((pairs.view(np.uint64) * factor) >> shift, return_index=True)
            held, rank = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NO_RANK, np.int64)
            held[slots], rank[slots] = pairs[first], made[first]
            self.levels.append((factor, shift, held, rank))
            pairs, made = np.delete(pairs, first), np.delete(made, first)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks, or ``NO_RANK`` where two tokens make none."""
        pairs = left * self.size + right
        out, at = np.full(len(pairs), NO_RANK, np.int64), np.arange(len(pairs))
        for factor, shift, held, rank in self.levels:
            slot = (pairs.view(np.uint64) * factor) >> shift
            there = held[slot]
            same = there == pairs
            out[at[same]] = rank[slot[same]]
            other = np.flatnonzero(~same & (there >= 0))
            if not len(other):
                break
            pairs, at = pairs[other], at[other]
        return out


class TextEncoder:
    """Token ids of the texts of a batch.

    The split pattern always cuts before a single blank between two other characters, so a text is taken apart at its
    blanks and each distinct part is encoded once. A text with a part that is empty or has white space at an end is split
    as a whole.
    """

    def __init__(self, tree: BytePairTree, pattern: str):
        self.tree, self.pieces, self.pairs = tree, regex.compile(pattern).findall, PairRanks(tree.ranks)
        self.bytes = np.array([tree.ranks.get(bytes([i]), self.pairs.size - 1) for i in range(256)], np.int64)
        # A piece in the vocabulary is one token, also where merging would not lead to it.
        short = [token for token in tree.ranks if len(token) <= SHORT_BYTES]
        sizes = self.merge_short(np.frombuffer(b"".join(short), np.uint8), np.cumsum([0, *map(len, short)]))[1]
        self.unmerged = pa.array([short[i] for i in np.flatnonzero(sizes > 1)], pa.large_binary())

    def merge_short(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces between ``cuts`` (none is empty), one after another, and how many each has.

        Each round merges one pair of every piece: that of the lowest rank, and the leftmost of equals.
        """
        end, place = len(data), np.arange(len(data) + 1)
        if not end:
            return np.zeros(0, np.int64), np.zeros(len(cuts) - 1, np.int64)
        # The place after the last byte stands for all that lies outside of a piece.
        ids = np.append(self.bytes[data], self.pairs.size - 1)
        after, before, stays = place + 1, place - 1, np.ones(end, bool)
        after[cuts[1:] - 1] = before[cuts[:-1]] = after[end] = end
        best = self.pairs.find(ids, ids[after]) << 32 | place
        while True:
            lowest = np.minimum.reduceat(best[:end], cuts[:-1])
            lowest = lowest[lowest < NO_RANK << 32]
            if not len(lowest):
                return ids[:end][stays], np.add.reduceat(stays, cuts[:-1], dtype=np.int64)
            left = lowest & 0xFFFFFFFF
            right = after[left]
            ids[left], stays[right], best[right] = lowest >> 32, False, NO_RANK << 32
            after[left] = following = after[right]
            before[following] = left
            previous = before[left]
            best[left] = self.pairs.find(ids[left], ids[following]) << 32 | left
            best[previous] = self.pairs.find(ids[previous], ids[left]) << 32 | previous

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after another, and how many each has. Equal ones are encoded once."""
        coded = pa.array(pieces, pa.large_string()).dictionary_encode()
        own = coded.dictionary.cast(pa.large_binary())
        alone = pc.is_in(own, self.unmerged).to_numpy(zero_copy_only=False)
        alone |= pc.binary_length(own).to_numpy() > SHORT_BYTES
        short, others = np.flatnonzero(~alone), np.flatnonzero(alone)
        ids, sizes = self.merge_short(*flat_bytes(own.take(pa.array(short))))
        long = [self.tree.encode(piece) for piece in own.take(pa.array(others)).to_pylist()]
        flat = np.concatenate([ids, np.fromiter(chain.from_iterable(long), np.int64)]).astype(np.int32)
        sizes = np.concatenate([sizes, np.array([len(x) for x in long], np.int64)])
        order = np.empty(len(own), np.int64)
        order[np.concatenate([short, others])] = np.arange(len(own))
        which = order[coded.indices.to_numpy()]
        return gather(flat, np.cumsum(sizes) - sizes, sizes, which), sizes[which]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a column and where each text starts (one more entry for the end).

        Each distinct part is encoded once; numpy then lays out the ids of all its places.
        """
        texts = pc.fill_null(column, "")
        parts = pc.split_pattern(texts, " ")
        starts = parts.offsets.to_numpy().astype(np.int64) - parts.offsets[0].as_py()
        coded = parts.flatten().dictionary_encode()
        which, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        row = np.repeat(np.arange(len(texts)), np.diff(starts))
        # Ends of white space may belong to pieces that reach beyond their part.
        inside = pc.binary_length(pc.utf8_trim_whitespace(names)).to_numpy()
        loose = (inside == 0) | (inside < pc.binary_length(names).to_numpy())
        odd = np.zeros(len(texts), bool)
        odd[row[loose[which]]] = True
        # The first part of a text has no blank before it, so it is encoded by itself.
        inner = np.ones(len(which), bool)
        inner[starts[:-1]] = False
        later = np.zeros(len(names), bool)
        later[which[inner & ~odd[row]]] = True
        wanted = np.flatnonzero(later)
        pieces = self.pieces("".join([" " + part for part in names.take(pa.array(wanted)).to_pylist()]))
        cuts = [i for i, piece in enumerate(pieces) if piece[0] == " "]
        place = np.zeros(len(names), np.int64)
        place[wanted] = np.arange(len(wanted))
        which = place[which]
        heads: dict[str, int] = {}
        firsts = parts.flatten().take(pa.array(starts[:-1])).to_pylist()
        for i, first in enumerate(firsts):
            name = texts[i].as_py() if odd[i] else first
            if name not in heads:
                heads[name] = len(cuts)
                cuts.append(len(pieces))
                pieces += self.pieces(name)
            which[starts[i]] = heads[name]
        flat, sizes = self.encode_pieces(pieces)
        begin = np.concatenate([[0], np.cumsum(sizes)])[np.array([*cuts, len(pieces)], np.int64)]
        shown = ~(odd[row] & inner)
        which, row, sizes = which[shown], row[shown], np.diff(begin)
        ids = gather(flat, begin[:-1], sizes, which)
        return ids, np.concatenate([[0], np.cumsum(np.bincount(row, sizes[which], len(texts)).astype(np.int64))])


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The pieces ``which`` of ``flat`` one after another."""
    n = sizes[which]
    return flat[np.repeat(starts[which] - np.cumsum(n) + n, n) + np.arange(n.sum())]


class Vocabulary:
    """A vocabulary to broadcast, with the encoder that each process makes of it.

    The encoder is kept from task to task and goes with the broadcast, so what it remembers takes no memory from later work.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks, self.pattern = ranks, pattern

    @cached_property
    def encoder(self) -> TextEncoder:
        return TextEncoder(BytePairTree(self.ranks), self.pattern)


def _spellings(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, and each id's start and length in them."""
    starts, sizes = np.zeros((2, max(ranks.values()) + 1), np.int64)
    ids, lengths = np.fromiter(ranks.values(), np.int64), np.fromiter(map(len, ranks), np.int64)
    starts[ids], sizes[ids] = np.cumsum(lengths) - lengths, lengths
    return np.frombuffer(b"".join(ranks), np.uint8), starts, sizes


def _keep(df: DataFrame, keep: list[str | Column], column: str, new: str) -> tuple[DataFrame, StructType]:
    rows = df.select(F.struct(*keep).alias("_keep"), df[column].alias("_in"))
    name, kind = new.split()
    return rows, rows.limit(0).select("_keep", F.lit(None).cast(kind).alias(name)).schema


def encode(df: DataFrame, ranks: dict[bytes, int], keep: list[str | Column], text: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The columns ``keep`` of every row with ``tokens``, the ids of its whole text (none for a null or empty one).

    The vocabulary is broadcast. Special tokens are ordinary text. Each task remembers a bounded number of parts.
    """
    rows, schema = _keep(df, keep, text, "tokens array<int>")
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(ranks, pattern))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder
        for part in slices(batches, "_in"):
            ids, starts = encoder.encode(part.column("_in"))
            tokens = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([part.column("_keep"), tokens], names=["_keep", "tokens"])

    return rows.mapInArrow(run, schema).select("_keep.*", "tokens")


def decode(df: DataFrame, ranks: dict[bytes, int], keep: list[str | Column], tokens: str = "tokens") -> DataFrame:
    """The columns ``keep`` of every row with ``decoded``, the bytes of its token ids (none for null)."""
    rows, schema = _keep(df, keep, tokens, "decoded binary")
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = _spellings(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lists = pc.fill_null(part.column("_in"), [])
                ids, cuts = lists.flatten().to_numpy(), lists.offsets.to_numpy().astype(np.int64)
                sizes = np.concatenate([[0], np.cumsum(spelled[2][ids])])
                ends = sizes[cuts - cuts[0]]
                data = gather(*spelled, ids)
                texts = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([part.column("_keep"), texts.cast(pa.binary())], names=["_keep", "decoded"])

    return rows.mapInArrow(run, schema).select("_keep.*", "decoded")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document the number of tokens, a digest of the ids and a digest of the bytes they decode to."""
    encoded = encode(docs, ranks, ["doc_id"])
    digests = [F.size("tokens").cast("long").alias("n_tokens"),
               F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256")]
    return decode(encoded, ranks, ["doc_id", *digests]).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token digests of every document; the vocabulary lies in ``tokenizers`` (default: ``TOKENIZER_DIR``)."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), ranks)

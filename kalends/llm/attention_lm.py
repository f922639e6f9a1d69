"""Scores texts with a small causal self-attention model over subword ids, backed by word counts of the corpus.

The attention model spells words: each subword is predicted from a window of those before it. Attention weights mix the
latent classes that the earlier subwords call for, and a class is a distribution over subwords, so a probability needs
no pass over the vocabulary. A word's probability joins its discounted share of the corpus, its spelling and its share of
the words before it in the text. Word counts, classes and attention weights are all learned from every training text.
"""

from __future__ import annotations

import copy
import os
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.llm.byte_bpe import read_ranks
from kalends.llm.textbatch import SpanHasher, flat_bytes, lower_ascii, slices, words
from kalends.session import shared_dir

#: Cuts words with one blank before each into pieces. Unlike the vocabulary's own pattern it never looks ahead, which is slow.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+| ?[^\S ]+"""
FREQUENT_WORDS = 1 << 17
FREQUENT_PAIRS = 1 << 18
PAIRS_PER_TASK = 1 << 20
#: Subwords of spelled words that a process keeps at most, besides those of the batch at hand.
KEPT_SUBWORDS = 1 << 20
#: Bytes of text that are fitted together.
FITTED_BYTES = 1 << 23
#: Numbers of a model-sized array that are added up at a time.
PIECE = 1 << 15
#: Tasks that add up the pieces of an array, so that none sends much to the driver at once.
SUMMING_TASKS = 64
WINDOW, STRIDE = 16, 12
#: How far back in a window each place lies from each other one, and whether it isn't a later one.
BACK = np.arange(WINDOW)[:, None] - np.arange(WINDOW)
EARLIER = (BACK >= 0).astype(np.float32)
#: Windows of one gradient step, and the steps that a small corpus is gone through again for.
STEP_WINDOWS, LEAST_STEPS = 512, 150
CLASSES, WIDTH = 64, 8
#: Taken off each count; share of spellings besides; share of words repeated from the same text.
DISCOUNT, SPELLED, REPEATED = 0.6, 0.3, 0.15
#: The word that ends every text.
END = np.int64(0)


class Subwords:
    """Subword ids of lower-case words; one more id stands for the start of a text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.start = max(ranks.values()) + 1
        self.heads = np.zeros(self.start + 1, bool)
        self.heads[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self._forget()

    @cached_property
    def encode(self) -> Callable[[str], list[int]]:
        """Subword ids of a text, made on first use: the driver needs none."""
        return tiktoken.Encoding("subwords", pat_str=WORD_PATTERN, mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary

    def _forget(self) -> None:
        """Known words by hash, in order, and where the ids of each begin and how many they are."""
        self.known, self.begin, self.size, self.ids = (np.zeros(0, np.int64) for _ in range(4))

    def spell(self, code: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Spellings of distinct words, given by their hashes in order and their places in ``data``.

        Returns ids, and where those of each word begin in them and how many they are. Each word has a blank before it.
        Words met before aren't encoded again.
        """
        if len(self.ids) > KEPT_SUBWORDS:
            self._forget()
        place = np.searchsorted(self.known, code)
        new = np.append(self.known, 0)[place] != code
        new |= place == len(self.known)
        if new.any():
            body = data.tobytes()
            words = b" ".join([body[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
            ids = np.array(self.encode(" " + words.decode("utf-8", "replace")), np.int64)
            begin = np.flatnonzero(self.heads[ids])
            at = place[new]
            self.known = np.insert(self.known, at, code[new])
            self.begin = np.insert(self.begin, at, begin + len(self.ids))
            self.size = np.insert(self.size, at, np.diff(begin, append=len(ids)))
            self.ids = np.concatenate([self.ids, ids])
            place = np.searchsorted(self.known, code)
        return self.ids, self.begin[place], self.size[place]


def distinct(code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct numbers in order, where each occurs first, and which of them stands at each place.

    They are told apart by hashing, so only the distinct ones are sorted.
    """
    coded = pa.array(code).dictionary_encode()
    which, own = coded.indices.to_numpy(), coded.dictionary.to_numpy()
    first, rank, order = np.empty(len(own), np.int64), np.empty(len(own), np.int64), np.argsort(own)
    first[which[::-1]] = np.arange(len(code) - 1, -1, -1)
    rank[order] = np.arange(len(own))
    return own[order], first[order], rank[which]


class WordStream:
    """The words of a batch of texts: hashes and rows of all, spellings of the distinct ones."""

    def __init__(self, column: pa.Array, subwords: Subwords | None = None):
        data, offsets = flat_bytes(column)
        data = lower_ascii(data)
        starts, ends, self.row = words(data, offsets)
        self.code, first, self.which = distinct(SpanHasher(data).spans(starts, ends).view(np.int64))
        if subwords is not None:
            self.ids, self.begin, self.size = subwords.spell(self.code, data, starts[first], ends[first])

    def share_so_far(self) -> np.ndarray:
        """For each word, what share of the words before it in its text equal it."""
        place, group = np.arange(len(self.row)), self.row * max(len(self.code), 1) + self.which
        bits = len(place).bit_length()
        ordered = np.sort(group << bits | place)
        order, new = ordered & ((1 << bits) - 1), np.diff(ordered >> bits, prepend=-1) != 0
        before = np.empty(len(place), np.int64)
        before[order] = place - np.maximum.accumulate(np.where(new, place, 0))
        return before / np.maximum(place - np.searchsorted(self.row, self.row), 1)

    def subword_stream(self, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, rows and word numbers of all subwords in order, with ``start`` (word -1) before each text."""
        sizes = self.size[self.which]
        word = np.repeat(np.arange(len(self.which)), sizes)
        at = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes - self.begin[self.which], sizes)
        ids, row = self.ids[at], self.row[word]
        new = np.flatnonzero(np.diff(row, prepend=-1))
        return np.insert(ids, new, start), np.insert(row, new, row[new]), np.insert(word, new, -1)


def subword_blocks(batches: Iterator[pa.RecordBatch], subwords: Subwords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and rows of the subwords of about ``FITTED_BYTES`` of text at a time.

    Words are looked up in smaller slices, whose arrays take many times the room of their text.
    """
    for block in slices(batches, "text", FITTED_BYTES):
        ids, rows, before = [], [], 0
        for part in slices(iter([block]), "text"):
            own, row, _ = WordStream(part.column("text"), subwords).subword_stream(subwords.start)
            ids.append(own.astype(np.int32))
            rows.append((row + before).astype(np.int32))
            before += part.num_rows
        yield np.concatenate(ids), np.concatenate(rows)


def pair_counts(ids: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring subwords of a text as one number, first * ``size`` + second, and how often each pair occurs."""
    near = row[1:] == row[:-1]
    return np.unique(ids[:-1][near] * size + ids[1:][near], return_counts=True)


def _windows(count: int) -> np.ndarray:
    """Places of overlapping windows; each but the first adds ``STRIDE`` places to the one before."""
    return np.arange(0, max(1, count - WINDOW + STRIDE), STRIDE)[:, None] + np.arange(WINDOW)


def turns_for(subwords: int, steps: int = LEAST_STEPS) -> int:
    """How often to go through so many subwords: once, or more often if that makes fewer than ``steps`` full steps."""
    return max(1, -(-steps * STEP_WINDOWS * WINDOW // max(subwords, steps * WINDOW)))


class AttentionModel:
    """One causal attention layer whose values are mixtures of latent subword classes."""

    def __init__(self, heads: np.ndarray):
        rng, size = np.random.default_rng(0), len(heads)
        self.heads = heads
        self.query = rng.normal(0, 0.1, (size, WIDTH)).astype(np.float32)
        self.key = rng.normal(0, 0.1, (size, WIDTH)).astype(np.float32)
        self.distance = -1.5 * np.arange(WINDOW, dtype=np.float32)
        self.calls = rng.dirichlet(np.ones(CLASSES), size).astype(np.float32)
        self.gives = rng.random((size, CLASSES)).astype(np.float32)
        self.ends = np.full(size, 0.5, np.float32)

    def _normalise(self) -> None:
        """Each class gives a distribution over subwords that start a word, and one over those that go on with it."""
        for side in (self.heads, ~self.heads):
            self.gives[side] = self.gives[side] / self.gives[side].sum(axis=0) * 0.999 + 0.001 / max(side.sum(), 1)

    def class_sums(self, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What pairs that occur ``n`` times add to each subword's classes, as caller and as given, and to its word ends.

        Sums over parts of the pairs add up to those over all of them.
        """
        size = len(self.heads)
        left, right = pairs // size, pairs % size
        calls, gives = np.ascontiguousarray(self.calls.T), np.ascontiguousarray(self.gives.T)
        chance = np.zeros(len(pairs), np.float32)
        for k in range(CLASSES):
            chance += calls[k][left] * gives[k][right]
        times, out = n / chance, np.empty((2 * CLASSES + 2, size), np.float32)
        for k in range(CLASSES):
            share = times * calls[k][left] * gives[k][right]
            out[k], out[CLASSES + k] = np.bincount(left, share, size), np.bincount(right, share, size)
        out[-2], out[-1] = np.bincount(left, n, size), np.bincount(left, n * self.heads[right], size)
        return out

    def set_classes(self, sums: np.ndarray) -> None:
        """Renew the classes from the :meth:`class_sums` of all pairs: one round of expectation-maximisation."""
        self.calls = np.ascontiguousarray(sums[:CLASSES].T) + np.float32(0.1)
        self.calls /= self.calls.sum(axis=1, keepdims=True)
        self.gives = np.ascontiguousarray(sums[CLASSES:-2].T)
        self.ends = (sums[-1] + np.float32(0.5)) / (sums[-2] + 1)
        self._normalise()

    def fit_classes(self, pairs: np.ndarray, n: np.ndarray, rounds: int = 25) -> None:
        """Fit the classes to pairs held in memory."""
        self._normalise()
        for _ in range(rounds if len(pairs) else 0):
            self.set_classes(self.class_sums(pairs, n))

    def fit_attention(self, ids: np.ndarray, row: np.ndarray, turns: int = 1) -> None:
        """Gradient steps for the attention over all windows of the texts, in random order, ``turns`` times."""
        rng, starts = np.random.default_rng(1), np.arange(0, len(ids), WINDOW)
        # Places after the end belong to no text, and no two of them to the same.
        ids, row = np.append(ids, np.zeros(WINDOW + 1, ids.dtype)), np.append(row, -1 - np.arange(WINDOW + 1))
        order = np.concatenate([rng.permutation(starts) for _ in range(turns)])
        for step, first in enumerate(range(0, len(order), STEP_WINDOWS)):
            at = order[first:first + STEP_WINDOWS, None] + np.arange(WINDOW)
            weight, total, gain, chance, good, query, key = self._attend(ids, row, at)
            pull = np.where(good, np.float32(40 / (step + 40)) / np.maximum(chance, np.float32(1e-9)) / total, np.float32(0))
            gain -= chance[:, :, None]
            gain *= weight
            gain *= pull[:, :, None]
            slope = np.concatenate([gain @ key, gain.transpose(0, 2, 1) @ query], axis=2).reshape(-1, 2 * WIDTH)
            # Each subword moves by the mean of the slopes at its places. Small number types sort faster.
            x = ids[at].ravel().astype(np.min_scalar_type(len(self.heads)))
            sort = np.argsort(x, kind="stable")
            own, first = np.unique(x[sort], return_index=True)
            mean = np.add.reduceat(slope.take(sort, axis=0), first) / np.diff(first, append=len(sort))[:, None]
            self.query[own] += mean[:, :WIDTH]
            self.key[own] += mean[:, WIDTH:]
            whole = gain.sum(axis=0) / len(at)
            self.distance += np.array([whole.trace(-back) for back in range(WINDOW)], np.float32)

    def fit(self, ids: np.ndarray, row: np.ndarray, rounds: int = 25, steps: int = LEAST_STEPS) -> None:
        """Fit classes and attention to texts held in memory, with at least so many gradient ``steps``."""
        self.fit_classes(*pair_counts(ids, row, len(self.heads)), rounds)
        self.fit_attention(ids, row, turns_for(len(ids), steps))

    def _attend(self, ids: np.ndarray, row: np.ndarray, at: np.ndarray, first: int = 0) -> tuple[np.ndarray, ...]:
        """What the places of each window from its ``first`` on make of those up to them.

        Returns attention weights and their sums, what each earlier place gives the next subword, its probability, and
        where there is one. The queries and keys of the places come last.
        """
        x, own, later = ids[at], row[at], at[:, first:]
        query, key = self.query.take(x[:, first:], axis=0), self.key.take(x, axis=0)
        weight = query @ np.ascontiguousarray(key.transpose(0, 2, 1))
        weight += self.distance[np.maximum(BACK[first:], 0)]
        np.exp(np.clip(weight, -30, 30, out=weight), out=weight)
        weight *= EARLIER[first:]
        mixed = np.flatnonzero(own[:, 0] != own[:, -1])
        weight[mixed] *= own[mixed, first:, None] == own[mixed][:, None, :]
        total = weight @ np.ones(WINDOW, np.float32)
        gain = self.gives.take(ids[later + 1], axis=0) @ self.calls.take(x, axis=0).transpose(0, 2, 1)
        chance = np.einsum("wij,wij->wi", weight, gain) / total
        return weight, total, gain, chance, row[later + 1] == own[:, first:], query, key

    def log_chances(self, ids: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The log10 probability of each subword after those before it in its text, 0 for the first of each text.

        Windows overlap and each subword is scored once, in the first window that holds it.
        """
        size = len(ids)
        out = np.zeros(size, np.float32)
        ids, row = np.append(ids, np.zeros(WINDOW + STRIDE, ids.dtype)), np.append(row, np.full(WINDOW + STRIDE, -1))
        places = _windows(size)
        for i, part in enumerate([places[:1], *np.array_split(places[1:], 1 + len(places) // 512)]):
            first = WINDOW - STRIDE if i else 0
            _, _, _, chance, good, *_ = self._attend(ids, row, part, first)
            new = good & (part[:, first:] + 1 < size)
            after = part[:, first:][new] + 1
            before, head = ids[after - 1], self.heads[ids[after]]
            out[after] = np.log10(chance[new]) + np.where(head, 0, np.log10(1 - self.ends[before]))
        last = np.flatnonzero((row[1:size + 1] != row[:size]) | self.heads[ids[1:size + 1]])
        started = last[ids[last] != len(self.heads) - 1]
        out[started] += np.log10(self.ends[ids[started]])
        return out


_subwords: list[tuple[dict[bytes, int], Subwords]] = []


def _own_subwords(ranks: dict[bytes, int]) -> Subwords:
    """The subwords of this process, kept from task to task while the vocabulary is the same object."""
    if not _subwords or _subwords[0][0] is not ranks:
        _subwords[:] = [(ranks, Subwords(ranks))]
    return _subwords[0][1]


def count_corpus(df: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """How often each word (by hash), the end of a text and each pair of neighbouring subwords occur in all texts.

    Returns ``pair`` (whether it is one of subwords), ``word`` and ``n``.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = _own_subwords(shared.value)
        for part in slices(batches, "text", 1 << 21):
            stream = WordStream(part.column("text"), subwords)
            yield pa.RecordBatch.from_pydict({"pair": np.zeros(len(stream.code) + 1, bool), "word": np.append(stream.code, END),
                                              "n": np.append(np.bincount(stream.which, minlength=len(stream.code)), part.num_rows)})
            pairs, n = pair_counts(*stream.subword_stream(subwords.start)[:2], len(subwords.heads))
            yield pa.RecordBatch.from_pydict({"pair": np.ones(len(pairs), bool), "word": pairs.astype(np.int64), "n": n})

    return df.select(df[text].alias("text")).mapInArrow(count, "pair boolean, word long, n long").groupBy("pair", "word").agg(
        F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``counts`` from some count on, in order, with their counts: at most ``limit``, and all if there are no more.

    The bound comes from a histogram of the counts, so no task sorts them and nothing else reaches the driver.
    """
    step = F.floor(F.log2("n") * 16)
    left, lowest = limit, None
    for row in sorted(counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).collect(), reverse=True):
        left -= row.words
        if left < 0:
            break
        lowest = row.step
    often = counts.where(step >= F.lit(lowest)).select("word", "n").toArrow().sort_by("word")
    return often["word"].to_numpy().astype(np.int64), often["n"].to_numpy().astype(np.int64)


def add_up(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum of the arrays that ``work`` makes of each partition, added up piece by piece (empty without partitions)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = work(batches).astype(np.float32)
        for at in range(-(-len(array) // PIECE)):
            piece = array[at * PIECE:(at + 1) * PIECE].tobytes()
            yield pa.RecordBatch.from_pydict({"at": pa.array([at]), "piece": pa.array([piece], pa.binary())})

    pieces = df.mapInArrow(cut, "at long, piece binary").rdd.map(lambda r: (r.at, np.frombuffer(r.piece, np.float32)))
    sums = dict(pieces.reduceByKey(np.add, SUMMING_TASKS).collect())
    return np.concatenate([np.zeros(0, np.float32), *(sums[at] for at in sorted(sums))])


def fit_classes(model: AttentionModel, pairs: DataFrame, rounds: int = 5) -> None:
    """Fit the classes to all ``pairs``; the frequent ones, held in memory, only give the start for the last ``rounds``."""
    model.fit_classes(*most_frequent(pairs, FREQUENT_PAIRS))
    tasks = 4 + pairs.count() // PAIRS_PER_TASK
    for _ in range(rounds):
        shared = pairs.sparkSession.sparkContext.broadcast(model)

        def sums(batches: Iterator[pa.RecordBatch], shared=shared) -> np.ndarray:
            parts = [(b.column("word").to_numpy(), b.column("n").to_numpy()) for b in batches] or [(np.zeros(0, np.int64),) * 2]
            return shared.value.class_sums(*map(np.concatenate, zip(*parts, strict=True))).ravel()

        total = add_up(pairs.select("word", "n").coalesce(tasks), sums)
        if np.any(total):
            model.set_classes(total.reshape(2 * CLASSES + 2, -1))
        shared.destroy()


def fit_attention(model: AttentionModel, df: DataFrame, ranks: dict[bytes, int], turns: int, text: str = "text") -> None:
    """Fit the attention to all texts: each task goes through its own, and the weights are averaged by how often each was used."""
    shared = df.sparkSession.sparkContext.broadcast((ranks, model))
    size = len(model.heads)

    def weights(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        ranks, start = shared.value
        subwords, own, used = _own_subwords(ranks), copy.deepcopy(start), np.zeros(size)
        for ids, row in subword_blocks(batches, subwords):
            if len(ids):
                own.fit_attention(ids, row, turns)
                used += np.bincount(ids, minlength=size)
        return np.concatenate([(np.hstack([own.query, own.key, np.ones((size, 1))]) * used[:, None]).ravel(),
                               np.append(own.distance, 1) * used.sum()])

    total = add_up(df.select(df[text].alias("text")), weights)
    if np.any(total):
        table, distance = total[:-WINDOW - 1].reshape(size, -1), total[-WINDOW - 1:]
        seen = table[:, -1] > 0
        mean = table[seen, :-1] / table[seen, -1:]
        model.query[seen], model.key[seen] = mean[:, :WIDTH], mean[:, WIDTH:]
        model.distance = distance[:-1] / distance[-1]
    shared.destroy()


def fit_model(df: DataFrame, ranks: dict[bytes, int], subwords: Subwords, pairs: DataFrame, text: str = "text") -> AttentionModel:
    """Fit the model to all texts of ``df``, whose neighbouring subwords are counted in ``pairs``."""
    model = AttentionModel(subwords.heads)
    fit_classes(model, pairs)
    fit_attention(model, df, ranks, turns_for(pairs.agg(F.sum("n")).first()[0] or 0), text)
    return model


def score_texts(df: DataFrame, training: DataFrame, ranks: dict[bytes, int], keep: list[str | Column],
                text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row and log10 probabilities of its whole text, learned from ``training``.

    Tokens are words, runs of anything but ASCII white space with A-Z in lower case, and one end for each text. Adds
    ``n_tokens``, ``n_known`` (those that training has), ``train_tokens``, ``base_score`` (by add-one word counts) and
    ``score`` (by the model). Null and empty texts are an end alone. Frequent words, a fixed number, are broadcast with
    their counts and summed up on the spot; the others are joined with theirs.
    """
    spark = df.sparkSession
    shared_dir(spark)
    subwords = Subwords(ranks)
    corpus = count_corpus(training, ranks, text).where("n > 0").checkpoint()
    counts = corpus.where("not pair").drop("pair")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = counts.where(F.col("word") == int(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    model = fit_model(training, ranks, subwords, corpus.where("pair"), text)
    shared = spark.sparkContext.broadcast((ranks, model, *most_frequent(counts, FREQUENT_WORDS)))
    spelled = 1 - (1 - SPELLED) * (1 - DISCOUNT * distinct / total) if total else 1.0

    by_count = (1 - REPEATED) * (1 - SPELLED) / max(total, 1)

    rows = df.select(F.struct(*keep).alias("_keep"), df[text].alias("_text"))
    schema = rows.select("_keep").limit(0).selectExpr(
        "_keep", "0L as n_tokens", "0L as n_known", "0D as base", "0D as score",
        "cast(null as array<bigint>) as words", "cast(null as array<float>) as chances").schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, model, known, known_n = shared.value
        subwords = _own_subwords(ranks)
        for part in slices(batches, "_text"):
            stream, size = WordStream(part.column("_text"), subwords), part.num_rows
            ids, row, word = stream.subword_stream(subwords.start)
            spelling = np.bincount(word + 1, model.log_chances(ids, row), len(stream.which) + 1)[1:] if len(ids) else np.zeros(0)
            own = (1 - REPEATED) * spelled * 10.0**spelling + REPEATED * stream.share_so_far()
            at = np.minimum(np.searchsorted(known, stream.code), max(len(known) - 1, 0))
            hit = known[at] == stream.code if len(known) else np.zeros(len(stream.code), bool)
            near = hit[stream.which]
            n = known_n[at[stream.which[near]]] if len(known) else np.zeros(0, np.int64)
            row = stream.row[near]
            rare = np.concatenate([[0], np.cumsum(np.bincount(stream.row[~near], minlength=size))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("_keep"), pa.array(np.bincount(stream.row, minlength=size) + 1),
                pa.array(np.bincount(row, minlength=size) + int(ends > 0)),
                pa.array(np.bincount(row, np.log10(n + 1), size) + np.log10(ends + 1)),
                pa.array(np.bincount(row, np.log10(by_count * (n - DISCOUNT) + own[near]), size)
                         + np.log10(by_count * (ends - DISCOUNT) if ends else 1e-9)),
                pa.ListArray.from_arrays(pa.array(rare), pa.array(stream.code[stream.which[~near]])),
                pa.ListArray.from_arrays(pa.array(rare), pa.array(np.log10(np.maximum(own[~near], 1e-300)).astype(np.float32)))],
                names=["_keep", "n_tokens", "n_known", "base", "score", "words", "chances"])

    scored = rows.mapInArrow(score, schema).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    shared.destroy()
    rare = scored.select("_row", F.explode(F.arrays_zip("words", "chances")).alias("w")).select(
        "_row", F.col("w.words").alias("word"), F.col("w.chances").alias("chance"))
    n = F.coalesce("n", F.lit(0))
    joined = rare.join(counts, "word", "left").select(
        "_row", (n > 0).cast("long").alias("known"), F.log10(n + 1).alias("base"),
        F.log10(F.when(n > 0, by_count * (n - DISCOUNT)).otherwise(0.0) + F.pow(F.lit(10.0), "chance")).alias("score"))
    sums = joined.groupBy("_row").agg(*(F.sum(c).alias(f"_{c}") for c in ("known", "base", "score")))
    norm = float(np.log10(total + distinct + 1))
    return scored.join(sums, "_row", "left").select(
        "_keep.*", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("_base", F.lit(0.0)) - norm * F.col("n_tokens")).alias("base_score"),
        (F.col("score") + F.coalesce("_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Scores of every document, learned from six sevenths of them; subwords lie in ``tokenizers`` (``TOKENIZER_DIR``)."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(7)) == 2
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, docs.where(~F.col("held_out")), ranks, ["doc_id", "held_out"])

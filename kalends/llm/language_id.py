"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.llm.textbatch import flat_bytes, slices

BUCKET_BITS = 16
MAX_TRAINING_ROWS = 40_000
UNDETERMINED = "und"


@functools.cache
def _folded_letters() -> np.ndarray:
    """For every code point its lower-case letter, or 32 (a blank) where it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            table[code] = ord(low) if len(low := c.lower()) == 1 else code
    return table


def ngram_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed 1- to 3-grams of letters with a blank for everything else.

    Returns an array of shape (3, characters) with the buckets of the n-grams that end at each character, the position
    of each row's first character (one more entry for the end) and whether a row has a letter. N-grams stay inside rows.
    """
    data, offsets = flat_bytes(column)
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    starts = heads[offsets]
    letters = _folded_letters()[chars]
    before, earlier = np.roll(letters, 1), np.roll(letters, 2)
    first = starts[:-1][starts[:-1] < starts[1:]]
    before[first] = 32
    earlier[first] = 32
    second = first + 1
    earlier[second[second < len(letters)]] = 32
    out = np.empty((3, len(letters)), np.int32)
    code = letters * np.uint32(0x9E3779B1)
    for i, more in enumerate((0, before * np.uint32(0x85EBCA77) + np.uint32(1), earlier * np.uint32(0xC2B2AE3D) + np.uint32(2))):
        code = code + more
        out[i] = ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BUCKET_BITS)
    seen = np.concatenate([[0], np.cumsum(letters != 32)])
    return out, starts, seen[starts[1:]] > seen[starts[:-1]]


def train(df: DataFrame, text: str = "text", label: str = "lang",
          max_rows: int = MAX_TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Learn log-probabilities of buckets by language from the rows of ``df`` with a label.

    Of more than ``max_rows`` labelled rows a share of about that many is used, chosen by a hash of the row. Returns the
    languages in order and a matrix of one column each: a row per bucket, then one with the log prior. Its size is the
    number of languages times 2**16.
    """
    rows = df.where(df[label].isNotNull()).select(df[text].alias("text"), df[label].alias("lang"))
    share = max_rows / max(1, rows.count())
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("text", "lang"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in slices(batches, "text"):
            grams, starts, _ = ngram_buckets(part.column("text"))
            langs = part.column("lang").to_numpy(zero_copy_only=False)
            for lang in set(langs):
                own = np.repeat(langs == lang, np.diff(starts))
                total = totals.setdefault(lang, np.zeros((1 << BUCKET_BITS) + 1, np.int64))
                total[:-1] += np.bincount(grams[:, own].ravel(), minlength=1 << BUCKET_BITS)
                total[-1] += int((langs == lang).sum())
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "bucket": at.astype(np.int32), "n": total[at]})

    counts = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    langs = sorted(table["lang"].unique())
    matrix = np.zeros(((1 << BUCKET_BITS) + 1, len(langs)))
    matrix[table["bucket"], np.searchsorted(langs, table["lang"])] = table["n"]
    grams, prior = matrix[:-1] + 0.5, matrix[-1]
    return langs, np.vstack([np.log(grams / grams.sum(axis=0)), np.log(prior / max(prior.sum(), 1))]).astype(np.float32)


def predict(df: DataFrame, model: tuple[list[str], np.ndarray], keep: list[str | Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, with ``lang_pred`` and ``score``, the posterior probability of that language.

    A text that is null or has no letter, or any text under a model that learned no language, gives ``und`` and 0. Ties
    go to the first language in order.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    rows = df.select(F.struct(*keep).alias("_keep"), df[text].alias("_text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, matrix = shared.value
        names = np.array([*langs, UNDETERMINED], object)
        for part in slices(batches, "_text"):
            grams, starts, known = ngram_buckets(part.column("_text"))
            best, sure = np.full(part.num_rows, len(langs)), np.zeros(part.num_rows)
            full = np.flatnonzero(known)
            if langs and len(full):
                logs = np.empty((len(full), len(langs)))
                filled = starts[:-1][starts[:-1] < starts[1:]]
                rows_filled = np.flatnonzero(np.diff(starts))
                for k in range(len(langs)):
                    column = np.ascontiguousarray(matrix[:-1, k])
                    sums = sum(np.add.reduceat(column[g], filled, dtype=np.float64) for g in grams)
                    logs[:, k] = sums[np.searchsorted(rows_filled, full)] + matrix[-1, k]
                odds = np.exp(logs - logs.max(axis=1, keepdims=True))
                best[full] = odds.argmax(axis=1)
                sure[full] = odds.max(axis=1) / odds.sum(axis=1)
            yield pa.RecordBatch.from_arrays([part.column("_keep"), pa.array(names[best], pa.string()), pa.array(sure)],
                                             names=["_keep", "lang_pred", "score"])

    schema = rows.drop("_text").limit(0).selectExpr("*", "cast(null as string) as lang_pred", "cast(null as double) as score").schema
    return rows.mapInArrow(score, schema).select("_keep.*", "lang_pred", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(4)) == 2
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", held_out.alias("held_out"))
    return predict(docs, train(docs.where(~F.col("held_out"))), ["doc_id", "held_out"])

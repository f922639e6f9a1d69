"""Prepares a corpus for training: filter, deduplicate, decontaminate and tokenise its documents.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir) and returns a table; all but the last return the
columns of the documents. ``run`` writes what a stage returns as Parquet and reads it again for the next, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.llm import byte_bpe, decontamination, near_dedup, quality_rules, repeated_text
from kalends.session import work_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    return near_dedup.drop_near_duplicates(docs, "doc_id")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat within or across documents, all but their first copy; ``n_chars`` follows the text.

    Documents with nothing left go. A character that a cut splits goes too. Null texts stay as they are.
    """
    cut = repeated_text.cut_repeats(docs, [F.struct("*").alias("doc")], length=repeated_text.PASSAGE_BYTES, keep_first=True)
    text = F.when(F.size("removed") == 0, F.col("doc.text")).otherwise(
        F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit("")))
    left = cut.select("doc", text.alias("left")).where("left is null or trim(left) != ''")
    changed = {"text": F.col("left"), "n_chars": F.char_length("left").cast("long")}
    return left.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks, ["doc_id", "lang", "source"])


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = work_path(spark, "corpus", uuid.uuid4().hex)
    for i, (_, stage) in enumerate(STAGES):
        path = f"{out}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Quality filtering by weak supervision.

Simple rules vote good or bad on a text, or abstain. Expectation-maximisation estimates from all votes how accurate each
rule is, without any labels. A text is kept if its posterior probability of being good is
at least one half, so no single rule can reject it. Everything runs as built-in column functions; only the counts of
distinct vote patterns, at most 3 to the number of rules, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.session import shared_dir

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])[^\x00-\x26\x28-\x2C\x2E\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++[.,;:?]?(?![^\x20\x09-\x0D])"
MIN_WORDS = 50
MAX_ROUNDS = 100

#: (measure, votes good if at most, votes bad if more than); otherwise, or without a limit, the rule abstains.
RULES = [
    ("symbols_per_word", None, 0.2),
    ("repeated_line_share", None, 0.3),
    ("repeated_word_share", None, 0.4),
    ("shouting_share", None, 0.3),
    ("odd_word_share", 0.15, 0.4),
]


def text_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol, line and repetition counts of the whole text.

    Words are runs of anything but ASCII white space. ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words`` (words inside
    three-word windows that occur twice or more), ``n_shouted`` (pairs of capitals or exclamation marks) and
    ``n_plain_words`` (those of letters, digits, apostrophes and hyphens with one closing mark at most). A null or blank text has none of these.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = df.withColumns({
        "_words": F.filter(F.split(body, BLANKS), lambda w: w != ""),
        "_lines": F.filter(F.split(body, "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\x0c\r", "    ")) != ""),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_plain_words": F.regexp_count(body, F.lit(PLAIN_WORD)).cast("long"),
        "n_shouted": F.regexp_count(body, F.lit(r"[!\p{Lu}]{2}")).cast("long"),
    })
    windows = F.when(F.size("_words") > 2, F.zip_with(
        F.expr("slice(_words, 1, size(_words) - 2)"),
        F.zip_with(F.expr("slice(_words, 2, size(_words) - 2)"), F.expr("slice(_words, 3, size(_words) - 2)"),
                   lambda b, c: F.xxhash64(b, c)),
        lambda a, rest: F.xxhash64(a, rest))).otherwise(F.array().cast("array<long>"))
    counted = split.select(
        *[c for c in split.columns if c not in ("_words", "_lines")],
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_windows"))
    # Equal windows stand side by side once sorted; each of them covers three words from its place on.
    placed = counted.withColumn("_placed", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = placed.withColumn("_places", F.expr("""sort_array(transform(
        filter(_placed, (x, k) -> get(_placed, k - 1).h = x.h or get(_placed, k + 1).h = x.h), x -> x.i))"""))
    covered = F.expr("""3 + aggregate(zip_with(slice(_places, 1, size(_places) - 1), slice(_places, 2, size(_places) - 1),
        (a, b) -> least(3, b - a)), 0, (total, step) -> total + step)""")
    return twice.withColumn("n_repeat_words", F.when(F.size("_places") > 0, covered).otherwise(0).cast("long")).drop(
        "_windows", "_placed", "_places")


def rule_votes() -> Column:
    """The votes of all rules on a measured text as an array: 1 good, 0 bad, -1 abstains."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    measures = {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
        "shouting_share": 2 * F.col("n_shouted") / F.greatest(F.col("word_chars"), F.lit(1)),
        "odd_word_share": 1 - F.col("n_plain_words") / words,
    }
    return F.array(*[F.when(measures[name] <= F.lit(good), 1).when(measures[name] > bad, 0).otherwise(-1)
                     for name, good, bad in RULES])


def fit_rules(patterns: list[tuple[tuple[int, ...], int]]) -> list[float]:
    """Estimate each rule's accuracy, the share of its votes that are right, from counts of vote patterns.

    Both classes are held for equally likely beforehand. So a rule that votes alone keeps the accuracy it starts with, and
    agreement or conflict with other rules raises or lowers it. It stays above one half: a rule is never read backwards.
    """
    accuracy = [0.8] * len(RULES)
    for _ in range(MAX_ROUNDS):
        right, cast = [0.8] * len(RULES), [1.0] * len(RULES)
        for votes, n in patterns:
            p = 1 / (1 + math.exp(-sum(_evidence(v, a) for v, a in zip(votes, accuracy, strict=True))))
            for i, vote in enumerate(votes):
                if vote >= 0:
                    right[i] += n * (p if vote else 1 - p)
                    cast[i] += n
        new = [min(max(a / b, 0.55), 0.99) for a, b in zip(right, cast, strict=True)]
        moved = max(abs(a - b) for a, b in zip(new, accuracy, strict=True))
        accuracy = new
        if moved < 1e-6:
            break
    return accuracy


def _evidence(vote: int, accuracy: float) -> float:
    """Log odds for a good text that a vote adds; none if the rule abstains."""
    return {1: 1, 0: -1}.get(vote, 0) * math.log(accuracy / (1 - accuracy))


def quality(measured: DataFrame) -> Column:
    """The posterior probability that a text is good, for measures like those of ``measured``, whose votes it learns from."""
    counts = measured.groupBy(rule_votes().alias("votes")).count().collect()
    odds, votes = F.lit(0.0), rule_votes()
    for i, accuracy in enumerate(fit_rules(sorted((tuple(row[0]), row[1]) for row in counts))):
        odds += F.when(votes[i] == 1, _evidence(1, accuracy)).when(votes[i] == 0, _evidence(0, accuracy)).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def base_failed() -> Column:
    """Whether a measured text is too short or mostly repetition, whatever the rules say."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_quality(df: DataFrame, keep: list[str | Column], text: str = "text") -> DataFrame:
    """The columns ``keep``, the measures of :func:`text_measures`, ``base_failed``, ``quality`` and ``kept`` of every row.

    A null or empty text has no words and fails. The measures are checkpointed, so the texts are read once.
    """
    shared_dir(df.sparkSession)
    rows = df.select(F.struct(*keep).alias("_keep"), df[text].alias("_text"))
    measured = text_measures(rows, "_text").drop("_text").checkpoint()
    judged = measured.withColumns({"base_failed": base_failed(), "quality": quality(measured)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).select(
        "_keep.*", *judged.columns[1:], "kept")


def keep_good(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes, with the columns of ``df``. The texts are read twice, once to fit the rules."""
    rows = text_measures(df.select(F.struct("*").alias("_row"), df[text].alias("_text")), "_text")
    # A column that isn't deterministic keeps the filter above the measures, else each use would compute them anew.
    rows = rows.withColumn("_once", F.monotonically_increasing_id()).where("_once >= 0")
    return rows.where(~base_failed() & (quality(rows) >= 0.5)).select("_row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")

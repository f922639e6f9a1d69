"""Applying a long list of calendar builds by arithmetic on date ranges.

After a build, every level holds exactly the periods that the build's range touches. Periods of a level are numbered in
time order, so a build is a run of numbers per level, and what it inserts, keeps and deletes follows from the overlap with
the run before. No day of any build but the last is generated, except where two builds overlap and may name holidays
differently. Only the first build meets rows that were published, and perhaps edited, before; it is merged row by row.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kalends.functions.dates import idiv
from kalends.functions.holidays import holiday_text
from kalends.operators.hierarchy import level_ids
from kalends.operators.spine import spread_days
from kalends.operators.sync import apply_runs, built_levels, keyed_rows, preview
from kalends.session import shared_dir
from kalends.sources.tables import LEVELS

#: The calendar repeats after 400 years; the year 2000 starts such a cycle.
CYCLE_MONTHS = 4800


def _sunday_firsts(d: Column) -> Column:
    """Number of months up to that of ``d`` that begin on a Sunday."""
    months = [dt.date(2000 + m // 12, m % 12 + 1, 1) for m in range(CYCLE_MONTHS)]
    counts = list(accumulate(int(first.isoweekday() == 7) for first in months))
    table = F.split(F.lit(",".join(map(str, counts))), ",").cast("array<int>")
    month = F.year(d) * 12 + F.month(d) - 1
    return idiv(month, CYCLE_MONTHS) * counts[-1] + F.element_at(table, F.pmod(month, F.lit(CYCLE_MONTHS)) + 1)


def period_numbers(d: Column) -> dict[str, Column]:
    """Per level, a number of the period that ``d`` lies in; consecutive periods have consecutive numbers."""
    months = F.year(d) * 12 + F.month(d)
    return {
        "year": F.year(d),
        "half": idiv(months - 1, 6),
        "quarter": idiv(months - 1, 3),
        "month": months,
        # A week row begins on each Sunday and on each first of a month.
        "week": idiv(F.unix_date(d) + 4, 7) + months - _sunday_firsts(d),
        "day": F.unix_date(d),
    }


def _spans(runs: DataFrame) -> DataFrame:
    """``seq, now, level, first, last``: the numbers of the periods each run touches."""
    first, last = period_numbers(F.col("start_date")), period_numbers(F.col("last_date"))
    levels = [F.struct(F.lit(lv).alias("level"), first[lv].alias("first"), last[lv].alias("last")) for lv in LEVELS]
    return runs.select("seq", "now", F.inline(F.array(*levels)))


def _before(df: DataFrame, names: list[str], keys: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Add ``names`` of the run before, prefixed with ``old_``."""
    others = [k for k in keys if k != "seq"]
    side = df.select((F.col("seq") + 1).alias("seq"), *others, *[F.col(n).alias(f"old_{n}") for n in names])
    return df.join(side, list(keys), "left")


def _renamed_days(runs: DataFrame) -> DataFrame:
    """``seq, level, updated``: days that a run keeps from the run before but gives another holiday name."""
    pairs = _before(runs.select("seq", "start_date", "last_date", "country"), ["start_date", "last_date", "country"])
    pairs = pairs.withColumns({"_lo": F.greatest("start_date", "old_start_date"), "_hi": F.least("last_date", "old_last_date")})
    same = (F.col("country") == F.col("old_country")) & (F.col("start_date") == F.col("old_start_date")) & (
        F.col("last_date") == F.col("old_last_date"))
    days = spread_days(pairs.where((F.col("_lo") <= F.col("_hi")) & ~same), "_lo", "_hi")
    names = [holiday_text(F.col("date"), F.col(f"{old}country"), bounds=(F.col(f"{old}start_date"), F.col(f"{old}last_date")))
             for old in ("", "old_")]
    days = days.select("seq", names[0].alias("_new"), names[1].alias("_old"))
    return days.where("NOT (_new <=> _old)").groupBy("seq").agg(F.count("*").alias("updated")).withColumn("level", F.lit("day"))


def build_log(published: DataFrame, runs: DataFrame, marks: dict[str, int] | None = None) -> DataFrame:
    """What each run of ``runs`` changes in each level, and which keys it hands out.

    Arguments are those of :func:`apply_runs`. ``first_key`` and ``last_key`` are null where nothing was inserted.
    """
    spark = published.sparkSession
    shared_dir(spark)
    spans = _before(_spans(runs), ["first", "last"], ("seq", "level")).where("seq > 1")
    size, old_size = F.expr("last - first + 1"), F.expr("old_last - old_first + 1")
    common = F.greatest(F.least("last", "old_last") - F.greatest("first", "old_first") + 1, F.lit(0))
    later = spans.join(_renamed_days(runs), ["seq", "level"], "left").select(
        "seq", "level", (size - common).alias("inserted"), F.coalesce("updated", F.lit(0)).alias("updated"),
        (old_size - common).alias("deleted"), (common - F.coalesce("updated", F.lit(0))).alias("unchanged"))
    # The merge reads these rows several times.
    first = built_levels(runs.where("seq = 1")).checkpoint()
    actions = preview(published, first).groupBy("level").agg(
        *[F.count_if(F.col("action") == a).alias(n) for a, n in
          (("insert", "inserted"), ("update", "updated"), ("delete", "deleted"), ("unchanged", "unchanged"))])
    log = later.unionByName(actions.withColumn("seq", F.lit(1)))
    used = published.groupBy("level").agg(F.max("key").alias("_top"))
    start = spark.createDataFrame([(lv, (marks or {}).get(lv, 0)) for lv in LEVELS], "level STRING, _mark LONG").join(
        used, "level", "left").select("level", F.greatest("_top", "_mark").alias("_start"))
    upto = Window.partitionBy("level").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    log = log.join(F.broadcast(start), "level").withColumn("high_water", F.col("_start") + F.sum("inserted").over(upto))
    some = F.col("inserted") > 0
    return log.select("seq", "level", *[F.col(c).cast("long").alias(c) for c in ("inserted", "updated", "deleted", "unchanged")],
                      F.when(some, F.col("high_water") - F.col("inserted") + 1).cast("long").alias("first_key"),
                      F.when(some, F.col("high_water")).cast("long").alias("last_key"),
                      F.col("high_water").cast("long").alias("high_water"))


def replay_runs(published: DataFrame, runs: DataFrame, marks: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """The unified levels after all runs, and the :func:`build_log`; the same levels as :func:`apply_runs` gives."""
    shared_dir(published.sparkSession)
    log = build_log(published, runs, marks).checkpoint()
    first = apply_runs(published, runs.where("seq = 1"), marks)[0]
    count = log.agg(F.max("seq")).first()[0]
    if count == 1:
        return first.checkpoint(), log
    # Periods that every run from this one to the last touches. These ranges only grow from run to run, and a period got
    # its key in the first run whose range holds it.
    onwards = Window.partitionBy("level").orderBy("seq").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    spans = _before(_spans(runs), ["first", "last"], ("seq", "level")).withColumns(
        {"lo": F.max("first").over(onwards), "hi": F.min("last").over(onwards)})
    spans = _before(spans, ["lo", "hi"], ("seq", "level"))
    none_before = F.coalesce(F.col("old_lo") > F.col("old_hi"), F.lit(True))
    left = F.struct(F.col("lo").alias("a"), F.when(none_before, F.col("hi")).otherwise(F.col("old_lo") - 1).alias("b"))
    right = F.struct(F.when(none_before, F.col("hi") + 1).otherwise(F.col("old_hi") + 1).alias("a"), F.col("hi").alias("b"))
    pieces = spans.where("lo <= hi").select("*", F.inline(F.array(left, right))).where("a <= b")
    periods = pieces.select("*", F.explode(F.sequence("a", "b")).alias("number"))
    apart = F.expr("old_last < first OR old_first > last OR number < old_first")
    place = F.when(apart, F.expr("number - first + 1")).otherwise(
        F.greatest(F.expr("old_first - first"), F.lit(0)) + F.expr("number - old_last"))
    periods = periods.join(log.select("seq", "level", "first_key"), ["seq", "level"]).select(
        "level", "number", "seq", "now", (F.col("first_key") + place - 1).alias("_new_key"))

    last = runs.where(F.col("seq") == count)
    dates = last.select(F.explode(F.sequence("start_date", "last_date")).alias("date"))
    numbers = F.create_map(*[x for lv, n in period_numbers(F.col("date")).items() for x in (F.lit(lv), n.cast("int"))])
    ids = dates.select(numbers.alias("_n"), F.inline(level_ids(F.col("date")))).select(
        "level", "id", F.col("_n")[F.col("level")].alias("number")).distinct()
    kept = first.select("level", "id", F.col("key").alias("_old_key"), F.col("modified_timestamp").alias("_old_stamp"))
    is_old = F.col("seq") == 1
    keyed = ids.join(periods, ["level", "number"]).join(kept, ["level", "id"], "left").select(
        "level", "id", F.when(is_old, F.col("_old_key")).otherwise(F.col("_new_key")).cast("long").alias("key"),
        F.when(is_old, F.col("_old_stamp")).otherwise(F.col("now")).alias("modified_timestamp")).checkpoint()
    return keyed_rows(built_levels(last), keyed).checkpoint(), log

"""Holiday tables: one row per country and date a rule falls on.

A holiday table has the columns ``(country, date, holiday_text, is_holiday,
priority)``. It is built from a table of years by expanding every rule with a
generator (``inline`` over an array of structs), so no join or cross product is
needed. Its size is bounded by years times rules, a few hundred thousand rows
at most for the whole Gregorian range, which keeps it safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kalends.functions.easter import easter_sunday
from kalends.functions.holidays import BUILTIN_RULES, HolidayRule, rule_date

HOLIDAY_COLUMNS = ["country", "date", "holiday_text", "is_holiday", "priority"]


def rule_rows(years: DataFrame, rules: tuple[HolidayRule, ...] = BUILTIN_RULES,
              year_col: str = "year", keep=None) -> DataFrame:
    """One row per year and rule with the date the rule gives that year.

    Columns: ``year, country, date, holiday_text, is_holiday, priority, rule_pos``
    (``rule_pos`` is the rule's 1-based position, which breaks priority ties).
    Rules that give no date in a year give no row. ``keep`` filters rules.
    """
    y = F.col(year_col).cast("int")
    structs = []
    for pos, r in enumerate(rules, start=1):
        if keep is not None and not keep(r):
            continue
        structs.append(F.struct(
            F.lit(r.country).alias("country"), rule_date(r, y, rules).alias("date"),
            F.lit(r.holiday_text).alias("holiday_text"), F.lit(r.is_holiday).alias("is_holiday"),
            F.lit(r.priority).alias("priority"), F.lit(pos).alias("rule_pos")))
    out = years.select(y.alias("year"), F.inline(F.array(*structs)))
    return out.where(F.col("date").isNotNull())


def overlay_winners(rows: DataFrame, key: tuple[str, ...] = ("country", "date")) -> DataFrame:
    """Keep one row per ``key``: the highest priority, ties to the lowest ``rule_pos``."""
    rank = F.struct(F.col("priority"), (-F.col("rule_pos")).alias("neg_pos"))
    cols = [c for c in rows.columns if c not in key]
    best = F.max_by(F.struct(*cols), rank)
    return rows.groupBy(*key).agg(best.alias("_w")).select(*key, "_w.*")


def holiday_table(years: DataFrame, rules: tuple[HolidayRule, ...] = BUILTIN_RULES,
                  countries: tuple[str, ...] | None = None, keep=None) -> DataFrame:
    """Winning holiday per country and date over the given years."""
    def wanted(r: HolidayRule) -> bool:
        return (countries is None or r.country in countries) and (keep is None or keep(r))
    rows = rule_rows(years, rules, keep=wanted)
    return overlay_winners(rows).select(*HOLIDAY_COLUMNS)


def fixed_holidays(years: DataFrame, rules: tuple[HolidayRule, ...] = BUILTIN_RULES) -> DataFrame:
    """Fixed-date holidays of every country for the given years."""
    return rule_rows(years, rules, keep=lambda r: r.kind == "fixed").select(*HOLIDAY_COLUMNS)


def floating_holidays(years: DataFrame, rules: tuple[HolidayRule, ...] = BUILTIN_RULES) -> DataFrame:
    """Holidays on the nth or last weekday of a month, for the given years."""
    return rule_rows(years, rules, keep=lambda r: r.kind == "floating").select(*HOLIDAY_COLUMNS)


def offset_observances(years: DataFrame, rules: tuple[HolidayRule, ...] = BUILTIN_RULES) -> DataFrame:
    """Days derived from another rule of the same year (the US Black Friday)."""
    return rule_rows(years, rules, keep=lambda r: r.kind == "offset").select(*HOLIDAY_COLUMNS)


def easter_holidays(years: DataFrame, year_col: str = "year") -> DataFrame:
    """Good Friday, Easter Sunday and Easter Monday of every distinct year."""
    y = F.col(year_col).cast("int")
    distinct = years.select(y.alias("year")).where(F.col("year").isNotNull()).distinct()
    e = easter_sunday(F.col("year"))
    days = F.array(
        F.struct(F.lit("Good Friday").alias("holiday_name"), F.date_sub(e, 2).alias("date")),
        F.struct(F.lit("Easter Sunday").alias("holiday_name"), e.alias("date")),
        F.struct(F.lit("Easter Monday").alias("holiday_name"), F.date_add(e, 1).alias("date")))
    return distinct.select("year", F.inline(days))


def overlay_holidays(days: DataFrame, holidays: DataFrame, country: str,
                     date_col: str = "date") -> DataFrame:
    """Mark one country's holidays on every row of ``days``.

    ``holidays`` is a holiday table (possibly with several rules per date);
    the highest priority wins on each date. The row count of ``days`` is kept.
    The holiday side is bounded by years times rules and is broadcast.
    """
    mine = holidays.where(F.col("country") == country)
    if "rule_pos" not in mine.columns:
        mine = mine.withColumn("rule_pos", F.lit(0))
    winners = overlay_winners(mine.select("country", "date", "holiday_text", "is_holiday",
                                          "priority", "rule_pos"))
    side = winners.select(F.col("date").alias("_h_date"), F.col("holiday_text").alias("_h_text"),
                          F.col("is_holiday").alias("_h_flag"))
    out = days.join(F.broadcast(side), F.col(date_col) == F.col("_h_date"), "left")
    return (out.withColumn("is_holiday", F.coalesce(F.col("_h_flag"), F.lit(False)))
            .withColumn("holiday_text", F.col("_h_text"))
            .drop("_h_date", "_h_text", "_h_flag"))


def rule_conflicts(years: DataFrame, rules: tuple[HolidayRule, ...] = BUILTIN_RULES) -> DataFrame:
    """Dates where two or more rules of one country fall together.

    One row per losing rule: ``(country, date, winning_text, overwritten_text)``.
    The window runs over the small rule-row table, partitioned by country and date.
    """
    rows = rule_rows(years, rules).dropDuplicates(["country", "date", "rule_pos"])
    w = Window.partitionBy("country", "date")
    ranked = (rows.withColumn("_n", F.count(F.lit(1)).over(w))
              .withColumn("_rk", F.row_number().over(w.orderBy(F.desc("priority"), "rule_pos")))
              .withColumn("winning_text", F.first("holiday_text").over(
                  w.orderBy(F.desc("priority"), "rule_pos").rowsBetween(Window.unboundedPreceding,
                                                                        Window.unboundedFollowing))))
    return (ranked.where((F.col("_n") > 1) & (F.col("_rk") > 1))
            .select("country", "date", "winning_text", F.col("holiday_text").alias("overwritten_text")))

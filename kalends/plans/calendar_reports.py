"""Calendar generation jobs: spines, holiday tables, dimensions, requests, rules.

Year ranges come from the data (the booking years of postings, or the years
valid calendar requests touch) and expand lazily with ``sequence`` and
``explode``; nothing is collected except the two scalar bounds a dimension
build validates before it starts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.functions.holidays import BUILTIN_RULES
from kalends.operators import holiday_tables as HT
from kalends.operators.dimension import date_dimension, dimension_of
from kalends.operators.facts import BLANKS, normalise_code
from kalends.operators.spine import add_years, spread_days, whole_years_spine, year_bounds
from kalends.session import work_path
from kalends.sources.publish import run_token
from kalends.sources.tables import read_table


def _booking_bounds(spark: SparkSession, folder: str) -> DataFrame:
    p = read_table(spark, folder, "postings")
    return year_bounds(p, D.utc_date(F.col("booking_ts")))


def _booking_years(spark: SparkSession, folder: str) -> DataFrame:
    return _booking_bounds(spark, folder).where(F.col("first_year").isNotNull()).select(
        F.explode(F.sequence("first_year", "last_year")).alias("year"))


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every date of the whole years the postings' booking dates touch."""
    return whole_years_spine(_booking_bounds(spark, folder)).select("date")


def fixed_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-date Italian and US holidays of every booking year."""
    return HT.fixed_holidays(_booking_years(spark, folder))


def floating_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """US nth- and last-weekday holidays of every booking year."""
    return HT.floating_holidays(_booking_years(spark, folder))


def offset_observances(spark: SparkSession, folder: str) -> DataFrame:
    """Black Friday (day after Thanksgiving) of every booking year."""
    return HT.offset_observances(_booking_years(spark, folder))


def easter_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """The three Easter days of every year that occurs among value dates."""
    p = read_table(spark, folder, "postings")
    return HT.easter_holidays(p.select(F.year("value_date").alias("year")))


def overlay_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Italian holidays marked on every date of the booking years, one row per date."""
    years = _booking_years(spark, folder)
    days = whole_years_spine(_booking_bounds(spark, folder)).select("date")
    rows = HT.rule_rows(years, BUILTIN_RULES, keep=lambda r: r.country == "ITA")
    return HT.overlay_holidays(days, rows, "ITA").select("date", "is_holiday", "holiday_text")


def _dimension_arguments(spark: SparkSession, folder: str) -> tuple[dt.date, int]:
    """Start at the earliest booking date; the fewest years reaching the latest."""
    p = read_table(spark, folder, "postings")
    d = D.utc_date(F.col("booking_ts"))
    row = p.agg(F.min(d).alias("lo"), F.max(d).alias("hi")).first()
    start, latest = row["lo"], row["hi"]
    years = max(1, latest.year - start.year)
    while add_years(start, years) <= latest:
        years += 1
    while years > 1 and add_years(start, years - 1) > latest:
        years -= 1
    return start, years


def build_date_dimension(spark: SparkSession, folder: str, country: str = " usa", clip: bool = True) -> DataFrame:
    """The 28-column dimension over the postings' booking range (US holidays, clipped)."""
    start, years = _dimension_arguments(spark, folder)
    return date_dimension(spark, start, years, country, clip)


def build_date_dimension_unclipped(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension over the booking range with whole-calendar values at the ends."""
    dim = build_date_dimension(spark, folder, "USA", clip=False)
    return dim.select("date", "weekday", "is_weekend", "is_holiday", "holiday_text", "dow_in_month",
                      "week_of_month", "first_day_of_month", "last_day_of_month", "first_day_of_quarter",
                      "last_day_of_quarter", "last_day_of_year")


# ------------------------------------------------------------------ calendar requests

def _strict_date(text):
    """A date from ``yyyyMMdd`` or ``yyyy-MM-dd`` text of ASCII digits; null if not real."""
    compact = text.rlike(r"^[0-9]{8}\z")
    dashed = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    y = F.when(compact | dashed, F.substring(text, 1, 4).cast("int"))
    m = F.when(compact, F.substring(text, 5, 2).cast("int")).when(dashed, F.substring(text, 6, 2).cast("int"))
    d = F.when(compact, F.substring(text, 7, 2).cast("int")).when(dashed, F.substring(text, 9, 2).cast("int"))
    ok = y.between(1, 9999) & m.between(1, 12) & (d >= 1)
    first = F.make_date(F.when(ok, y), F.when(ok, m), F.lit(1))
    return F.when(ok & (d <= F.dayofmonth(F.last_day(first))), F.make_date(y, m, d))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Check and resolve raw calendar-request arguments, one row per run id."""
    req = requests.dropDuplicates(["run_id"])
    text = F.btrim(F.col("start_date_text"), F.lit(" \t"))
    default = F.make_date(F.year(D.utc_date(F.col("requested_at"))), F.lit(1), F.lit(1))
    start = F.when(text.isNull() | (text == ""), default).otherwise(_strict_date(text))
    n = F.col("number_of_years")
    s = F.col("_start")
    end_year = F.year(s) + n.cast("long")
    years_ok = n.isNotNull() & (n >= 1) & ((end_year < 10000)
                                           | ((end_year == 10000) & (F.month(s) == 1) & (F.dayofmonth(s) == 1)))
    country = normalise_code(F.col("country_holiday"))
    req = req.withColumn("_start", start)
    reason = (F.when(s.isNull(), F.lit("bad_start")).when(~years_ok, F.lit("bad_years"))
              .when(country.isNull(), F.lit("bad_country")))
    valid = reason.isNull()
    last = F.date_sub(F.add_months(F.when(valid, s), F.when(valid, n * 12)), 1)
    return req.select(
        "run_id", "requested_at", F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"), s.alias("start_date"), F.when(valid, n).alias("years"),
        F.when(valid, country).alias("country"), last.alias("last_date"),
        F.coalesce(F.col("debug"), F.lit(False)).alias("preview"))


def validate_calendar_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validated calendar requests; rejected ones are also written to a quarantine table."""
    checked = validate_requests(read_table(spark, folder, "calendar_requests"))
    out = work_path(spark, "quarantine", "calendar_requests", run_token(folder))
    checked.where(F.col("status") == "rejected").write.mode("overwrite").parquet(out)
    return checked


def build_requested_calendars(spark: SparkSession, folder: str) -> DataFrame:
    """The clipped dimension of every valid request, one calendar per request."""
    checked = validate_calendar_requests(spark, folder)
    ok = checked.where(F.col("status") == "valid")
    ranges = ok.select("run_id", "country", F.col("start_date").alias("lo"), F.col("last_date").alias("hi"))
    spine = spread_days(ranges, "lo", "hi")
    dim = dimension_of(spine, F.col("country"), clip=True, keep=["run_id", "country"])
    return dim.select("run_id", "date", "country", "weekday", "is_weekend", "is_holiday", "holiday_text",
                      "dow_in_month", "week_of_month", "last_day_of_quarter")


def _request_years(spark: SparkSession, folder: str) -> DataFrame:
    ok = validate_requests(read_table(spark, folder, "calendar_requests")).where(F.col("status") == "valid")
    return ok.select(F.explode(F.sequence(F.year("start_date"), F.year("last_date"))).alias("year")).distinct()


def holiday_table(spark: SparkSession, folder: str) -> DataFrame:
    """Winning holiday per country and date over every year a valid request touches."""
    return HT.holiday_table(_request_years(spark, folder))


def holiday_rule_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Dates where two built-in rules of a country coincide, with the overwritten name."""
    return HT.rule_conflicts(_request_years(spark, folder))


# ------------------------------------------------------------------ user holiday rules

KINDS = ("fixed", "floating", "easter", "offset")
RULE_FIELDS = ["calendar", "holiday_text", "kind", "month", "day", "weekday", "nth", "anchor", "offset_days",
               "is_holiday", "priority"]


def validate_rules(rules: DataFrame) -> DataFrame:
    """Normalise user rules and accept or reject each with the first failed check.

    The output keeps every normalised rule field plus ``status`` and ``reason``.
    """

    def trim(c):
        return F.btrim(F.col(c), F.lit(BLANKS))

    r = rules.select("rule_id", F.upper(trim("calendar")).alias("calendar"), trim("holiday_text").alias("holiday_text"),
                     F.lower(trim("kind")).alias("kind"), "month", "day", "weekday", "nth",
                     trim("anchor").alias("anchor"), "offset_days", "is_holiday", "priority")
    kind = F.col("kind")
    month_ok = F.col("month").between(1, 12)
    leap_first = F.make_date(F.lit(2000), F.when(month_ok, F.col("month")), F.lit(1))
    fixed_ok = month_ok & F.col("day").between(1, 31) & (F.col("day") <= F.dayofmonth(F.last_day(leap_first)))
    floating_ok = month_ok & F.col("weekday").between(1, 7) & (F.col("nth").between(1, 5) | (F.col("nth") == -1))
    offset_ok = F.col("offset_days").isNotNull()
    anchor_ok = F.col("anchor").isNotNull() & (F.col("anchor") != "")
    fields_ok = (F.when(kind == "fixed", fixed_ok).when(kind == "floating", floating_ok)
                 .when(kind == "easter", offset_ok).when(kind == "offset", offset_ok & anchor_ok))
    reason = (F.when(F.col("calendar").isNull() | (F.col("calendar") == ""), F.lit("calendar"))
              .when(F.col("holiday_text").isNull() | (F.col("holiday_text") == ""), F.lit("name"))
              .when(~F.coalesce(kind.isin(*KINDS), F.lit(False)), F.lit("kind"))
              .when(~F.coalesce(fields_ok, F.lit(False)), F.lit("fields"))
              .when(F.col("is_holiday").isNull() | F.col("priority").isNull(), F.lit("flag")))
    r = r.withColumn("reason", reason)
    anchors = (r.where(F.col("reason").isNull() & (kind != "offset"))
               .select(F.col("calendar").alias("_ac"), F.col("holiday_text").alias("_an")).distinct())
    r = r.join(anchors, (F.col("calendar") == F.col("_ac")) & (F.col("anchor") == F.col("_an")), "left")
    r = r.withColumn("reason", F.when(F.col("reason").isNull() & (kind == "offset") & F.col("_ac").isNull(),
                                      F.lit("anchor")).otherwise(F.col("reason"))).drop("_ac", "_an")
    w = Window.partitionBy(*RULE_FIELDS)
    first_valid = F.min(F.when(F.col("reason").isNull(), F.col("rule_id"))).over(w)
    r = r.withColumn("reason", F.when(F.col("reason").isNull() & (F.col("rule_id") > first_valid),
                                      F.lit("duplicate")).otherwise(F.col("reason")))
    return r.withColumn("status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")))


def validate_holiday_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Checked user rules; rejected ones are also written to a quarantine table."""
    checked = validate_rules(read_table(spark, folder, "holiday_rules"))
    out = work_path(spark, "quarantine", "holiday_rules", run_token(folder))
    checked.where(F.col("status") == "rejected").write.mode("overwrite").parquet(out)
    return checked.select("rule_id", "calendar", "holiday_text", "kind", "status", "reason")


CUSTOM_FIRST_YEAR, CUSTOM_LAST_YEAR = 2018, 2025


def custom_rule_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Holiday table per user calendar from the valid rules, the winner on each date."""
    from kalends.functions.holidays import easter_offset_date, fixed_date, nth_weekday_date
    valid = validate_rules(read_table(spark, folder, "holiday_rules")).where(F.col("status") == "valid")
    years = F.sequence(F.lit(CUSTOM_FIRST_YEAR), F.lit(CUSTOM_LAST_YEAR))
    rows = valid.select("*", F.explode(years).alias("year"))
    y = F.col("year")
    direct = (F.when(F.col("kind") == "fixed", fixed_date(y, F.col("month"), F.col("day")))
              .when(F.col("kind") == "floating", nth_weekday_date(y, F.col("month"), F.col("weekday"), F.col("nth")))
              .when(F.col("kind") == "easter", easter_offset_date(y, F.col("offset_days"))))
    rows = rows.withColumn("date", direct)
    anchor_rows = (rows.where(F.col("kind") != "offset")
                   .withColumn("_r", F.row_number().over(Window.partitionBy("calendar", "holiday_text", "year")
                                                         .orderBy("rule_id")))
                   .where("_r = 1")
                   .select(F.col("calendar").alias("_c"), F.col("holiday_text").alias("_a"),
                           F.col("year").alias("_y"), F.col("date").alias("_ad")))
    rows = rows.join(anchor_rows, (F.col("kind") == "offset") & (F.col("calendar") == F.col("_c"))
                     & (F.col("anchor") == F.col("_a")) & (F.col("year") == F.col("_y")), "left")
    rows = rows.withColumn("date", F.when(F.col("kind") == "offset",
                                          F.date_add(F.col("_ad"), F.col("offset_days"))).otherwise(F.col("date")))
    hits = rows.where(F.col("date").isNotNull())
    best = F.max_by(F.struct("holiday_text", "is_holiday", "priority", "rule_id"),
                    F.struct(F.col("priority"), (-F.col("rule_id")).alias("_neg")))
    return hits.groupBy("calendar", "date").agg(best.alias("_w")).select(
        "calendar", "date", "_w.holiday_text", "_w.is_holiday", "_w.priority", "_w.rule_id")


# DuckDB statements of the generated calendar tables (Easter by the same
# published Gregorian algorithm, written out in SQL).
DATE_SPINE_SQL = """
WITH b AS (SELECT min(year(timezone('UTC', booking_ts))) AS y0, max(year(timezone('UTC', booking_ts))) AS y1
           FROM postings)
SELECT CAST(g.d AS DATE) AS date
FROM b, generate_series(make_date(b.y0, 1, 1), make_date(b.y1, 12, 31), INTERVAL 1 DAY) AS g(d)
"""

EASTER_HOLIDAYS_SQL = """
WITH y AS (SELECT DISTINCT CAST(year(value_date) AS INTEGER) AS y FROM postings WHERE value_date IS NOT NULL),
h AS (SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
             (19 * (y % 19) + y // 100 - (y // 100) // 4 - (8 * (y // 100) + 13) // 25 + 15) % 30 AS h FROM y),
l AS (SELECT y, a, h, (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l FROM h),
e AS (SELECT y, make_date(y, 3, 22) + CAST(h + l - 7 * ((a + 11 * h + 22 * l) // 451) AS INTEGER) AS e FROM l)
SELECT y AS year, 'Good Friday' AS holiday_name, CAST(e - 2 AS DATE) AS date FROM e
UNION ALL SELECT y, 'Easter Sunday', CAST(e AS DATE) FROM e
UNION ALL SELECT y, 'Easter Monday', CAST(e + 1 AS DATE) FROM e
"""

FIXED_HOLIDAYS_SQL = """
WITH b AS (SELECT min(year(timezone('UTC', booking_ts))) AS y0, max(year(timezone('UTC', booking_ts))) AS y1
           FROM postings),
years AS (SELECT CAST(r.range AS INTEGER) AS y FROM b, range(b.y0, b.y1 + 1) r),
rules(country, m, d, holiday_text) AS (VALUES
  ('ITA', 1, 1, 'New Year Day'), ('ITA', 1, 6, 'Epiphany'), ('ITA', 4, 25, 'Liberation Day'),
  ('ITA', 5, 1, 'Labour Day'), ('ITA', 6, 2, 'Republic Day'), ('ITA', 8, 15, 'Assumption of the Virgin Mary Day'),
  ('ITA', 11, 1, 'All Saints Day'), ('ITA', 12, 8, 'Immaculate Conception Day'), ('ITA', 12, 25, 'Christmas Day'),
  ('ITA', 12, 26, 'Saint Stephen Day'), ('USA', 1, 1, 'New Year Day'), ('USA', 7, 4, 'Independence Day'),
  ('USA', 11, 11, 'Veterans Day'), ('USA', 12, 25, 'Christmas Day'))
SELECT country, make_date(y, m, d) AS date, holiday_text, TRUE AS is_holiday, 1 AS priority
FROM years JOIN rules ON TRUE
"""

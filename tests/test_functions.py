import datetime as dt
import re

from dateutil.easter import easter
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.functions import holidays as H
from kalends.functions import workdays as W
from kalends.functions.easter import easter_sunday
from kalends.operators.facts import tag_calendar
from tests import plain_calendar as P


def _days(spark, first, last):
    n = (last - first).days + 1
    return spark.range(0, n).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("d"))


def test_easter_matches_dateutil_over_many_centuries(spark):
    years = spark.range(1583, 4100).select(F.col("id").cast("int").alias("y"))
    got = {r.y: r.e for r in years.select("y", easter_sunday(F.col("y")).alias("e")).collect()}
    assert all(got[y] == easter(y) for y in range(1583, 4100))


def test_easter_examples():
    assert easter(2100) == dt.date(2100, 3, 28) and easter(1899) == dt.date(1899, 4, 2)


def test_holiday_names_match_plain_calendar(spark):
    days = _days(spark, dt.date(1995, 1, 1), dt.date(2040, 12, 31))
    rows = days.select("d", H.holiday_text(F.col("d"), "ITA").alias("ita"), H.holiday_text(F.col("d"), "USA").alias("usa"),
                       H.is_holiday(F.col("d"), "USA").alias("usa_flag")).collect()
    for r in rows:
        for code, got in (("ITA", r.ita), ("USA", r.usa)):
            want = P.holiday_of(code, r.d)
            assert got == (want[0] if want else None), (code, r.d)
        want = P.holiday_of("USA", r.d)
        assert r.usa_flag == bool(want and want[1])


def test_holiday_by_column_country(spark):
    df = spark.createDataFrame([("ITA", dt.date(2011, 4, 25)), ("USA", dt.date(2019, 11, 29)), (None, dt.date(2019, 1, 1)),
                                ("FRA", dt.date(2019, 1, 1))], "c string, d date")
    got = [r.t for r in df.select(H.holiday_text(F.col("d"), F.col("c")).alias("t")).collect()]
    assert got == ["Easter Monday", "Black Friday", None, None]


def test_rule_date_agrees_with_rule_hits(spark):
    years = spark.range(1890, 2110).select(F.col("id").cast("int").alias("y"))
    dated = years.select(*[H.rule_date(r, F.col("y")).alias(f"d{i}") for i, r in enumerate(H.BUILTIN_RULES)])
    hits = dated.select(*[F.coalesce(H.rule_hits(r, F.col(f"d{i}")), F.lit(False)).alias(f"h{i}")
                          for i, r in enumerate(H.BUILTIN_RULES)])
    misses = hits.agg(*[F.count_if(~F.col(f"h{i}")).alias(f"m{i}") for i in range(len(H.BUILTIN_RULES))]).first()
    assert all(v == 0 for v in misses), misses


def test_week_of_year_and_labels(spark):
    days = _days(spark, dt.date(2016, 1, 1), dt.date(2029, 12, 31))
    rows = days.select("d", D.week_of_year(F.col("d")).alias("w"), D.day_label(F.col("d")).alias("lbl"),
                       D.week_id(F.col("d")).alias("wid")).collect()
    for r in rows:
        assert r.w == P.week_of_year(r.d)
        assert r.wid == f"{r.d:%Y%m}{r.w:02d}"
    checks = {dt.date(2019, 2, 1): "1st February 2019", dt.date(2019, 1, 22): "22nd January 2019",
              dt.date(2019, 1, 12): "12th January 2019", dt.date(2019, 1, 13): "13th January 2019",
              dt.date(2019, 1, 23): "23rd January 2019", dt.date(2019, 1, 11): "11th January 2019"}
    got = {r.d: r.lbl for r in rows}
    assert all(got[k] == v for k, v in checks.items())


def test_non_working_runs_fit_the_horizon(spark):
    days = _days(spark, dt.date(1800, 1, 1), dt.date(2400, 12, 31))
    for code in ("ITA", "USA"):
        flags = days.select("d", W.is_working_day(F.col("d"), code).alias("w")).where(~F.col("w"))
        # gaps-and-islands: consecutive non-working days share d - row_number
        from pyspark.sql import Window
        runs = flags.withColumn("g", F.date_sub("d", F.row_number().over(Window.orderBy("d")).cast("int")))
        longest = runs.groupBy("g").count().agg(F.max("count")).first()[0]
        assert longest <= W.MAX_NON_WORKING_RUN


def test_working_day_steps_match_plain_calendar(spark):
    days = _days(spark, dt.date(2018, 12, 1), dt.date(2020, 1, 31))
    rows = days.select("d", W.next_working_day(F.col("d"), "USA").alias("n"),
                       W.add_working_days(F.col("d"), 5, "ITA").alias("a")).collect()
    for r in rows:
        assert r.n == P.next_working("USA", r.d)
        assert r.a == P.add_working("ITA", r.d, 5)


def test_working_day_index_counts_intervals(spark):
    pairs = [(dt.date(1995, 1, 1), dt.date(2001, 12, 31)), (dt.date(2019, 11, 27), dt.date(2019, 12, 5)),
             (dt.date(2000, 4, 20), dt.date(2000, 4, 26)), (dt.date(2020, 5, 1), dt.date(2018, 2, 3)),
             (dt.date(2019, 12, 31), dt.date(2020, 1, 2)), (dt.date(1899, 12, 30), dt.date(1900, 1, 10))]
    rows = [(code, a, b) for a, b in pairs for code in ("ITA", "USA")]
    df = spark.createDataFrame(rows, "c string, a date, b date")
    years = W.holiday_years(spark, ("ITA", "USA"), first_year=1890, last_year=2030)
    df = W.with_working_day_index(df, "a", "c", "ia", years)
    df = W.with_working_day_index(df, "b", "c", "ib", years)
    for r in df.collect():
        assert r.ib - r.ia == P.working_days_between(r.c, r.a, r.b), r


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(1546300800,), (1546387199,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r.d for r in df.select(D.utc_date(F.col("t")).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2019, 1, 1), dt.date(2019, 1, 1)]


def test_tagging_is_small_enough_to_be_compiled(spark, capsys):
    """HotSpot leaves methods of more than 8000 bytes in the interpreter, unless told otherwise."""
    days = spark.range(9).select(F.date_add(F.lit(dt.date(2024, 3, 28)), F.col("id").cast("int")).alias("day"),
                                 F.when(F.col("id") > 0, F.lit("USA")).alias("code"))
    for country in ("USA", F.col("code")):
        tag_calendar(days, F.col("day"), country).explain("codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) <= 8000

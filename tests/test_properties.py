"""Property tests: random inputs, checked against the plain-Python calendar or
against themselves under a different partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kalends.functions import workdays as W
from kalends.operators.dimension import date_dimension
from kalends.operators.facts import enrich_with_calendar
from kalends.operators.keys import assign_keys
from tests import plain_calendar as P

dates = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2099, 12, 31))
countries = st.sampled_from(["ITA", "USA"])


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(countries, dates, dates), min_size=40, max_size=40))
def test_working_days_between_random_dates(spark, cases):
    df = spark.createDataFrame([(c, a, b if abs((b - a).days) < 800 else a + dt.timedelta(days=(b - a).days % 800))
                                for c, a, b in cases], "c string, a date, b date")
    years = W.shared_holiday_years(spark, ("ITA", "USA"))
    df = W.with_working_day_index(W.with_working_day_index(df, "a", "c", "ia", years), "b", "c", "ib", years)
    for r in df.collect():
        assert r.ib - r.ia == P.working_days_between(r.c, r.a, r.b)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), min_size=1, max_size=60),
       st.integers(1, 7), st.integers(1, 9))
def test_keys_do_not_depend_on_partitioning(spark, values, parts_in, parts_rank):
    df = spark.createDataFrame([(v,) for v in values], "x long")
    a = {r.x: r.key for r in assign_keys(df.repartition(parts_in), "x", 100, partitions=parts_rank).collect()}
    b = {r.x: r.key for r in assign_keys(df.coalesce(1), "x", 100, partitions=3).collect()}
    distinct = sorted({v for v in values if v is not None})
    assert a == b == {v: 100 + i for i, v in enumerate(distinct, start=1)}


@settings(max_examples=3, deadline=None)
@given(st.lists(st.one_of(st.none(), dates), min_size=1, max_size=80))
def test_enrichment_keeps_every_row(spark, days):
    facts = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id int, d date")
    dim = date_dimension(spark, dt.date(1995, 1, 1), 7, "USA")
    out = enrich_with_calendar(facts, F.col("d"), dim, ["holiday_text", "is_holiday"]).collect()
    assert sorted(r.id for r in out) == list(range(len(days)))
    for r in out:
        inside = r.d is not None and dt.date(1995, 1, 1) <= r.d <= dt.date(2001, 12, 31)
        assert (r.is_holiday is not None) == inside

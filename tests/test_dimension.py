import datetime as dt

import pytest
from pyspark.sql import functions as F

from kalends.operators.dimension import DIMENSION_COLUMNS, date_dimension
from kalends.operators.hierarchy import derived_levels
from tests import plain_calendar as P

LEVEL_COUNTS = [
    (dt.date(2019, 1, 1), 1, (1, 2, 4, 12, 62, 365)),
    (dt.date(2020, 1, 1), 1, (1, 2, 4, 12, 62, 366)),
    (dt.date(2021, 1, 1), 1, (1, 2, 4, 12, 63, 365)),
    (dt.date(2024, 1, 1), 1, (1, 2, 4, 12, 62, 366)),
    (dt.date(2028, 1, 1), 1, (1, 2, 4, 12, 64, 366)),
    (dt.date(2019, 5, 15), 1, (2, 3, 5, 13, 62, 366)),
    (dt.date(2020, 2, 29), 1, (2, 3, 5, 13, 63, 365)),
    (dt.date(1995, 1, 1), 7, (7, 14, 28, 84, 438, 2557)),
    (dt.date(1900, 1, 1), 200, (200, 400, 800, 2400, 12491, 73049)),
]


@pytest.mark.parametrize("start,years,counts", LEVEL_COUNTS)
def test_level_row_counts(spark, start, years, counts):
    dim = date_dimension(spark, start, years, "ITA")
    got = {r["level"]: r["count"] for r in derived_levels(dim).groupBy("level").count().collect()}
    assert tuple(got[k] for k in ("year", "half", "quarter", "month", "week", "day")) == counts


def test_range_end_and_schema(spark):
    dim = date_dimension(spark, dt.date(2020, 2, 29), 1, "usa")
    assert dim.columns == DIMENSION_COLUMNS
    assert dim.agg(F.max("date")).first()[0] == dt.date(2021, 2, 27)
    nullable = {f.name for f in dim.schema.fields if f.nullable}
    assert "holiday_text" in nullable


ATTRIBUTES = [
    ("2019-01-01", 3, 1, 1, 1, 1), ("2019-01-06", 1, 1, 2, 2, 1), ("2019-01-12", 7, 2, 2, 2, 2),
    ("2019-01-22", 3, 4, 4, 4, 4), ("2019-01-31", 5, 5, 5, 5, 5), ("2019-02-01", 6, 1, 1, 5, 5),
    ("2019-12-31", 3, 5, 5, 53, 1), ("2021-01-01", 6, 1, 1, 1, 53), ("2028-12-31", 1, 5, 6, 54, 52),
]


def test_attribute_examples(spark):
    dims = {y: date_dimension(spark, dt.date(y, 1, 1), 1, "ITA") for y in (2019, 2021, 2028)}
    for day, wd, dim_, wom, woy, iso in ATTRIBUTES:
        d = dt.date.fromisoformat(day)
        r = dims[d.year].where(F.col("date") == F.lit(d)).first()
        assert (r.weekday, r.dow_in_month, r.week_of_month, r.week_of_year, r.iso_week_of_year) == (wd, dim_, wom, woy, iso)


@pytest.mark.parametrize("country,year,holidays,named", [("ITA", 2019, 13, 13), ("USA", 2019, 13, 14),
                                                         ("ITA", 2011, 12, 12), ("ITA", 2038, 12, 12)])
def test_holiday_counts(spark, country, year, holidays, named):
    dim = date_dimension(spark, dt.date(year, 1, 1), 1, country)
    assert dim.where("is_holiday").count() == holidays
    assert dim.where("holiday_text is not null").count() == named


def test_full_year_dimension_matches_plain_calendar(spark):
    for country in ("ITA", "USA"):
        rows = date_dimension(spark, dt.date(2019, 1, 1), 2, country).collect()
        for r in rows:
            h = P.holiday_of(country, r.date)
            assert r.holiday_text == (h[0] if h else None)
            assert r.is_holiday == bool(h and h[1])
            assert r.weekday == P.weekday(r.date)


def test_clipping(spark):
    usa = date_dimension(spark, dt.date(2019, 1, 10), 1, "USA")
    assert usa.where("holiday_text = 'Martin Luther King Day' and year = 2019").first().date == dt.date(2019, 1, 28)
    free = date_dimension(spark, dt.date(2019, 1, 10), 1, "USA", clip=False)
    assert free.where("holiday_text = 'Martin Luther King Day' and year = 2019").first().date == dt.date(2019, 1, 21)
    may = date_dimension(spark, dt.date(2019, 5, 15), 1, "USA")
    first = may.where(F.col("date") == F.lit(dt.date(2019, 5, 15))).first()
    assert (first.dow_in_month, first.week_of_month, first.first_day_of_quarter) == (1, 1, dt.date(2019, 5, 15))
    assert first.first_day_of_month == dt.date(2019, 5, 1)
    last = may.where(F.col("date") == F.lit(dt.date(2020, 5, 14))).first()
    assert last.last_day_of_year == dt.date(2020, 5, 14)
    assert may.where("holiday_text = 'Memorial Day' and year = 2020").first().date == dt.date(2020, 5, 11)
    unclipped = date_dimension(spark, dt.date(2019, 5, 15), 1, "USA", clip=False)
    first = unclipped.where(F.col("date") == F.lit(dt.date(2019, 5, 15))).first()
    assert (first.dow_in_month, first.week_of_month, first.first_day_of_quarter) == (3, 3, dt.date(2019, 4, 1))
    nov = date_dimension(spark, dt.date(2019, 11, 10), 1, "USA")
    assert nov.where("holiday_text in ('Thanksgiving Day', 'Black Friday') and year = 2019").count() == 0
    bf = date_dimension(spark, dt.date(2019, 11, 29), 1, "USA")
    assert bf.where("holiday_text = 'Black Friday' and year = 2019").count() == 0


@pytest.mark.parametrize("country,years", [("FRA", 1), (None, 1), ("ITA", 0), ("USA", -1)])
def test_bad_arguments_fail_before_running(spark, country, years):
    with pytest.raises(ValueError):
        date_dimension(spark, dt.date(2019, 1, 1), years, country)


def test_default_start_is_current_utc_year(spark):
    now = dt.datetime(2027, 1, 9, 12, 0, tzinfo=dt.timezone.utc)
    dim = date_dimension(spark, None, 1, "ITA", now=now)
    assert dim.agg(F.min("date"), F.count(F.lit(1))).first() == (dt.date(2027, 1, 1), 365)

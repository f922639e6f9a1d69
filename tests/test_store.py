import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kalends.operators import hierarchy as H
from kalends.plans import calendar_store as S
from kalends.sources.publish import MARKER, complete_runs, latest_run, publish_levels, read_run
from kalends.sources.tables import LEVELS

NOW = dt.datetime(2027, 1, 9, 12, 0)


def test_initialize_twice_publishes_once_and_keeps_keys(spark):
    store = tempfile.mkdtemp(prefix="kalends-store-")
    first = S.initialize(spark, store, dt.date(2019, 1, 1), 2, "ita", NOW)
    assert os.path.exists(os.path.join(first, MARKER))
    again = S.initialize(spark, store, dt.date(2019, 1, 1), 2, "ITA", NOW)
    assert again == first and len(complete_runs(spark, store)) == 1
    days = read_run(spark, first)["day"]
    assert days.count() == 731 and days.agg(F.min("key"), F.max("key")).first() == (1, 731)
    shifted = S.initialize(spark, store, dt.date(2020, 1, 1), 2, "ITA", dt.datetime(2027, 2, 1))
    assert latest_run(spark, store).endswith(os.path.basename(shifted))
    keys = {r.id: r.key for r in read_run(spark, shifted)["day"].collect()}
    assert keys["20200101"] == 366 and keys["20210101"] == 732
    plan = S.preview_sync(spark, store, dt.date(2020, 1, 1), 2, "USA")
    actions = {r.action for r in plan.where("level = 'day'").collect()}
    assert actions == {"update", "unchanged"}


def test_bad_arguments_write_nothing(spark):
    store = tempfile.mkdtemp(prefix="kalends-store-")
    for country, years in (("FRA", 1), (None, 1), ("ITA", 0)):
        with pytest.raises(ValueError):
            S.initialize(spark, store, dt.date(2019, 1, 1), years, country, NOW)
    assert os.listdir(store) == []


def test_readers_ignore_an_unfinished_run(spark):
    store = tempfile.mkdtemp(prefix="kalends-store-")
    done = S.initialize(spark, store, dt.date(2019, 1, 1), 1, "ITA", NOW)
    levels = read_run(spark, done)
    unfinished = os.path.join(store, "run-00000099-unfinished")
    levels["year"].write.parquet(os.path.join(unfinished, "year"))
    assert latest_run(spark, store) == done
    publish_levels(spark, store, levels, "copy")
    assert latest_run(spark, store) != done and len(complete_runs(spark, store)) == 2


def test_sql_views_and_easter_function(spark):
    store = tempfile.mkdtemp(prefix="kalends-store-")
    S.initialize(spark, store, dt.date(2019, 1, 1), 1, "USA", NOW)
    S.register_sql(spark, store)
    n = spark.sql("SELECT count(*) FROM day d JOIN name_weekday w ON d.weekday = w.id").first()[0]
    assert n == 365
    easter = {r.holiday_name: r.date for r in spark.sql("SELECT * FROM easter_holidays(2019)").collect()}
    assert easter == {"Easter Sunday": dt.date(2019, 4, 21), "Good Friday": dt.date(2019, 4, 19),
                      "Easter Monday": dt.date(2019, 4, 22)}
    lateral = spark.sql("SELECT y.id, e.date FROM year y, LATERAL easter_holidays(CAST(y.id AS INT)) e").count()
    assert lateral == 3


def test_level_operators(spark):
    from kalends.operators.dimension import date_dimension
    dim = date_dimension(spark, dt.date(2019, 1, 1), 1, "USA")
    year = spark.createDataFrame([(7, "2019", "2019", None)], "key BIGINT, id STRING, name STRING, modified_timestamp TIMESTAMP")
    assert H.year_level(dim).collect()[0].id == "2019"
    halves = H.half_level(dim, year).collect()
    assert sorted((r.id, r.name, r.year) for r in halves) == [("201901", "H1 2019", 7), ("201902", "H2 2019", 7)]
    assert set(LEVELS) == {"year", "half", "quarter", "month", "week", "day"}

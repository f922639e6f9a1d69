"""Registered reports checked against plain pandas and DuckDB computations."""

import datetime as dt
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd
import pytest

from kalends.plans import calendar_reports as CR
from kalends.plans import posting_reports as PR
from kalends.plans import trade_reports as TR
from kalends.sources.tables import LINEITEM_SCHEMA
from tests import plain_calendar as P


def _pdf(path, table):
    return pd.read_parquet(f"{path}/{table}.parquet")


def _code(s):
    if s is None or (isinstance(s, float) and np.isnan(s)):
        return None
    c = s.strip(" \t\r\n").upper()
    return c if c in ("ITA", "USA") else None


def _current(df):
    return df.sort_values("revision", ascending=False).drop_duplicates("posting_id")


def _utc_day(ts):
    return pd.Timestamp(ts).tz_convert("UTC").date()


def test_flagship_control_totals(spark, data_root):
    for sf, total in (("sf0.001", (1500, 27, Decimal("374446791.61"))),
                      ("sf0.01", (15000, 27, Decimal("3758439620.06")))):
        out = TR.orders_day_type_by_quarter(spark, f"{data_root}/{sf}").collect()
        assert sum(r.orders for r in out) == total[0]
        assert len({r.quarter_id for r in out if r.quarter_id}) == total[1]
        assert sum(r.revenue for r in out) == total[2]


def test_flagship_matches_duckdb_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW orders AS SELECT * FROM '{sf001}/orders.parquet'")
    want = {(r[0], r[1]): (r[2], r[3]) for r in con.execute(TR.ORDERS_DAY_TYPE_BY_QUARTER_SQL).fetchall()}
    got = {(r.quarter_id, r.day_type): (r.orders, r.revenue) for r in TR.orders_day_type_by_quarter(spark, sf001).collect()}
    assert got == want


def test_shipped_lines_are_tagged_once_a_day(spark, tmp_path):
    # made-up line items for the test: a holiday, a weekend, a working day twice, days outside the calendar, nulls
    days = [(dt.datetime(1996, 7, 4, 23, 59), 100.0), (dt.datetime(1996, 7, 6), 10.0), (dt.datetime(1996, 7, 5), 8.0),
            (dt.datetime(1996, 7, 5), 8.0), (dt.datetime(1996, 7, 8), None), (dt.datetime(1997, 7, 7), None),
            (dt.datetime(1994, 12, 31), 2.0), (dt.datetime(2002, 1, 1), 4.0), (None, 6.0)]
    rows = [(1, 1, 1, 1, 1.0, price, 0.5, 0.0, "N", "O", day) for day, price in days]
    spark.createDataFrame(rows, LINEITEM_SCHEMA).write.parquet(f"{tmp_path}/lineitem.parquet")
    out = TR.lineitem_ship_day_type(spark, str(tmp_path))
    assert {(r.year, r.day_type): (r.lines, r.net_revenue) for r in out.collect()} == {
        (1996, "holiday"): (1, 50.0), (1996, "weekend"): (1, 5.0), (1996, "working"): (3, 8.0),
        (1997, "working"): (1, None), (None, None): (3, 6.0)}
    first_totals = out._jdf.queryExecution().optimizedPlan().toString().rpartition("Aggregate")[2]
    assert first_totals.startswith(" [_d#")


def test_order_attributes_match_python(spark, odd):
    orders = _pdf(odd, "orders")
    parts = {r.o_orderkey: r for r in TR.date_parts(spark, odd).collect()}
    weeks = {r.o_orderkey: r for r in TR.week_numbers(spark, odd).collect()}
    occ = {r.o_orderkey: r for r in TR.weekday_occurrence(spark, odd).collect()}
    labels = {r.o_orderkey: r for r in TR.calendar_labels(spark, odd).collect()}
    assert len(parts) == len(orders)
    for key, ts in zip(orders.o_orderkey, orders.o_orderdate):
        if pd.isna(ts):
            assert parts[key].day is None and weeks[key].week_of_year is None
            continue
        d = ts.date()
        assert (parts[key].day, parts[key].month, parts[key].year, parts[key].day_of_year) == (
            d.day, d.month, d.year, d.timetuple().tm_yday)
        assert weeks[key].week_of_year == P.week_of_year(d) and weeks[key].iso_week_of_year == d.isocalendar()[1]
        last = (dt.date(d.year + d.month // 12, d.month % 12 + 1, 1) - dt.timedelta(days=1)).day
        assert (occ[key].dow_in_month, occ[key].last_dow_in_month) == ((d.day - 1) // 7 + 1, (last - d.day) // 7 + 1)
        assert labels[key].mmyyyy == f"{d:%m%Y}" and labels[key].month_year == f"{d:%b%Y}"


def test_postings_tagging_matches_plain_calendar(spark, odd):
    raw = _pdf(odd, "postings")
    got = PR.postings_calendar_tagging(spark, odd).collect()
    assert len(got) == len(raw)
    for r in got[:4000]:
        if r.code is None:
            assert r.is_holiday is None and r.day_type is None
            continue
        h = P.holiday_of(r.code, r.booking_date)
        assert r.holiday_text == (h[0] if h else None)
        assert r.day_type == P.day_type(r.code, r.booking_date)
        assert r.is_working_day == (r.day_type == "working")


def test_postings_by_day_type_matches_pandas(spark, odd):
    df = _current(_pdf(odd, "postings"))
    df["code"] = df.calendar.map(_code)
    df = df[df.code.notna()].copy()
    df["d"] = df.booking_ts.map(_utc_day)
    df["day_type"] = [P.day_type(c, d) for c, d in zip(df.code, df.d)]
    df["quarter_id"] = [f"{d.year:04d}0{(d.month - 1) // 3 + 1}" for d in df.d]
    want = df.groupby(["code", "quarter_id", "day_type"]).agg(
        postings=("posting_id", "size"), amount=("amount", "sum"), accounts=("account_id", "nunique"))
    got = {(r.code, r.quarter_id, r.day_type): (r.postings, r.amount, r.accounts)
           for r in PR.postings_by_day_type(spark, odd).collect()}
    assert len(got) == len(want)
    for key, row in want.iterrows():
        assert got[key] == (row.postings, Decimal(row.amount).quantize(Decimal("0.01")), row.accounts)


def test_working_day_arithmetic_matches_plain_calendar(spark, odd):
    nxt = PR.next_working_value_date(spark, odd).collect()
    for r in nxt:
        if r.code is None or r.value_date is None or r.value_date.year >= 9999:
            continue
        assert r.adjusted_value_date == P.next_working(r.code, r.value_date)
        assert r.rolled == (r.adjusted_value_date != r.value_date)
    due = PR.due_dates(spark, odd).collect()
    for r in due[:3000]:
        if r.code is not None:
            assert r.due_date == P.add_working(r.code, r.booking_date, 5)
    lag = PR.value_date_lag(spark, odd).collect()
    for r in lag[:3000]:
        if r.code is None or r.value_date is None or not (1900 <= r.value_date.year <= 2099):
            assert r.lag is None
        else:
            assert r.lag == P.working_days_between(r.code, r.booking_date, r.value_date)


def test_order_to_ship_working_days(spark, sf0001):
    out = TR.order_to_ship_working_days(spark, sf0001).collect()
    first, last = dt.date(1990, 1, 1), dt.date(2010, 12, 31)
    index, n, d = {}, 0, first
    while d <= last:
        n += P.is_working("USA", d)
        index[d] = n
        d += dt.timedelta(days=1)
    assert len(out) == 6000
    for r in out:
        assert r.working_days == index[r.ship_date] - index[r.order_date]
        assert r.calendar_days == (r.ship_date - r.order_date).days


def test_working_days_per_period_law(spark, sf0001):
    months = PR.working_days_per_period(spark, sf0001).collect()
    assert len(months) == 192
    for r in months:
        y, m = int(r.month_id[:4]), int(r.month_id[4:])
        days = [dt.date(y, m, 1) + dt.timedelta(days=i) for i in range(r.days)]
        assert r.working_days == sum(P.is_working(r.country, d) for d in days)
        assert r.holidays == sum(bool((P.holiday_of(r.country, d) or (0, False))[1]) for d in days)


def test_dense_series_and_rollup_laws(spark, sf001):
    s = PR.dense_daily_series(spark, sf001)
    assert s.count() == 5844
    roll = PR.rollup_postings(spark, sf001).collect()
    total = [r for r in roll if r.grouping_level == "total"][0]
    years = [r for r in roll if r.grouping_level == "year"]
    assert total.postings == _pdf(sf001, "postings").posting_id.nunique()
    assert sum(r.amount for r in years) == total.amount
    cur = _current(_pdf(sf001, "postings"))
    assert Decimal(cur.amount.sum()).quantize(Decimal("0.01")) == total.amount


def test_holiday_tables(spark, sf0001):
    assert CR.fixed_holidays(spark, sf0001).count() == 112
    assert CR.floating_holidays(spark, sf0001).count() == 48
    bf = {r.date for r in CR.offset_observances(spark, sf0001).collect()}
    assert dt.date(2019, 11, 29) in bf and dt.date(2020, 11, 27) in bf
    ita = CR.overlay_holidays(spark, sf0001)
    assert ita.count() == 2922
    per_year = {r["y"]: r["n"] for r in ita.where("is_holiday").selectExpr("year(date) y").groupBy("y")
                .count().withColumnRenamed("count", "n").collect()}
    assert all(v in (12, 13) for v in per_year.values())


def test_conflicts_and_holiday_table(spark, sf001):
    conf = {(r.country, r.date, r.winning_text, r.overwritten_text)
            for r in CR.holiday_rule_conflicts(spark, sf001).collect()}
    assert ("ITA", dt.date(2011, 4, 25), "Easter Monday", "Liberation Day") in conf
    table = CR.holiday_table(spark, sf001)
    per = table.groupBy("country", table.date.substr(1, 4).alias("y")).count().collect()
    assert all((r.country == "USA" and r["count"] == 14) or (r.country == "ITA" and r["count"] in (12, 13)) for r in per)


def test_calendar_requests(spark, sf001):
    checked = {r.run_id: r for r in CR.validate_calendar_requests(spark, sf001).collect()}
    raw = _pdf(sf001, "calendar_requests").drop_duplicates("run_id")
    assert len(checked) == len(raw)
    for _, q in raw.iterrows():
        r = checked[q.run_id]
        if q.number_of_years == 10000 or (not pd.isna(q.number_of_years) and q.number_of_years < 1):
            assert r.status == "rejected"
        if r.status == "valid":
            assert r.country in ("ITA", "USA") and r.last_date >= r.start_date
    cal = CR.build_requested_calendars(spark, sf001)
    valid = [r for r in checked.values() if r.status == "valid"]
    assert cal.count() == sum((r.last_date - r.start_date).days + 1 for r in valid)


def test_approximations_within_bounds(spark, odd):
    df = _current(_pdf(odd, "postings"))
    df["code"] = df.calendar.map(_code)
    df = df[df.code.notna()].copy()
    df["d"] = df.booking_ts.map(_utc_day)
    df["day_type"] = [P.day_type(c, d) for c, d in zip(df.code, df.d)]
    df["year"] = [d.year for d in df.d]
    exact = df.groupby(["code", "year", "day_type"]).account_id.nunique()
    for r in PR.approx_distinct_accounts_by_day_type(spark, odd).collect():
        assert abs(r.accounts_estimate - exact[(r.code, r.year, r.day_type)]) <= 0.05 * exact[(r.code, r.year, r.day_type)]
    heavy = {(r.code, r.day_type, r.account_id) for r in PR.approx_heavy_accounts(spark, odd).collect()}
    for (code, kind), g in df.groupby(["code", "day_type"]):
        counts = g.account_id.value_counts()
        for acct, c in counts.items():
            if c > 0.01 * len(g):
                assert (code, kind, acct) in heavy
            if c <= 0.009 * len(g):
                assert (code, kind, acct) not in heavy
    for r in PR.approx_amount_quantiles_by_day_type(spark, odd).collect():
        amounts = np.sort(df[(df.code == r.code) & (df.day_type == r.day_type)].amount.astype(float).values)
        n = len(amounts)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = np.searchsorted(amounts, float(v), "left"), np.searchsorted(amounts, float(v), "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_calendar_model_matches_numpy(spark, sf0001):
    frame = PR.model_frame(spark, sf0001).toPandas()
    got = {(r.code, r.term): r.coefficient for r in PR.daily_volume_calendar_model(spark, sf0001).collect()}
    for code, g in frame.groupby("code"):
        beta = np.linalg.lstsq(g[PR.TERMS].values, g.y.values, rcond=None)[0]
        for t, b in zip(PR.TERMS, beta):
            assert got[(code, t)] == pytest.approx(b, abs=1e-6)


def test_key_map_is_dense(spark, odd):
    keys = PR.posting_key_map(spark, odd).toPandas().sort_values("posting_id")
    assert list(keys.posting_key) == list(range(1, len(keys) + 1))
    assert len(keys) == _pdf(odd, "postings").posting_id.nunique()

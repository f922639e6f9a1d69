"""Ledger statements, comparable days and calendar versions against plain Python and SQL."""

import datetime as dt
import os
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from kalends.functions.workdays import add_common_working_days
from kalends.plans import account_reports, calendar_history, calendar_reports, ledger_reports, trade_reports, warehouse_loads
from kalends.sources.tables import read_table
from tests import plain_calendar as P

DAY = dt.timedelta(days=1)


@pytest.fixture(params=["sf0.001", "odd"], scope="module")
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def feed(spark, folder):
    return read_table(spark, folder, "postings").select(
        "posting_id", "revision", "account_id", "calendar", "booking_ts", "currency", "amount", "sent_at").collect()


def current(feed):
    rows = {}
    for r in sorted(feed, key=lambda r: r.revision):
        rows[r.posting_id] = r
    return rows.values()


def code_of(row):
    code = (row.calendar or "").strip(" \t\r\n").upper()
    return code if code in ("ITA", "USA") else None


def tidy(currency):
    return None if currency is None else currency.strip(" \t\r\n").upper()


def both_work(d):
    return P.is_working("ITA", d) and P.is_working("USA", d)


def test_common_working_days(spark):
    days = spark.range(0, 366 * 120).select(F.date_add(F.lit("1995-01-01"), F.col("id").cast("int")).alias("d"))
    got = days.select("d", add_common_working_days(F.col("d"), 2, ("ITA", "USA")).alias("n")).collect()
    for row in got[::7] + got[:4000]:
        left, d = 2, row.d
        while left:
            d += DAY
            left -= both_work(d)
        assert row.n == d


def test_settlement_positions(spark, folder, feed):
    groups = defaultdict(list)
    for r in current(feed):
        d, left = r.booking_ts.date(), 2
        while left:
            d += DAY
            left -= both_work(d)
        groups[tidy(r.currency), d].append(r.amount)
    got = {(r.currency, r.settlement_date): tuple(r)[2:] for r in ledger_reports.settlement_positions(spark, folder).collect()}
    assert got.keys() == groups.keys() and got
    position = Counter()
    for key in sorted(groups, key=lambda k: k[1]):
        amounts = groups[key]
        position[key[0]] += sum(amounts)
        assert got[key] == (len(amounts), sum(a for a in amounts if a > 0), sum(a for a in amounts if a < 0), position[key[0]])


def test_account_month_balances(spark, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW postings AS SELECT * FROM '{folder}/postings.parquet'")
    want = {row[:3]: row[3:] for row in con.execute(ledger_reports.ACCOUNT_MONTH_BALANCES_SQL).fetchall()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in ledger_reports.account_month_balances(spark, folder).collect()}
    assert got.keys() == want.keys() and got
    for key, row in got.items():
        assert row[:4] == want[key][:4] and row[4] == pytest.approx(want[key][4], rel=1e-12, abs=1e-9)


def close_date(code, month):
    d = (month + 31 * DAY).replace(day=1) - DAY
    return P.add_working(code, d, 3)


def test_ledger_months_replayed_one_by_one(spark, folder, feed):
    own, prior, last = Counter(), Counter(), {}
    for r in sorted(feed, key=lambda r: (r.sent_at, r.revision)):
        old = last.get(r.posting_id)
        if old is not None and r.revision <= old.revision:
            continue
        last[r.posting_id] = r
        for row, sign in ((r, 1), (old, -1)):
            if row is None or code_of(row) is None:
                continue
            code, month = code_of(row), row.booking_ts.date().replace(day=1)
            charged = month
            while close_date(code, charged) < r.sent_at.date():
                charged = (charged + 31 * DAY).replace(day=1)
            (own if charged == month else prior)[code, charged.strftime("%Y%m")] += sign * row.amount
    got = {(r.code, r.month_id): (r.own_amount, r.prior_amount, r.amount)
           for r in ledger_reports.close_ledger_months(spark, folder).collect()}
    assert got == {k: (own[k], prior[k], own[k] + prior[k]) for k in own.keys() | prior.keys()}
    totals = Counter()
    for r in current(feed):
        totals[code_of(r)] += r.amount
    assert {c: sum(v[2] for k, v in got.items() if k[0] == c) for c in ("ITA", "USA")} == {c: totals[c] for c in ("ITA", "USA")}


def test_trailing_activity(spark, folder, feed):
    days = defaultdict(lambda: defaultdict(list))
    for r in current(feed):
        if code_of(r):
            days[r.account_id, code_of(r)][r.booking_ts.date()].append(r.amount)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in account_reports.account_trailing_activity(spark, folder).collect()}
    assert len(got) == sum(map(len, days.values())) > 0
    for (account, code), active in days.items():
        for d, amounts in active.items():
            start, left = d, 20
            while left:
                start -= DAY
                left -= P.is_working(code, start)
            before = [a for other, a in active.items() if start <= other < d]
            assert got[account, code, d] == (len(amounts), sum(amounts), sum(map(len, before)), sum(map(sum, before)), len(before))


def test_comparable_days(spark, folder):
    dates = [r[0].date() for r in read_table(spark, folder, "orders").select("o_orderdate").collect() if r[0]]
    orders = Counter(dates)
    rows = trade_reports.comparable_day_revenue(spark, folder).collect()
    assert {r.order_date: r.orders for r in rows} == orders
    for r in rows:
        holiday = P.holiday_of("USA", r.order_date)
        if holiday:
            want = next(d for d, h in P.holidays("USA", r.order_date.year - 1).items() if h[0] == holiday[0])
        else:
            want = r.order_date - 364 * DAY
            while P.holiday_of("USA", want):
                want -= 7 * DAY
        assert r.comparable_date == want and r.previous_orders == orders[want]
    revenue = {r.order_date: r.revenue for r in rows}
    assert all(r.previous_revenue == revenue.get(r.comparable_date) for r in rows)
    assert all(r.ratio == r.revenue / r.previous_revenue for r in rows if r.revenue is not None and r.previous_revenue)


def test_calendar_day_versions(spark, folder):
    builds = calendar_history.ordered_builds(spark, folder).collect()
    order = {b.run_id: (b.seq, b.now) for b in builds}
    starts = {b.seq: b.now for b in builds}
    held = defaultdict(list)
    for r in calendar_reports.build_requested_calendars(spark, folder).where("date BETWEEN '2018-12-01' AND '2021-02-01'").collect():
        if r.run_id in order:
            held[r.date].append((order[r.run_id][0], r.run_id, r.holiday_text, r.is_holiday))
    want = set()
    for date, rows in held.items():
        first = before = None
        for row in [*sorted(rows), (None,) * 4]:
            if before and (row[0] is None or row[0] != before[0] + 1 or row[2:] != before[2:]):
                want.add((date, *first[1:], starts[first[0]], starts.get(before[0] + 1)))
                first = None
            first, before = first or row, row
    got = calendar_history.calendar_day_history(spark, folder).where("date BETWEEN '2018-12-01' AND '2021-02-01'").collect()
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want


def test_retagging_equals_tagging_anew(spark):
    def days(*rows):
        return spark.createDataFrame(rows, "key long, id string, holiday_name string")

    old = days((1, "20240101", "New Year Day"), (3, "20240102", "late"), (2, "20240102", None), (4, "20240305", "Gone"), (5, "20240410", "Same"))
    new = days((1, "20240101", "New Year Day "), (2, "20240102", None), (5, "20240410", "Same"))
    orders = spark.sql("""SELECT * FROM VALUES (1L, timestamp_ntz'2024-01-01 23:59:59'), (2L, timestamp_ntz'2024-01-02'),
        (3L, timestamp_ntz'2024-03-05'), (4L, timestamp_ntz'2024-04-10'), (5L, CAST(NULL AS timestamp_ntz)) AS t(o_orderkey, o_orderdate)""")
    path, changed = warehouse_loads.retag_orders(orders, old, new)
    assert {(r[0], r[2], r[3]) for r in changed.collect()} == {(1, "New Year Day", "New Year Day "), (3, "Gone", None)}
    table = {r.o_orderkey: r.holiday_name for r in spark.read.parquet(path).collect()}
    assert table == {1: "New Year Day ", 2: None, 3: None, 4: "Same", 5: None}

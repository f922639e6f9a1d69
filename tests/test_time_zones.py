"""Reports do not depend on the session time zone."""

import pytest

from kalends.plans import posting_reports as PR
from kalends.plans import trade_reports as TR

QUERIES = [PR.postings_calendar_tagging, PR.postings_by_day_type, PR.hierarchy_ids, TR.orders_day_type_by_quarter,
           TR.weekday_attributes, TR.events_by_day_type, TR.date_parts]


def _rows(df):
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple("" if v is None else str(v) for v in t))


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_in_another_zone(spark, sf0001, query):
    utc = _rows(query(spark, sf0001))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        other = _rows(query(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc

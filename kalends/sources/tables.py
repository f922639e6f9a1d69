"""Declared schemas of the input tables and a reader that never infers.

Reading with a declared schema keeps a job's types stable whatever files a
folder holds, and lets Parquet prune columns and push filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTINGS_SCHEMA = T.StructType([
    T.StructField("posting_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("counterparty_id", T.LongType()),
    T.StructField("calendar", T.StringType()),
    T.StructField("booking_ts", T.TimestampType()),
    T.StructField("value_date", T.DateType()),
    T.StructField("entry_date_text", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("memo", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

_LEVEL_BASE = [
    T.StructField("key", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
]
_STAMP = T.StructField("modified_timestamp", T.TimestampType())

LEVELS = ("year", "half", "quarter", "month", "week", "day")
PARENT = {"half": "year", "quarter": "half", "month": "quarter", "week": "month", "day": "week"}

LEVEL_SCHEMAS = {
    "year": T.StructType(_LEVEL_BASE + [_STAMP]),
    "half": T.StructType(_LEVEL_BASE + [T.StructField("year", T.LongType()), _STAMP]),
    "quarter": T.StructType(_LEVEL_BASE + [T.StructField("half", T.LongType()), _STAMP]),
    "month": T.StructType(_LEVEL_BASE + [T.StructField("quarter", T.LongType()), _STAMP]),
    "week": T.StructType(_LEVEL_BASE + [T.StructField("month", T.LongType()), _STAMP]),
    "day": T.StructType(_LEVEL_BASE + [
        T.StructField("week", T.LongType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("holiday_name", T.StringType()),
        _STAMP,
    ]),
}

HOLIDAY_RULES_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("calendar", T.StringType()),
    T.StructField("holiday_text", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("nth", T.IntegerType()),
    T.StructField("anchor", T.StringType()),
    T.StructField("offset_days", T.IntegerType()),
    T.StructField("is_holiday", T.BooleanType()),
    T.StructField("priority", T.IntegerType()),
])

CALENDAR_REQUESTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("requested_by", T.StringType()),
    T.StructField("start_date_text", T.StringType()),
    T.StructField("number_of_years", T.IntegerType()),
    T.StructField("country_holiday", T.StringType()),
    T.StructField("debug", T.BooleanType()),
])

ORDERS_SCHEMA = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
    T.StructField("o_orderstatus", T.StringType()),
    T.StructField("o_totalprice", T.DoubleType()),
    T.StructField("o_orderdate", T.TimestampNTZType()),
    T.StructField("o_orderpriority", T.StringType()),
])

LINEITEM_SCHEMA = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
    T.StructField("l_tax", T.DoubleType()),
    T.StructField("l_returnflag", T.StringType()),
    T.StructField("l_linestatus", T.StringType()),
    T.StructField("l_shipdate", T.TimestampNTZType()),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

SCHEMAS = {
    "postings": POSTINGS_SCHEMA,
    "holiday_rules": HOLIDAY_RULES_SCHEMA,
    "calendar_requests": CALENDAR_REQUESTS_SCHEMA,
    "orders": ORDERS_SCHEMA,
    "lineitem": LINEITEM_SCHEMA,
    "events": EVENTS_SCHEMA,
}
for _level, _schema in LEVEL_SCHEMAS.items():
    SCHEMAS["cal_" + _level] = _schema


def table_path(folder: str, name: str) -> str:
    """Location of a table ``name`` stored as Parquet below ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no schema inference)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_levels(spark: SparkSession, folder: str, prefix: str = "cal_") -> dict[str, DataFrame]:
    """The six published hierarchy levels stored as ``<prefix><level>``."""
    return {level: read_table(spark, folder, prefix + level) for level in LEVELS}

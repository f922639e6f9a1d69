"""Tables that other projects read: the order-line fact table and the exported holiday calendar."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.operators.facts import enrich_with_calendar
from kalends.operators.hierarchy import lowest_key_by_id
from kalends.operators.holiday_tables import holiday_table
from kalends.plans.calendar_history import applied_builds
from kalends.plans.hierarchy_jobs import initialize_calendar
from kalends.session import work_path
from kalends.sources.publish import input_token
from kalends.sources.tables import read_table


def with_day_key(rows: DataFrame, date: str, days: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the lowest key among the published days of a date column; null where there is none."""
    keys = lowest_key_by_id(days).withColumnRenamed("key", name)
    return enrich_with_calendar(rows, D.day_id(D.calendar_date(rows, date)), keys, [name], dim_date="id")


def load_order_line_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back the order lines with the surrogate day keys of their order and ship dates.

    Lines whose order, date or calendar day is missing are kept with a null key. Order dates are replaced by keys before
    the join, once for each order.
    """
    days = read_table(spark, folder, "cal_day")
    orders = with_day_key(read_table(spark, folder, "orders").select("o_orderkey", "o_orderdate"), "o_orderdate", days,
                          "order_day_key").select(F.col("o_orderkey").alias("l_orderkey"), "order_day_key")
    lines = read_table(spark, folder, "lineitem").select(
        "l_orderkey", "l_linenumber", "l_shipdate", F.col("l_quantity").alias("quantity"),
        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("net_revenue"))
    fact = with_day_key(lines, "l_shipdate", days, "ship_day_key").join(orders, "l_orderkey", "left").select(
        "l_orderkey", "l_linenumber", "order_day_key", "ship_day_key", "quantity", "net_revenue")
    path = work_path(spark, "order_line_fact", uuid.uuid4().hex)
    fact.write.parquet(path)
    return spark.read.schema(fact.schema).parquet(path)


def export_holidays(requests: DataFrame, table: str, path: str) -> DataFrame:
    """Add the holidays of both countries in all years that each request touches to the catalog table ``table``.

    Requests (``run_id, start_date, last_date``) that the table already holds are left as they are, so exporting again
    adds nothing. The table's files are at ``path``, where a later session finds them. Returns the table read by name.
    """
    spark = requests.sparkSession
    years = requests.select("run_id", F.explode(F.sequence(F.year("start_date"), F.year("last_date"))).alias("year"))
    holidays = holiday_table(years.select("year").distinct()).withColumn("year", F.year("date"))
    rows = years.join(holidays, "year").select("run_id", "country", "date", "holiday_text", "is_holiday")
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=path, source="parquet", schema=rows.schema)
    known = spark.table(table).select("run_id").distinct()
    rows.join(known, "run_id", "left_anti").write.insertInto(table)
    return spark.table(table)


def holiday_calendar_export(spark: SparkSession, folder: str) -> DataFrame:
    """The holidays of all years that each applied calendar request touches, published as a table and read by name."""
    token = input_token(spark, folder, ["calendar_requests"])
    return export_holidays(applied_builds(spark, folder), f"holiday_calendar_{token}",
                           work_path(spark, "holiday_calendar", token))


def retag_orders(orders: DataFrame, old_days: DataFrame, new_days: DataFrame) -> tuple[str, DataFrame]:
    """Write ``orders`` by month with the holiday names of ``old_days``, then correct them to those of ``new_days``.

    Only months with a changed name are written a second time. Returns the table's folder and the changed orders with
    both names. Among days that share an id the lowest key counts; orders without a date or day have no name.
    """
    spark = orders.sparkSession

    def tagged(rows: DataFrame, days: DataFrame, name: str) -> DataFrame:
        names = days.groupBy("id").agg(F.min_by("holiday_name", "key").alias(name))
        return enrich_with_calendar(rows, D.day_id(F.col("order_date")), names, [name], dim_date="id")

    dated = orders.withColumn("order_date", D.calendar_date(orders, "o_orderdate")).drop("o_orderdate")
    table = tagged(dated, old_days, "holiday_name").withColumn("month_id", D.month_id(F.col("order_date")))
    path = work_path(spark, "tagged_orders", uuid.uuid4().hex)
    table.repartition("month_id").write.partitionBy("month_id").parquet(path)
    fresh = tagged(spark.read.schema(table.schema).parquet(path), new_days, "new_holiday_name")
    changed = fresh.where(~F.col("holiday_name").eqNullSafe(F.col("new_holiday_name"))).select(
        "o_orderkey", "order_date", F.col("holiday_name").alias("old_holiday_name"), "new_holiday_name", "month_id").checkpoint()
    months = [row[0] for row in changed.select("month_id").distinct().collect()]
    if months:
        again = fresh.where(F.col("month_id").isin(months)).withColumn("holiday_name", F.col("new_holiday_name"))
        again.select(*table.columns).repartition("month_id").write.partitionBy("month_id") \
            .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    return path, changed.drop("month_id")


def retag_orders_after_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose holiday tag changes when the published calendar is rebuilt for 1995 to 2001 with US holidays."""
    rebuilt = initialize_calendar(spark, folder).where("level = 'day'")
    return retag_orders(read_table(spark, folder, "orders"), read_table(spark, folder, "cal_day"), rebuilt)[1]


# DuckDB statement of the order-line fact table.
ORDER_LINE_FACT_SQL = """
WITH days AS (SELECT id, min(key) AS key FROM cal_day GROUP BY id)
SELECT l_orderkey, l_linenumber, o.key, s.key, l_quantity, l_extendedprice * (1 - l_discount)
FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN days o ON o.id = strftime(o_orderdate, '%Y%m%d') LEFT JOIN days s ON s.id = strftime(l_shipdate, '%Y%m%d')
"""

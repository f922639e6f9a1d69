"""The published calendar as a store: initialise, preview and expose to SQL.

A store is a folder of complete runs (see ``kalends.sources.publish``). Each
``initialize`` reads the newest complete run (or nothing, for a new store),
merges a freshly built calendar into it parents first, checks the result and
publishes it as the next run. ``preview_sync`` computes the same merge and
reports it without writing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kalends.functions.holidays import normalise_country
from kalends.operators import checks as C
from kalends.operators import hierarchy as H
from kalends.operators.dimension import date_dimension, resolve_start
from kalends.operators.spine import range_end
from kalends.operators.sync import apply_runs, preview
from kalends.sources.publish import latest_run, publish_levels, read_run, run_high_water, run_token
from kalends.sources.tables import LEVEL_SCHEMAS, LEVELS


def published_levels(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The newest complete run of a store, or empty levels for a new store."""
    run = latest_run(spark, path)
    if run is None:
        return {lv: spark.createDataFrame([], LEVEL_SCHEMAS[lv]) for lv in LEVELS}
    return read_run(spark, run)


def initialize(spark: SparkSession, path: str, start: dt.date | None = None, years: int = 1,
               country: str = "ITA", now: dt.datetime | None = None, clip: bool = True) -> str:
    """Build ``[start, start + years)`` for ``country``, merge it into the store
    and publish it; returns the run folder.

    Arguments are validated before anything is read or written. ``start=None``
    means 1 January of the current UTC year. Without ``clip``, a range that starts or
    ends inside a year has the holidays of the whole year; with it, nth and last
    weekdays are counted inside the range. A rerun with the same arguments
    and clock publishes nothing new.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    code = normalise_country(country)
    first = resolve_start(start, now)
    last = range_end(first, years)
    runs = spark.createDataFrame([(1, first, last, code, now)],
                                 "seq INT, start_date DATE, last_date DATE, country STRING, now TIMESTAMP")
    previous = latest_run(spark, path)
    used = run_high_water(spark, previous) if previous is not None else None
    merged, high_water = apply_runs(H.unify(published_levels(spark, path)), runs, used, clip)
    merged = merged.checkpoint(eager=True)
    levels = H.split(merged)
    C.require_valid(merged)
    if previous is not None:
        before = H.unify(read_run(spark, previous))
        if merged.exceptAll(before).isEmpty() and before.exceptAll(merged).isEmpty():
            return previous
    marks = {r["level"]: int(r["high_water"]) for r in high_water.collect()}
    return publish_levels(spark, path, levels, run_token(previous, first, years, code, now, clip), marks)


def preview_sync(spark: SparkSession, path: str, start: dt.date | None, years: int = 1,
                 country: str = "ITA", now: dt.datetime | None = None, clip: bool = True) -> DataFrame:
    """``(level, id, target_key, action)`` of the merge ``initialize`` would make."""
    dim = date_dimension(spark, start, years, country, clip=clip, now=now)
    return preview(H.unify(published_levels(spark, path)), H.derived_levels(dim))


def register_sql(spark: SparkSession, path: str) -> None:
    """Expose the store to Spark SQL.

    Registers the six levels of the newest complete run as temporary views
    ``year``, ``half``, ``quarter``, ``month``, ``week`` and ``day``, the
    seven-row ``name_weekday`` view, and the table function
    ``easter_holidays(year)`` returning ``(date, holiday_name)``.
    """
    for level, df in published_levels(spark, path).items():
        df.createOrReplaceTempView(level)
    spark.sql("""
        CREATE OR REPLACE TEMPORARY VIEW name_weekday AS
        SELECT * FROM VALUES (1, 'Sunday'), (2, 'Monday'), (3, 'Tuesday'), (4, 'Wednesday'),
                             (5, 'Thursday'), (6, 'Friday'), (7, 'Saturday') AS t(id, name)""")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION easter_holidays(y INT)
        RETURNS TABLE (date DATE, holiday_name STRING)
        RETURN
          WITH e AS (
            SELECT date_add(make_date(y, 3, 22),
                            CAST(h + l - 7 * CASE WHEN a + 11 * h + 22 * l >= 451 THEN 1 ELSE 0 END AS INT)) AS e
            FROM (SELECT a, h, pmod(32 + 2 * pmod(b, 4) + 2 * (c div 4) - h - pmod(c, 4), 7) AS l
                  FROM (SELECT a, b, c, pmod(19 * a + b - (b div 4) - ((8 * b + 13) div 25) + 15, 30) AS h
                        FROM (SELECT pmod(y, 19) AS a, y div 100 AS b, pmod(y, 100) AS c))))
          SELECT e AS date, 'Easter Sunday' AS holiday_name FROM e
          UNION ALL SELECT date_sub(e, 2), 'Good Friday' FROM e
          UNION ALL SELECT date_add(e, 1), 'Easter Monday' FROM e""")

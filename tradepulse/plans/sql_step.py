"""Parameterised SQL steps over the cleansed events, registered as a named view.

A data team extends the batch by adding SQL: the cleansed events are exposed as a view
and the step runs with named run-date parameters bound by Spark (never by string
formatting), so a step can filter on :ds and :previous_ds safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradepulse.functions import times
from tradepulse.operators.cleansing import cleanse
from tradepulse.operators.snapshots import run_dates
from tradepulse.sources import tables

CLEANSED_VIEW = "cleansed_events"

# Searches per trade on the run date and the day before, by event date.
RUN_DATE_TRADE_SEARCHES = """
SELECT date_format(event_date, 'yyyyMMdd') AS event_ds,
       url_level3 AS trade,
       count(*) AS searches,
       count(DISTINCT user.id) AS users
FROM cleansed_events
WHERE cleansed_url LIKE '%/find/%'
  AND date_format(event_date, 'yyyyMMdd') IN (:ds, :previous_ds)
GROUP BY 1, 2
"""


def run_sql_step(
    spark: SparkSession, cleansed: DataFrame, sql: str, ds: str, previous_ds: str | None = None
) -> DataFrame:
    """Register the cleansed events as view cleansed_events and run `sql` with :ds and
    :previous_ds bound. Column event_date is the date of the event time, null when that is not valid."""
    ds, previous_ds = run_dates(ds, previous_ds)
    cleansed.withColumn("event_date", times.event_date("timestamp")).createOrReplaceTempView(CLEANSED_VIEW)
    return spark.sql(sql, args={"ds": ds, "previous_ds": previous_ds})


def parameterised_sql_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-date trade searches for 20240315 and the day before, through the SQL step."""
    cleansed = cleanse(tables.web_events(spark, tables_dir))
    return run_sql_step(spark, cleansed, RUN_DATE_TRADE_SEARCHES, "20240315")

"""Stored daily sales against full rebuilds, whatever the order in which drops arrive."""

import datetime as dt
import random

from pyspark.sql import functions as F

from orderlake.operators.marts import sales_by_period
from orderlake.operators.restatement import invoice_sales, restatements
from orderlake.plans import restatement as jobs
from orderlake.plans.common import silver
from tests.rows import assert_matches_sql, spark_rows

LINES = "run_date date, invoice_id string, invoice_date timestamp, quantity int, revenue double"
START = dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)


def made_up_drop(number: int, seed: int) -> list[tuple]:
    """Lines of one drop: mostly of its own day, some late, undated, repeated, without or with a huge revenue."""
    pick = random.Random(seed)
    rows = []
    for _ in range(40):
        at = START + dt.timedelta(days=number - pick.choice([0, 0, 0, 1, 3]), minutes=pick.randrange(1440))
        rows.append((START.date() + dt.timedelta(days=number), f"i{pick.randrange(60)}", pick.choice([at, at, at, None]), 1, pick.choice([0.1, -7.35, None, 1e30])))
    return rows + rows[:5]


def test_job_matches_its_sql_and_daily_sales(spark, sf001, scratch):
    log = jobs.restate_daily_sales(spark, sf001, scratch)
    assert_matches_sql(log, sf001, jobs.RESTATE_DAILY_SALES_SQL)
    assert spark_rows(jobs.stored_daily_sales(log)) == spark_rows(sales_by_period(silver(spark, sf001)).select("period", "orders", "revenue"))


def test_late_repeated_and_corrected_drops(spark, scratch):
    drops = {n: made_up_drop(n, n) for n in range(5)}

    def apply(*numbers):
        log = jobs.apply_drops(spark, spark.createDataFrame([row for n in numbers for row in drops[n]], LINES), scratch)
        return spark_rows(log), spark_rows(jobs.stored_daily_sales(log))

    def rebuilt(*numbers):
        lines = spark.createDataFrame([row for n in numbers for row in drops[n]], LINES)
        return spark_rows(restatements(invoice_sales(lines))), spark_rows(sales_by_period(lines).select("period", "orders", "revenue"))

    assert apply(0, 1) == rebuilt(0, 1)
    assert apply(3) == rebuilt(0, 1, 3)
    assert apply(3) == rebuilt(0, 1, 3)
    assert apply(2) == rebuilt(0, 1, 2, 3)
    # The corrected drop no longer holds the only orders of the last day.
    drops[3] = [row for row in drops[3] if row[2] is None or row[2].date() < row[0]]
    assert apply(3) == rebuilt(0, 1, 2, 3)
    assert jobs.apply_drops(spark, spark.createDataFrame([], LINES), scratch).where(F.col("order_date") == F.lit(START.date())).count()

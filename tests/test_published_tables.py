import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.plans import gold, publishing
from orderlake.plans.common import silver
from orderlake.sources.catalog import add_rows, open_catalog, publish_table, publish_view
from tests.rows import assert_matches_sql, spark_rows


def later_session(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    open_catalog(session, folder)
    return session


def test_sales_are_read_by_name_in_a_later_session(spark, sf001, scratch):
    sales = publishing.publish_sales_tables(spark, sf001, scratch)
    assert_matches_sql(sales, sf001, publishing.SALES_BY_COUNTRY_SQL)
    first = spark_rows(sales)
    assert spark_rows(publishing.publish_sales_tables(spark, sf001, scratch)) == first
    later = later_session(spark, scratch)
    assert later.table("retail_transactions").count() == silver(spark, sf001).count()
    months = later.sql("SELECT period, round(sum(revenue), 4) revenue FROM sales_by_country GROUP BY period")
    assert spark_rows(months) == spark_rows(gold.monthly_sales(spark, sf001).select("period", F.round("revenue", 4)))


def test_added_rows_show_in_the_view(spark, scratch):
    """Made-up lines, whose countries differ in case and white space only."""
    def lines(*countries):
        rows = [(str(i), dt.datetime(2023, 5, 31, 23, tzinfo=dt.timezone.utc), 2, 1.5, c) for i, c in enumerate(countries)]
        return spark.createDataFrame(rows, "invoice_id string, invoice_date timestamp, quantity int, revenue double, country string")
    publish_table(lines("France", "\tfrance \n", None), scratch, "retail_transactions")
    publish_view(spark, scratch, "sales_by_country", publishing.SALES_BY_COUNTRY)
    publish_view(spark, scratch, "all_sales", "SELECT sum(orders) AS orders, sum(revenue) AS revenue FROM sales_by_country")
    found = {r.country: (r.orders, r.units, r.revenue) for r in later_session(spark, scratch).table("sales_by_country").collect()}
    assert found == {"FRANCE": (2, 4, 3.0), None: (1, 2, 1.5)}
    add_rows(lines("FRANCE", "Spain").withColumn("channel", F.lit("web")), scratch, "retail_transactions")
    later = later_session(spark, scratch)
    assert {r.country: r.revenue for r in later.table("sales_by_country").collect()} == {"FRANCE": 4.5, "SPAIN": 1.5, None: 1.5}
    assert later.table("all_sales").first().revenue == 7.5


def test_failed_publication_leaves_the_table_readable(spark, scratch):
    publish_table(spark.range(3).toDF("x"), scratch, "numbers")
    with pytest.raises(Exception, match="made up"):
        publish_table(spark.range(9).selectExpr("CASE WHEN id < 8 THEN id ELSE raise_error('made up') END AS x"), scratch, "numbers")
    assert later_session(spark, scratch).table("numbers").count() == 3
    with pytest.raises(ValueError, match="not a table name"):
        publish_table(spark.range(3), scratch, "../numbers")

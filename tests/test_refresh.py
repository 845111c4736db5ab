import os

import pytest
from pyspark.sql import functions as F

from orderlake.operators.quality import QualityGateError
from orderlake.plans import refresh
from orderlake.sources.bronze import MissingDropError
from orderlake.sources.tables import SchemaConflictError, append_table
from tests.rows import assert_matches_sql, spark_rows


def test_land_bronze_matches_sql(spark, sf001, scratch):
    assert_matches_sql(refresh.land_bronze(spark, sf001, lake=scratch), sf001, refresh.LAND_BRONZE_SQL)


def test_read_bronze_snapshot_matches_sql(spark, sf001, scratch):
    assert_matches_sql(refresh.newest_bronze_snapshot(spark, sf001, lake=scratch), sf001,
                       refresh.READ_BRONZE_SNAPSHOT_SQL)


def test_refresh_newest_drop_matches_sql(spark, sf001, scratch):
    assert_matches_sql(refresh.refresh_newest_drop(spark, sf001, lake=scratch), sf001,
                       refresh.DAILY_REFRESH_SQL)


def test_backfill_matches_sql(spark, sf001, scratch):
    assert_matches_sql(refresh.backfill_silver(spark, sf001, lake=scratch), sf001,
                       refresh.BACKFILL_SILVER_SQL)


def test_append_silver_matches_sql(spark, sf001, scratch):
    assert_matches_sql(refresh.append_silver(spark, sf001, lake=scratch), sf001,
                       refresh.APPEND_SILVER_SQL)


def _passing_days(spark, data_dir, n):
    decisions = refresh.gate_by(refresh.with_run_date(refresh.landing_lines(spark, data_dir)), ["run_date"])
    return [r[0] for r in decisions.where("passed").orderBy(F.col("run_date").desc()).limit(n).collect()]


def test_read_bronze_snapshot_of_one_date(spark, sf001, scratch):
    day = _passing_days(spark, sf001, 1)[0]
    snapshot = refresh.read_bronze_snapshot(spark, sf001, day, lake=scratch)
    assert snapshot.where(F.col("ingest_date") != F.lit(day)).count() == 0
    name = f"lines_{day:%Y%m%d}.csv"
    assert snapshot.count() == snapshot.where(F.col("source_file").endswith(name)).count() > 0


def test_rerun_replaces_only_its_date(spark, sf001, scratch):
    day, other_day = _passing_days(spark, sf001, 2)
    first = refresh.daily_refresh(spark, sf001, day, lake=scratch)
    other = refresh.daily_refresh(spark, sf001, other_day, lake=scratch)
    before_first, before_other = spark_rows(first), spark_rows(other)
    again = refresh.daily_refresh(spark, sf001, day, lake=scratch)
    assert spark_rows(again) == before_first
    stored_other = spark.read.parquet(f"{scratch}/silver").where(F.col("ingest_date") == F.lit(other_day))
    assert spark_rows(stored_other) == before_other
    bronze_days = {r[0] for r in spark.read.parquet(f"{scratch}/bronze").select("ingest_date").distinct().collect()}
    assert bronze_days == {day, other_day}


def test_missing_drop_fails_and_writes_nothing(spark, sf001, scratch):
    with pytest.raises(MissingDropError):
        refresh.daily_refresh(spark, sf001, "2030-01-01", lake=scratch)
    assert not os.path.exists(f"{scratch}/bronze") and not os.path.exists(f"{scratch}/silver")


def test_failing_gate_writes_nothing(spark, sf001, scratch):
    decisions = refresh.gate_by(refresh.with_run_date(refresh.landing_lines(spark, sf001)), ["run_date"])
    failing_day = decisions.where("NOT passed").agg(F.min("run_date")).first()[0]
    with pytest.raises(QualityGateError):
        refresh.daily_refresh(spark, sf001, failing_day, lake=scratch)
    assert not os.path.exists(f"{scratch}/bronze")


def test_backfill_rerun_changes_nothing_and_reports_failures(spark, sf001, scratch):
    first = spark_rows(refresh.backfill_silver(spark, sf001, lake=scratch))
    assert spark_rows(refresh.backfill_silver(spark, sf001, lake=scratch)) == first
    failing = refresh.failing_drops(spark, scratch).collect()
    assert failing and all(r["failed_columns"] for r in failing)


def test_append_refuses_conflicting_type(spark, scratch):
    path = f"{scratch}/t"
    append_table(spark, spark.createDataFrame([(1, "a")], "quantity int, name string"), path)
    with pytest.raises(SchemaConflictError):
        append_table(spark, spark.createDataFrame([("x", "b")], "quantity string, name string"), path)
    added = append_table(spark, spark.createDataFrame([(2, "c", "web")], "quantity int, name string, channel string"), path)
    assert added == ["channel"]
    rows = sorted(spark.read.option("mergeSchema", "true").parquet(path).collect(), key=lambda r: r["quantity"])
    assert [r["channel"] for r in rows] == [None, "web"]


# Made-up landing files for the test: one clean drop and one with a missing invoice.
CLEAN = '''Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
2001,A1,MUG,6,2011-03-01 09:00:00,2.5,101.0,United Kingdom
2001,B2,"LAMP, TALL",1,2011-03-01 09:00:00,12.0,101.0,United Kingdom
C2002,A1,MUG,-1,2011-03-01 10:00:00,2.5,102.0,France
'''
BROKEN = '''Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
,A1,MUG,6,2011-03-02 09:00:00,2.5,101.0,United Kingdom
'''


def test_refresh_from_csv_drops(spark, scratch):
    import datetime as dt
    for name, text in (("lines_20110301.csv", CLEAN), ("lines_20110302.csv", BROKEN)):
        os.makedirs(f"{scratch}/landing/s001", exist_ok=True)
        with open(f"{scratch}/landing/s001/{name}", "w", encoding="utf-8") as handle:
            handle.write(text)
    silver = refresh.daily_refresh_csv(spark, f"{scratch}/landing", "2011-03-01", lake=f"{scratch}/lake")
    rows = silver.collect()
    assert len(rows) == 3 and {r["ingest_date"] for r in rows} == {dt.date(2011, 3, 1)}
    assert sum(r["revenue"] for r in rows) == pytest.approx(24.5)
    with pytest.raises(QualityGateError):
        refresh.daily_refresh_csv(spark, f"{scratch}/landing", "2011-03-02", lake=f"{scratch}/lake")
    with pytest.raises(MissingDropError):
        refresh.daily_refresh_csv(spark, f"{scratch}/landing", "2011-03-03", lake=f"{scratch}/lake")
    days = {r[0] for r in spark.read.parquet(f"{scratch}/lake/bronze").select("ingest_date").distinct().collect()}
    assert days == {dt.date(2011, 3, 1)}

"""Landing to bronze to silver: the daily refresh, the backfill and the widening
silver append."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from orderlake.operators.conform import conform_transactions
from orderlake.operators.quality import enforce_gate, gate_by, gate_report
from orderlake.plans.common import RUN_DATE_SQL, RUN_TIME, silver_cte_sql
from orderlake.plans.quality import rules_sql
from orderlake.schemas import LANDING_COLUMNS
from orderlake.session import run_folder, use_utc
from orderlake.sources.bronze import (
    PARTITION,
    MissingDropError,
    land_bronze_by_date,
    read_bronze,
    read_partition,
    replace_partitions,
    utc_today,
)
from orderlake.sources.bronze import land_bronze as snapshot_drop
from orderlake.sources.landing import drop_for, read_landing, read_landing_csv, with_run_date
from orderlake.sources.tables import append_table, read_stored

# Files dated from this day on carry the channel column.
CHANNEL_SINCE = dt.date(2023, 7, 1)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns of the landing table, read with the UTC clock."""
    use_utc(spark)
    return read_landing(spark, data_dir).select(*LANDING_COLUMNS)


def newest_run_date(landing: DataFrame) -> dt.date:
    """The newest run date named by a landing file. One aggregate; a single date reaches the driver."""
    newest = with_run_date(landing).agg(F.max("run_date")).first()[0]
    if newest is None:
        raise MissingDropError("landing holds no drop")
    return newest


def land_bronze(spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None,
                lake: str | None = None) -> DataFrame:
    """Snapshot one run date's drop into bronze (default: the newest drop) and
    return the stored snapshot of that date."""
    landing = landing_lines(spark, data_dir)
    run_date = newest_run_date(landing) if run_date is None else dt.date.fromisoformat(str(run_date))
    bronze = f"{lake or run_folder(spark, 'lake')}/bronze"
    snapshot_drop(drop_for(landing, run_date), bronze, run_date)
    return read_bronze(spark, bronze, run_date)


def newest_bronze_snapshot(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """The snapshot of the newest run date, after every run date's drop has been landed."""
    landing = landing_lines(spark, data_dir)
    newest = with_run_date(landing).agg(F.max("run_date")).first()[0]
    return read_bronze_snapshot(spark, data_dir, newest, lake)


def read_bronze_snapshot(spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None,
                         lake: str | None = None) -> DataFrame:
    """Land every run date's drop into bronze, then read one date's snapshot
    (default: the current UTC date; a date never landed reads no rows)."""
    landing = with_run_date(landing_lines(spark, data_dir)).where(F.col("run_date").isNotNull())
    bronze = f"{lake or run_folder(spark, 'lake')}/bronze"
    land_bronze_by_date(landing, bronze)
    return read_bronze(spark, bronze, run_date, landing.withColumnRenamed("run_date", PARTITION).schema)


def refresh_drop(spark: SparkSession, drop: DataFrame, run_date: dt.date, lake: str,
                 ingested_at: dt.datetime = RUN_TIME) -> DataFrame:
    """Gate one run date's drop, snapshot it into bronze and replace that date's
    silver partition with its conformed rows; returns the silver partition.

    A missing or empty drop, or a failing gate, stops the run before anything is
    written. A rerun of the date rewrites the same rows and touches no other
    date."""
    if drop.isEmpty():
        raise MissingDropError(f"no landing drop for run date {run_date}")
    enforce_gate(gate_report(drop))
    snapshot_drop(drop, f"{lake}/bronze", run_date)
    snapshot = read_bronze(spark, f"{lake}/bronze", run_date)
    conformed = conform_transactions(snapshot, F.lit(ingested_at), keep=[PARTITION])
    replace_partitions(conformed, f"{lake}/silver")
    return read_partition(spark, f"{lake}/silver", run_date)


def daily_refresh(spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None,
                  ingested_at: dt.datetime = RUN_TIME, lake: str | None = None) -> DataFrame:
    """The daily refresh of one run date (default: today) from the landing table."""
    run_date = utc_today() if run_date is None else dt.date.fromisoformat(str(run_date))
    drop = drop_for(landing_lines(spark, data_dir), run_date)
    return refresh_drop(spark, drop, run_date, lake or run_folder(spark, "lake"), ingested_at)


def daily_refresh_csv(spark: SparkSession, landing_folder: str, run_date: dt.date | str | None = None,
                      ingested_at: dt.datetime = RUN_TIME, lake: str | None = None) -> DataFrame:
    """The daily refresh of one run date from the CSV files a source system drops
    under ``<landing_folder>/<source>/lines_YYYYMMDD.csv``; only that date's
    files are read."""
    use_utc(spark)
    run_date = utc_today() if run_date is None else dt.date.fromisoformat(str(run_date))
    pattern = f"{landing_folder.rstrip('/')}/*/lines_{run_date:%Y%m%d}.csv"
    try:
        drop = read_landing_csv(spark, pattern).select(*LANDING_COLUMNS)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error):
            raise MissingDropError(f"no landing drop for run date {run_date}") from error
        raise
    return refresh_drop(spark, drop, run_date, lake or run_folder(spark, "lake"), ingested_at)


def gate_new_drops(spark: SparkSession, data_dir: str, lake: str) -> DataFrame:
    """Gate the run dates with files that the lake has no decision about yet, or that
    have arrived again, and return the newest decision for every run date.

    Decisions are kept in the lake with the arrival of the date's last file. Only the
    files of undecided dates are read beyond their names, so a night costs as much as its own drop."""
    landing, path = landing_lines(spark, data_dir), f"{lake}/drop_decisions"
    files = with_run_date(landing).where(F.col("run_date").isNotNull()).groupBy("run_date").agg(
        F.max("file_modified_at").alias("arrived"), F.collect_set("source_file").alias("files"))
    schema = gate_by(with_run_date(landing), ["run_date"]).withColumn("arrived", F.lit(None).cast("timestamp")).schema
    try:
        stored = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        stored = None
    if stored is not None:
        files = files.join(stored.select("run_date", "arrived"), ["run_date", "arrived"], "left_anti")
    # One row per undecided run date reaches the driver; its file names let the scan skip all other files.
    undecided = files.collect()
    if undecided or stored is None:
        names = sorted({name for row in undecided for name in row.files})
        arrived = spark.createDataFrame([(row.run_date, row.arrived) for row in undecided], "run_date date, arrived timestamp")
        fresh = gate_by(with_run_date(landing.where(F.col("source_file").isin(names))), ["run_date"]).join(F.broadcast(arrived), "run_date")
        fresh.select(schema.names).write.mode("append").parquet(path)
        stored = spark.read.schema(schema).parquet(path)
    return stored.groupBy("run_date").agg(F.max_by(F.struct(*schema.names[1:]), "arrived").alias("newest")).select("run_date", "newest.*")


def refresh_newest_drop(spark: SparkSession, data_dir: str, ingested_at: dt.datetime = RUN_TIME,
                        lake: str | None = None) -> DataFrame:
    """The daily refresh of the newest drop that passes the gate: the catch-up
    run after failed drops have been held back. Only drops new to the lake are gated."""
    lake = lake or run_folder(spark, "lake")
    run_date = gate_new_drops(spark, data_dir, lake).where("passed").agg(F.max("run_date")).first()[0]
    if run_date is None:
        raise MissingDropError("landing holds no drop that passes the gate")
    return daily_refresh(spark, data_dir, run_date, ingested_at, lake)


def backfill_silver(spark: SparkSession, data_dir: str, ingested_at: dt.datetime = RUN_TIME,
                    lake: str | None = None, before: dt.date | None = None) -> DataFrame:
    """Replay the daily refresh for every run date in landing (or those earlier than
    ``before``) as one distributed job, and return the complete silver table.

    Every date is gated on its own rows by one grouped aggregate; the decisions
    (one row per date, failing rules named) are stored beside the lake. Passing
    dates are snapshotted into bronze and conformed into silver, one partition
    per date, with dynamic partition overwrite, so the result is the same for
    any processing order and a rerun changes nothing. The passing-date list has
    one row per calendar day, so broadcasting it is bounded by the calendar."""
    lake = lake or run_folder(spark, "lake")
    landing = with_run_date(landing_lines(spark, data_dir)).where(F.col("run_date").isNotNull())
    if before is not None:
        landing = landing.where(F.col("run_date") < F.lit(before))
    decisions = gate_by(landing, ["run_date"]).withColumn("run_month", F.trunc("run_date", "month"))
    replace_partitions(decisions, f"{lake}/gate_decisions", partition="run_month")
    stored = spark.read.schema(decisions.schema).parquet(f"{lake}/gate_decisions").drop("run_month")
    passing = stored.where("passed").select("run_date")
    drops = landing.join(F.broadcast(passing), "run_date", "left_semi")
    land_bronze_by_date(drops, f"{lake}/bronze")
    # The lake may hold dates landed by other jobs; only those that pass go on.
    passing = F.broadcast(passing.withColumnRenamed("run_date", PARTITION))
    bronze = spark.read.schema(drops.withColumnRenamed("run_date", PARTITION).schema).parquet(f"{lake}/bronze").join(passing, PARTITION, "left_semi")
    conformed = conform_transactions(bronze, F.lit(ingested_at), keep=[PARTITION])
    replace_partitions(conformed, f"{lake}/silver")
    return spark.read.schema(conformed.schema).parquet(f"{lake}/silver").join(passing, PARTITION, "left_semi").select(conformed.columns)


def failing_drops(spark: SparkSession, lake: str) -> DataFrame:
    """The run dates a backfill held back, with the header names of failing rules."""
    return spark.read.parquet(f"{lake}/gate_decisions").where(~F.col("passed")).drop("run_month")


def append_silver(spark: SparkSession, data_dir: str, ingested_at: dt.datetime = RUN_TIME,
                  lake: str | None = None) -> DataFrame:
    """Silver built by appends: the drops dated before the channel column existed
    first (ten columns), then every later drop with its channel. The second
    append widens the table; earlier rows read null in the new column."""
    landing = with_run_date(landing_lines(spark, data_dir))
    path = f"{lake or run_folder(spark, 'lake')}/silver_appended"
    early = landing.where(F.col("run_date") < F.lit(CHANNEL_SINCE))
    late = landing.where(F.col("run_date") >= F.lit(CHANNEL_SINCE))
    append_table(spark, conform_transactions(early, F.lit(ingested_at)), path)
    append_table(spark, conform_transactions(late, F.lit(ingested_at), keep=["channel"]), path)
    return read_stored(spark, path)


# DuckDB SQL stating what each job above returns; the tests compare the jobs with it.

_DATED = f"dated AS (SELECT *, {RUN_DATE_SQL} AS run_date FROM landing_lines)"
_LANDING_COLUMNS = ", ".join(LANDING_COLUMNS)

LAND_BRONZE_SQL = f"""WITH {_DATED}
SELECT {_LANDING_COLUMNS}, run_date AS ingest_date FROM dated
WHERE run_date = (SELECT max(run_date) FROM dated)"""

READ_BRONZE_SNAPSHOT_SQL = f"""WITH {_DATED}
SELECT {_LANDING_COLUMNS}, run_date AS ingest_date FROM dated
WHERE run_date = (SELECT max(run_date) FROM dated)"""

_DECISIONS = f"""{rules_sql("run_date", f"SELECT *, {RUN_DATE_SQL} AS run_date FROM landing_lines")},
decisions AS (SELECT run_date, bool_and(success) AS passed FROM rules GROUP BY run_date),
{_DATED},
passing AS (SELECT dated.* FROM dated JOIN decisions USING (run_date) WHERE decisions.passed),
{silver_cte_sql("passing", "run_date AS ingest_date")}"""

DAILY_REFRESH_SQL = f"""{_DECISIONS}
SELECT * FROM silver WHERE ingest_date = (SELECT max(run_date) FROM decisions WHERE passed)"""

BACKFILL_SILVER_SQL = f"{_DECISIONS} SELECT * FROM silver"

APPEND_SILVER_SQL = f"""WITH {_DATED},
{silver_cte_sql("dated", "CASE WHEN run_date >= DATE '2023-07-01' THEN channel END AS channel, run_date")}
SELECT * EXCLUDE (run_date) FROM silver WHERE run_date IS NOT NULL"""

"""The nightly run on one lasting lake: a new drop into silver, a new churn model, new scores in the CRM.

A lake holds ``bronze`` and ``silver`` (partitioned by run date), a folder of
``models`` and the versions of ``crm_scores``."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from orderlake.ml import model as churn_model
from orderlake.operators import churn
from orderlake.operators.conform import conform_transactions
from orderlake.operators.quality import enforce_gate, gate_by, gate_report
from orderlake.plans.churn_model import scores_for_crm, train
from orderlake.plans.crm import merge_scores
from orderlake.plans.refresh import backfill_silver, landing_lines
from orderlake.schemas import CRM_COLUMNS, SILVER_SCHEMA
from orderlake.session import run_folder
from orderlake.sources.bronze import PARTITION, MissingDropError, land_bronze, read_bronze, replace_partitions
from orderlake.sources.landing import drop_for, read_table, with_run_date
from orderlake.sources.tables import read_current, read_stored, write_version

SILVER = T.StructType([*SILVER_SCHEMA.fields, T.StructField(PARTITION, T.DateType())])


def stored_silver(spark: SparkSession, lake: str) -> DataFrame:
    """The silver table of a lake, empty before the first drop. Its columns are known, so no file has to be opened for them."""
    try:
        return spark.read.schema(SILVER).parquet(f"{lake}/silver")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], SILVER)


def nightly_run(spark: SparkSession, data_dir: str, run_date: dt.date, lake: str, scored_at: dt.datetime | None = None) -> DataFrame:
    """One night: gate the drop of ``run_date`` and land it, refresh silver, train the
    churn model on all of it, and merge every labelled customer's score into the CRM table, which is returned.

    A missing or failing drop stops the run before anything is written. Silver and
    the CRM table change last, once model and scores are stored: a run that breaks before leaves
    both as the night before left them, each with the other's state. If it breaks
    between the two, silver already has the drop, and running the date again completes it.
    A date run again replaces its own rows and adds none. ``scored_at`` defaults to six in the morning after the run date."""
    drop = drop_for(landing_lines(spark, data_dir), run_date)
    if drop.isEmpty():
        raise MissingDropError(f"no landing drop for run date {run_date}")
    enforce_gate(gate_report(drop))
    scored_at = scored_at or dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time(6), dt.timezone.utc)

    land_bronze(drop, f"{lake}/bronze", run_date)
    fresh = conform_transactions(read_bronze(spark, f"{lake}/bronze", run_date), F.lit(scored_at), keep=[PARTITION])
    silver = stored_silver(spark, lake).where(F.col(PARTITION) != F.lit(run_date)).unionByName(fresh)

    trained = train(spark, data_dir, f"{lake}/models/{run_date}-{uuid.uuid4().hex}", churn.churn_labels(silver))
    model = churn_model.load_model(spark, trained.model_path)
    # The labelled customers are stored with their features, so the history isn't read again to score them.
    scores = scores_for_crm(churn_model.score_customers(model, trained.labelled, F.lit(scored_at)))
    batch = read_stored(spark, write_version(scores, f"{trained.folder}/scores"))

    replace_partitions(fresh, f"{lake}/silver")
    return merge_scores(spark, data_dir, batch, lake)


def passing_run_dates(spark: SparkSession, data_dir: str, newest: int) -> list[dt.date]:
    """The ``newest`` last run dates whose drop passes the gate, oldest first."""
    dated = with_run_date(landing_lines(spark, data_dir)).where(F.col("run_date").isNotNull())
    passing = gate_by(dated, ["run_date"]).where("passed").orderBy(F.desc("run_date")).limit(newest)
    return sorted(r.run_date for r in passing.select("run_date").collect())


def catch_up(spark: SparkSession, data_dir: str, nights: int = 2, lake: str | None = None) -> DataFrame:
    """A lake built from all drops but those of the last ``nights`` passing run dates, then one nightly run
    for each of these, oldest first. Returns the CRM table after the last one; without a passing drop that is the stored one."""
    lake = lake or run_folder(spark, "lake")
    dates = passing_run_dates(spark, data_dir, nights)
    if dates:
        backfill_silver(spark, data_dir, lake=lake, before=dates[0])
    for run_date in dates:
        nightly_run(spark, data_dir, run_date, lake)
    stored = read_current(spark, f"{lake}/crm_scores")
    return read_table(spark, data_dir, "crm_scores").select(*CRM_COLUMNS) if stored is None else stored

import datetime as dt

from pyspark.sql import functions as F

from orderlake.operators.quality import gate_by
from orderlake.plans import refresh
from orderlake.sources.landing import with_run_date
from tests.rows import spark_rows


def test_only_new_and_changed_drops_are_gated(spark, sf001, scratch):
    """A later drop arrives, then an earlier one is sent again with a made-up fault."""
    landing = with_run_date(spark.read.parquet(f"{sf001}/landing_lines.parquet"))
    days = [r.run_date for r in gate_by(landing, ["run_date"]).where("passed").orderBy("run_date").limit(4).collect()]
    drops = landing.where(F.col("run_date").isin(days)).drop("run_date")
    late = F.col("source_file").endswith(f"{days[3]:%Y%m%d}.csv")

    def land(name, rows):
        rows.write.parquet(f"{scratch}/{name}/landing_lines.parquet")
        found = refresh.gate_new_drops(spark, f"{scratch}/{name}", f"{scratch}/lake")
        return {r.run_date: r.passed for r in found.collect()}, spark.read.parquet(f"{scratch}/lake/drop_decisions").count()
    assert land("first", drops.where(~late)) == (dict.fromkeys(days[:3], True), 3)
    assert land("second", drops) == (dict.fromkeys(days, True), 4)
    again = F.col("source_file").endswith(f"{days[0]:%Y%m%d}.csv")
    resent = drops.withColumns({"quantity": F.when(again, F.lit("six")).otherwise(F.col("quantity")),
                                "file_modified_at": F.when(again, F.lit(dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc))).otherwise(F.col("file_modified_at"))})
    assert land("third", resent) == ({d: d != days[0] for d in days}, 5)
    assert spark_rows(refresh.refresh_newest_drop(spark, f"{scratch}/third", lake=f"{scratch}/lake").select("ingest_date").distinct()) == [(days[3].isoformat(),)]

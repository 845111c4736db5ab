import datetime as dt

from pyspark.sql import functions as F

from orderlake.operators.marts import sales_by_period
from orderlake.plans import erasure
from orderlake.plans.common import silver
from orderlake.plans.nightly import stored_silver
from orderlake.plans.refresh import landing_lines
from tests.rows import assert_matches_sql, spark_rows


def test_erased_customers_stay_away(spark, sf001, scratch):
    lines = erasure.erase_customers(spark, sf001, lake=scratch)
    assert_matches_sql(lines, sf001, erasure.ERASE_CUSTOMERS_SQL)
    assert spark_rows(sales_by_period(lines)) == spark_rows(sales_by_period(silver(spark, sf001)))

    tables = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in erasure.CUSTOMER_TABLES}
    schemas = {name: rows.schema for name, rows in tables.items()}
    requested = {r.customer_id.removesuffix(".0") for r in tables["crm_scores"].where(F.col("scored_at") < F.lit(dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc))).collect()}
    assert requested

    def state():
        return [spark_rows(stored_silver(spark, scratch))] + [spark_rows(erasure.read_customer_table(spark, scratch, name, schema)) for name, schema in schemas.items()]

    def kept(rows, erased):
        plain = F.regexp_replace("customer_id", r"\.0$", "")
        return spark_rows(rows.where(~plain.isin(sorted(erased))))
    before = state()
    assert before[1:] == [kept(rows, requested) for rows in tables.values()]
    # No file below the tables still knows them, whatever its partition.
    for name in ("silver", *schemas):
        left = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/{name}").where("customer_id IS NOT NULL")
        assert not requested & {r.customer_id.removesuffix(".0") for r in left.select("customer_id").distinct().collect()}

    # Requested again, in another spelling, together with an unknown account and a missing one.
    again = spark.createDataFrame([(sorted(requested)[0],), ("no such account",), (None,)], "customer_id string")
    erasure.erase(spark, again, scratch, schemas)
    assert state() == before
    erasure.load_silver(spark, landing_lines(spark, sf001), scratch)
    for name, rows in tables.items():
        erasure.load_customer_table(spark, rows, scratch, name)
    assert state() == before

    # Everyone goes: no slice keeps a row.
    everyone = tables["customer_updates"].select("customer_id").unionByName(tables["crm_scores"].select("customer_id"))
    erasure.erase(spark, everyone, scratch, schemas)
    assert state()[1:] == [[], []] and len(state()[0]) == len(before[0])

import datetime as dt

from pyspark.sql import functions as F

from orderlake.plans import gold, live, monitoring
from orderlake.streaming.live import (
    live_daily_totals,
    live_order_totals,
    live_silver_rows,
    start_live_daily_metrics,
    start_live_order_metrics,
    start_stream_to_silver,
)
from orderlake.streaming.sinks import read_appended, read_current_result
from orderlake.streaming.sources import stream_folder
from tests.rows import assert_matches_sql, duckdb_rows, spark_rows


def _split_messages(spark, data_dir, folder, parts=4):
    """Copies the captured topic into several files, oldest offsets first."""
    messages = spark.read.parquet(f"{data_dir}/order_messages.parquet")
    bounds = messages.approxQuantile("offset", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    schema = messages.schema
    for i in range(parts):
        part = messages
        if edges[i] is not None:
            part = part.where(F.col("offset") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("offset") <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/part-{i}")
    return schema


def test_stream_to_silver_matches_sql(spark, sf001, scratch):
    assert_matches_sql(live.stream_to_silver(spark, sf001, folder=scratch), sf001, live.STREAM_TO_SILVER_SQL)


def test_incremental_dimension_equals_rebuild(spark, sf01, scratch):
    incremental = gold.dim_customer_scd2_incremental(spark, sf01, folder=scratch)
    assert spark_rows(incremental) == spark_rows(gold.dim_customer_scd2(spark, sf01))


def test_live_totals_equal_batch_for_any_batching_and_restart(spark, sf001, scratch):
    exact = monitoring.order_totals_exact(spark, sf001).first()
    inputs = f"{scratch}/in"
    schema = _split_messages(spark, sf001, inputs)
    stream = stream_folder(spark, f"{inputs}/*", schema, max_files_per_trigger=1)
    # Stop after the first two files, then restart from the checkpoint.
    first = stream_folder(spark, f"{inputs}/part-[01]", schema, max_files_per_trigger=1)
    start_live_order_metrics(first, f"{scratch}/gold", f"{scratch}/cp", available_now=True).awaitTermination()
    start_live_order_metrics(stream, f"{scratch}/gold", f"{scratch}/cp", available_now=True).awaitTermination()
    totals = read_current_result(spark, f"{scratch}/gold", live_order_totals(stream).schema).first()
    assert totals["total_revenue"] == exact["total_revenue"]
    assert totals["total_items_sold"] == exact["total_items_sold"]
    assert abs(totals["total_orders"] - exact["total_orders"]) <= 0.15 * exact["total_orders"]
    # The current row and the one before, however many batches there were.
    assert sorted(r["batch_id"] for r in spark.read.parquet(f"{scratch}/gold").collect()) == [2, 3]


def test_stream_to_silver_survives_restart_without_duplicates(spark, sf001, scratch):
    inputs = f"{scratch}/in"
    schema = _split_messages(spark, sf001, inputs)
    stamp = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    first = stream_folder(spark, f"{inputs}/part-0", schema)
    start_stream_to_silver(first, f"{scratch}/silver", f"{scratch}/cp", stamp, True).awaitTermination()
    whole = stream_folder(spark, f"{inputs}/*", schema, max_files_per_trigger=1)
    start_stream_to_silver(whole, f"{scratch}/silver", f"{scratch}/cp", stamp, True).awaitTermination()
    _, expected = duckdb_rows(sf001, live.STREAM_TO_SILVER_SQL)
    assert spark_rows(read_appended(spark, f"{scratch}/silver", live_silver_rows(whole).schema)) == expected


def test_daily_window_drops_late_message(spark, scratch):
    # Made-up messages fed one file per trigger; d is from the previous day and
    # late. Lateness is judged against the watermark of the batch before, so the
    # on-time f carries the watermark past the first day before d arrives.
    batches = [
        [("a", "2011-06-01 12:00:00", 1)],
        [("b", "2011-06-01 13:00:00", 10)],
        [("c", "2011-06-02 13:01:00", 100)],
        [("f", "2011-06-02 13:05:00", 100000)],
        [("d", "2011-06-01 08:00:00", 1000), ("e", None, 10000)],
    ]
    offset = 0
    for i, rows in enumerate(batches):
        values = []
        for invoice, when, price in rows:
            date = "null" if when is None else f'"{when}"'
            values.append((0, offset, f'{{"Invoice": "{invoice}", "Quantity": 1, "InvoiceDate": {date}, "Price": {price}}}'))
            offset += 1
        spark.createDataFrame(values, "partition int, offset bigint, value string").coalesce(1) \
            .write.parquet(f"{scratch}/in/b{i}")
    schema = spark.read.parquet(f"{scratch}/in/b0").schema
    stream = stream_folder(spark, f"{scratch}/in/*", schema, max_files_per_trigger=1)
    start_live_daily_metrics(stream, f"{scratch}/daily", f"{scratch}/cp", available_now=True).awaitTermination()
    daily = {r["order_date"]: r["live_revenue_today"] for r in read_current_result(spark, f"{scratch}/daily", live_daily_totals(stream).schema).collect()}
    assert daily == {dt.date(2011, 6, 1): 11.0, dt.date(2011, 6, 2): 100100.0}
    stream_all = stream_folder(spark, f"{scratch}/in/*", schema, max_files_per_trigger=1)
    start_live_order_metrics(stream_all, f"{scratch}/total", f"{scratch}/cp2", available_now=True).awaitTermination()
    total = read_current_result(spark, f"{scratch}/total", live_order_totals(stream_all).schema).first()
    assert total["total_revenue"] == 111111.0 and total["total_orders"] == 6

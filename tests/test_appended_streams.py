"""Rows appended by a stream: each batch counts once, and its small files are merged."""

from pathlib import Path

from pyspark.sql import functions as F

from orderlake.streaming import sinks


def _numbers(spark, path, schema):
    return sorted(row.n for row in sinks.read_appended(spark, path, schema).collect())


def test_batches_merge_and_count_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "MERGED", 2)
    monkeypatch.setattr(sinks, "LAST_LEVEL", 3)
    path, expected = f"{scratch}/rows", []
    schema = spark.range(1).select(F.col("id").alias("n")).schema
    for batch_id in range(20):
        rows = 0 if batch_id in (3, 4, 12) else 2  # some batches are empty
        batch = spark.range(2 * batch_id, 2 * batch_id + rows).select(F.col("id").alias("n")).coalesce(1)
        expected += range(2 * batch_id, 2 * batch_id + rows)
        # A new function each time, as after a restart; some batches are tried twice.
        for _ in range(2 if batch_id in (5, 7, 12, 15) else 1):
            sinks.appending_writer(path)(batch, batch_id)
        if batch_id % 3 == 0 or batch_id in (7, 15):
            assert _numbers(spark, path, schema) == expected
    assert _numbers(spark, path, schema) == expected
    final = [p for p in Path(path).glob("rows/level=3/*/*.parquet")]
    assert len(final) == 2


def test_rows_of_a_batch_that_broke_off_do_not_count(spark, scratch, monkeypatch):
    path = f"{scratch}/rows"
    first, second = (spark.range(i, i + 1).select(F.col("id").alias("n")) for i in (1, 2))
    sinks.appending_writer(path)(first, 0)

    def broken(_):
        def write(*_):
            raise OSError("made up for the test")
        return write
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "current_result_writer", broken)
        try:
            sinks.appending_writer(path)(second, 1)
        except OSError:
            pass
    assert _numbers(spark, path, first.schema) == [1]
    sinks.appending_writer(path)(second, 1)
    assert _numbers(spark, path, first.schema) == [1, 2]

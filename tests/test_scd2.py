import datetime as dt
import random

import pytest

from orderlake.operators.scd2 import apply_change_batch, dim_customer_scd2
from tests.rows import spark_rows

SCHEMA = ("change_id bigint, customer_id string, full_name string, email string, phone string, "
          "country string, updated_at timestamp, extracted_at timestamp")


def _changes(seed, n=400):
    """A made-up change feed: one hot customer with most changes, ties in time,
    repeated rows, null and differently written countries."""
    rng = random.Random(seed)
    start = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for change_id in range(n):
        customer = "hot" if rng.random() < 0.7 else f"c{rng.randint(0, 20)}"
        when = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 5) // 7 * 7)
        country = rng.choice(["UK", " uk", "France", "FRANCE ", None, "Spain"])
        extracted = when + dt.timedelta(days=rng.randint(0, 40))
        row = (change_id, customer, "x", "y", None, country, when, extracted)
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)
    return rows


def _brute_force(rows):
    by_customer = {}
    for row in set(rows):
        if row[5] is not None:
            by_customer.setdefault(row[1], []).append(row)
    out = []
    for customer, changes in by_customer.items():
        changes.sort(key=lambda r: (r[6], r[0]))
        versions, previous = [], None
        for r in changes:
            norm = r[5].strip().lower()
            if norm != previous:
                versions.append((r[5].strip(), r[6]))
            previous = norm
        for i, (country, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            out.append((customer, i + 1, country, start, end, end is None))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bucketed_dimension_matches_brute_force(spark, seed):
    rows = _changes(seed)
    changes = spark.createDataFrame(rows, SCHEMA)
    want = sorted(((c, v, k, s.replace(tzinfo=None).isoformat(), e and e.replace(tzinfo=None).isoformat(), cur)
                   for c, v, k, s, e, cur in _brute_force(rows)), key=repr)
    for bucket_seconds in (60, 3600, 10 ** 9):
        assert spark_rows(dim_customer_scd2(changes, bucket_seconds)) == want


def test_batches_in_any_grouping_equal_a_rebuild(spark):
    rows = _changes(5)
    changes = spark.createDataFrame(rows, SCHEMA)
    rebuilt = spark_rows(dim_customer_scd2(changes))
    months = sorted({r[7].strftime("%Y-%m") for r in rows})
    dimension = None
    for month in months:
        known = changes.where(f"date_format(extracted_at, 'yyyy-MM') <= '{month}'")
        batch = changes.where(f"date_format(extracted_at, 'yyyy-MM') = '{month}'")
        dimension = apply_change_batch(dimension, known, batch)
        again = apply_change_batch(dimension, known, batch)
        assert spark_rows(again) == spark_rows(dimension)
    assert spark_rows(dimension) == rebuilt


def test_customer_active_in_very_many_hours(spark):
    # Made up: one customer changes country every hour. Work per change must not grow with the number of hours.
    hours = 100_000
    changes = spark.range(hours).selectExpr(
        "id AS change_id", "'hot' AS customer_id", "CAST(id % 2 AS string) AS country",
        "timestamp_seconds(id * 3600) AS updated_at")
    found = dim_customer_scd2(changes).selectExpr(
        "count(*) AS n", "max(version) AS last", "count_if(is_current) AS current",
        "count_if(valid_to = valid_from + INTERVAL 1 HOUR) AS closed").first()
    assert tuple(found) == (hours, hours, 1, hours - 1)

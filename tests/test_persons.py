"""Accounts of one person, found through made-up email addresses."""

import datetime as dt
import random

from orderlake.operators.persons import merge_duplicate_customers
from orderlake.plans import crm
from tests.rows import assert_matches_sql

CHANGES = "change_id long, customer_id string, full_name string, email string, phone string, country string, updated_at timestamp, extracted_at timestamp"
START = dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)


def change(number, account, email, day=0):
    at = START + dt.timedelta(days=day)
    return number, account, f"name {number}", email, None if number % 2 else f"{number}", None if number % 3 else "UK", at, at


def test_job_matches_its_sql(spark, sf001):
    assert_matches_sql(crm.merge_duplicate_customers(spark, sf001), sf001, crm.MERGE_DUPLICATE_CUSTOMERS_SQL)


def test_chains_shared_and_blank_addresses(spark, scratch):
    """A long chain, an address that 200 accounts share, random links, and rows that come twice or hold nulls."""
    pick = random.Random(3)
    rows = [change(i, f"c{(i * 7) % 60:02}", f"chain{i + j}@x", j) for i in range(60) for j in (0, 1)]
    rows += [change(1000 + i, f"s{i}", pick.choice(["Desk@Shop ", "\tdesk@shop"])) for i in range(200)]
    rows += [change(2000 + i, f"r{pick.randrange(80)}", f"r{pick.randrange(90)}@x", pick.randrange(9)) for i in range(90)]
    rows += [change(3000, "n1", None), change(3001, "n2", None), change(3002, "n3", " "), change(3003, "n4", "")]
    # Numbers are unique, repeated rows apart.
    rows = [(number, *row[1:]) for number, row in enumerate(rows)]
    spark.createDataFrame(rows + rows[::5], CHANGES).coalesce(1).write.parquet(f"{scratch}/parts")
    found = merge_duplicate_customers(spark.read.parquet(f"{scratch}/parts")).cache()
    sql = crm.MERGE_DUPLICATE_CUSTOMERS_SQL.replace("customer_updates", f"read_parquet('{scratch}/parts/*.parquet')")
    assert_matches_sql(found, scratch, sql)
    sizes = {r.customer_id: len(r.accounts) for r in found.collect()}
    assert sizes["s0"] == 200 and sizes["n1"] == sizes["n2"] == sizes["n3"] == sizes["n4"] == 1
    assert sum(sizes.values()) == len({row[1] for row in rows})


def test_no_changes(spark):
    assert merge_duplicate_customers(spark.createDataFrame([], CHANGES)).count() == 0

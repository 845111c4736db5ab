"""Baskets, returns and customer records against brute-force results over made-up lines."""

import datetime as dt
import random
from itertools import permutations

import pytest

from orderlake.operators import baskets
from orderlake.operators.profile import customer_profile
from orderlake.plans import baskets as jobs
from orderlake.plans import crm
from tests.rows import assert_matches_sql

LINES = "invoice_id string, product_id string, customer_id string, invoice_date timestamp, quantity int"
START = dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job,sql", [(jobs.bought_together, jobs.BOUGHT_TOGETHER_SQL), (jobs.trace_refunds, jobs.TRACE_REFUNDS_SQL),
                                     (crm.customer_profile, crm.CUSTOMER_PROFILE_SQL)])
def test_job_matches_its_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def test_refunds_find_the_latest_earlier_purchase(spark):
    """One customer has most lines; times tie, lie around midnight and are missing, and lines repeat."""
    pick = random.Random(1)
    lines = []
    for i in range(900):
        at = None if pick.random() < 0.05 else START + dt.timedelta(minutes=pick.choice([0, 1, 1439, 1440, 1441, pick.randrange(20_000)]))
        lines.append((f"{'C' if i % 3 else ''}{pick.randrange(99)}", pick.choice(["A", "B", None]), pick.choice(["1", "1", "1", "2", None]), at, pick.choice([-2, 0, 3, 4, None])))
    lines += lines[:100]
    silver = spark.createDataFrame(lines, LINES)
    want = []
    for invoice, product, customer, at, quantity in lines:
        if quantity is not None and quantity < 0:
            earlier = [(t, i) for i, p, c, t, q in lines if (q or 0) > 0 and None not in (p, c, t, at) and (p, c) == (product, customer) and t <= at]
            t, i = max(earlier, default=(None, None))
            want.append((invoice, product, customer, at, quantity, i, t, (at.date() - t.date()).days if t else None))
    found = [tuple(x.replace(tzinfo=dt.timezone.utc) if isinstance(x, dt.datetime) else x for x in r) for r in baskets.trace_refunds(silver).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    again = baskets.trace_refunds(silver.unionByName(silver.where("quantity > 0"))).collect()
    assert sorted(map(str, again)) == sorted(map(str, baskets.trace_refunds(silver).collect()))


def test_companions_of_small_and_very_large_baskets(spark):
    pick = random.Random(2)
    products = [f"p{i:03}" for i in range(300)]
    held = {f"i{n}": set(pick.choices(products[:12], k=pick.randrange(1, 6))) for n in range(200)} | {"large": set(products), "other": set(products[5:])}
    lines = [(i, p, None, START, 1) for i, items in held.items() for p in items for _ in range(1 + (p < "p003"))]
    lines += [("i0", "SHIP", None, START, 1), ("i1", products[20], None, START, -1), ("C9", products[1], None, START, -1), (None, "p001", None, START, 1), ("i2", None, None, START, 1)]
    catalog = spark.createDataFrame([(p,) for p in products], "stock_code string")
    pairs = baskets.item_pairs(spark.createDataFrame(lines, LINES), catalog).cache()
    counts = {}
    for items in held.values():
        for pair in permutations(items, 2):
            counts[pair] = counts.get(pair, 0) + 1
    assert {(r.item, r.other): r.baskets for r in pairs.where("item < other").collect()} == {p: n for p, n in counts.items() if p[0] < p[1]}
    alone = {p: sum(p in items for items in held.values()) for p in products}
    want = {}
    for a in products:
        best = sorted(((-n, b) for (x, b), n in counts.items() if x == a))[:5]
        want |= {(a, rank): (b, -n) for rank, (n, b) in enumerate(best, 1)}
    found = baskets.companions(pairs).collect()
    assert {(r.product_id, r.rank): (r.companion_id, r.baskets) for r in found} == want
    for r in found:
        assert r.confidence == pytest.approx(r.baskets / alone[r.product_id])
        assert r.lift == pytest.approx(r.baskets * len(held) / alone[r.product_id] / alone[r.companion_id])


def test_no_baskets(spark):
    none = spark.createDataFrame([], LINES)
    assert baskets.companions(baskets.item_pairs(none, spark.createDataFrame([], "stock_code string"))).count() == 0
    assert baskets.trace_refunds(none).count() == 0


def test_each_customer_has_one_record(spark):
    """Made-up customers, known to one source or to several under different spellings."""
    t = [START + dt.timedelta(days=i) for i in range(4)]
    changes = spark.createDataFrame([(1, "7", "Old", "o@x", "UK", t[1]), (3, "7", "New", None, "FR", t[2]), (2, "7", "Mid", "m@x", "DE", t[2]), (4, "8", "Only", "e", None, t[0])],
                                    "change_id long, customer_id string, full_name string, email string, country string, updated_at timestamp")
    silver = spark.createDataFrame([("a", "7.0", t[0], 2.5), ("a", "7.0", t[3], 1.0), ("b", "7", None, None), ("c", "9.0", None, None), ("d", None, t[0], 9.0), ("e", "7.0.0", t[0], 1.0)],
                                   "invoice_id string, customer_id string, invoice_date timestamp, revenue double")
    scores = spark.createDataFrame([("7", 0.1, t[1]), ("7.0", 0.2, t[1]), ("9", 0.3, t[0]), ("9.0", 0.4, None), ("10.0", None, None)], "customer_id string, churn_probability double, scored_at timestamp")
    found = {r.customer_id: (r.full_name, r.email, r.country, r.orders, r.revenue, r.last_order is not None, r.churn_probability) for r in customer_profile(changes, silver, scores).collect()}
    assert found == {"7": ("New", None, "FR", 2, 3.5, True, 0.2), "8": ("Only", "e", None, 0, None, False, None), "9": (None, None, None, 1, None, False, 0.3),
                     "10": (None, None, None, 0, None, False, None), "7.0": (None, None, None, 1, 1.0, True, None)}

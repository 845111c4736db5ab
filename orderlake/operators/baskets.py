"""What customers buy together and what they send back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Items of a basket that are paired within one task; larger baskets are split.
PART_ITEMS = 64


def item_pairs(silver: DataFrame, catalog: DataFrame, part_items: int = PART_ITEMS) -> DataFrame:
    """(item, other, baskets): how many baskets hold both of two catalog products, with item < other.

    A row with item = other counts the baskets that hold one product, and the row without items all
    baskets that aren't empty.

    A basket is the set of products bought on one invoice, so it never exceeds the
    catalog. It is cut into parts of ``part_items`` products, and each pair of
    parts is a row of its own: the pairs of a very large basket are formed by many tasks,
    and counted there before they are shuffled."""
    known = catalog.select(F.col("stock_code").alias("product_id")).distinct()
    bought = silver.where((F.col("quantity") > 0) & F.col("invoice_id").isNotNull()).select("invoice_id", "product_id")
    baskets = bought.join(known, "product_id", "left_semi").groupBy("invoice_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    parts = F.ceil(F.size("items") / F.lit(part_items)).cast("int")
    starts = baskets.select("invoice_id", "items", F.explode(F.sequence(F.lit(0), parts - 1)).alias("i"), parts.alias("parts"))
    both = starts.select("invoice_id", "i", F.explode(F.sequence("i", F.col("parts") - 1)).alias("j"), "items").select(
        "invoice_id", "i", "j",
        F.slice("items", F.col("i") * part_items + 1, F.lit(part_items)).alias("left"),
        F.slice("items", F.col("j") * part_items + 1, F.lit(part_items)).alias("right"))
    pairs = F.flatten(F.transform("left", lambda a: F.transform(
        F.filter("right", lambda b: b >= a), lambda b: F.struct(a.alias("item"), b.alias("other")))))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("item"), F.lit(None).cast("string").alias("other")))
    return (both.repartition("invoice_id", "i", "j")
            .select(F.inline(F.when((F.col("i") == 0) & (F.col("j") == 0), F.concat(whole, pairs)).otherwise(pairs)))
            .groupBy("item", "other").agg(F.count("*").alias("baskets")))


def companions(pairs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products most often bought with each product, from the stored counts of ``item_pairs``.

    confidence is the share of the product's baskets that hold the companion, lift
    how much larger that is than the companion's share of all baskets. Equal counts are ordered by product code.
    A product never bought with another has no row."""
    total = pairs.where("item is null").select("baskets").first()
    one = pairs.where("item = other").select(F.col("item").alias("product_id"), F.col("baskets").alias("alone"))
    two = pairs.where("item < other")
    both = two.select(F.col("item").alias("product_id"), F.col("other").alias("companion_id"), "baskets").unionByName(
        two.select(F.col("other").alias("product_id"), F.col("item").alias("companion_id"), "baskets"))
    best = Window.partitionBy("product_id").orderBy(F.desc("baskets"), "companion_id")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    confidence = F.col("baskets") / F.col("alone")
    return (top.join(one, "product_id").join(one.select(F.col("product_id").alias("companion_id"), F.col("alone").alias("companion_alone")), "companion_id")
            .select("product_id", "rank", "companion_id", "baskets", confidence.alias("confidence"),
                    (confidence / (F.col("companion_alone") / F.lit(total[0] if total else None))).alias("lift")))


def trace_refunds(silver: DataFrame) -> DataFrame:
    """Every refunded line with the customer's latest purchase of the product up to then.

    An as-of join in two steps that never pairs all lines of a customer and
    product. Purchases are gathered per day, with the last one before that day
    carried along, so a window holds one row a day at most. Each refund then looks up its own
    day; adaptive execution can split the refunds of a customer with very many.

    Of purchases at the same time the one with the largest invoice id counts. A refund without customer, product or time, or without
    an earlier purchase, has no purchase. Repeated refund lines stay, repeated purchases change nothing."""
    key = ["customer_id", "product_id", "day"]
    lines = silver.select("invoice_id", "product_id", "customer_id", "invoice_date", "quantity", F.to_date("invoice_date").alias("day"))
    refunds = lines.where(F.col("quantity") < 0)
    moments = (lines.where((F.col("quantity") != 0) & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("invoice_date").isNotNull())
               .groupBy(*key, "invoice_date").agg(F.max(F.when(F.col("quantity") > 0, F.col("invoice_id"))).alias("invoice_id")))
    purchase = F.struct(F.col("invoice_date").alias("at"), F.col("invoice_id").alias("invoice"))
    days = moments.groupBy(*key).agg(F.collect_list(F.when(F.col("invoice_id").isNotNull(), purchase)).alias("bought"))
    before = Window.partitionBy("customer_id", "product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("earlier", F.last(F.array_max("bought"), ignorenulls=True).over(before))
    found = refunds.join(days, key, "left").withColumn("purchase", F.coalesce(
        F.array_max(F.filter("bought", lambda p: p["at"] <= F.col("invoice_date"))), "earlier"))
    return found.select("invoice_id", "product_id", "customer_id", "invoice_date", "quantity",
                        F.col("purchase.invoice").alias("purchase_invoice_id"), F.col("purchase.at").alias("purchase_date"),
                        F.datediff("invoice_date", "purchase.at").alias("days_to_return"))

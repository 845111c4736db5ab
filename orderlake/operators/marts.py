"""Gold marts built from silver: order facts, product dimension, period sales,
customer value and top products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import MONEY, money_sum, plain_customer_id


def fact_orders(silver: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """One row per invoice: lines, units, revenue, earliest order time, the
    account, and the customer dimension version valid at that time.

    Past versions are listed under each month they cover and looked up by
    account and month, so an account with many orders and many versions never
    compares them all. An account has one current version, looked up by account
    alone. Lines are reduced by invoice and account first, since the smallest
    account number is text, which only a sorting aggregate can find."""
    exact = F.col("revenue").try_cast(MONEY)
    parts = silver.groupBy("invoice_id", "customer_id").agg(
        F.min("invoice_date").alias("invoice_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(exact).alias("exact"),
        F.sum(F.when(exact.isNull(), F.col("revenue"))).alias("too_large"),
    )
    total, rest = F.sum("exact").cast("double"), F.sum("too_large")
    invoices = parts.groupBy("invoice_id").agg(
        F.min("invoice_date").alias("invoice_date"),
        F.min("customer_id").alias("customer_id"),
        F.sum("lines").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.coalesce(total + rest, total, rest).alias("revenue"),
    ).select("*", F.col("invoice_id").startswith("C").alias("is_refund"),
             plain_customer_id(F.col("customer_id")).alias("account"),
             F.trunc(F.to_date("invoice_date"), "month").alias("month"))
    versions = dim_customer.select(F.col("customer_id").alias("account"), "valid_from", "valid_to",
                                   F.struct("version", "country").alias("found"))
    months = F.expr("sequence(trunc(to_date(valid_from), 'month'), trunc(to_date(valid_to), 'month'), interval 1 month)")
    past = versions.where(F.col("valid_to").isNotNull()).select("*", F.explode(months).alias("month")).alias("past")
    current = versions.where(F.col("valid_to").isNull()).alias("current")
    orders = invoices.alias("orders")
    joined = orders.join(past, (F.col("orders.account") == F.col("past.account")) & (F.col("orders.month") == F.col("past.month"))
                         & (F.col("past.valid_from") <= F.col("invoice_date")) & (F.col("invoice_date") < F.col("past.valid_to")), "left")
    joined = joined.join(current, (F.col("orders.account") == F.col("current.account"))
                         & (F.col("current.valid_from") <= F.col("invoice_date")), "left")
    found = F.coalesce("past.found", "current.found")
    return joined.select(
        "invoice_id", "invoice_date", "customer_id", "lines", "units", "revenue", "is_refund",
        found["version"].alias("customer_version"), found["country"].alias("customer_country"),
    )


def dim_product(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per product sold: latest description and price, catalog category,
    first and last sale.

    Latest means latest order time with undated rows last; equal times prefer
    the larger text or value. Lines are first reduced to the distinct
    descriptions and prices of each product by a hash aggregate; only those few
    rows are ordered."""
    sold = F.when(F.col("quantity") > 0, F.col("invoice_date"))
    variants = silver.where(F.col("product_id").isNotNull()).groupBy("product_id", "description", "price").agg(
        F.max("invoice_date").alias("latest"),
        F.min(sold).alias("first_sold"),
        F.max(sold).alias("last_sold"),
    )

    def newest(column: str) -> Column:
        order = F.struct(F.col("latest").isNotNull(), F.col("latest"), F.col(column))
        return F.max_by(column, F.when(F.col(column).isNotNull(), order)).alias(column)
    products = variants.groupBy("product_id").agg(
        newest("description"), newest("price"),
        F.min("first_sold").alias("first_sold"), F.max("last_sold").alias("last_sold"))
    categories = catalog.select(F.col("stock_code").alias("product_id"), "category")
    return products.join(categories, "product_id", "left").select(
        "product_id", "description", "price", "category", "first_sold", "last_sold")


GRAINS = {"day": 1, "month": None}


def sales_by_period(silver: DataFrame, grain: str = "day") -> DataFrame:
    """Orders, units and revenue per UTC day or month, with the revenue of the
    period before and the change from it.

    The previous period is matched by date arithmetic (a day or a month back),
    not by row order, so a gap reads null. Silver is scanned once; the pairing
    with the previous period happens on the small per-period table."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}")
    dated = silver.where(F.col("invoice_date").isNotNull())
    if grain == "day":
        period = F.to_date("invoice_date")
    else:
        period = F.trunc(F.to_date("invoice_date"), "month")
    per_period = dated.groupBy(period.alias("period")).agg(
        F.count_distinct("invoice_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum(F.col("revenue")).alias("revenue"),
    )
    if grain == "day":
        following = F.date_add("period", 1)
    else:
        following = F.add_months("period", 1)
    # Each period emits its own row and a carrier of its revenue into the next
    # period; one small aggregate then pairs them without rescanning silver.
    own = F.struct(F.col("period"), F.col("orders"), F.col("units"), F.col("revenue"),
                   F.lit(None).cast("double").alias("prev_revenue"), F.lit(True).alias("own"))
    carrier = F.struct(following.alias("period"), F.lit(None).cast("bigint").alias("orders"),
                       F.lit(None).cast("bigint").alias("units"), F.lit(None).cast("double").alias("revenue"),
                       F.col("revenue").alias("prev_revenue"), F.lit(False).alias("own"))
    paired = per_period.select(F.inline(F.array(own, carrier))).groupBy("period").agg(
        F.max("own").alias("own"),
        F.max("orders").alias("orders"),
        F.max("units").alias("units"),
        F.max("revenue").alias("revenue"),
        F.max("prev_revenue").alias("prev_revenue"),
    ).where("own")
    return paired.select(
        "period", "orders", "units", "revenue", "prev_revenue",
        (F.col("revenue") - F.col("prev_revenue")).alias("revenue_change"),
    )


def customer_value(silver: DataFrame) -> DataFrame:
    """Lifetime revenue, orders, refund orders, average order value and first and
    last order per identified account.

    Lines are first reduced to one row per (account, invoice), which also
    spreads a very large account over many shuffle partitions; the second
    aggregate then counts invoices without a distinct."""
    identified = silver.where(F.col("customer_id").isNotNull())
    exact = F.col("revenue").try_cast(MONEY)
    invoices = identified.groupBy("customer_id", "invoice_id").agg(
        F.sum(exact).alias("invoice_revenue"),
        F.sum(F.when(exact.isNull(), F.col("revenue"))).alias("too_large"),
        F.min("invoice_date").alias("first_order"),
        F.max("invoice_date").alias("last_order"),
    )
    per_customer = invoices.groupBy("customer_id").agg(
        F.sum("invoice_revenue").cast("double").alias("exact"),
        F.sum("too_large").alias("too_large"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("invoice_id").startswith("C")).alias("refund_orders"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    )
    # Amounts beyond the fixed-point type are added as doubles.
    revenue = F.coalesce(F.col("exact") + F.col("too_large"), "exact", "too_large")
    return per_customer.withColumn("revenue", revenue).select(
        "customer_id", "revenue", "orders", "refund_orders",
        F.try_divide(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
        "first_order", "last_order",
    )


def product_performance(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most revenue (ties by product code), with units
    and distinct buyers. The top-k is taken per partition and merged, so only
    ``k`` rows per task travel; the rank is numbered over those ``k`` rows."""
    per_product = silver.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        money_sum(F.col("revenue")).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("customer_id").alias("buyers"),
    ).where(F.col("revenue").isNotNull())
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    top = per_product.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id", "revenue", "units", "buyers",
    )


def order_totals(orders: DataFrame, invoice_col: str = "invoice_id", quantity_col: str = "quantity",
                 exact: bool = False, rsd: float = 0.05) -> DataFrame:
    """Ungrouped totals: distinct invoices (HyperLogLog++ at ``rsd`` unless
    ``exact``), revenue and units. Empty input gives 0, null, null."""
    invoices = (F.count_distinct(invoice_col) if exact
                else F.approx_count_distinct(invoice_col, rsd))
    return orders.agg(
        invoices.cast("bigint").alias("total_orders"),
        money_sum(F.col("revenue")).alias("total_revenue"),
        F.sum(quantity_col).cast("bigint").alias("total_items_sold"),
    )


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Monthly acquisition cohorts and how many of their customers are active in
    each later month.

    A customer's cohort is the UTC month of its first dated identified line;
    any dated line, refunds included, makes it active in a month. Silver is
    scanned once: lines reduce to distinct (customer, month) pairs, the cohort
    is a window over each customer's few months, and the cohort size a window
    over each cohort's few rows, so no intermediate result is read twice."""
    month = F.trunc(F.to_date("invoice_date"), "month")
    active = (silver.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
              .select("customer_id", month.alias("active_month")).distinct())
    cohort = F.min("active_month").over(Window.partitionBy("customer_id"))
    months_since = F.months_between("active_month", "cohort_month").cast("int")
    counts = (active.withColumn("cohort_month", cohort)
              .groupBy("cohort_month", months_since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "months_since", "customers", size.alias("cohort_size"),
        (F.col("customers") / size).alias("retention"),
    )

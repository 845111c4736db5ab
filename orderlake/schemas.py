"""Column layouts of the lakehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Landing drop: every field arrives as text; file metadata comes first.
LANDING_FIELDS = ["invoice", "stock_code", "description", "quantity", "invoice_date",
                  "price", "customer_id", "country"]
LANDING_COLUMNS = ["source_file", "file_modified_at", *LANDING_FIELDS, "channel"]

# Header names of the landing CSV files, in file order, and the landing column each
# one feeds.
CSV_HEADER_TO_LANDING = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
    "Channel": "channel",
}

SILVER_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("revenue", T.DoubleType()),
])
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

# The eight source fields that identify a silver line.
SILVER_SOURCE_KEY = ["invoice_id", "product_id", "description", "quantity",
                     "invoice_date", "price", "customer_id", "country"]

# One live order message, as published on the order topic.
ORDER_MESSAGE_SCHEMA = T.StructType([
    T.StructField("Invoice", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("InvoiceDate", T.StringType()),
    T.StructField("Price", T.DoubleType()),
    T.StructField("Customer ID", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("Channel", T.StringType()),
])

CRM_SCORES_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("churn_probability", T.DoubleType()),
    T.StructField("churn_label", T.IntegerType()),
    T.StructField("recency_days", T.IntegerType()),
    T.StructField("frequency", T.IntegerType()),
    T.StructField("monetary", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])
CRM_COLUMNS = CRM_SCORES_SCHEMA.fieldNames()

FEATURE_COLUMNS = ["recency_days", "frequency", "monetary"]

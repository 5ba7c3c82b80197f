"""The star schema and the flat export layout.

The star has three tables: ``dim_customers`` (one row per customer),
``dim_products`` (one row per product) and ``fact_orders`` (one row per order
line, keyed by ``row_id``; ``order_id`` is shared by an order's lines).  The
flat export carries all of them on every line as text, plus delivery columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# CSV header of each business column, and the column name it loads into.
EXPORT_HEADERS = {
    "Row ID": "row_id",
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Ship Date": "ship_date",
    "Ship Mode": "ship_mode",
    "Customer ID": "customer_id",
    "Customer Name": "customer_name",
    "Segment": "segment",
    "Country": "country",
    "City": "city",
    "State": "state",
    "Postal Code": "postal_code",
    "Region": "region",
    "Product ID": "product_id",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Product Name": "product_name",
    "Sales": "sales",
    "Quantity": "quantity",
    "Discount": "discount",
    "Profit": "profit",
}

EXPORT_COLUMNS = list(EXPORT_HEADERS.values())

# Delivery columns recorded when a file lands: the file, the line within the
# file (the header is line 1) and the UTC delivery time.
DELIVERY_COLUMNS = ["source_file", "line_no", "exported_at"]

# Delivery order: earlier delivery first, then file, then line.
DELIVERY_ORDER = ["exported_at", "source_file", "line_no"]

CUSTOMER_ATTRIBUTES = ["customer_name", "segment", "country", "city", "state",
                       "postal_code", "region"]
CUSTOMER_COLUMNS = ["customer_id"] + CUSTOMER_ATTRIBUTES

PRODUCT_ATTRIBUTES = ["category", "sub_category", "product_name"]
PRODUCT_COLUMNS = ["product_id"] + PRODUCT_ATTRIBUTES

FACT_COLUMNS = ["row_id", "order_id", "order_date", "ship_date", "ship_mode",
                "customer_id", "product_id", "sales", "quantity", "discount", "profit"]

MONEY = T.DecimalType(10, 2)
DISCOUNT = T.DecimalType(4, 2)
TOTAL = T.DecimalType(20, 2)

CUSTOMER_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType(), False)]
    + [T.StructField(c, T.StringType()) for c in CUSTOMER_ATTRIBUTES])

PRODUCT_SCHEMA = T.StructType(
    [T.StructField("product_id", T.StringType(), False)]
    + [T.StructField(c, T.StringType()) for c in PRODUCT_ATTRIBUTES])

FACT_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("sales", MONEY),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", DISCOUNT),
    T.StructField("profit", MONEY),
])

# The delivered export: 21 business columns as text plus delivery columns.
EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS]
    + [T.StructField("source_file", T.StringType(), False),
       T.StructField("line_no", T.LongType(), False),
       T.StructField("exported_at", T.TimestampType(), False)])

# Length limits of the star's text columns, in characters.
LENGTH_LIMITS = {
    "order_id": 20,
    "ship_mode": 30,
    "customer_id": 20,
    "customer_name": 100,
    "segment": 50,
    "country": 50,
    "city": 50,
    "state": 50,
    "postal_code": 10,
    "region": 20,
    "product_id": 20,
    "category": 50,
    "sub_category": 50,
    "product_name": 255,
}

# Typed columns: a present value that does not convert is invalid.
TYPED_COLUMNS = ["row_id", "order_date", "ship_date", "sales", "quantity", "discount", "profit"]

STAR_TABLES = ("dim_customers", "dim_products", "fact_orders")

"""Declarations of the feeds, the Silver tables and the warehouse tables.

Each feed is declared once: its file columns, the renames into warehouse
names, its natural key and the columns the warehouse bounds in width.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
D = T.DateType()
I32 = T.IntegerType()
I64 = T.LongType()
F64 = T.DoubleType()

# Audit columns every feed file carries after its own columns.
AUDIT_FIELDS = [
    T.StructField("op", S),
    T.StructField("created_at", TS),
    T.StructField("updated_at", TS),
    T.StructField("batch_id", S),
    T.StructField("source", S),
]

# Columns the landing zone adds to every file row: the date folder, the file
# name and the 1-based data line in that file.
LINEAGE_FIELDS = [
    T.StructField("feed_date", D),
    T.StructField("batch_name", S),
    T.StructField("line_no", I32),
]

CUSTOMER_FEED_FIELDS = [
    T.StructField("customerId", S),
    T.StructField("name", S),
    T.StructField("email", S),
    T.StructField("phone", S),
    T.StructField("address", S),
    T.StructField("city", S),
    T.StructField("state", S),
    T.StructField("zipcode", S),
    T.StructField("country", S),
    T.StructField("signup_date", D),
]

PRODUCT_FEED_FIELDS = [
    T.StructField("productId", S),
    T.StructField("productName", S),
    T.StructField("brandName", S),
    T.StructField("productDescription", S),
    T.StructField("price", F64),
    T.StructField("productCategory", S),
]

ORDER_FEED_FIELDS = [
    T.StructField("orderId", S),
    T.StructField("customerId", S),
    T.StructField("orderDate", TS),
    T.StructField("paymentMethod", S),
    T.StructField("orderPlatform", S),
]

ORDER_LINE_FEED_FIELDS = [
    T.StructField("orderDetailId", S),
    T.StructField("orderId", S),
    T.StructField("productId", S),
    T.StructField("Quantity", I64),
]


def file_schema(fields: list[T.StructField]) -> T.StructType:
    """Schema of one feed file as written: feed columns then audit columns."""
    return T.StructType(list(fields) + AUDIT_FIELDS)


def feed_schema(fields: list[T.StructField]) -> T.StructType:
    """Schema of a landed feed: file columns plus date, file name and line."""
    return T.StructType(list(fields) + AUDIT_FIELDS + LINEAGE_FIELDS)


CUSTOMER_FEED = feed_schema(CUSTOMER_FEED_FIELDS)
PRODUCT_RECORDS = feed_schema(PRODUCT_FEED_FIELDS)
ORDER_FEED = feed_schema(ORDER_FEED_FIELDS)
ORDER_LINE_FEED = feed_schema(ORDER_LINE_FEED_FIELDS)

# Header of a raw product CSV file, in file order.
PRODUCT_FILE_HEADER = [
    "productId", "productName", "brandName", "productDescription", "price",
    "productCategory", "op", "created_at", "updated_at", "batch_id", "source",
]

# Feed name -> (table schema of the landed feed, natural key column).
FEEDS = {
    "customers": (CUSTOMER_FEED, "customerId"),
    "products": (PRODUCT_RECORDS, "productId"),
    "orders": (ORDER_FEED, "orderId"),
    "order_details": (ORDER_LINE_FEED, "orderDetailId"),
}

# Feed-to-warehouse column names.
CUSTOMER_RENAMES = {
    "customerId": "customer_id",
    "email": "cust_email",
    "phone": "cust_phone",
    "address": "cust_address",
    "city": "cust_city",
    "country": "cust_country",
    "op": "cdc_operation",
}
PRODUCT_RENAMES = {
    "productId": "product_id",
    "productName": "product_name",
    "brandName": "brand_name",
    "productDescription": "product_description",
    "productCategory": "product_category",
    "op": "cdc_operation",
}
ORDER_RENAMES = {
    "orderId": "order_id",
    "customerId": "order_customer_id",
    "paymentMethod": "payment_method",
    "orderPlatform": "order_platform",
}
ORDER_LINE_RENAMES = {
    "orderDetailId": "order_details_id",
    "orderId": "order_id",
    "productId": "product_id",
    "Quantity": "product_quantity",
}

AUDIT_COLUMNS = ["created_at", "updated_at", "batch_id", "source"]

SILVER_CUSTOMER_COLUMNS = [
    "customer_id", "cust_email", "cust_phone", "cust_address", "cust_city",
    "state", "zipcode", "cust_country", "signup_date", "cdc_operation",
    *AUDIT_COLUMNS, "hash_value", "record_start_ts", "record_end_ts",
    "ingestion_date", "active_flag", "cust_first_name", "cust_last_name",
]
SILVER_PRODUCT_COLUMNS = [
    "product_id", "product_name", "brand_name", "product_description",
    "product_price", "product_category", "cdc_operation", *AUDIT_COLUMNS,
    "hash_value", "record_start_ts", "record_end_ts", "ingestion_date",
    "active_flag",
]
SILVER_ORDER_COLUMNS = [
    "order_id", "order_customer_id", "order_date", "payment_method",
    "order_platform", *AUDIT_COLUMNS, "order_year", "order_month",
    "ingestion_date",
]
SILVER_ORDER_LINE_COLUMNS = [
    "order_details_id", "order_id", "product_id", "product_quantity",
    *AUDIT_COLUMNS, "ingestion_date",
]
# Silver rows keep the file name and line they came from, so later steps can
# order the changes of one run deterministically.
SILVER_LINEAGE = ["batch_name", "line_no"]

# Open end of a current SCD2 version.
OPEN_END = "9999-12-31 00:00:00"


def _fields(pairs):
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in pairs])


DIM_CUSTOMER = _fields([
    ("customer_sk", I64, False), ("cdc_operation", S, True),
    ("customer_id", S, False), ("cust_email", S, True), ("cust_phone", S, True),
    ("cust_address", S, True), ("cust_country", S, True), ("cust_city", S, True),
    ("hash_value", S, True), ("record_start_ts", TS, True),
    ("record_end_ts", TS, True), ("active_flag", I32, True),
    ("cust_first_name", S, True), ("cust_last_name", S, True),
])
DIM_PRODUCT = _fields([
    ("product_sk", I64, False), ("cdc_operation", S, True),
    ("product_id", S, False), ("product_name", S, True), ("brand_name", S, True),
    ("product_description", S, True), ("product_price", F64, True),
    ("product_category", S, True), ("hash_value", S, True),
    ("record_start_ts", TS, True), ("record_end_ts", TS, True),
    ("active_flag", I32, True),
])
FACT_ORDERS = _fields([
    ("order_id", S, False), ("order_customer_id", S, True), ("order_date", D, True),
    ("order_status", S, True), ("payment_method", S, True),
    ("order_platform", S, True), ("order_year", I32, True),
    ("order_month", I32, True), ("ingestion_date", D, True),
])
FACT_ORDER_DETAILS = _fields([
    ("order_details_id", S, False), ("order_id", S, True), ("product_id", S, True),
    ("product_quantity", I64, True), ("ingestion_date", D, True),
])
SALES_MART = _fields([
    ("order_id", S, True), ("order_date", D, True), ("payment_method", S, True),
    ("order_platform", S, True), ("order_month", I32, True),
    ("order_year", I32, True), ("order_details_id", S, True),
    ("product_quantity", I64, True), ("product_name", S, True),
    ("brand_name", S, True), ("product_category", S, True),
    ("total_revenue", F64, True), ("customer_id", S, True),
    ("cust_city", S, True), ("cust_country", S, True),
])

# Declared string widths of the warehouse: cdc_operation 50, the customer
# address 65,535, the product description unbounded, every other string 64.
DEFAULT_WIDTH = 64
WIDTH_OVERRIDES = {"cdc_operation": 50, "cust_address": 65535, "product_description": None}


def width_of(column: str) -> int | None:
    """Declared maximum length of a warehouse string column (None: unbounded)."""
    return WIDTH_OVERRIDES.get(column, DEFAULT_WIDTH)


def string_widths(schema: T.StructType) -> dict[str, int]:
    """Bounded string columns of a warehouse table and their widths."""
    out = {}
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType) and width_of(f.name) is not None:
            out[f.name] = width_of(f.name)
    return out

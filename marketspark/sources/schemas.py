"""Schemas of the input tables. All timestamps are timezone-naive."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Order lifecycle timestamp columns.
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_AT = "order_estimated_delivery_date"
# Review submission timestamp column.
ANSWERED_AT = "review_answer_timestamp"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per order.
ORDERS = _build_schema(
    order_id=StringType(),
    customer_id=StringType(),
    order_status=StringType(),
    order_purchase_timestamp=TimestampNTZType(),
    order_approved_at=TimestampNTZType(),
    order_delivered_carrier_date=TimestampNTZType(),
    order_delivered_customer_date=TimestampNTZType(),
    order_estimated_delivery_date=TimestampNTZType(),
)

# One row per unit sold. Identical rows are additional units, not duplicates.
ORDER_ITEMS = _build_schema(
    order_id=StringType(),
    product_id=StringType(),
    seller_id=StringType(),
    shipping_limit_date=TimestampNTZType(),
    price=DoubleType(),
    freight_value=DoubleType(),
)

# One row per review. An order may have multiple reviews, and review_id is not unique.
ORDER_REVIEWS = _build_schema(
    review_id=StringType(),
    order_id=StringType(),
    review_score=IntegerType(),
    review_comment_message=StringType(),
    review_answer_timestamp=TimestampNTZType(),
)

# One row per customer.
CUSTOMERS = _build_schema(
    customer_id=StringType(),
    customer_zip_code_prefix=LongType(),
    customer_city=StringType(),
    customer_state=StringType(),
)

# One row per listing. A seller may appear multiple times, with the same or different locations.
SELLERS = _build_schema(
    seller_id=StringType(),
    seller_zip_code_prefix=LongType(),
    seller_city=StringType(),
    seller_state=StringType(),
)

# Sample coordinates, many per zip code prefix.
GEOLOCATION = _build_schema(
    geolocation_zip_code_prefix=LongType(),
    geolocation_lat=DoubleType(),
    geolocation_lng=DoubleType(),
)

# One row per product. The "lenght" misspelling matches the source exports.
PRODUCTS = _build_schema(
    product_id=StringType(),
    product_category_name=StringType(),
    product_name_lenght=IntegerType(),
    product_description_lenght=IntegerType(),
    product_photos_qty=IntegerType(),
    product_weight_g=DoubleType(),
    product_length_cm=DoubleType(),
    product_height_cm=DoubleType(),
    product_width_cm=DoubleType(),
)

# One row per source-language category name.
CATEGORY_TRANSLATION = _build_schema(
    product_category_name=StringType(),
    product_category_name_english=StringType(),
)

# One row per CDC event received, with the order's full after-image as string columns.
ORDER_FEED = _build_schema(
    change_id=LongType(),
    changed_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    **dict.fromkeys(ORDERS.names, StringType()),
)

# One row per customer follow-up to a review. Rows with the same followup_id are duplicates.
REVIEW_FOLLOWUPS = _build_schema(
    followup_id=LongType(),
    review_id=StringType(),
    sent_at=TimestampNTZType(),
    followup_message=StringType(),
)

# An archive of CSV files, one row per record. Record 0 is the header.
CSV_RECORDS = _build_schema(
    file_path=StringType(), record_no=LongType(), record_text=StringType()
)

# Core marketplace tables.
MARKET_TABLES = {
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_reviews": ORDER_REVIEWS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
    "products": PRODUCTS,
    "product_category_name_translation": CATEGORY_TRANSLATION,
}

ALL_TABLES = MARKET_TABLES | {
    "order_feed": ORDER_FEED,
    "review_followups": REVIEW_FOLLOWUPS,
    "csv_records": CSV_RECORDS,
}

# Primary keys, which the query plans assume are unique and non-null.
UNIQUE_KEYS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
    "product_category_name_translation": "product_category_name",
}

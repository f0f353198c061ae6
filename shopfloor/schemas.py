"""Schemas of the raw retail tables."""

from pyspark.sql import types as T

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("ship_date", T.StringType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sales", T.DecimalType(18, 4)),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("profit", T.DecimalType(18, 4)),
    T.StructField("loaded_at", T.TimestampType()),
])

ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINES_SCHEMA.fields]

# Numeric measures of an order line; row_id is an identifier, not a measure.
ORDER_LINE_MEASURES = ["sales", "quantity", "discount", "profit"]

LISTINGS_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in (
        "product_id", "title", "product_description", "rating",
        "ratings_count", "initial_price", "final_price", "discount",
        "category", "seller_information", "product_details")]
)

LISTING_COLUMNS = [f.name for f in LISTINGS_SCHEMA.fields]

# Every listing column but the file-order column is data.
LISTING_DATA_COLUMNS = LISTING_COLUMNS[1:]

REGION_STATES_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
])

# Column order of the cleaned product table.
CLEANED_LISTING_COLUMNS = LISTING_COLUMNS + [
    "price_difference", "popularity_score", "quantity", "total_amount"]

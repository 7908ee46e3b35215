"""Fixed schemas of the order-line fact table, the raw feed and the dimensions."""

from pyspark.sql import types as T

ORDER_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_number", T.StringType()),
    T.StructField("sales_channel", T.StringType()),
    T.StructField("warehouse_code", T.StringType()),
    T.StructField("procured_date", T.DateType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("sales_team_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("order_quantity", T.IntegerType()),
    T.StructField("discount_applied", T.DecimalType(4, 3)),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("unit_cost", T.DecimalType(12, 2)),
    T.StructField("loaded_at", T.TimestampType()),
])

# Business columns of an order line, i.e. everything except the load time.
BUSINESS_COLUMNS = [f.name for f in ORDER_LINES.fields if f.name != "loaded_at"]

# The raw feed keeps every business field as text, exactly as received.
ORDER_FEED = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
    + [T.StructField(name, T.StringType()) for name in BUSINESS_COLUMNS]
)

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
])

STORE_LOCATIONS = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("store_type", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("population", T.LongType()),
    T.StructField("median_income", T.IntegerType()),
    T.StructField("time_zone", T.StringType()),
])

STATE_REGIONS = T.StructType([
    T.StructField("state_code", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()),
])

SALES_TEAMS = T.StructType([
    T.StructField("sales_team_id", T.LongType()),
    T.StructField("sales_team", T.StringType()),
    T.StructField("region", T.StringType()),
])

PROMOTIONS = T.StructType([
    T.StructField("promotion_id", T.LongType()),
    T.StructField("promotion_name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("discount", T.DecimalType(4, 3)),
    T.StructField("sales_channel", T.StringType()),
    T.StructField("product_name", T.StringType()),
])

TABLE_SCHEMAS = {
    "order_lines": ORDER_LINES,
    "order_feed": ORDER_FEED,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "store_locations": STORE_LOCATIONS,
    "state_regions": STATE_REGIONS,
    "sales_teams": SALES_TEAMS,
    "promotions": PROMOTIONS,
}

"""Read a flat sales CSV export (one row per order line, spreadsheet-style headers) into the
order-line schema.

Headers are matched after lower-casing and dropping spaces and underscores, so
``Sales Channel``, ``_SalesTeamID`` and ``sales_team_id`` all land in the right column.
Dates may be ISO, ``M/d/yyyy`` or ``M/d/yy``; a value that fits none of them raises an error
unless ``lenient`` is set, in which case it becomes null. A missing column (for example no
unit cost in the export) comes back as a null column of the right type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.schema import ORDER_LINES

# Known header spellings of the export, in normalised form, and the column they feed.
HEADER_ALIASES = {
    "ordernumber": "order_number", "saleschannel": "sales_channel",
    "warehousecode": "warehouse_code", "procureddate": "procured_date",
    "orderdate": "order_date", "shipdate": "ship_date", "deliverydate": "delivery_date",
    "currencycode": "currency_code", "salesteamid": "sales_team_id",
    "customerid": "customer_id", "storeid": "store_id", "productid": "product_id",
    "orderquantity": "order_quantity", "discountapplied": "discount_applied",
    "unitprice": "unit_price", "unitcost": "unit_cost", "lineid": "line_id",
    "loadedat": "loaded_at",
}

# Date layouts tried in order; two-digit years are read as 20yy.
DATE_FORMATS = ["yyyy-MM-dd", "M/d/yyyy", "M/d/yy"]


def _normalise(header: str) -> str:
    return header.lower().replace(" ", "").replace("_", "")


def parse_dates(col: Column, formats=DATE_FORMATS, lenient: bool = False) -> Column:
    """Text to date trying each format; unparseable non-empty text fails the job unless
    ``lenient``."""
    text = F.trim(col)
    parsed = F.coalesce(*[F.try_to_date(text, f) for f in formats])
    if lenient:
        return parsed
    bad = text.isNotNull() & (text != "") & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("unparseable date: "), text))).otherwise(parsed)


def read_sales_csv(spark: SparkSession, path: str, lenient: bool = False) -> DataFrame:
    """Read the CSV export at ``path`` into the order-line columns and types."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    by_target = {}
    for name in raw.columns:
        target = HEADER_ALIASES.get(_normalise(name))
        if target and target not in by_target:
            by_target[target] = name
    cols = []
    for field in ORDER_LINES.fields:
        src = by_target.get(field.name)
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(f"`{src}`")
        if isinstance(field.dataType, T.DateType):
            value = parse_dates(value, lenient=lenient)
        elif isinstance(field.dataType, T.StringType):
            value = F.when(F.trim(value) != "", value)
        else:
            value = F.regexp_replace(F.trim(value), ",", "").try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return raw.select(*cols)

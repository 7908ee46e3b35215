"""Helpers shared by the tests: DuckDB statements over the Parquet tables, and an
order-insensitive comparison of two result frames."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["order_lines", "order_feed", "customers", "products", "store_locations",
          "state_regions", "sales_teams", "promotions"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, places):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    if isinstance(v, int):
        return float(v)
    return v


def rows_of(pdf: pd.DataFrame, places: int = 6) -> list[tuple]:
    """Rows as tuples of normalised values, sorted; floats rounded to ``places``."""
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT
                                else v, places) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, places: int = 6, rel: float = 1e-9):
    """The Spark frame and the expected pandas frame hold the same rows in any order."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got, places), rows_of(expected, places)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -places), (ra, rb)
            else:
                assert x == y, (ra, rb)


def order_rows(spark, ids, **values):
    """Order lines with the given ids; other columns have plain values unless given."""
    from salescope.schema import ORDER_LINES
    plain = {"order_number": "SO-1", "sales_channel": "Online", "warehouse_code": "W1",
             "order_date": datetime.date(2019, 5, 6), "order_quantity": 1, "customer_id": 1, "store_id": 1,
             "product_id": 1, "sales_team_id": 1, "discount_applied": decimal.Decimal("0.100"),
             "unit_price": decimal.Decimal("10.00"), "unit_cost": decimal.Decimal("5.00"),
             "loaded_at": datetime.datetime(2019, 5, 7)} | values
    return spark.createDataFrame([tuple(({"line_id": i} | plain).get(f) for f in ORDER_LINES.fieldNames())
                                  for i in ids], ORDER_LINES)


def feed_rows(spark, records, **values):
    """Feed records from (record id, line id, quantity); a record id is also its arrival in seconds.
    A null line id makes the record invalid."""
    from salescope.schema import ORDER_FEED
    plain = {"source_file": "a.csv", "order_number": "SO-2", "sales_channel": "online", "warehouse_code": "W2",
             "order_date": "2019-06-01", "discount_applied": "0.2", "unit_price": "1,020.50",
             "unit_cost": "3"} | values
    start = datetime.datetime(2021, 1, 1)
    rows = [plain | {"record_id": record, "batch_id": record // 10, "order_quantity": str(quantity),
                     "received_at": start + datetime.timedelta(seconds=record),
                     "line_id": None if line is None else str(line)} for record, line, quantity in records]
    return spark.createDataFrame([tuple(r.get(f) for f in ORDER_FEED.fieldNames()) for r in rows], ORDER_FEED)

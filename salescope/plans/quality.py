"""Data quality of the order-line table: reloaded copies, rule violations, and merging
corrected and new lines from the validated feed.

Each job is one shuffle by ``line_id``; deduplication keeps the copy with the greatest
``(loaded_at, other columns)`` so the result is the same on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.schema import BUSINESS_COLUMNS, ORDER_LINES

_LINE_COLUMNS = ORDER_LINES.fieldNames()


def dedup_lines(order_lines: DataFrame, *parts: str) -> DataFrame:
    """One row per line id, the latest load winning; rows without a line id are kept once
    per distinct row. Columns ``parts``, which follow from the line id, are kept; lines are brought
    together by them."""
    rest = [c for c in _LINE_COLUMNS if c not in ("line_id", "loaded_at")]
    known = order_lines.where(F.col("line_id").isNotNull())
    keyed = ((known.repartition(*parts) if parts else known)
             .groupBy("line_id", *parts)
             .agg(F.max(F.struct("loaded_at", *rest)).alias("_latest"))
             .select(*parts, "line_id", "_latest.*"))
    loose = order_lines.where(F.col("line_id").isNull()).distinct()
    return keyed.select(*parts, *_LINE_COLUMNS).unionByName(loose.select(*parts, *_LINE_COLUMNS))


def quality_flags(order_lines: DataFrame, customers: DataFrame, products: DataFrame,
                  store_locations: DataFrame, sales_teams: DataFrame) -> DataFrame:
    """``(line_id, rule)`` for every rule a line breaks; a null comparison breaks no rule."""
    def known(dim: DataFrame, key: str, flag: str) -> DataFrame:
        return dim.select(key, F.lit(True).alias(flag)).where(F.col(key).isNotNull())

    lines = (order_lines
             .join(known(customers, "customer_id", "_has_customer"), "customer_id", "left")
             .join(known(products, "product_id", "_has_product"), "product_id", "left")
             .join(known(store_locations, "store_id", "_has_store"), "store_id", "left")
             .join(F.broadcast(known(sales_teams, "sales_team_id", "_has_team")),
                   "sales_team_id", "left")
             .withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("line_id"))))
    rules = {
        "missing_order_date": F.col("order_date").isNull(),
        "missing_delivery_date": F.col("delivery_date").isNull(),
        "delivery_before_order": F.col("delivery_date") < F.col("order_date"),
        "ship_before_order": F.col("ship_date") < F.col("order_date"),
        "zero_quantity": F.col("order_quantity") == 0,
        "null_measure": (F.col("order_quantity").isNull() | F.col("discount_applied").isNull()
                         | F.col("unit_price").isNull() | F.col("unit_cost").isNull()),
        "unknown_customer": F.col("_has_customer").isNull(),
        "unknown_product": F.col("_has_product").isNull(),
        "unknown_store": F.col("_has_store").isNull(),
        "unknown_team": F.col("_has_team").isNull(),
        "repeated_row": F.col("_copies") > 1,
    }
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
                      lambda r: r.isNotNull())
    return (lines.select("line_id", F.explode(broken).alias("rule"))
            .distinct())


ORDER_LINES_QUALITY_FLAGS_SQL = """
WITH l AS (
  SELECT o.*, count(*) OVER (PARTITION BY o.line_id) AS copies,
         c.customer_id IS NOT NULL AS has_c, p.product_id IS NOT NULL AS has_p,
         s.store_id IS NOT NULL AS has_s, t.sales_team_id IS NOT NULL AS has_t
  FROM order_lines o
  LEFT JOIN customers c ON o.customer_id = c.customer_id
  LEFT JOIN products p ON o.product_id = p.product_id
  LEFT JOIN store_locations s ON o.store_id = s.store_id
  LEFT JOIN sales_teams t ON o.sales_team_id = t.sales_team_id
)
SELECT DISTINCT line_id, rule FROM (
  SELECT line_id, 'missing_order_date' AS rule FROM l WHERE order_date IS NULL
  UNION ALL SELECT line_id, 'missing_delivery_date' FROM l WHERE delivery_date IS NULL
  UNION ALL SELECT line_id, 'delivery_before_order' FROM l WHERE delivery_date < order_date
  UNION ALL SELECT line_id, 'ship_before_order' FROM l WHERE ship_date < order_date
  UNION ALL SELECT line_id, 'zero_quantity' FROM l WHERE order_quantity = 0
  UNION ALL SELECT line_id, 'null_measure' FROM l WHERE order_quantity IS NULL
        OR discount_applied IS NULL OR unit_price IS NULL OR unit_cost IS NULL
  UNION ALL SELECT line_id, 'unknown_customer' FROM l WHERE NOT has_c
  UNION ALL SELECT line_id, 'unknown_product' FROM l WHERE NOT has_p
  UNION ALL SELECT line_id, 'unknown_store' FROM l WHERE NOT has_s
  UNION ALL SELECT line_id, 'unknown_team' FROM l WHERE NOT has_t
  UNION ALL SELECT line_id, 'repeated_row' FROM l WHERE copies > 1
)
"""


def latest_versions(accepted: DataFrame) -> DataFrame:
    """The winning feed version of each line id — greatest ``received_at``, then greatest
    ``record_id`` — as an order line with ``loaded_at`` set to its arrival time."""
    rest = [c for c in BUSINESS_COLUMNS if c != "line_id"]
    winners = (accepted.groupBy("line_id")
               .agg(F.max(F.struct("received_at", "record_id", *rest)).alias("_w"))
               .select("line_id", "_w.*"))
    return winners.select(*BUSINESS_COLUMNS, F.col("received_at").alias("loaded_at"))


def merge_lines(order_lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """The order-line table after applying the feed: lines present in the feed take their
    latest valid version; the others keep one copy of their current values."""
    updates = latest_versions(accepted)
    kept = dedup_lines(order_lines).join(updates.select("line_id"), "line_id", "left_anti")
    return kept.unionByName(updates)

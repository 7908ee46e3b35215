"""Store geography: stores joined to their state's region.

``state_regions`` and ``sales_teams`` are fixed reference lists (tens of rows), so they are
broadcast. ``store_locations`` grows with the business, so it is joined without a hint and
Spark picks broadcast or sort-merge from its measured size (AQE re-plans at runtime).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def store_geo(store_locations: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Stores whose state code matches a region, with the region attached (inner join)."""
    regions = F.broadcast(state_regions.select("state_code", "state", "region"))
    return store_locations.join(regions, "state_code")


def teams(sales_teams: DataFrame) -> DataFrame:
    """The fixed team list, marked for broadcast."""
    return F.broadcast(sales_teams)

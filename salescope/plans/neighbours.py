"""Each store beside the stores close by.

Positions become points in space, and space is cut into cubes. Stores within the edge of a cube of
each other lie in the same or in touching cubes, at the poles and the date line too, so neighbours
meet in an equality join. Stores at one place are joined as one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.measures import line_revenue, money
from salescope.outputs import run_folder, write_table

EARTH_KM = 6371.0
_PLACE = ["latitude", "longitude"]


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the places in two structs; the same both ways."""
    lat = [F.radians(F.col(f"{s}.latitude")) for s in (a, b)]
    apart = [F.sin(F.radians(F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) / 2) for c in _PLACE]
    chord = apart[0] * apart[0] + F.cos(lat[0]) * F.cos(lat[1]) * (apart[1] * apart[1])
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def _cube(edge: float) -> list[Column]:
    lat, lon = (F.radians(c) for c in _PLACE)
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(p * EARTH_KM / edge) for p in point]


def _meet(asking: DataFrame, places: DataFrame, edge: float) -> DataFrame:
    """(a, b, km) for places ``a`` and ``b`` in the same or touching cubes, other than themselves."""
    near = F.array(*[F.lit(i).cast("long") for i in (-1, 0, 1)])
    own = asking.select(F.struct(*_PLACE).alias("a"), *[c.alias(f"c{i}") for i, c in enumerate(_cube(edge))])
    for i in range(3):
        own = own.withColumn(f"d{i}", F.explode(near)).withColumn(f"c{i}", F.col(f"c{i}") + F.col(f"d{i}")).drop(f"d{i}")
    # Few bytes come in but many pairs go out, so the number of tasks does not follow from the size.
    own = own.repartition(asking.sparkSession.sparkContext.defaultParallelism * 4, "c0", "c1", "c2")
    others = places.select(F.struct(*places.columns).alias("b"), *[c.alias(f"c{i}") for i, c in enumerate(_cube(edge))])
    return (own.join(others, ["c0", "c1", "c2"]).withColumn("km", distance_km("a", "b"))
            .where((F.col("a.latitude") != F.col("b.latitude")) | (F.col("a.longitude") != F.col("b.longitude"))))


def _nearest(places: DataFrame, folder: str) -> DataFrame:
    """(latitude, longitude, best): distance and lowest store id of the closest other place.

    A place found within the edge of a cube is the closest. Places without one are searched again
    with cubes of four times the size, which in the end are larger than the Earth. The first cubes are so
    small that places spread evenly over the Earth would mostly be alone, so few are compared where
    places lie close together."""
    edge = EARTH_KM / (4 * math.sqrt(places.count() + 1))
    open_, found, step = places.select(*_PLACE), None, 0
    while True:
        best = write_table(
            _meet(open_, places, edge).groupBy("a").agg(F.min(F.struct("km", F.col("b.first").alias("id"))).alias("best"))
            .where((F.col("best.km") <= edge) | F.lit(edge > 2 * EARTH_KM)).select("a.*", "best"), f"{folder}/{step}")
        found = best if found is None else found.union(best)
        open_, step = open_.join(best, _PLACE, "left_anti"), step + 1
        if edge > 2 * EARTH_KM or open_.isEmpty():
            return found
        edge *= 4


def store_neighbours(order_lines: DataFrame, store_locations: DataFrame, reach_km: float = 100.0) -> DataFrame:
    """Every store with its revenue, the number and revenue of other stores within ``reach_km``, and
    the closest other store (ties: the lowest id). Stores without a valid position have null there and
    are nobody's neighbour."""
    folder = run_folder(order_lines.sparkSession, "store_neighbours")
    sold = order_lines.groupBy("store_id").agg(F.sum(line_revenue()).cast("decimal(38,5)").alias("own"))
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    nothing = F.lit(0).cast("decimal(38,5)")
    stores = write_table(store_locations.join(sold, "store_id", "left").select(
        "store_id", F.coalesce("own", nothing).alias("own"), *[F.when(valid, F.col(c)).alias(c) for c in _PLACE]),
        f"{folder}/stores")
    placed = stores.where("latitude is not null")
    places = write_table(placed.groupBy(*_PLACE).agg(
        F.min("store_id").alias("first"), F.count(F.lit(1)).alias("n"), F.sum("own").alias("total")), f"{folder}/places")
    second = placed.join(places.where("n > 1").select(*_PLACE, "first"), _PLACE).where("store_id > first").groupBy(
        *_PLACE).agg(F.min("store_id").alias("second"))
    around = (_meet(places, places.select(*_PLACE, "n", "total"), reach_km).where(F.col("km") <= reach_km).groupBy("a")
              .agg(F.sum("b.n").alias("more"), F.sum("b.total").alias("more_total")).select("a.*", "more", "more_total"))
    known = places
    for part in (second, around, _nearest(places.select(*_PLACE, "first"), f"{folder}/nearest")):
        known = known.join(part, _PLACE, "left")
    beside = F.when(F.col("store_id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return stores.join(known, _PLACE, "left").select(
        "store_id", money(F.col("own")).alias("revenue"),
        (F.col("n") - 1 + F.coalesce("more", F.lit(0))).alias("stores_nearby"),
        money(F.col("total") - F.col("own") + F.coalesce("more_total", nothing)).alias("revenue_nearby"),
        F.when(F.col("n") > 1, beside).otherwise(F.col("best.id")).alias("nearest_store_id"),
        F.when(F.col("n") > 1, F.lit(0.0)).otherwise(F.col("best.km")).alias("nearest_km"))

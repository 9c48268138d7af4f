"""The nearest points on the globe for every point, without comparing all pairs.

Points are put into cubic cells of the space around the globe, which has no date line
and no poles. A point meets only the points of its own and the neighbouring cells. If
enough of them are closer than one cell's length, no other point can be nearer and the
point is done; the rest try again with cells twice as long.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.weather import nan_to_null
from skyledger.session import work_root

EARTH_RADIUS_KM = 6371.0088
# Distances that agree to the millimetre count as equal.
DECIMALS = 6
# Cell lengths to choose from, in radii of the globe; no two points are further apart than 2.
LENGTHS = [2.0 * 0.5**k for k in range(21)]
AXES = ("x", "y", "z")


def _cell(length: Column) -> list[Column]:
    return [F.floor(F.col(axis) / length).alias(f"cell_{axis}") for axis in AXES]


def _fitting_length(points: DataFrame, count: int) -> int:
    """Place in LENGTHS of the greatest length with at most `count` points in an occupied cell, on average."""
    occupied = [F.approx_count_distinct(F.struct(*_cell(F.lit(length)))) for length in LENGTHS]
    total, *cells = points.agg(F.count(F.lit(1)), *occupied).first()
    return next((k for k, n in enumerate(cells) if total <= count * n), len(LENGTHS) - 1)


def nearest_points(points: DataFrame, key: str, count: int, latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """(key, neighbour, distance_km): the `count` other points nearest to each point, or all others if there are fewer.

    `key` must be unique. On equal distance the lower key comes first. Points without
    both coordinates neither get neighbours nor are any.
    """
    work_root(points.sparkSession)
    lat, lon = (F.radians(nan_to_null(F.col(c).cast("double"))) for c in (latitude, longitude))
    placed = points.select(F.col(key).alias("key"), lat.alias("lat"), lon.alias("lon")).where("lat is not null and lon is not null")
    placed = placed.select("key", (F.cos("lat") * F.cos("lon")).alias("x"), (F.cos("lat") * F.sin("lon")).alias("y"), F.sin("lat").alias("z"))
    placed = placed.checkpoint()
    # Of many points in one place, only the first few can be anyone's neighbours.
    here = Window.partitionBy(*AXES).orderBy("key")
    others = placed.withColumn("place", F.row_number().over(here)).where(F.col("place") <= count + 1).drop("place")

    left, found = placed, []
    for length in reversed(LENGTHS[: _fitting_length(placed, count + 1) + 1]):
        around = [F.explode(F.sequence(c - 1, c + 1)) for c in _cell(F.lit(length))]
        asking = left
        for axis, cells in zip(AXES, around, strict=True):
            asking = asking.withColumn(f"cell_{axis}", cells)
        near = asking.alias("a").join(others.select("*", *_cell(F.lit(length))).alias("b"), [f"cell_{axis}" for axis in AXES]).where("a.key <> b.key")
        apart = F.sqrt(reduce(Column.__add__, [F.pow(F.col(f"a.{axis}") - F.col(f"b.{axis}"), F.lit(2)) for axis in AXES]))
        kilometres = F.round(2 * EARTH_RADIUS_KM * F.asin(F.least(apart / 2, F.lit(1.0))), DECIMALS)
        pairs = near.select(F.col("a.key").alias("key"), F.col("b.key").alias("neighbour"), apart.alias("apart"), kilometres.alias("distance_km"))
        first = Window.partitionBy("key").orderBy("distance_km", "neighbour")
        best = pairs.withColumn("place", F.row_number().over(first)).where(F.col("place") <= count).checkpoint()
        if length == LENGTHS[0]:
            found.append(best)
            break
        # A little less than the length, so that rounding cannot hide a nearer point.
        done = best.where((F.col("place") == count) & (F.col("apart") < 0.999 * length)).select("key")
        found.append(best.join(done, "key", "left_semi"))
        left = left.join(done, "key", "left_anti").checkpoint()
        if left.isEmpty():
            break
    return reduce(DataFrame.unionByName, found).select(F.col("key").alias(key), "neighbour", "distance_km")

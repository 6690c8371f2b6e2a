"""Nearest neighbours on the globe, by a grid whose cells widen until enough are found.

Positions become points of the unit sphere in space, where neither the poles nor
the date line need special care.  Every place looks into its own cell and the 26
around it, which hold all places nearer than a cell is wide.  Places that have
found enough neighbours within that reach are done; the others look again with
wider cells, and in the last round a cell holds half the globe.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.session import materialize

EARTH_KM = 6371.0
CELLS = tuple(2.0 ** -k for k in (11, 8, 5, 2, -1))  # widths, as a share of the earth's radius
MOST_HALVINGS = 6  # of the first width, which leaves about 50 m


def has_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Whether both coordinates are there and not both 0."""
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in (latitude, longitude)]
    return known[0] & known[1] & ((F.col(latitude) != 0) | (F.col(longitude) != 0))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def cell_widths(targets: DataFrame, k: int) -> list[float]:
    """CELLS, after narrower ones if the targets lie so close that a cell holds many more than `k`.

    `targets` have coordinates x, y and z on the unit sphere.  Half the width
    leaves a quarter of the targets in a cell.
    """
    cell = [F.floor(F.col(axis) / CELLS[0]) for axis in "xyz"]
    crowd = targets.groupBy(*cell).count().agg(F.sum(F.col("count") * F.col("count")) / F.sum("count")).head()[0] or 0
    halvings = min(MOST_HALVINGS, math.ceil(math.log(crowd / k, 4))) if crowd > k else 0
    return [CELLS[0] / 2 ** n for n in range(halvings, 0, -2)] + list(CELLS)


def nearest_places(places: DataFrame, targets: DataFrame, k: int, key: str = "business_id") -> DataFrame:
    """(key, rank, neighbour_id, distance_km): the `k` nearest of `targets` for each of `places`.

    Both have the key, latitude and longitude, all known.  Distances are rounded
    to metres and ties go by neighbour_id; no place is its own neighbour.  Fewer
    targets give fewer rows.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    left = materialize(places.select(key, "latitude", "longitude"), "places")
    others = materialize(targets.select(F.col(key).alias("neighbour_id"), F.col("latitude").alias("lat"),
                                        F.col("longitude").alias("lon"),
                                        *[x.alias(name) for x, name in zip(point, "xyz")]), "targets")
    order = Window.partitionBy(key).orderBy("distance_km", "neighbour_id")
    done = []
    for width in cell_widths(others, k):
        cell = [F.floor(F.col(axis) / width).cast("int").alias(f"cell_{axis}") for axis in "xyz"]
        around = left.select("*", *[F.floor(x / width).alias(name) for x, name in zip(point, "xyz")])
        for axis in "xyz":
            around = around.withColumn(f"cell_{axis}", F.explode(F.array(*[(F.col(axis) + d).cast("int") for d in (-1, 0, 1)])))
        near = (around.drop(*"xyz").join(others.select("neighbour_id", "lat", "lon", *cell), [f"cell_{axis}" for axis in "xyz"])
                .where(F.col(key) != F.col("neighbour_id"))
                .withColumn("distance_km", F.round(great_circle_km(
                    F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")), 3))
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        found = materialize(near.select(key, "rank", "neighbour_id", "distance_km"), "near-places")
        if width == CELLS[-1]:
            done.append(found)
            break
        # An arc is longer than its chord, so all within `width` radii have been seen.
        settled = found.where((F.col("rank") == k) & (F.col("distance_km") < width * EARTH_KM - 0.01)).select(key)
        done.append(found.join(settled, key, "left_semi"))
        left = materialize(left.join(settled, key, "left_anti"), "places")
    return reduce(DataFrame.union, done)

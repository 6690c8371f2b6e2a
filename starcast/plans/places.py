"""Businesses and their surroundings over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.places import has_position, nearest_places
from starcast.sources.tables import read_table

NEAREST = 14

NEAREST_RATED_BUSINESSES_SQL = f"""
WITH placed AS (
  SELECT business_id, latitude AS lat, longitude AS lon FROM business_profiles
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND NOT (latitude = 0 AND longitude = 0)),
rated AS (SELECT business_id, avg(stars) AS mean_stars FROM train_reviews GROUP BY business_id),
pairs AS (
  SELECT a.business_id, b.business_id AS neighbour_id, mean_stars,
         round(2 * 6371 * asin(sqrt(least(1, pow(sin((radians(a.lat) - radians(b.lat)) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(a.lon) - radians(b.lon)) / 2), 2)))), 3) AS distance_km
  FROM placed a JOIN placed b ON a.business_id <> b.business_id JOIN rated r ON r.business_id = b.business_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY business_id ORDER BY distance_km, neighbour_id) AS INTEGER) AS rank FROM pairs)
SELECT business_id, rank, neighbour_id, distance_km, mean_stars FROM ranked WHERE rank <= {NEAREST}"""


def nearest_rated_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest rated businesses of every business with a position, and their mean stars."""
    placed = read_table(spark, data_dir, "business_profiles").where(has_position())
    rated = read_table(spark, data_dir, "train_reviews").groupBy("business_id").agg(F.avg("stars").alias("mean_stars"))
    near = nearest_places(placed, placed.join(rated, "business_id", "left_semi"), NEAREST)
    return (near.join(rated.withColumnRenamed("business_id", "neighbour_id"), "neighbour_id")
            .select("business_id", "rank", "neighbour_id", "distance_km", "mean_stars"))

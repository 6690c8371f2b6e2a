"""Approximate per-business statistics from mergeable sketches.

Both are ordinary aggregates with map-side partial results, so a hot business
is summarised in pieces before its shuffle instead of gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_raters(ratings: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per business."""
    return ratings.groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd=relative_sd).cast("bigint").alias("raters_estimate"))


def approx_rating_quantiles(ratings: DataFrame, min_ratings: int = 20,
                            accuracy: int = 10_000) -> DataFrame:
    """Quartiles of stars per business with at least `min_ratings` rows, from
    a quantile summary whose rank error is at most n / accuracy; each
    quartile is a stars value of that business."""
    q = F.percentile_approx("stars", [0.25, 0.5, 0.75], accuracy)
    agg = ratings.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("_q"))
    return agg.filter(F.col("n_ratings") >= min_ratings).select(
        "business_id", "n_ratings", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))

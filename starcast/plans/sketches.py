"""Approximate rating statistics over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import sketches as K
from starcast.sources.tables import read_table


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_distinct_raters(read_table(spark, data_dir, "train_reviews"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_rating_quantiles(read_table(spark, data_dir, "train_reviews"))

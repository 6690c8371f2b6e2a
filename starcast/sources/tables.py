"""Declared schemas of the rating tables and a reader for a folder of them.

A dataset folder holds one Parquet table per name below.  Reading with the
declared schema keeps types fixed whatever the files carry, and selecting only
the columns a job needs lets the scan prune the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATING_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

UPLOAD_LINE_SCHEMA = T.StructType([
    T.StructField("upload_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

USER_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("member_since", T.TimestampType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("fans", T.LongType()),
    T.StructField("elite", T.StringType()),
    T.StructField("friends", T.StringType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("compliment_hot", T.LongType()),
])

BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("categories", T.StringType()),
])

PHOTO_SCHEMA = T.StructType([
    T.StructField("photo_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("caption", T.StringType()),
    T.StructField("label", T.StringType()),
])

SCHEMAS = {
    "train_reviews": RATING_SCHEMA,
    "val_reviews": RATING_SCHEMA,
    "rating_uploads": UPLOAD_LINE_SCHEMA,
    "user_profiles": USER_SCHEMA,
    "business_profiles": BUSINESS_SCHEMA,
    "business_photos": PHOTO_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of a dataset folder with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def ratings(spark: SparkSession, data_dir: str, name: str = "train_reviews") -> DataFrame:
    return read_table(spark, data_dir, name)


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_profiles")


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_profiles")


def photos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_photos")


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_uploads")

"""JSON-lines profile exports, read with declared schemas.

Declaring the schema keeps types fixed, ignores unknown fields and reads the
nested attributes object straight into a string map.  Timestamps are ISO-8601
text in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.sources.tables import BUSINESS_SCHEMA, PHOTO_SCHEMA, USER_SCHEMA

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
_READ_OPTIONS = {"mode": "PERMISSIVE", "timestampFormat": _TIMESTAMP_FORMAT, "multiLine": "false"}


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.options(**_READ_OPTIONS).schema(schema).json(path)


def read_user_json(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, USER_SCHEMA)


def read_business_json(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, BUSINESS_SCHEMA)


def read_photo_json(spark: SparkSession, path: str) -> DataFrame:
    """(business_id, photo_id, label); the caption is not read."""
    return _read(spark, path, PHOTO_SCHEMA).select("business_id", "photo_id", "label")


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, nulls as JSON null, times as ISO-8601."""
    (df.write.mode("overwrite").option("ignoreNullFields", "false")
     .option("timestampFormat", _TIMESTAMP_FORMAT).json(path))


def ingest_profiles(spark: SparkSession, sources: dict[str, str], store_dir: str) -> DataFrame:
    """Read user, business and photo exports and store each as a typed Parquet
    table under `store_dir`, replacing earlier ones.  Returns (table_name,
    n_rows) counted from the stored tables."""
    readers = {"user_profiles": lambda p: _read(spark, p, USER_SCHEMA),
               "business_profiles": lambda p: _read(spark, p, BUSINESS_SCHEMA),
               "business_photos": lambda p: _read(spark, p, PHOTO_SCHEMA)}
    counts = []
    for name, path in sources.items():
        target = f"{store_dir}/{name}"
        readers[name](path).write.mode("overwrite").parquet(target)
        stored = spark.read.parquet(target)
        counts.append(stored.select(F.lit(name).alias("table_name"),
                                    F.count(F.lit(1)).alias("n_rows")).groupBy("table_name")
                      .agg(F.sum("n_rows").alias("n_rows")))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", F.col("n_rows").cast("bigint"))

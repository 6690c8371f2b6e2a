"""Splitting hot join keys.

A user who rated a third of all items would put a third of a self-join on
user into one task.  `salted_join` spreads such keys: the left rows of a hot key
are dealt over several salt buckets by a hash of a spread column, the right rows
of that key are copied once per bucket, and the join runs on (key, salt).  Cold
keys keep a single bucket, so their rows are neither copied nor moved twice.

Which keys are hot comes from a grouped count (partially aggregated, so it is
itself skew-safe).  Every key above the threshold is split.  Their table goes to
all tasks, so that finding the hot rows moves no row; it is shorter than the
counted table by the factor of the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_THRESHOLD = 20_000
SALT = "_salt"
_N_SALTS = "_n_salts"


def hot_keys(rows: DataFrame, key: str, threshold: int = DEFAULT_HOT_THRESHOLD) -> DataFrame:
    """(key, number of salt buckets) for the keys with more rows than `threshold`."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > threshold).select(key, F.ceil(F.col("_n") / F.lit(threshold)).cast("int").alias(_N_SALTS))


def salted_join(left: DataFrame, right: DataFrame, key: str, spread: str,
                hot: DataFrame | None, how: str = "inner") -> DataFrame:
    """Join `left` and `right` on `key`, splitting the keys listed in `hot`.

    `spread` is a left column that varies within a key (e.g. the item id);
    its hash picks the left row's bucket.  The result has the columns of a
    plain join on `key`.
    """
    if hot is None:
        return left.join(right, key, how)
    n_salts = F.coalesce(F.col(_N_SALTS), F.lit(1))
    hot = F.broadcast(hot)
    left_salted = (left.join(hot, key, "left")
                   .withColumn(SALT, F.pmod(F.xxhash64(F.col(spread)), n_salts).cast("int"))
                   .drop(_N_SALTS))
    right_salted = (right.join(hot, key, "left")
                    .withColumn(SALT, F.explode(F.sequence(F.lit(0), n_salts - 1)))
                    .drop(_N_SALTS))
    return left_salted.join(right_salted, [key, SALT], how).drop(SALT)

"""Rating biases and friends' tendencies over a dataset folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import biases as B
from starcast.plans.ratings import candidates, reduced_train
from starcast.session import materialize
from starcast.sources.tables import read_table

log = logging.getLogger(__name__)


def held_out_errors(spark: SparkSession, data_dir: str, reduced: DataFrame, mean: float, users: DataFrame, items: DataFrame) -> dict[str, float]:
    """Root mean squared error over the held-out ratings: of the biases, and of plain user and business means."""
    user_means = reduced.groupBy("user_id").agg(F.avg("stars").alias("user_mean"))
    item_means = reduced.groupBy("business_id").agg(F.avg("stars").alias("business_mean"))
    rows = (read_table(spark, data_dir, "val_reviews").join(user_means, "user_id", "left").join(item_means, "business_id", "left")
            .join(users.select(F.col("id").alias("user_id"), F.col("bias").alias("u")), "user_id", "left")
            .join(items.select(F.col("id").alias("business_id"), F.col("bias").alias("i")), "business_id", "left"))
    known = lambda column, otherwise: F.coalesce(F.col(column), F.lit(otherwise))
    guesses = {"biases": mean + known("u", 0.0) + known("i", 0.0), "user means": known("user_mean", mean),
               "business means": known("business_mean", mean)}
    return rows.agg(*[F.sqrt(F.avg(F.pow(guess - F.col("stars"), 2))).alias(name) for name, guess in guesses.items()]).head().asDict()


def rating_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """(kind, id, n, level): the mean rating plus the bias of every user and business.

    The held-out error of the biases is logged beside that of plain means.
    """
    reduced = materialize(reduced_train(spark, data_dir), "reduced-ratings")
    mean, users, items = B.fit_biases(reduced)
    log.info("held-out root mean squared error: %s", held_out_errors(spark, data_dir, reduced, mean, users, items))
    level = lambda kind, table: table.select(F.lit(kind).alias("kind"), "id", "n", (F.col("bias") + mean).alias("level"))
    return level("user", users).union(level("business", items))


def friend_rating_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """A prediction for every held-out pair from the business's bias and the user's and their friends' tendencies."""
    reduced = materialize(reduced_train(spark, data_dir), "reduced-ratings")
    mean, _, items = B.fit_biases(reduced)
    friends = materialize(B.friend_pairs(read_table(spark, data_dir, "user_profiles")), "friends")
    tendencies = B.friend_tendencies(reduced, friends, mean, items)
    return (candidates(spark, data_dir)
            .join(items.select(F.col("id").alias("business_id"), "bias"), "business_id", "left")
            .join(tendencies.withColumnRenamed("id", "user_id"), "user_id", "left")
            .select("user_id", "business_id", (mean + F.coalesce("bias", F.lit(0.0)) + F.coalesce("x", F.lit(0.0))).alias("prediction")))

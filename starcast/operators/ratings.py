"""Operators over the long ratings table (user, business, stars, rated_at).

Every function takes and returns DataFrames and only declares the plan; the
column names are parameters so any user-item-rating table fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER = "user_id"
ITEM = "business_id"
STARS = "stars"
RATED_AT = "rated_at"

# Stands in for a missing rating time, so that a null time is older than any.
_OLDEST = -(2 ** 63)


def recency_key(rated_at: str = RATED_AT) -> Column:
    """A non-null ordering key for a rating time; null sorts as the oldest."""
    return F.coalesce(F.unix_micros(F.col(rated_at)), F.lit(_OLDEST))


def dedup_ratings(ratings: DataFrame, user: str = USER, item: str = ITEM,
                  stars: str = STARS, rated_at: str = RATED_AT) -> DataFrame:
    """One rating per (user, item): the latest time wins, then the higher stars.

    A single grouped maximum over (time key, stars, time) is order-free, so
    neither file order nor partitioning changes the kept row, and the partial
    aggregate collapses copies of a hot pair before the shuffle.
    """
    best = F.max(F.struct(recency_key(rated_at).alias("k"), F.col(stars).alias("s"),
                          F.col(rated_at).alias("t"))).alias("best")
    return (ratings.groupBy(user, item).agg(best)
            .select(user, item, F.col("best.s").alias(stars), F.col("best.t").alias(rated_at)))


def reduced_ratings(ratings: DataFrame, user: str = USER, item: str = ITEM,
                    stars: str = STARS, rated_at: str = RATED_AT) -> DataFrame:
    """The (user, item, stars) table that similarity and CF work on.

    The ratings of a user come out of one task, so that later counts and lists
    per user have little to move.
    """
    ratings = ratings.repartition(F.col(user))
    if rated_at in ratings.columns:
        return dedup_ratings(ratings, user, item, stars, rated_at).select(user, item, stars)
    # Without a time column the highest stars of a pair is kept.
    return ratings.groupBy(user, item).agg(F.max(stars).alias(stars))


def union_ratings(first: DataFrame, second: DataFrame) -> DataFrame:
    """All rows of both tables by column name; repeats stay repeats."""
    return first.unionByName(second)


def distinct_users(ratings: DataFrame, user: str = USER) -> DataFrame:
    return ratings.select(user).distinct()


def distinct_items(ratings: DataFrame, item: str = ITEM) -> DataFrame:
    return ratings.select(item).distinct()


def mean_rating(ratings: DataFrame, key: str, stars: str = STARS) -> DataFrame:
    """Row count and mean stars per key over every row, copies included."""
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n_ratings"),
                                    F.avg(stars).alias("mean_stars"))


def user_mean_rating(ratings: DataFrame, user: str = USER, stars: str = STARS) -> DataFrame:
    return mean_rating(ratings, user, stars)


def item_mean_rating(ratings: DataFrame, item: str = ITEM, stars: str = STARS) -> DataFrame:
    return mean_rating(ratings, item, stars)


def item_raters(ratings: DataFrame, user: str = USER, item: str = ITEM) -> DataFrame:
    """Users per item, once per row, sorted.  The list of a hot item is as long
    as its row count; the long ratings table is the form joins should use."""
    return ratings.groupBy(item).agg(F.sort_array(F.collect_list(user)).alias("raters"))


def user_items(ratings: DataFrame, user: str = USER, item: str = ITEM) -> DataFrame:
    """Items per user, once per row, sorted."""
    return ratings.groupBy(user).agg(F.sort_array(F.collect_list(item)).alias("items"))


def item_rating_map(reduced: DataFrame, user: str = USER, item: str = ITEM,
                    stars: str = STARS) -> DataFrame:
    """Per item, a map from each rater to the reduced stars (one entry per user)."""
    entries = F.collect_list(F.struct(F.col(user).alias("k"), F.col(stars).alias("v")))
    return reduced.groupBy(item).agg(F.map_from_entries(entries).alias("ratings"))


def candidate_pairs(pairs: DataFrame, user: str = USER, item: str = ITEM) -> DataFrame:
    """Distinct (user, item) pairs to score; ids are compared exactly."""
    return pairs.select(user, item).distinct()


def cold_start_status(candidates: DataFrame, ratings: DataFrame, user: str = USER,
                      item: str = ITEM) -> DataFrame:
    """'unknown_user', else 'unknown_item', else 'known' for each candidate."""
    known_users = ratings.select(user).distinct().withColumn("_user_known", F.lit(True))
    known_items = ratings.select(item).distinct().withColumn("_item_known", F.lit(True))
    status = (F.when(F.col("_user_known").isNull(), F.lit("unknown_user"))
              .when(F.col("_item_known").isNull(), F.lit("unknown_item"))
              .otherwise(F.lit("known")))
    return (candidates.join(known_users, user, "left").join(known_items, item, "left")
            .select(user, item, status.alias("status")))

"""How far users and businesses depart from the mean rating, fitted at once.

The biases minimise the squared errors of mu + b(user) + b(business) plus RIDGE
times their squares.  Each user's bias follows from those of the businesses, so
only the latter are solved for.  Friends can stand in for a user's own ratings:
a tendency is drawn towards the mean tendency of the user's friends, as if that
were RIDGE ratings more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.linear import solve_spread
from starcast.operators.ratings import ITEM, STARS, USER
from starcast.session import materialize

RIDGE = 5.0
FRIEND_SHARE = 0.85


def _rest(reduced: DataFrame, side: str, other: str, biases: DataFrame, mean: float, stars: str) -> DataFrame:
    """(side, n, rest): what mean and the other side's biases leave of each one's stars, added up."""
    return (reduced.join(biases.select(F.col("id").alias(other), F.col("x").alias("__x")), other, "left")
            .groupBy(side).agg(F.count("*").alias("n"),
                               F.sum(F.col(stars) - mean - F.coalesce("__x", F.lit(0.0))).alias("rest")))


def numbered(column: str, *tables: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """(id, _number) of every id in `column`, and the tables with numbers in place of the ids.

    Each round of the solver moves all rows, and numbers take a fraction of the room.
    """
    ids = reduce(DataFrame.union, [table.select(F.col(column).alias("id")) for table in tables])
    numbers = materialize(ids.where("id IS NOT NULL").distinct().select("id", F.monotonically_increasing_id().alias("_number")), "numbers")
    return numbers, [table.join(numbers.withColumnRenamed("id", column), column).drop(column).withColumnRenamed("_number", column)
                     for table in tables]


def fit_biases(reduced: DataFrame, user: str = USER, item: str = ITEM,
               stars: str = STARS) -> tuple[float, DataFrame, DataFrame]:
    """(mean, users, items): the mean stars, and (id, n, bias) of every user and item.

    `reduced` has one rating per pair.  Without ratings the mean is 0 and the tables are empty.
    """
    mean = reduced.agg(F.avg(stars)).head()[0] or 0.0
    item_numbers, (reduced,) = numbered(item, reduced.select(user, item, stars))
    user_numbers, (reduced,) = numbered(user, reduced)
    reduced = materialize(reduced, "numbered-ratings")
    none = reduced.select(F.col(item).alias("id"), F.lit(0.0).alias("x")).limit(0)
    shrunk = F.col("rest") / (F.col("n") + RIDGE)
    users = _rest(reduced, user, item, none, mean, stars).select(F.col(user).alias("id"), shrunk.alias("x"))
    start = _rest(reduced, item, user, users, mean, stars).select(F.col(item).alias("id"), shrunk.alias("b"))

    def spread(biases: DataFrame) -> DataFrame:
        by_user = (reduced.join(biases.withColumnRenamed("id", item), item)
                   .groupBy(user).agg((F.sum("x") / (F.count("*") + RIDGE)).alias("x")))
        return (reduced.join(by_user, user).groupBy(F.col(item).alias("id"))
                .agg((F.sum("x") / (F.count("*") + RIDGE)).alias("y")))

    items = solve_spread(start, spread)
    users = _rest(reduced, user, item, items, mean, stars).select(F.col(user).alias("_number"), "n", shrunk.alias("bias"))
    counts = reduced.groupBy(F.col(item).alias("id")).agg(F.count("*").alias("n"))
    items = counts.join(items, "id").select(F.col("id").alias("_number"), "n", F.col("x").alias("bias"))
    return (mean, materialize(users.join(user_numbers, "_number").select("id", "n", "bias"), "user-biases"),
            items.join(item_numbers, "_number").select("id", "n", "bias"))


def friend_pairs(profiles: DataFrame, user: str = USER, friends: str = "friends") -> DataFrame:
    """Distinct (id, friend) as listed; '' and 'None' list nobody, and nobody is their own friend."""
    return (profiles.where(~F.col(friends).isin("", "None"))
            .select(F.col(user).alias("id"), F.explode(F.split(friends, ", ", -1)).alias("friend"))
            .where(F.col("id") != F.col("friend")).distinct())


def friend_tendencies(reduced: DataFrame, friends: DataFrame, mean: float, items: DataFrame,
                      user: str = USER, item: str = ITEM, stars: str = STARS) -> DataFrame:
    """(id, x): each user's tendency from their own ratings and their friends' tendencies.

    Users with neither ratings nor friends are left out; theirs is 0.
    """
    own = _rest(reduced, user, item, items.select("id", F.col("bias").alias("x")), mean, stars).withColumnRenamed(user, "id")
    circles = friends.groupBy("id").agg(F.count("*").alias("n_friends"))
    weight = FRIEND_SHARE * RIDGE / (F.coalesce("n", F.lit(0)) + RIDGE) / F.col("n_friends")
    people = materialize(own.join(circles, "id", "full").select(
        "id", F.monotonically_increasing_id().alias("_number"), (F.coalesce("rest", F.lit(0.0)) / (F.coalesce("n", F.lit(0)) + RIDGE)).alias("b"), weight.alias("weight")), "people")
    # People have numbers in the solver's rounds.  Friends who aren't among them have no tendency to pass on.
    pairs = materialize(friends.join(people.select("id", "_number", "weight"), "id")
                        .join(people.select(F.col("id").alias("friend"), F.col("_number").alias("_friend")), "friend")
                        .select(F.col("_number").alias("id"), F.col("_friend").alias("friend"), "weight"), "friend-weights")

    def spread(tendencies: DataFrame) -> DataFrame:
        return (pairs.join(tendencies.withColumnRenamed("id", "friend"), "friend")
                .groupBy("id").agg(F.sum(F.col("weight") * F.col("x")).alias("y")))

    found = solve_spread(people.select(F.col("_number").alias("id"), "b"), spread)
    return found.withColumnRenamed("id", "_number").join(people.select("id", "_number"), "_number").select("id", "x")

"""What was known about a rating's user and item before it was given."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starcast.operators.ratings import ITEM, RATED_AT, STARS, USER
from starcast.operators.similarity import popularity


def past_features(train: DataFrame, held_out: DataFrame, user: str = USER, item: str = ITEM,
                  stars: str = STARS, rated_at: str = RATED_AT) -> DataFrame:
    """Every rating of both tables with the number and mean stars of earlier training ratings.

    (source, user, item, stars, rated_at, user_n, user_mean, business_n,
    business_mean).  Ratings that the same user gave the same item don't count,
    as a copy sent again may bear an earlier time.  Ratings without a time
    belong to no past and have none: their numbers are 0 and their means null.

    Every rating moves twice, to the others of its user and to those of its
    item.  The ratings of very popular items are summed up month by month, so
    that no task orders all ratings of one of them.
    """
    columns = [user, item, stars, rated_at]
    timed = F.when(F.col(rated_at).isNotNull(), F.lit(1)).otherwise(0)
    rows = (train.select(F.lit("train").alias("source"), *columns, timed.cast("bigint").alias("__one"))
            .unionByName(held_out.select(F.lit("val").alias("source"), *columns, F.lit(0).cast("bigint").alias("__one")))
            .withColumn("__time", F.unix_micros(rated_at)).withColumn("__stars", F.col(stars) * F.col("__one")))

    def before(name: str, window: WindowSpec) -> dict[str, Column]:
        return {f"{name}_{kind}": F.coalesce(F.sum(column).over(window), F.lit(0))
                for kind, column in (("n", "__one"), ("sum", "__stars"))}

    def earlier(*keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy("__time").rangeBetween(Window.unboundedPreceding, -1)

    by_user = rows.repartition(F.col(user)).withColumns(before("user", earlier(user)) | before("own", earlier(user, item)))
    popular = F.broadcast(popularity(train, item))
    month = F.when(F.col("_popular").isNotNull(), F.date_trunc("month", rated_at).cast("string"))
    month = F.coalesce(month, F.lit("")).alias("__month")
    by_month = rows.join(popular, item).select("*", month).groupBy(item, "__month").agg(F.sum("__one").alias("__one"), F.sum("__stars").alias("__stars"))
    months = Window.partitionBy(item).orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_month.select(item, "__month", *[total.alias(name) for name, total in before("start", months).items()])
    found = (by_user.join(popular, item, "left").select("*", month).drop("_popular")
             .withColumns(before("business", earlier(item, "__month"))).join(starts, [item, "__month"], "left"))

    known = F.col(user).isNotNull() & F.col(item).isNotNull() & F.col(rated_at).isNotNull()

    def others(name: str, n: Column, total: Column) -> list[Column]:
        count = F.when(known, n - F.col("own_n")).otherwise(0)
        return [count.alias(f"{name}_n"), F.try_divide(total - F.col("own_sum"), count).alias(f"{name}_mean")]

    start = lambda kind: F.coalesce(f"start_{kind}", F.lit(0))
    return found.select("source", *columns, *others("user", F.col("user_n"), F.col("user_sum")),
                        *others("business", F.col("business_n") + start("n"), F.col("business_sum") + start("sum")))

"""The moment at which the stars of a business changed level most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.ratings import ITEM, RATED_AT, STARS

LEAST_PART = 10


def level_shifts(reduced: DataFrame, least_part: int = LEAST_PART, item: str = ITEM, stars: str = STARS,
                 rated_at: str = RATED_AT) -> DataFrame:
    """(item, shift_at, n_before, n_after, mean_before, mean_after, strength) of the best cut of each item.

    A cut leaves `least_part` ratings or more on either side and none of the same
    time on both.  Its strength is what two means explain beyond one, rounded to
    6 decimals; the earliest of equal cuts counts.  Ratings without a time are
    left out, as are items without a cut.  Running sums are taken within months
    and then over months, so that no task orders all ratings of a busy item.
    """
    times = (reduced.where(F.col(rated_at).isNotNull())
             .groupBy(item, F.date_trunc("month", rated_at).alias("month"), F.col(rated_at).alias("shift_at"))
             .agg(F.count("*").alias("n"), F.sum(stars).alias("sum")))
    earlier = Window.partitionBy(item).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(item)
    before = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    months = (times.groupBy(item, "month").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
              .select(item, "month", before("n", earlier).alias("n_start"), before("sum", earlier).alias("sum_start"),
                      F.sum("n").over(whole).alias("n_all"), F.sum("sum").over(whole).alias("sum_all")))
    within = Window.partitionBy(item, "month").orderBy("shift_at").rowsBetween(Window.unboundedPreceding, -1)
    n, total = F.col("n_start") + before("n", within), F.col("sum_start") + before("sum", within)
    cuts = (times.join(months, [item, "month"])
            .select(item, "shift_at", n.alias("n_before"), (F.col("n_all") - n).alias("n_after"),
                    total.alias("before"), (F.col("sum_all") - total).alias("after"))
            .where((F.col("n_before") >= least_part) & (F.col("n_after") >= least_part))
            .select(item, "shift_at", "n_before", "n_after", (F.col("before") / F.col("n_before")).alias("mean_before"),
                    (F.col("after") / F.col("n_after")).alias("mean_after")))
    gap = F.col("mean_before") - F.col("mean_after")
    strength = F.round(gap * gap * F.col("n_before") * F.col("n_after") / (F.col("n_before") + F.col("n_after")), 6)
    best = F.max_by(F.struct("shift_at", "n_before", "n_after", "mean_before", "mean_after", "strength"),
                    F.struct("strength", -F.unix_micros("shift_at")))
    return cuts.withColumn("strength", strength).groupBy(item).agg(best.alias("best")).select(item, "best.*")

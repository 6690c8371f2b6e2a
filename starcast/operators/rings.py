"""Groups of users who keep rating the same items in the same days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.graph import connected_components, core
from starcast.operators.ratings import ITEM, RATED_AT, USER
from starcast.operators.similarity import BLOCK_ITEMS, pair_rows
from starcast.session import materialize

DAYS = 7
LEAST_SHARED = 2
LEAST_LINKS = 2


def close_raters(reduced: DataFrame, days: int = DAYS, least_shared: int = LEAST_SHARED, user: str = USER,
                 item: str = ITEM, rated_at: str = RATED_AT, block_users: int = BLOCK_ITEMS) -> DataFrame:
    """(a, b), a < b: users who rated `least_shared` or more items at most `days` apart.

    Time is cut into spans of `days`.  A rating meets those of its own span and
    of the next one, so a popular item's ratings never meet as a whole, and a
    busy span is met block by block.  Users with too few ratings stay out.

    Users who share two items share one besides the most rated item.  So its
    raters, who are by far the most, needn't meet: whether two users share it too
    is looked up for those who share another.
    """
    span = F.lit(days * 86_400_000_000)
    start = lambda time: time - F.pmod(time, span)
    times = reduced.where(F.col(rated_at).isNotNull()).select(user, item, F.unix_micros(rated_at).alias("at"))
    active = times.groupBy(user).agg(F.count("*").alias("n")).where(F.col("n") >= least_shared)
    times = materialize(times.join(active, user, "left_semi"), "rating-times")
    most = times.groupBy(item).count().orderBy(F.desc("count"), item).first() if least_shared > 1 else None
    looked_up = F.col(item) == most[0] if most else F.lit(False)
    placed = (times.where(~looked_up)
              .withColumn("span", F.explode(F.array(start(F.col("at")), start(F.col("at")) - span)))
              .select(F.struct(item, "span").alias("place"), user, "at"))
    met = pair_rows(placed, "place", user, "at", block_users)
    # Two ratings of one span also meet in the span before; only the meeting in the earlier one's own span counts.
    once = (F.abs(F.col("x") - F.col("y")) <= span) & (start(F.least("x", "y")) == F.col("place.span"))
    pairs = met.where(once).groupBy(F.col("_i").alias("a"), F.col("_j").alias("b")).agg(F.count("*").alias("shared"))
    common = times.where(looked_up)
    both = (pairs.join(common.select(F.col(user).alias("a"), F.col("at").alias("at_a")), "a", "left")
            .join(common.select(F.col(user).alias("b"), F.col("at").alias("at_b")), "b", "left"))
    also = F.when(F.abs(F.col("at_a") - F.col("at_b")) <= span, 1).otherwise(0)
    return both.where(F.col("shared") + also >= least_shared).select("a", "b")


def rating_rings(reduced: DataFrame, least_links: int = LEAST_LINKS, user: str = USER, **options) -> DataFrame:
    """(user, ring_id, n_members, n_links) of the users in the core of the graph of close raters.

    Everyone in it is linked to `least_links` others of it or more.  Users whom
    links join form a ring, named after its least user.
    """
    links = core(close_raters(reduced, user=user, **options), least_links)
    members = materialize(
        links.groupBy(F.col("a").alias("id")).agg(F.count("*").alias("n_links"))
        .join(connected_components(links), "id"), "ring-members")
    sizes = members.groupBy("root").agg(F.count("*").alias("n_members"))
    return members.join(sizes, "root").select(F.col("id").alias(user), F.col("root").alias("ring_id"), "n_members", "n_links")

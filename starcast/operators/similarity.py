"""Item-to-item Pearson similarity over co-raters.

The co-ratings are quadratic in each user's history, so they are never moved
row by row.  A rating travels to the task of its item with the list of the items
that come after it in the user's history; pairs are made and added up there, once
each, and only then mirrored.  Long histories meet block by block.

sim(i, j) is the sample correlation over the users who rated both:

    cov = n*Sxy - Sx*Sy,  vx = n*Sxx - Sx^2,  vy = n*Syy - Sy^2
    sim = cov / sqrt(vx*vy) when vx > 0 and vy > 0, else 0

For whole or half stars the sums are exact, so the value does not depend on
partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.ratings import ITEM, STARS, USER
from starcast.operators.skew import DEFAULT_HOT_THRESHOLD

OTHER = "other_business_id"
BLOCK_ITEMS = 2_000
PAIRS_PER_TASK = 500_000


def pair_lists(rows: DataFrame, user: str, item: str, value: str, block_items: int,
               counted: DataFrame | None = None) -> DataFrame:
    """(user, _i, x, _j, y): each item of a user with the lists of the later ones and their values.

    Items come in order of column _popular, if `rows` has it, then of their id.
    A history is cut into blocks of about `block_items` items by a hash, and any
    two blocks meet once, so no list is longer than two blocks.  The table of
    long histories is sent to every task instead of moving all ratings to it: it
    has fewer rows than `rows` by the factor `block_items`.  Histories are
    measured in `counted`, by default `rows`; where these come out of a join, the
    table before it spares doing the join twice.
    """
    rank = F.col("_popular") if "_popular" in rows.columns else F.lit(0)
    rows = (rows.select(user, item, F.col(value).alias("_value"), rank.alias("_rank"))
            .where(F.col(user).isNotNull() & F.col(item).isNotNull()))
    long = ((rows if counted is None else counted).groupBy(user).count().where(F.col("count") > block_items)
            .select(user, F.ceil(F.col("count") / F.lit(block_items)).cast("int").alias("_blocks")))
    blocks = F.coalesce(F.col("_blocks"), F.lit(1))
    dealt = rows.join(F.broadcast(long), user, "left")
    entry = F.struct(F.col("_rank").alias("popular"), F.col(item).alias("item"),
                     F.pmod(F.xxhash64(item), blocks).cast("int").alias("own"), F.col("_value").alias("value"))
    meetings = (dealt.select(user, entry.alias("_entry"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_met"))
                .groupBy(user, F.least("_entry.own", "_met").alias("_a"), F.greatest("_entry.own", "_met").alias("_b"))
                .agg(F.sort_array(F.collect_list("_entry")).alias("_all")))
    after = F.slice("_all", F.col("_at") + 2, F.size("_all"))
    after = F.when(F.col("_a") == F.col("_b"), after).otherwise(F.filter(after, lambda e: e["own"] != F.col("_one.own")))
    return (meetings.select(user, "_a", "_b", "_all", F.posexplode("_all").alias("_at", "_one"))
            .select(user, F.col("_one.item").alias("_i"), F.col("_one.value").alias("x"), after.alias("_after"))
            .where(F.size("_after") > 0)
            .select(user, "_i", "x", F.col("_after.item").alias("_j"), F.col("_after.value").alias("y")))


def _unrolled(lists: DataFrame, user: str) -> DataFrame:
    return lists.select(user, "_i", "x", F.inline(F.arrays_zip("_j", "y"))).where("_i <> _j")


def pair_rows(reduced: DataFrame, user: str, item: str, stars: str, block_items: int) -> DataFrame:
    """(user, _i, x, _j, y) for every unordered pair of items _i < _j of a user;
    x and y are the values that column `stars` has for them."""
    return _unrolled(pair_lists(reduced, user, item, stars, block_items), user)


def co_ratings(reduced: DataFrame, user: str = USER, item: str = ITEM, stars: str = STARS,
               block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(item, other, user, x, y) for each user who rated both; both orders."""
    pairs = pair_rows(reduced, user, item, stars, block_items)
    order = lambda i, j, x, y: F.struct(F.col(i).alias(item), F.col(j).alias(OTHER), F.col(user), F.col(x).alias("x"), F.col(y).alias("y"))
    return pairs.select(F.inline(F.array(order("_i", "_j", "x", "y"), order("_j", "_i", "y", "x"))))


def popularity(reduced: DataFrame, item: str = ITEM) -> DataFrame:
    """(item, _popular): the number of ratings of items that have very many, so that few items are listed."""
    return (reduced.groupBy(item).agg(F.count("*").alias("_popular"))
            .where(F.col("_popular") > DEFAULT_HOT_THRESHOLD))


def pair_tasks(reduced: DataFrame, user: str = USER) -> int:
    """Tasks among which the pairs of all histories are dealt, so that each can add up its own in memory."""
    n = F.col("count").cast("double")
    pairs = reduced.groupBy(user).count().agg(F.sum(n * (n - 1) / 2)).first()[0] or 0
    return 1 + int(pairs // PAIRS_PER_TASK)


def gathered_pairs(reduced: DataFrame, user: str, item: str, value: str, block_items: int,
                   tasks: int | None = None) -> DataFrame:
    """The pairs of pair_rows with all rows of one _i in one task, so that they can be grouped there.

    Of two items the less popular one is _i, so that an item that nearly
    everybody rated gathers few pairs.
    """
    ranked = (reduced.join(F.broadcast(popularity(reduced, item)), item, "left")
              .withColumn("_popular", F.coalesce("_popular", F.lit(0))))
    lists = pair_lists(ranked, user, item, value, block_items)
    return _unrolled(lists.repartition(tasks or pair_tasks(reduced, user), "_i"), user)


def both_orders(pairs: DataFrame, item: str, *columns: str) -> DataFrame:
    """(item, other, columns): each pair _i, _j in either order."""
    order = lambda a, b: F.struct(F.col(a).alias(item), F.col(b).alias(OTHER))
    return pairs.select(F.inline(F.array(order("_i", "_j"), order("_j", "_i"))), *columns)


def common_raters(reduced: DataFrame, user: str = USER, item: str = ITEM,
                  block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Per ordered pair with shared raters: the sorted raters and their number."""
    pairs = gathered_pairs(reduced.withColumn("_s", F.lit(0.0)), user, item, "_s", block_items)
    once = pairs.groupBy("_i", "_j").agg(F.sort_array(F.collect_list(user)).alias("raters"))
    return both_orders(once.withColumn("n_common", F.size("raters").cast("bigint")), item, "raters", "n_common")


def pair_sums(reduced: DataFrame, user: str = USER, item: str = ITEM, stars: str = STARS,
              block_items: int = BLOCK_ITEMS, tasks: int | None = None) -> DataFrame:
    """(i, j, n, Sx, Sy, Sxx, Syy, Sxy) per unordered pair, where i is the less popular item."""
    pairs = gathered_pairs(reduced, user, item, stars, block_items, tasks)
    x, y = F.col("x"), F.col("y")
    return pairs.groupBy("_i", "_j").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"))


def pearson_from_sums(n, sx, sy, sxx, syy, sxy):
    """The similarity column from the six sums; 0 when either side is constant."""
    cov = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    return F.when((vx > 0) & (vy > 0), cov / F.sqrt(vx * vy)).otherwise(F.lit(0.0))


def pair_similarities(reduced: DataFrame, user: str = USER, item: str = ITEM, stars: str = STARS,
                      block_items: int = BLOCK_ITEMS, tasks: int | None = None) -> DataFrame:
    """(_i, _j, n_common, similarity) once for every pair with co-raters, where _i is the less popular item."""
    sums = pair_sums(reduced, user, item, stars, block_items, tasks)
    n = F.col("n").cast("double")
    sim = pearson_from_sums(n, F.col("sx"), F.col("sy"), F.col("sxx"), F.col("syy"), F.col("sxy"))
    return sums.select("_i", "_j", F.col("n").alias("n_common"), sim.alias("similarity"))


def item_pearson(reduced: DataFrame, user: str = USER, item: str = ITEM, stars: str = STARS,
                 block_items: int = BLOCK_ITEMS,
                 min_similarity: float | None = None) -> DataFrame:
    """(item, other, n_common, similarity) for every ordered pair with co-raters.

    With `min_similarity` set, only pairs whose similarity is strictly above it
    are kept, before mirroring.
    """
    once = pair_similarities(reduced, user, item, stars, block_items)
    if min_similarity is not None:
        once = once.filter(F.col("similarity") > F.lit(float(min_similarity)))
    return both_orders(once, item, "n_common", "similarity")


def capped_history(reduced: DataFrame, max_history: int, user: str = USER, item: str = ITEM,
                   rated_at: str | None = None) -> DataFrame:
    """Each user's ratings cut to `max_history` items, chosen by a hash of the
    item id (or, with `rated_at`, the most recent), so the co-rating work per
    user is at most max_history^2 / 2.  This changes similarities; it is an
    opt-in bound for heavy users, not the default."""
    from pyspark.sql import Window
    order = [F.desc(rated_at), F.col(item)] if rated_at else [F.xxhash64(item), F.col(item)]
    w = Window.partitionBy(user).orderBy(*order)
    return (reduced.withColumn("_h", F.row_number().over(w))
            .filter(F.col("_h") <= max_history).drop("_h"))

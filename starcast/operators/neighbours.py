"""Neighbour selection and item-based CF scoring for candidate pairs.

A candidate (u, i) looks at the other items j that u rated.  It goes with u's
ratings to the tasks that work out the similarity of i and each j, so that
neither similarities nor histories are moved row by row.  Where the caller has
similarities, the history join on user is split for hot users.  Ranking is a per-candidate window limited to k rows, which
Spark evaluates as a group limit before and after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.ratings import ITEM, STARS, USER
from starcast.operators.similarity import BLOCK_ITEMS, OTHER, pair_lists, pair_tasks, pearson_from_sums
from starcast.operators.skew import DEFAULT_HOT_THRESHOLD, hot_keys, salted_join
from starcast.session import materialize

DEFAULT_K = 14
FALLBACK_RATING = 3.7
HALF_NUMBER = 1 << 16  # numbers of items are sent in halves of 16 bits
CF_WEIGHTS = (0.2, 0.4, 0.4)  # neighbour mean, user mean, item mean


def candidate_histories(candidates: DataFrame, reduced: DataFrame, user: str = USER, item: str = ITEM,
                        stars: str = STARS,
                        hot_threshold: int | None = DEFAULT_HOT_THRESHOLD) -> DataFrame:
    """(user, item, other, stars) for every other item the user rated."""
    hist = reduced.select(user, F.col(item).alias(OTHER), F.col(stars).alias("stars"))
    hot = None if hot_threshold is None else hot_keys(reduced, user, hot_threshold)
    joined = salted_join(candidates.select(user, item), hist, user, item, hot)
    return joined.filter(F.col(item) != F.col(OTHER))


def number_items(item: str, candidates: DataFrame, reduced: DataFrame) -> DataFrame:
    """(_id, _number, _popular): every item with its place in the order of ids, and its ratings if they are very many.

    Lists of numbers take a fraction of the room of lists of ids, and ties go the same way.
    """
    ids = reduced.select(item, F.lit(1).alias("_rated")).union(candidates.select(item, F.lit(0)))
    counts = ids.where(F.col(item).isNotNull()).groupBy(item).agg(F.sum("_rated").alias("_n"))
    found = materialize(counts.orderBy(item).select(
        F.col(item).alias("_id"), F.monotonically_increasing_id().alias("_place"),
        F.when(F.col("_n") > DEFAULT_HOT_THRESHOLD, F.col("_n")).otherwise(0).alias("_popular")), "item-numbers")
    # Places leave gaps between the parts of the sorted table.  Numbers without gaps fit in four bytes.
    part = F.shiftright("_place", 33)
    gaps, total = [], 0
    for row in found.groupBy(part.alias("part")).count().orderBy("part").collect():
        gaps += [F.lit(row["part"]), F.lit((row["part"] << 33) - total)]
        total += row["count"]
    number = F.col("_place") - F.element_at(F.create_map(*gaps), part) if gaps else F.col("_place")
    return found.select("_id", number.cast("int").alias("_number"), "_popular")


def halves_only(reduced: DataFrame, stars: str = STARS) -> bool:
    """Whether all stars are whole or half ones that fit in one byte when doubled."""
    doubled = F.col(stars) * 2
    fits = F.coalesce(doubled.try_cast("tinyint") == doubled, F.col(stars).isNull())
    return reduced.agg(F.bool_and(fits)).first()[0] or False


def with_ids(table: DataFrame, numbers: DataFrame, column: str) -> DataFrame:
    """`table` with the ids of the items that `column` has the numbers of."""
    ids = numbers.select(F.col("_number").alias(column), "_id")
    return table.join(ids, column).drop(column).withColumnRenamed("_id", column)


def scored_histories(candidates: DataFrame, reduced: DataFrame, numbers: DataFrame, named: bool,
                     positive: bool, user: str = USER, item: str = ITEM, stars: str = STARS,
                     block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(user, item, other, stars, similarity) for every other item that a candidate's user rated.

    A candidate is one more entry in its user's history.  It so travels in the
    lists from which the similarities are worked out, and meets them where they
    are made.  Items are ids if `named`, else their numbers.  `positive` leaves
    out rows whose similarity is not above 0.  Whole and half stars travel as one
    byte, since the lists are most of what is moved.
    """
    kind = reduced.schema[stars].dataType
    halves = halves_only(reduced, stars)
    sent_stars = (F.col(stars) * 2).cast("tinyint") if halves else F.col(stars)
    in_full = lambda column: (F.col(column) / 2).cast(kind) if halves else F.col(column)
    rated = reduced.select(user, F.col(item).alias("_id"), sent_stars.alias("stars"), F.lit(False).alias("asked"))
    asked = candidates.select(user, F.col(item).alias("_id"), F.lit(None).cast(rated.schema["stars"].dataType).alias("stars"),
                              F.lit(True).alias("asked"))
    value = F.struct("stars", "asked", *([F.col("_id").alias("name")] if named else []))
    entries = rated.unionByName(asked).join(numbers, "_id").withColumn("_value", value)
    lists = pair_lists(entries, user, "_number", "_value", block_items, rated.select(user).union(asked.select(user)))
    # Names are needed only where a candidate meets a rated item.
    needed = F.col("x.asked") | F.exists("y", lambda e: e["asked"])
    names = [F.when(needed, F.col("x.name")).alias("_i_name"),
             F.transform("y", lambda e: F.when(e["asked"] != F.col("x.asked"), e["name"])).alias("_j_name")] if named else []
    # In lists sorted by number the upper halves of the numbers hardly change, so apart from the lower ones they take no room.
    low = F.transform("_j", lambda n: (n % HALF_NUMBER - HALF_NUMBER // 2).cast("smallint")).alias("_low")
    high = F.transform("_j", lambda n: F.shiftright(n, 16).cast("smallint")).alias("_high")
    sent = lists.select(F.when(needed, F.col(user)).alias(user), "_i", F.col("x.stars").alias("_x"), F.col("x.asked").alias("_i_asked"),
                        low, high, F.col("y.stars").alias("_y"), F.col("y.asked").alias("_j_asked"), *names)
    other = ["_low", "_high", "_y", "_j_asked", *(["_j_name"] if named else [])]
    pairs = (sent.repartition(pair_tasks(reduced, user), "_i")
             .select(*[c for c in sent.columns if c not in other], F.inline(F.arrays_zip(*other)))
             .withColumn("_j", F.col("_high").cast("int") * HALF_NUMBER + F.col("_low") + HALF_NUMBER // 2)
             .where("_i <> _j AND NOT (_i_asked AND _j_asked)"))
    both = ~F.col("_i_asked") & ~F.col("_j_asked")
    x, y = F.when(both, in_full("_x")), F.when(both, in_full("_y"))
    first, second = ("_i_name", "_j_name") if named else ("_i", "_j")
    side = lambda one, two: F.when(F.col("_i_asked"), F.col(one)).otherwise(F.col(two))
    question = F.struct(user, side(first, second).alias(item), side(second, first).alias(OTHER), side("_y", "_x").alias("stars"))
    sums = pairs.groupBy("_i", "_j").agg(
        F.count_if(both).cast("double").alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"), F.collect_list(F.when(~both, question)).alias("_asked"))
    similarity = pearson_from_sums(*[F.col(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    found = sums.where(F.size("_asked") > 0).select("_asked", similarity.alias("similarity"))
    if positive:
        found = found.where("similarity > 0")
    return found.select(F.inline("_asked"), "similarity").select(user, item, OTHER, in_full("stars").alias("stars"), "similarity")


def candidate_history(candidates: DataFrame, reduced: DataFrame,
                      similarities: DataFrame | None = None, user: str = USER,
                      item: str = ITEM, stars: str = STARS,
                      hot_threshold: int | None = DEFAULT_HOT_THRESHOLD) -> DataFrame:
    """Each candidate with every other item of its user, the user's stars for it
    and its similarity to the target (0 without co-raters)."""
    if similarities is None:
        return scored_histories(candidates, reduced, number_items(item, candidates, reduced), True, False, user, item, stars)
    hist = candidate_histories(candidates, reduced, user, item, stars, hot_threshold)
    found = hist.join(similarities.select(item, OTHER, "similarity"), [item, OTHER], "left")
    return found.select(user, item, OTHER, "stars",
                        F.coalesce(F.col("similarity"), F.lit(0.0)).alias("similarity"))


def positive_neighbours(candidates: DataFrame, reduced: DataFrame,
                        positive_similarities: DataFrame | None = None, user: str = USER,
                        item: str = ITEM, stars: str = STARS,
                        hot_threshold: int | None = DEFAULT_HOT_THRESHOLD) -> DataFrame:
    """History rows whose similarity to the target is strictly positive."""
    if positive_similarities is None:
        return scored_histories(candidates, reduced, number_items(item, candidates, reduced), True, True, user, item, stars)
    hist = candidate_histories(candidates, reduced, user, item, stars, hot_threshold)
    sims = positive_similarities.filter(F.col("similarity") > 0).select(item, OTHER, "similarity")
    return hist.join(sims, [item, OTHER], "inner").select(user, item, OTHER, "stars", "similarity")


def rank_neighbours(neighbours: DataFrame, k: int = DEFAULT_K, user: str = USER,
                    item: str = ITEM) -> DataFrame:
    """Keep each candidate's k most similar neighbours (ties: smaller item id)."""
    w = Window.partitionBy(user, item).orderBy(F.desc("similarity"), F.asc(OTHER))
    return (neighbours.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))


def top_neighbours(candidates: DataFrame, reduced: DataFrame, k: int = DEFAULT_K,
                   user: str = USER, item: str = ITEM, stars: str = STARS,
                   hot_threshold: int | None = DEFAULT_HOT_THRESHOLD,
                   similarities: DataFrame | None = None) -> DataFrame:
    if similarities is not None:
        return rank_neighbours(positive_neighbours(candidates, reduced, similarities, user, item, stars, hot_threshold),
                               k, user, item)
    numbers = number_items(item, candidates, reduced)
    ranked = rank_neighbours(scored_histories(candidates, reduced, numbers, False, True, user, item, stars), k, user, item)
    return with_ids(with_ids(ranked, numbers, item), numbers, OTHER).select(user, item, OTHER, "stars", "similarity", "rank")


def neighbour_mean(ranked: DataFrame, user: str = USER, item: str = ITEM) -> DataFrame:
    """sum(sim * stars) / sum(|sim|) over the ranked neighbours of a candidate.

    The at most k neighbours are summed in rank order, so the floating-point
    result is the same whatever the partitioning.
    """
    nb = F.array_sort(F.collect_list(F.struct("rank", "similarity", "stars")))
    agg = ranked.groupBy(user, item).agg(nb.alias("_nb"))
    num = F.aggregate("_nb", F.lit(0.0), lambda acc, x: acc + x["similarity"] * x["stars"])
    den = F.aggregate("_nb", F.lit(0.0), lambda acc, x: acc + F.abs(x["similarity"]))
    return agg.select(user, item, F.size("_nb").alias("n_neighbours"),
                      (num / den).alias("neighbour_mean"))


def weighted_neighbour_mean(candidates: DataFrame, reduced: DataFrame, k: int = DEFAULT_K,
                            user: str = USER, item: str = ITEM, stars: str = STARS,
                            hot_threshold: int | None = DEFAULT_HOT_THRESHOLD,
                            similarities: DataFrame | None = None) -> DataFrame:
    if similarities is not None:
        return neighbour_mean(top_neighbours(candidates, reduced, k, user, item, stars, hot_threshold, similarities), user, item)
    numbers = number_items(item, candidates, reduced)
    ranked = rank_neighbours(scored_histories(candidates, reduced, numbers, False, True, user, item, stars), k, user, item)
    return (with_ids(neighbour_mean(ranked, user, item), numbers, item)
            .select(user, item, "n_neighbours", "neighbour_mean"))


def cf_components(candidates: DataFrame, reduced: DataFrame, k: int = DEFAULT_K,
                  user: str = USER, item: str = ITEM, stars: str = STARS,
                  hot_threshold: int | None = DEFAULT_HOT_THRESHOLD,
                  fallback: float = FALLBACK_RATING,
                  weights: tuple[float, float, float] = CF_WEIGHTS,
                  similarities: DataFrame | None = None) -> DataFrame:
    """Per candidate: user mean, item mean, neighbour mean and the CF score.

    `similarities` are computed from `reduced` unless the caller has them.
    """
    from starcast.functions.scoring import cf_score

    user_means = reduced.groupBy(user).agg(F.avg(stars).alias("user_mean"))
    item_means = reduced.groupBy(item).agg(F.avg(stars).alias("item_mean"))
    nm = weighted_neighbour_mean(candidates, reduced, k, user, item, stars, hot_threshold,
                                 similarities).select(user, item, "neighbour_mean")
    joined = (candidates.select(user, item)
              .join(user_means, user, "left")
              .join(item_means, item, "left")
              .join(nm, [user, item], "left"))
    score = cf_score(F.col("user_mean"), F.col("item_mean"), F.col("neighbour_mean"),
                     fallback, weights)
    return joined.select(user, item, "user_mean", "item_mean", "neighbour_mean", score.alias("cf"))


def item_cf_predict(candidates: DataFrame, reduced: DataFrame, k: int = DEFAULT_K,
                    user: str = USER, item: str = ITEM, stars: str = STARS,
                    hot_threshold: int | None = DEFAULT_HOT_THRESHOLD,
                    fallback: float = FALLBACK_RATING,
                    weights: tuple[float, float, float] = CF_WEIGHTS,
                    similarities: DataFrame | None = None) -> DataFrame:
    """(user, item, prediction): item-based CF with cold-start fallbacks."""
    comps = cf_components(candidates, reduced, k, user, item, stars, hot_threshold, fallback, weights,
                          similarities)
    return comps.select(user, item, F.col("cf").alias("prediction"))

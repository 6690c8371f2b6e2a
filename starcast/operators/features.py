"""Feature tables for the boosted-tree model.

The model reads 17 features per (user, business) pair: five from the user's
profile, seven from the business profile and its photos, and one 0/1 flag per
entry of a five-token category vocabulary.  The vocabulary is fitted once over
the whole business catalogue and then reused for scoring, so training and
scoring rows always carry the same columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.attributes import attribute_lookup, credit_card_flag, elite_flag, friends_count
from starcast.functions.categories import multi_hot_categories, restrict_categories, split_categories
from starcast.session import checkpoint_dir
from starcast.operators.skew import DEFAULT_HOT_THRESHOLD, hot_keys, salted_join

PHOTO_LABELS = ("food", "drink", "inside", "outside")
VOCABULARY_SIZE = 5
USER_FEATURES = ["review_count_user", "average_stars", "fans", "useful", "elite"]
BUSINESS_FEATURES = ["review_count_bus", "latitude", "longitude", "bus_stars", "is_open",
                     "ifCreditCard", "photo_ct"]
CATEGORY_FLAGS = [f"cat_{k}" for k in range(VOCABULARY_SIZE)]
FEATURES = USER_FEATURES + BUSINESS_FEATURES + CATEGORY_FLAGS
EXTRA_USER_FEATURES = ["funny", "cool", "compliment_hot"]


# Category vocabulary -------------------------------------------------------

def category_counts(businesses: DataFrame) -> DataFrame:
    """(category, n): token occurrences over every non-null categories value."""
    tokens = (businesses.filter(F.col("categories").isNotNull())
              .select(F.explode(split_categories(F.col("categories"))).alias("category")))
    return tokens.groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def top_categories(businesses: DataFrame, k: int = VOCABULARY_SIZE) -> DataFrame:
    """(rank, category, n) for the k most frequent tokens, ties by name."""
    top = category_counts(businesses).orderBy(F.desc("n"), F.asc("category")).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("n"), F.asc("category"))
    return top.select(F.row_number().over(w).alias("rank"), "category", "n")


def fit_vocabulary(businesses: DataFrame, k: int = VOCABULARY_SIZE) -> list[str]:
    """The k vocabulary tokens, most frequent first.  Only k rows reach the
    driver; this is the fitted state saved beside the model."""
    rows = (category_counts(businesses).orderBy(F.desc("n"), F.asc("category"))
            .limit(k).collect())
    return [r["category"] for r in rows]


# Projections ---------------------------------------------------------------

def user_features(users: DataFrame, raw_elite: bool = True) -> DataFrame:
    """The five user features, one row per distinct profile row."""
    elite = F.col("elite") if raw_elite else elite_flag(F.col("elite")).alias("elite")
    return (users.select("user_id", F.col("review_count").alias("review_count_user"),
                         "average_stars", "fans", "useful", elite)
            .distinct())


def extra_user_features(users: DataFrame) -> DataFrame:
    return users.select("user_id", *EXTRA_USER_FEATURES).distinct()


def user_friends_count(users: DataFrame) -> DataFrame:
    return (users.select("user_id", "friends").distinct()
            .select("user_id", friends_count(F.col("friends")).alias("friends_count")))


def business_features(businesses: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Business features with the raw card attribute and restricted categories."""
    return businesses.select(
        "business_id", F.col("review_count").alias("review_count_bus"), "latitude", "longitude",
        F.col("stars").alias("bus_stars"), "is_open",
        attribute_lookup(F.col("attributes")).alias("credit_card"),
        restrict_categories(F.col("categories"), vocabulary).alias("category"))


def filter_categorized(businesses: DataFrame) -> DataFrame:
    return businesses.filter(F.col("categories").isNotNull()).select("business_id", "categories")


def filter_photo_labels(photos: DataFrame, labels: Sequence[str] = PHOTO_LABELS) -> DataFrame:
    return photos.filter(F.col("label").isin(*labels)).select("photo_id", "business_id", "label")


def photo_counts(photos: DataFrame, labels: Sequence[str] = PHOTO_LABELS) -> DataFrame:
    """Qualifying photo rows per business; copies count again."""
    return (filter_photo_labels(photos, labels).groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("photo_ct")))


def join_photo_counts(businesses: DataFrame, photos: DataFrame,
                      labels: Sequence[str] = PHOTO_LABELS) -> DataFrame:
    """Every business with its photo count, 0 when it has none."""
    counts = photo_counts(photos, labels)
    return (businesses.select("business_id").join(counts, "business_id", "left")
            .select("business_id", F.coalesce(F.col("photo_ct"), F.lit(0)).cast("bigint")
                    .alias("photo_ct")))


def label_encode_categories(businesses: DataFrame) -> DataFrame:
    """An integer code per distinct categories text in code-point order; null
    categories get the number of distinct texts.

    The codes are numbered without a single-partition window: the distinct
    texts are range-partitioned and sorted, each partition counts its rows, and
    a row's code is its partition's offset plus its place in the partition.
    Only one count per partition reaches the driver.
    """
    checkpoint_dir(businesses.sparkSession)
    texts = (businesses.filter(F.col("categories").isNotNull()).select("categories").distinct()
             .repartitionByRange("categories").sortWithinPartitions("categories")
             .checkpoint())
    counts = dict(texts.groupBy(F.spark_partition_id().alias("p")).count()
                  .select("p", "count").collect())
    offsets, total = {}, 0
    for p in sorted(counts):
        offsets[p] = total
        total += counts[p]
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]) \
        if offsets else F.create_map().cast("map<int,bigint>")
    local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    codes = texts.select("categories",
                         (F.element_at(offset_map, F.spark_partition_id()) + local)
                         .cast("int").alias("category_code"))
    return (businesses.select("business_id", "categories").join(codes, "categories", "left")
            .select("business_id",
                    F.coalesce(F.col("category_code"), F.lit(total)).cast("int").alias("category_code")))


# Joins of ratings to profiles ---------------------------------------------

def dimension_join(facts: DataFrame, dim: DataFrame, key: str, spread: str,
                   hot_threshold: int | None = DEFAULT_HOT_THRESHOLD, how: str = "inner",
                   counted: DataFrame | None = None) -> DataFrame:
    """Join a fact table to a one-row-per-key dimension, splitting hot keys.

    Keys are counted in `counted`, by default `facts`; where `facts` is itself a
    join, the table it came from saves doing that join twice.

    A hot key's fact rows are dealt over buckets by `spread`; its single
    dimension row is copied to each bucket, which costs next to nothing.
    """
    hot = None if hot_threshold is None else hot_keys(facts if counted is None else counted, key, hot_threshold)
    return salted_join(facts, dim, key, spread, hot, how)


def join_user_features(ratings: DataFrame, users: DataFrame, **skew) -> DataFrame:
    """Ratings with the user's raw features; ratings without a profile drop out."""
    facts = ratings.select("user_id", "business_id", "stars")
    joined = dimension_join(facts, user_features(users), "user_id", "business_id", **skew)
    return joined.select("user_id", "business_id", "stars", *USER_FEATURES)


def join_business_features(ratings: DataFrame, businesses: DataFrame,
                           vocabulary: Sequence[str], **skew) -> DataFrame:
    facts = ratings.select("user_id", "business_id", "stars")
    dim = business_features(businesses, vocabulary)
    joined = dimension_join(facts, dim, "business_id", "user_id", **skew)
    return joined.select("user_id", "business_id", "stars", "review_count_bus", "latitude",
                         "longitude", "bus_stars", "is_open", "credit_card", "category")


def model_user_table(users: DataFrame, extra: bool = False) -> DataFrame:
    """One row per user with the model's user features (elite as 0/1)."""
    cols = ["user_id", F.col("review_count").alias("review_count_user"), "average_stars",
            "fans", "useful", elite_flag(F.col("elite")).alias("elite")]
    if extra:
        cols += EXTRA_USER_FEATURES
    return users.select(*cols).distinct()


def model_business_table(businesses: DataFrame, photos: DataFrame,
                         vocabulary: Sequence[str]) -> DataFrame:
    """One row per business with the model's business features and flags.

    Photos are counted before they meet the businesses, so the join sees one
    row per business instead of one per photo.
    """
    counts = photo_counts(photos)
    base = businesses.select(
        "business_id", F.col("review_count").alias("review_count_bus"), "latitude", "longitude",
        F.col("stars").alias("bus_stars"), "is_open",
        credit_card_flag(F.col("attributes")).alias("ifCreditCard"),
        *multi_hot_categories(F.col("categories"), vocabulary))
    return (base.join(counts, "business_id", "left")
            .withColumn("photo_ct", F.coalesce(F.col("photo_ct"), F.lit(0)).cast("bigint")))


def feature_rows(pairs: DataFrame, users: DataFrame, businesses: DataFrame, photos: DataFrame,
                 vocabulary: Sequence[str], label: str | None = None,
                 extra_user: bool = False, **skew) -> DataFrame:
    """Pairs (optionally labelled) with the 17 features; pairs whose user or
    business has no profile are left out."""
    keep = ["user_id", "business_id"] + ([label] if label else [])
    facts = pairs.select(*keep)
    with_users = dimension_join(facts, model_user_table(users, extra_user), "user_id",
                                "business_id", **skew)
    with_both = dimension_join(with_users, model_business_table(businesses, photos, vocabulary),
                               "business_id", "user_id", counted=facts, **skew)
    out = ["user_id", "business_id"]
    if label:
        out.append(F.col(label).alias("label"))
    cols = FEATURES + (EXTRA_USER_FEATURES if extra_user else [])
    return with_both.select(*out, *cols)


def training_features(ratings: DataFrame, users: DataFrame, businesses: DataFrame,
                      photos: DataFrame, vocabulary: Sequence[str], **kw) -> DataFrame:
    """Every rating row (copies kept) with both profiles: ids, label, 17 features."""
    return feature_rows(ratings, users, businesses, photos, vocabulary, label="stars", **kw)


def scoring_features(candidates: DataFrame, users: DataFrame, businesses: DataFrame,
                     photos: DataFrame, vocabulary: Sequence[str], **kw) -> DataFrame:
    """Distinct candidate pairs with both profiles: ids and 17 features."""
    return feature_rows(candidates.select("user_id", "business_id").distinct(), users,
                        businesses, photos, vocabulary, **kw)


def feature_matrix(features: DataFrame, columns: Sequence[str] = tuple(FEATURES)) -> DataFrame:
    """The feature columns as one ordered array of doubles (null as NaN) and the label."""
    values = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in columns]
    return features.select(F.array(*values).alias("features"), F.col("label"))

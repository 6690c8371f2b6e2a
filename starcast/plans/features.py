"""Category vocabulary, profile projections and feature tables over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions import attributes as A
from starcast.functions import categories as C
from starcast.operators import features as FE
from starcast.plans.cf import with_ctes
from starcast.sources.tables import read_table

# Token counts over the catalogue and the five-token vocabulary (most frequent, ties by name).
VOCABULARY_SQL = """
tokens AS (SELECT unnest(string_split(categories, ', ')) AS category
           FROM business_profiles WHERE categories IS NOT NULL),
token_counts AS (SELECT category, count(*) AS n FROM tokens GROUP BY category),
vocab AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, category ASC) AS INTEGER) AS rank,
                 category, n
          FROM token_counts QUALIFY rank <= 5),
vocab_list AS (SELECT list(category) AS tokens FROM vocab),
vocab_sorted AS (SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS k
                 FROM vocab)"""


def _flag_sql(k: int, categories: str = "categories") -> str:
    return (f"CAST(coalesce(list_contains(string_split({categories}, ', '), "
            f"(SELECT category FROM vocab_sorted WHERE k = {k})), false) AS INTEGER)")


_FLAGS_SQL = ", ".join(f"{_flag_sql(k)} AS cat_{k}" for k in range(FE.VOCABULARY_SIZE))

# The restricted category text: vocabulary tokens in order, or 'noCategory' for null.
_CATEGORY_SQL = """CASE WHEN categories IS NULL THEN 'noCategory'
       ELSE array_to_string(list_filter(string_split(categories, ', '),
                                        lambda t: list_contains(vl.tokens, t)), ',')
       END"""

_CREDIT_CARD_SQL = "CASE WHEN attributes IS NULL THEN 'False' ELSE attributes['BusinessAcceptsCreditCards'] END"
_IF_CREDIT_CARD_SQL = f"CAST(coalesce(({_CREDIT_CARD_SQL}) = 'True', false) AS INTEGER)"

# The model's user, photo-count and business tables.
MODEL_TABLES_SQL = f"""
model_users AS (
  SELECT DISTINCT user_id, review_count AS review_count_user, average_stars, fans, useful,
         CAST(elite IS NOT NULL AS INTEGER) AS elite
  FROM user_profiles),
photo_cts AS (
  SELECT business_id, count(*) AS photo_ct FROM business_photos
  WHERE label IN ('food', 'drink', 'inside', 'outside') GROUP BY business_id),
model_businesses AS (
  SELECT b.business_id, review_count AS review_count_bus, latitude, longitude, stars AS bus_stars,
         is_open, {_IF_CREDIT_CARD_SQL} AS ifCreditCard,
         CAST(coalesce(p.photo_ct, 0) AS BIGINT) AS photo_ct, {_FLAGS_SQL}
  FROM business_profiles b LEFT JOIN photo_cts p ON p.business_id = b.business_id)"""

FEATURE_COLUMNS_SQL = ", ".join(FE.FEATURES)


def _businesses(spark, d):
    return read_table(spark, d, "business_profiles")


def _users(spark, d):
    return read_table(spark, d, "user_profiles")


def _photos(spark, d):
    return read_table(spark, d, "business_photos")


def vocabulary(spark: SparkSession, data_dir: str) -> list[str]:
    return FE.fit_vocabulary(_businesses(spark, data_dir))


CATEGORY_COUNTS_SQL = with_ctes(VOCABULARY_SQL) + "\nSELECT category, n FROM token_counts"


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.category_counts(_businesses(spark, data_dir))


TOP_CATEGORIES_SQL = with_ctes(VOCABULARY_SQL) + "\nSELECT rank, category, n FROM vocab"


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.top_categories(_businesses(spark, data_dir))


PHOTO_COUNTS_SQL = """
SELECT business_id, count(*) AS photo_ct FROM business_photos
WHERE label IN ('food', 'drink', 'inside', 'outside') GROUP BY business_id"""


def photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.photo_counts(_photos(spark, data_dir))


FILTER_PHOTO_LABELS_SQL = """
SELECT photo_id, business_id, label FROM business_photos
WHERE label IN ('food', 'drink', 'inside', 'outside')"""


def filter_photo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.filter_photo_labels(_photos(spark, data_dir))


FILTER_CATEGORIZED_SQL = "SELECT business_id, categories FROM business_profiles WHERE categories IS NOT NULL"


def filter_categorized(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.filter_categorized(_businesses(spark, data_dir))


JOIN_PHOTO_COUNTS_SQL = """
SELECT b.business_id, CAST(coalesce(p.photo_ct, 0) AS BIGINT) AS photo_ct
FROM business_profiles b
LEFT JOIN (SELECT business_id, count(*) AS photo_ct FROM business_photos
           WHERE label IN ('food', 'drink', 'inside', 'outside') GROUP BY business_id) p
  ON p.business_id = b.business_id"""


def join_photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.join_photo_counts(_businesses(spark, data_dir), _photos(spark, data_dir))


USER_FEATURES_SQL = """
SELECT DISTINCT user_id, review_count AS review_count_user, average_stars, fans, useful, elite
FROM user_profiles"""


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.user_features(_users(spark, data_dir))


EXTRA_USER_FEATURES_SQL = "SELECT DISTINCT user_id, funny, cool, compliment_hot FROM user_profiles"


def extra_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.extra_user_features(_users(spark, data_dir))


FRIENDS_COUNT_SQL = """
SELECT user_id, CAST(CASE WHEN friends IS NULL OR friends = '' OR friends = 'None' THEN 0
                          ELSE len(string_split(friends, ', ')) END AS INTEGER) AS friends_count
FROM (SELECT DISTINCT user_id, friends FROM user_profiles) t"""


def friends_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.user_friends_count(_users(spark, data_dir))


ELITE_FLAG_SQL = """
SELECT user_id, CAST(elite IS NOT NULL AS INTEGER) AS elite
FROM (SELECT DISTINCT user_id, elite FROM user_profiles) t"""


def elite_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    users = _users(spark, data_dir).select("user_id", "elite").distinct()
    return users.select("user_id", A.elite_flag(F.col("elite")).alias("elite"))


ATTRIBUTE_LOOKUP_SQL = f"SELECT business_id, {_CREDIT_CARD_SQL} AS credit_card FROM business_profiles"


def attribute_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _businesses(spark, data_dir)
    return b.select("business_id", A.attribute_lookup(F.col("attributes")).alias("credit_card"))


CREDIT_CARD_FLAG_SQL = f"SELECT business_id, {_IF_CREDIT_CARD_SQL} AS ifCreditCard FROM business_profiles"


def credit_card_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _businesses(spark, data_dir)
    return b.select("business_id", A.credit_card_flag(F.col("attributes")).alias("ifCreditCard"))


SPLIT_CATEGORIES_SQL = "SELECT business_id, string_split(categories, ', ') AS tokens FROM business_profiles"


def split_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _businesses(spark, data_dir)
    return b.select("business_id", C.split_categories(F.col("categories")).alias("tokens"))


RESTRICT_CATEGORIES_SQL = with_ctes(VOCABULARY_SQL) + f"""
SELECT business_id, {_CATEGORY_SQL} AS category FROM business_profiles, vocab_list vl"""


def restrict_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _businesses(spark, data_dir)
    vocab = FE.fit_vocabulary(b)
    return b.select("business_id", C.restrict_categories(F.col("categories"), vocab).alias("category"))


MULTI_HOT_CATEGORIES_SQL = with_ctes(VOCABULARY_SQL) + f"""
SELECT business_id, {_FLAGS_SQL} FROM business_profiles"""


def multi_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _businesses(spark, data_dir)
    vocab = FE.fit_vocabulary(b)
    return b.select("business_id", *C.multi_hot_categories(F.col("categories"), vocab))


BUSINESS_FEATURES_SQL = with_ctes(VOCABULARY_SQL) + f"""
SELECT business_id, review_count AS review_count_bus, latitude, longitude, stars AS bus_stars,
       is_open, {_CREDIT_CARD_SQL} AS credit_card, {_CATEGORY_SQL} AS category
FROM business_profiles, vocab_list vl"""


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _businesses(spark, data_dir)
    return FE.business_features(b, FE.fit_vocabulary(b))


LABEL_ENCODE_CATEGORIES_SQL = """
WITH texts AS (SELECT categories, CAST(row_number() OVER (ORDER BY categories) - 1 AS INTEGER) AS code
               FROM (SELECT DISTINCT categories FROM business_profiles WHERE categories IS NOT NULL) t)
SELECT b.business_id,
       coalesce(t.code, CAST((SELECT count(*) FROM texts) AS INTEGER)) AS category_code
FROM business_profiles b LEFT JOIN texts t ON t.categories = b.categories"""


def label_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.label_encode_categories(_businesses(spark, data_dir))


JOIN_USER_FEATURES_SQL = """
SELECT r.user_id, r.business_id, r.stars, u.review_count_user, u.average_stars, u.fans, u.useful, u.elite
FROM train_reviews r
JOIN (SELECT DISTINCT user_id, review_count AS review_count_user, average_stars, fans, useful, elite
      FROM user_profiles) u ON u.user_id = r.user_id"""


def join_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.join_user_features(read_table(spark, data_dir, "train_reviews"), _users(spark, data_dir))


JOIN_BUSINESS_FEATURES_SQL = with_ctes(VOCABULARY_SQL) + f"""
SELECT r.user_id, r.business_id, r.stars, b.review_count_bus, b.latitude, b.longitude, b.bus_stars,
       b.is_open, b.credit_card, b.category
FROM train_reviews r
JOIN (SELECT business_id, review_count AS review_count_bus, latitude, longitude, stars AS bus_stars,
             is_open, {_CREDIT_CARD_SQL} AS credit_card, {_CATEGORY_SQL} AS category
      FROM business_profiles, vocab_list vl) b ON b.business_id = r.business_id"""


def join_business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _businesses(spark, data_dir)
    return FE.join_business_features(read_table(spark, data_dir, "train_reviews"), b,
                                     FE.fit_vocabulary(b))


TRAINING_FEATURES_SQL = with_ctes(VOCABULARY_SQL, MODEL_TABLES_SQL) + f"""
SELECT r.user_id, r.business_id, r.stars AS label, {FEATURE_COLUMNS_SQL}
FROM train_reviews r
JOIN model_users u ON u.user_id = r.user_id
JOIN model_businesses b ON b.business_id = r.business_id"""


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _businesses(spark, data_dir)
    return FE.training_features(read_table(spark, data_dir, "train_reviews"), _users(spark, data_dir),
                                b, _photos(spark, data_dir), FE.fit_vocabulary(b))


SCORING_FEATURES_SQL = with_ctes(VOCABULARY_SQL, MODEL_TABLES_SQL) + f"""
SELECT c.user_id, c.business_id, {FEATURE_COLUMNS_SQL}
FROM (SELECT DISTINCT user_id, business_id FROM val_reviews) c
JOIN model_users u ON u.user_id = c.user_id
JOIN model_businesses b ON b.business_id = c.business_id"""


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _businesses(spark, data_dir)
    return FE.scoring_features(read_table(spark, data_dir, "val_reviews"), _users(spark, data_dir),
                               b, _photos(spark, data_dir), FE.fit_vocabulary(b))


def _matrix_values_sql() -> str:
    return ", ".join(f"coalesce(CAST({c} AS DOUBLE), 'NaN'::DOUBLE)" for c in FE.FEATURES)


FEATURE_MATRIX_SQL = with_ctes(VOCABULARY_SQL, MODEL_TABLES_SQL) + f"""
SELECT [{_matrix_values_sql()}] AS features, r.stars AS label
FROM train_reviews r
JOIN model_users u ON u.user_id = r.user_id
JOIN model_businesses b ON b.business_id = r.business_id"""


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.feature_matrix(training_features(spark, data_dir))

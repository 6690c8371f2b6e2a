"""Similarity, neighbours and item-based CF over a dataset folder.

Training ratings are reduced to one row per pair before any of this; the
candidates are the distinct held-out pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import neighbours as N
from starcast.operators import similarity as S
from starcast.session import materialize
from starcast.plans.ratings import CANDIDATES_SQL, REDUCED_RATINGS_SQL, candidates, reduced_train

# Sums per ordered item pair over the users who rated both, and the Pearson similarity.
SIMILARITY_SQL = """
pair_sums AS (
  SELECT a.business_id AS i, b.business_id AS j, count(*) AS n,
         sum(a.stars) AS sx, sum(b.stars) AS sy, sum(a.stars * a.stars) AS sxx,
         sum(b.stars * b.stars) AS syy, sum(a.stars * b.stars) AS sxy
  FROM reduced a JOIN reduced b ON a.user_id = b.user_id AND a.business_id <> b.business_id
  GROUP BY a.business_id, b.business_id),
sims AS (
  SELECT i, j, n, CASE WHEN vx > 0 AND vy > 0 THEN cov / sqrt(vx * vy) ELSE 0e0 END AS similarity
  FROM (SELECT i, j, n, n * sxy - sx * sy AS cov, n * sxx - sx * sx AS vx,
               n * syy - sy * sy AS vy FROM pair_sums) t)"""

# Every other item of each candidate's user, with the user's stars and the similarity.
HISTORY_SQL = """
history AS (
  SELECT c.user_id, c.business_id, r.business_id AS other_business_id, r.stars,
         coalesce(s.similarity, 0e0) AS similarity
  FROM candidates c
  JOIN reduced r ON r.user_id = c.user_id AND r.business_id <> c.business_id
  LEFT JOIN sims s ON s.i = c.business_id AND s.j = r.business_id)"""


def ranked_sql(k: int) -> str:
    return f"""
ranked AS (
  SELECT * FROM (
    SELECT user_id, business_id, other_business_id, stars, similarity,
           CAST(row_number() OVER (PARTITION BY user_id, business_id
                                   ORDER BY similarity DESC, other_business_id ASC) AS INTEGER) AS rank
    FROM history WHERE similarity > 0) t
  WHERE rank <= {int(k)})"""


NEIGHBOUR_MEAN_SQL = """
neighbour_means AS (
  SELECT user_id, business_id, CAST(count(*) AS INTEGER) AS n_neighbours,
         list_sum(list(similarity * stars ORDER BY rank))
           / list_sum(list(abs(similarity) ORDER BY rank)) AS neighbour_mean
  FROM ranked GROUP BY user_id, business_id)"""

CF_SQL = """
user_means AS (SELECT user_id, avg(stars) AS m FROM reduced GROUP BY user_id),
item_means AS (SELECT business_id, avg(stars) AS m FROM reduced GROUP BY business_id),
cf AS (
  SELECT c.user_id, c.business_id, um.m AS user_mean, im.m AS item_mean, nm.neighbour_mean,
         CASE WHEN um.m IS NULL THEN 3.7e0
              WHEN im.m IS NULL THEN um.m
              WHEN nm.neighbour_mean IS NOT NULL
                THEN 0.2e0 * nm.neighbour_mean + 0.4e0 * um.m + 0.4e0 * im.m
              ELSE 3.7e0 END AS cf
  FROM candidates c
  LEFT JOIN user_means um ON um.user_id = c.user_id
  LEFT JOIN item_means im ON im.business_id = c.business_id
  LEFT JOIN neighbour_means nm ON nm.user_id = c.user_id AND nm.business_id = c.business_id)"""


def with_ctes(*parts: str) -> str:
    return "WITH" + ",".join(parts)


def cf_sql(k: int = N.DEFAULT_K, reduced_sql: str = REDUCED_RATINGS_SQL,
           *extra: str) -> str:
    """The CTE chain that ends in `cf` (user, item, means, neighbour mean, cf)."""
    return with_ctes(*extra, reduced_sql, CANDIDATES_SQL, SIMILARITY_SQL, HISTORY_SQL,
                     ranked_sql(k), NEIGHBOUR_MEAN_SQL, CF_SQL)


CO_RATINGS_SQL = with_ctes(REDUCED_RATINGS_SQL) + """
SELECT a.business_id, b.business_id AS other_business_id, a.user_id, a.stars AS x, b.stars AS y
FROM reduced a JOIN reduced b ON a.user_id = b.user_id AND a.business_id <> b.business_id"""


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.co_ratings(reduced_train(spark, data_dir))


COMMON_RATERS_SQL = with_ctes(REDUCED_RATINGS_SQL) + """
SELECT a.business_id, b.business_id AS other_business_id, list_sort(list(a.user_id)) AS raters,
       CAST(count(*) AS BIGINT) AS n_common
FROM reduced a JOIN reduced b ON a.user_id = b.user_id AND a.business_id <> b.business_id
GROUP BY a.business_id, b.business_id"""


def common_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.common_raters(materialize(reduced_train(spark, data_dir), "reduced-ratings"))


ITEM_PEARSON_SQL = with_ctes(REDUCED_RATINGS_SQL, SIMILARITY_SQL) + """
SELECT i AS business_id, j AS other_business_id, CAST(n AS BIGINT) AS n_common, similarity FROM sims"""


def item_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.item_pearson(materialize(reduced_train(spark, data_dir), "reduced-ratings"))


CANDIDATE_HISTORY_SQL = with_ctes(REDUCED_RATINGS_SQL, CANDIDATES_SQL, SIMILARITY_SQL,
                                  HISTORY_SQL) + "\nSELECT * FROM history"


def candidate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.candidate_history(*cf_inputs(spark, data_dir))


POSITIVE_NEIGHBOURS_SQL = with_ctes(REDUCED_RATINGS_SQL, CANDIDATES_SQL, SIMILARITY_SQL,
                                    HISTORY_SQL) + "\nSELECT * FROM history WHERE similarity > 0"


def positive_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.positive_neighbours(*cf_inputs(spark, data_dir))


TOP_NEIGHBOURS_SQL = with_ctes(REDUCED_RATINGS_SQL, CANDIDATES_SQL, SIMILARITY_SQL, HISTORY_SQL,
                               ranked_sql(N.DEFAULT_K)) + "\nSELECT * FROM ranked"


def top_neighbours(spark: SparkSession, data_dir: str, k: int = N.DEFAULT_K) -> DataFrame:
    return N.top_neighbours(*cf_inputs(spark, data_dir), k)


def top_neighbours_sql(k: int) -> str:
    """The top-neighbour SQL for another cut-off k."""
    return with_ctes(REDUCED_RATINGS_SQL, CANDIDATES_SQL, SIMILARITY_SQL, HISTORY_SQL,
                     ranked_sql(k)) + "\nSELECT * FROM ranked"


WEIGHTED_NEIGHBOUR_MEAN_SQL = with_ctes(
    REDUCED_RATINGS_SQL, CANDIDATES_SQL, SIMILARITY_SQL, HISTORY_SQL, ranked_sql(N.DEFAULT_K),
    NEIGHBOUR_MEAN_SQL) + "\nSELECT * FROM neighbour_means"


def weighted_neighbour_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.weighted_neighbour_mean(*cf_inputs(spark, data_dir))


CF_SCORE_SQL = cf_sql() + "\nSELECT * FROM cf"


def cf_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Candidates and reduced training ratings, each written once, since every
    branch of the CF plan (means, co-ratings, histories) reads them."""
    return (materialize(candidates(spark, data_dir), "candidates"),
            materialize(reduced_train(spark, data_dir), "reduced-ratings"))


def cf_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.cf_components(*cf_inputs(spark, data_dir))


ITEM_CF_PREDICT_SQL = cf_sql() + "\nSELECT user_id, business_id, cf AS prediction FROM cf"


def item_cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.item_cf_predict(*cf_inputs(spark, data_dir))


def capped_history_similarity(spark: SparkSession, data_dir: str,
                              max_history: int = 200) -> DataFrame:
    """Pearson similarity with each user's history cut to its `max_history`
    most recent items, bounding a heavy user's co-rating rows at
    max_history^2 / 2.  Users at or under the cap are unaffected."""
    from starcast.operators.ratings import dedup_ratings
    from starcast.sources.tables import read_table

    reduced = dedup_ratings(read_table(spark, data_dir, "train_reviews").repartition("user_id"))
    capped = S.capped_history(reduced, max_history, rated_at="rated_at")
    return S.item_pearson(materialize(capped.select("user_id", "business_id", "stars"), "capped-ratings"))


def cf_predictions(spark: SparkSession, data_dir: str, k: int = N.DEFAULT_K) -> DataFrame:
    """The item-CF predictions rounded to 6 decimals, as the CF job writes them."""
    preds = N.item_cf_predict(*cf_inputs(spark, data_dir), k)
    return preds.withColumn("prediction", F.round("prediction", 6))

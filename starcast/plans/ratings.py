"""Rating statistics over a dataset folder.

Each function takes (spark, data_dir), reads the tables it needs from the
folder and returns the result DataFrame.  Beside each one stands the same
result written as SQL over tables registered under their names; the tests run
it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import ratings as R
from starcast.operators.past import past_features
from starcast.operators.rings import rating_rings
from starcast.operators.shifts import level_shifts
from starcast.session import materialize, scratch_dir
from starcast.sources.tables import read_table


def reduced_ratings_sql(source: str = "train_reviews") -> str:
    """Ratings cut to one row per pair: latest time, null oldest, then highest stars."""
    return f"""
reduced AS (
  SELECT user_id, business_id, stars, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, business_id
                                 ORDER BY rated_at DESC NULLS LAST, stars DESC) AS rn
    FROM {source}) t
  WHERE rn = 1)"""


REDUCED_RATINGS_SQL = reduced_ratings_sql()

# The distinct held-out pairs, the candidates to score.
CANDIDATES_SQL = """
candidates AS (SELECT DISTINCT user_id, business_id FROM val_reviews)"""


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_reviews")


def _val(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "val_reviews")


def reduced_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reduced_ratings(_train(spark, data_dir))


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.candidate_pairs(_val(spark, data_dir))


DEDUP_RATINGS_SQL = "WITH" + REDUCED_RATINGS_SQL + "\nSELECT * FROM reduced"


def dedup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dedup_ratings(_train(spark, data_dir))


UNION_RATINGS_SQL = """
SELECT user_id, business_id, stars, rated_at FROM train_reviews
UNION ALL
SELECT user_id, business_id, stars, rated_at FROM val_reviews"""


def union_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.union_ratings(_train(spark, data_dir), _val(spark, data_dir))


DISTINCT_USERS_SQL = "SELECT DISTINCT user_id FROM train_reviews"


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_users(_train(spark, data_dir))


DISTINCT_ITEMS_SQL = "SELECT DISTINCT business_id FROM train_reviews"


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_items(_train(spark, data_dir))


USER_MEAN_RATING_SQL = """
SELECT user_id, count(*) AS n_ratings, avg(stars) AS mean_stars
FROM train_reviews GROUP BY user_id"""


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_mean_rating(_train(spark, data_dir))


ITEM_MEAN_RATING_SQL = """
SELECT business_id, count(*) AS n_ratings, avg(stars) AS mean_stars
FROM train_reviews GROUP BY business_id"""


def item_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.item_mean_rating(_train(spark, data_dir))


ITEM_RATERS_SQL = """
SELECT business_id, list_sort(list(user_id)) AS raters
FROM train_reviews GROUP BY business_id"""


def item_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.item_raters(_train(spark, data_dir))


USER_ITEMS_SQL = """
SELECT user_id, list_sort(list(business_id)) AS items
FROM train_reviews GROUP BY user_id"""


def user_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_items(_train(spark, data_dir))


ITEM_RATING_MAP_SQL = "WITH" + REDUCED_RATINGS_SQL + """
SELECT business_id, map_from_entries(list(struct_pack(k := user_id, v := stars))) AS ratings
FROM reduced GROUP BY business_id"""


def item_rating_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.item_rating_map(reduced_train(spark, data_dir))


COLD_START_STATUS_SQL = "WITH" + CANDIDATES_SQL + """
SELECT c.user_id, c.business_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM train_reviews t WHERE t.user_id = c.user_id)
              THEN 'unknown_user'
            WHEN NOT EXISTS (SELECT 1 FROM train_reviews t WHERE t.business_id = c.business_id)
              THEN 'unknown_item'
            ELSE 'known' END AS status
FROM candidates c"""


def cold_start_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cold_start_status(candidates(spark, data_dir), _train(spark, data_dir))


RATING_LEVEL_SHIFT_SQL = "WITH" + REDUCED_RATINGS_SQL + """,
times AS (
  SELECT business_id, rated_at, count(*) AS n, sum(stars) AS s FROM reduced WHERE rated_at IS NOT NULL GROUP BY ALL),
sums AS (
  SELECT business_id, rated_at, sum(n) OVER earlier AS n1, sum(s) OVER earlier AS s1,
         sum(n) OVER whole - sum(n) OVER earlier AS n2, sum(s) OVER whole - sum(s) OVER earlier AS s2
  FROM times WINDOW whole AS (PARTITION BY business_id),
    earlier AS (PARTITION BY business_id ORDER BY rated_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
cuts AS (
  SELECT *, round(n1 * n2 * pow(s1 / n1 - s2 / n2, 2) / (n1 + n2), 6) AS strength FROM sums WHERE n1 >= 10 AND n2 >= 10)
SELECT business_id, rated_at AS shift_at, CAST(n1 AS BIGINT) AS n_before, CAST(n2 AS BIGINT) AS n_after,
       s1 / n1 AS mean_before, s2 / n2 AS mean_after, strength
FROM cuts QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY strength DESC, rated_at) = 1"""


def rating_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moment at which each business's stars changed level most."""
    return level_shifts(R.dedup_ratings(_train(spark, data_dir)))


def shared_rating_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who keep rating the same businesses in the same days, as bought or arranged ratings do."""
    return rating_rings(materialize(R.dedup_ratings(_train(spark, data_dir)), "reduced-ratings"))


PAST_FEATURES_JOB_SQL = """
WITH given AS (
  SELECT 'train' AS source, user_id, business_id, stars, rated_at FROM train_reviews
  UNION ALL SELECT 'val', user_id, business_id, stars, rated_at FROM val_reviews),
moments AS (SELECT DISTINCT user_id, business_id, rated_at FROM given),
by_user AS (
  SELECT m.user_id, m.business_id, m.rated_at, count(*) AS n, avg(t.stars) AS mean FROM moments m
  JOIN train_reviews t ON t.user_id = m.user_id AND t.business_id <> m.business_id AND t.rated_at < m.rated_at GROUP BY ALL),
by_business AS (
  SELECT m.user_id, m.business_id, m.rated_at, count(*) AS n, avg(t.stars) AS mean FROM moments m
  JOIN train_reviews t ON t.business_id = m.business_id AND t.user_id <> m.user_id AND t.rated_at < m.rated_at GROUP BY ALL)
SELECT g.*, coalesce(u.n, 0) AS user_n, u.mean AS user_mean, coalesce(b.n, 0) AS business_n, b.mean AS business_mean
FROM given g LEFT JOIN by_user u USING (user_id, business_id, rated_at) LEFT JOIN by_business b USING (user_id, business_id, rated_at)"""


def past_features_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Describe every rating by earlier ones only, write the table as Parquet and read it back.

    Profiles are exported later and may already contain the ratings to be predicted.
    """
    out = output_dir or scratch_dir(spark, "past-features")
    past_features(_train(spark, data_dir), _val(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)

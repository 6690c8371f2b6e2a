"""Each query over a dataset folder agrees with its SQL run in DuckDB.

The odd tables carry nulls, copies, re-ratings and repeated keys; sf0.01 is
the regular data.
"""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from starcast.plans import cf, features, places, ratings

QUERIES = [
    (ratings, "dedup_ratings"), (ratings, "union_ratings"), (ratings, "distinct_users"),
    (ratings, "distinct_items"), (ratings, "user_mean_rating"), (ratings, "item_mean_rating"),
    (ratings, "item_raters"), (ratings, "user_items"), (ratings, "item_rating_map"),
    (ratings, "cold_start_status"),
    (cf, "co_ratings"), (cf, "common_raters"), (cf, "item_pearson"), (cf, "candidate_history"),
    (cf, "positive_neighbours"), (cf, "top_neighbours"), (cf, "weighted_neighbour_mean"),
    (cf, "cf_score"), (cf, "item_cf_predict"),
    (features, "category_counts"), (features, "top_categories"), (features, "photo_counts"),
    (features, "filter_photo_labels"), (features, "filter_categorized"),
    (features, "join_photo_counts"), (features, "user_features"),
    (features, "extra_user_features"), (features, "friends_count"), (features, "elite_flag"),
    (features, "attribute_lookup"), (features, "credit_card_flag"),
    (features, "split_categories"), (features, "restrict_categories"),
    (features, "multi_hot_categories"), (features, "business_features"),
    (features, "label_encode_categories"), (features, "join_user_features"),
    (features, "join_business_features"), (features, "training_features"),
    (features, "scoring_features"), (features, "feature_matrix"),
    
    
    
    
    (places, "nearest_rated_businesses"), (ratings, "rating_level_shift"),
    (ratings, "past_features_job"),
]


@pytest.fixture(scope="module")
def connections(sf01, odd):
    return {"sf0.01": (sf01, duck(sf01)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_query_matches_sql(spark, connections, which, module, name):
    data_dir, con = connections[which]
    df = getattr(module, name)(spark, data_dir)
    assert_same(df, con, getattr(module, name.upper() + "_SQL"), places=12)


def test_top_neighbours_cut_applies(spark, connections):
    """With k = 2 the per-candidate cut removes neighbours at sf0.01."""
    data_dir, con = connections["sf0.01"]
    df = cf.top_neighbours(spark, data_dir, k=2)
    cut = con.sql(cf.top_neighbours_sql(14)).fetchall()
    assert df.count() < len(cut)
    assert_same(df, con, cf.top_neighbours_sql(2), places=12)


def test_cf_prediction_is_bit_exact(spark, connections):
    """Similarity and neighbour sums are order-fixed, so no rounding is needed."""
    data_dir, con = connections["sf0.01"]
    got = {(r[0], r[1]): r[2] for r in cf.item_cf_predict(spark, data_dir).collect()}
    want = {(r[0], r[1]): r[2] for r in con.sql(cf.ITEM_CF_PREDICT_SQL).fetchall()}
    assert got == want

"""Plan shape: no Python UDF and no cartesian product on the hot paths, and
scans read only the columns they need."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from starcast.operators.past import past_features
from starcast.plans import cf, features
from starcast.plans.ratings import reduced_train
from starcast.sources.tables import read_table

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("fn", [cf.item_cf_predict, cf.item_pearson, features.training_features,
                                features.scoring_features])
def test_no_python_or_cartesian(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    for word in BANNED:
        assert word not in plan


def test_rating_scan_is_pruned(spark, sf001):
    plan = _plan(reduced_train(spark, sf001))
    assert "ReadSchema: struct<user_id:string,business_id:string,stars:double,rated_at:timestamp>" in plan
    plan = _plan(cf.item_pearson(spark, sf001))
    assert "ReadSchema: struct<user_id:string,business_id:string,stars:double>" in plan


def test_profile_scan_is_pruned(spark, sf001):
    plan = _plan(features.training_features(spark, sf001))
    assert "friends" not in plan and "caption" not in plan and "member_since" not in plan


@pytest.mark.parametrize("fn", [cf.item_pearson, cf.common_raters, cf.top_neighbours, cf.candidate_history])
def test_pairs_of_a_history_are_not_moved_one_by_one(spark, sf001, fn):
    """Ratings are dealt out by one item with a list of the others, not by pairs."""
    assert not re.search(r"hashpartitioning\(_i#\d+, _j#\d+", _plan(fn(spark, sf001)))


def test_co_ratings_read_each_history_once(spark, sf001):
    """One scan for the ratings and one for the lengths of histories."""
    assert len(re.findall(r"^\(\d+\) Scan parquet", _plan(cf.co_ratings(spark, sf001)), re.M)) <= 2


@pytest.mark.parametrize("fn", [cf.item_pearson, cf.common_raters, cf.capped_history_similarity])
def test_similarities_reduce_the_ratings_once(spark, sf001, fn):
    """Every branch reads the reduced ratings where they were stored."""
    assert "train_reviews" not in _plan(fn(spark, sf001))


@pytest.mark.parametrize("fn", [cf.candidate_history, cf.weighted_neighbour_mean, cf.cf_score])
def test_candidates_travel_with_their_history(spark, sf001, fn):
    """One exchange takes both the ratings and the candidates to the similarities."""
    assert _plan(fn(spark, sf001)).count("REPARTITION_BY_NUM") == 1


def test_past_moves_ratings_by_user_and_item_only(spark, sf001):
    plan = _plan(past_features(*[read_table(spark, sf001, name) for name in ("train_reviews", "val_reviews")]))
    assert not re.search(r"hashpartitioning\([^)]*rated_at", plan)


def test_hot_keys_are_found_without_moving_the_ratings(spark, sf001):
    """Each profile join moves the ratings once, by key and salt."""
    assert "BroadcastHashJoin" in _plan(features.training_features(spark, sf001))

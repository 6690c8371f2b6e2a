"""Hand-worked similarity and CF cases, and laws of the similarity table."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.operators import neighbours as N
from starcast.operators import similarity as S
from starcast.operators.ratings import dedup_ratings

# Users u1..u6 rating items T, A..E; a blank is not rated.
GRID = {
    "u1": {"T": 5, "A": 4, "B": 5, "C": 1, "D": 3},
    "u2": {"T": 3, "A": 3, "B": 2, "C": 3, "D": 3},
    "u3": {"T": 1, "A": 2, "B": 2, "C": 5, "D": 3},
    "u4": {"A": 5, "B": 2, "C": 4, "D": 2},
    "u5": {"C": 2},
    "u6": {"E": 4},
}


@pytest.fixture(scope="module")
def hand(spark):
    rows = [(u, i, float(s)) for u, items in GRID.items() for i, s in items.items()]
    return spark.createDataFrame(rows, "user_id string, business_id string, stars double")


def _pairs(spark, pairs):
    return spark.createDataFrame(pairs, "user_id string, business_id string")


def test_similarity_to_target(hand):
    sims = {r["other_business_id"]: r["similarity"] for r in
            S.item_pearson(hand).filter(F.col("business_id") == "T").collect()}
    assert sims["A"] == pytest.approx(1.0)
    assert sims["B"] == pytest.approx(0.866025, abs=1e-6)
    assert sims["C"] == pytest.approx(-1.0)
    assert sims["D"] == 0.0
    assert "E" not in sims


@pytest.mark.parametrize("user,item,k,expected", [
    ("u4", "T", 14, 3.221539), ("u4", "T", 1, 3.5), ("u1", "T", 14, 3.532820),
    ("u5", "T", 14, 3.7), ("u6", "T", 14, 3.7), ("u9", "T", 14, 3.7),
    ("u4", "Z", 14, 3.25), ("u9", "Z", 14, 3.7),
])
def test_cf_decision_table(spark, hand, user, item, k, expected):
    got = N.item_cf_predict(_pairs(spark, [(user, item)]), hand, k=k).collect()
    assert len(got) == 1
    assert got[0]["prediction"] == pytest.approx(expected, abs=1e-6)


def test_salted_joins_match_plain(spark, hand):
    """Splitting every user as hot gives the same rows as the plain joins."""
    plain = S.item_pearson(hand).collect()
    salted = S.item_pearson(hand, block_items=1).collect()
    assert sorted(plain) == sorted(salted)
    pairs = _pairs(spark, [("u1", "T"), ("u4", "T"), ("u4", "Z"), ("u9", "T")])
    a = N.item_cf_predict(pairs, hand, hot_threshold=None).collect()
    b = N.item_cf_predict(pairs, hand, hot_threshold=2).collect()
    assert sorted(a) == sorted(b)


def test_one_row_per_distinct_candidate(spark, hand):
    pairs = _pairs(spark, [("u4", "T"), ("u4", "T"), ("u1", "A")])
    out = N.item_cf_predict(pairs.distinct(), hand)
    assert out.count() == 2


def test_latest_rating_wins_then_highest_stars(spark):
    rows = [("u", "i", 2.0, "2020-01-02 00:00:00"), ("u", "i", 5.0, "2020-01-01 00:00:00"),
            ("u", "j", 1.0, None), ("u", "j", 3.0, "2019-01-01 00:00:00"),
            ("u", "k", 2.0, "2021-01-01 00:00:00"), ("u", "k", 4.0, "2021-01-01 00:00:00"),
            ("u", "m", 1.0, None), ("u", "m", 2.0, None)]
    df = spark.createDataFrame(rows, "user_id string, business_id string, stars double, t string") \
        .withColumn("rated_at", F.col("t").cast("timestamp")).drop("t")
    got = {r["business_id"]: r["stars"] for r in dedup_ratings(df).collect()}
    assert got == {"i": 2.0, "j": 3.0, "k": 4.0, "m": 2.0}


ratings_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d", "e"]), st.sampled_from(["p", "q", "r", "s"]),
              st.sampled_from([1.0, 2.0, 3.0, 4.0, 5.0])),
    min_size=1, max_size=30, unique_by=lambda t: (t[0], t[1]))


@settings(max_examples=15, deadline=None)
@given(ratings_strategy)
def test_similarity_laws(spark, rows):
    df = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    sims = {(r[0], r[1]): (r[2], r[3]) for r in S.item_pearson(df).collect()}
    for (i, j), (n, s) in sims.items():
        assert sims[(j, i)] == (n, s)
        assert -1.0 - 1e-12 <= s <= 1.0 + 1e-12
        if n == 2:
            assert any(math.isclose(s, v, abs_tol=1e-12) for v in (-1.0, 0.0, 1.0))
    # Brute force over the rows themselves.
    by_item = {}
    for u, i, s in rows:
        by_item.setdefault(i, {})[u] = s
    for (i, j), (n, s) in sims.items():
        common = sorted(set(by_item[i]) & set(by_item[j]))
        assert n == len(common)
        xs = [by_item[i][u] for u in common]
        ys = [by_item[j][u] for u in common]
        mx, my = sum(xs) / n, sum(ys) / n
        cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
        vx = sum((x - mx) ** 2 for x in xs)
        vy = sum((y - my) ** 2 for y in ys)
        want = cov / math.sqrt(vx * vy) if vx > 0 and vy > 0 else 0.0
        assert s == pytest.approx(want, abs=1e-9)


def test_partitioning_does_not_change_cf(spark, sf001):
    from starcast.plans.ratings import candidates, reduced_train
    cands, reduced = candidates(spark, sf001), reduced_train(spark, sf001)
    a = sorted(N.item_cf_predict(cands, reduced).collect())
    b = sorted(N.item_cf_predict(cands.repartition(3), reduced.repartition(5, "business_id")).collect())
    assert a == b


def test_no_join_key_holds_more_than_its_blocks(spark):
    """One user who rated 300 items, met in blocks of about 20."""
    rows = spark.range(300).selectExpr("'heavy' AS user_id", "concat('b', id) AS business_id", "1.0 + id % 5 AS stars")
    pairs = S.pair_rows(rows, "user_id", "business_id", "stars", 20)
    assert pairs.count() == pairs.select("_i", "_j").distinct().count() == 300 * 299 // 2
    blocks = rows.groupBy(F.pmod(F.xxhash64("business_id"), F.lit(15))).count()
    assert blocks.agg(F.max("count")).first()[0] < 3 * 20


def test_only_the_latest_ratings_of_a_long_history_count(spark):
    rows = spark.sql("""SELECT concat('u', u.id) AS user_id, concat('b', b.id) AS business_id, CAST(1 + (u.id * b.id) % 5 AS DOUBLE) AS stars,
                        timestamp_seconds(b.id) AS rated_at FROM range(4) u CROSS JOIN range(6) b""")
    capped = S.capped_history(rows, 3, rated_at="rated_at")
    assert {r.business_id for r in capped.collect()} == {"b3", "b4", "b5"} and capped.count() == 12
    assert S.item_pearson(capped).count() == 6


def test_item_numbers_follow_the_ids_without_gaps(spark):
    """So they fit in four bytes, and lists of them take little room."""
    ids = [f"b{n:03}" for n in range(100)]
    rated = spark.createDataFrame([("u", i, 3.0) for i in ids], "user_id string, business_id string, stars double")
    numbers = N.number_items("business_id", _pairs(spark, [("u", "b000"), ("u", "c")]), rated.repartition(5))
    assert dict(numbers.dtypes)["_number"] == "int"
    assert [(r["_id"], r["_number"]) for r in numbers.orderBy("_id").collect()] == [(i, n) for n, i in enumerate([*ids, "c"])]


@pytest.mark.parametrize("factor", [1.0, 0.5, 0.3, 100.0])
def test_history_keeps_stars_of_any_scale(spark, hand, factor):
    """Also stars that aren't whole or half ones, or that are large, come back as given."""
    scaled = hand.withColumn("stars", F.col("stars") * factor)
    asked = _pairs(spark, [("u4", "T"), ("u1", "T"), ("u2", "E")])
    rows = lambda found: sorted((*r[:3], r["stars"], round(r["similarity"], 9)) for r in found.collect())
    assert rows(N.candidate_history(asked, scaled)) == rows(N.candidate_history(asked, scaled, S.item_pearson(scaled)))

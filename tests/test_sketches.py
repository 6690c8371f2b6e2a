"""Approximate statistics checked against exact values over the whole table."""

from __future__ import annotations

from collections import defaultdict

from starcast.operators.sketches import approx_distinct_raters, approx_rating_quantiles
from starcast.sources.tables import read_table


def test_distinct_raters_within_ten_percent(spark, sf01):
    train = read_table(spark, sf01, "train_reviews")
    raters = defaultdict(set)
    for r in train.select("business_id", "user_id").collect():
        raters[r[0]].add(r[1])
    got = {r[0]: r[1] for r in approx_distinct_raters(train).collect()}
    assert got.keys() == raters.keys()
    close = sum(abs(got[b] - len(u)) <= 0.10 * len(u) for b, u in raters.items())
    assert close >= 0.99 * len(raters)
    assert min(got.values()) >= 1


def test_quartiles_are_ranked_values(spark, odd):
    train = read_table(spark, odd, "train_reviews")
    stars = defaultdict(list)
    for r in train.select("business_id", "stars").collect():
        stars[r[0]].append(r[1])
    rows = approx_rating_quantiles(train).collect()
    assert {r["business_id"] for r in rows} == {b for b, s in stars.items() if len(s) >= 20}
    for r in rows:
        values = sorted(stars[r["business_id"]])
        n = len(values)
        assert r["n_ratings"] == n
        assert r["q25"] <= r["q50"] <= r["q75"]
        for q, p in ((r["q25"], 0.25), (r["q50"], 0.5), (r["q75"], 0.75)):
            # Some rank (1-based) holding the value lies within 0.01 n + 1 of p n.
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1

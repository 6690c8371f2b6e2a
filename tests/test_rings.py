"""Rings of users who rate the same places in the same days, and totals of earlier rows."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

from starcast.operators import graph, rings
from starcast.operators.rings import close_raters, rating_rings

START = datetime(1969, 12, 1, tzinfo=timezone.utc)
SCHEMA = "user_id string, business_id string, stars double, rated_at timestamp"


def links_by_comparison(rows, days=7, least=2):
    shared = defaultdict(int)
    for (u, i, _, s), (v, j, _, t) in combinations(rows, 2):
        if i == j and s and t and abs(s - t) <= timedelta(days=days):
            shared[min(u, v), max(u, v)] += 1
    return {pair for pair, n in shared.items() if n >= least}


def rings_by_peeling(links, least=2):
    while True:
        near = defaultdict(set)
        for a, b in links:
            near[a].add(b)
            near[b].add(a)
        kept = {(a, b) for a, b in links if min(len(near[a]), len(near[b])) >= least}
        if kept == links:
            break
        links = kept
    found = {}
    for user in sorted(near):
        if user not in found:
            ring, new = {user}, {user}
            while new:
                new = {v for u in new for v in near[u]} - ring
                ring |= new
            found |= {u: (min(ring), len(ring), len(near[u])) for u in ring}
    return found


def test_rings_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(7)
    sizes = set()
    for n_users in (18, 40):
        rows = [(f"u{u}", f"b{b}", 5.0, None if draw.random() < 0.05 else START + timedelta(days=draw.randrange(60), hours=draw.choice((0, 12))))
                for u in range(n_users) for b in draw.sample(range(8), 4)]
        table = spark.createDataFrame(rows, SCHEMA)
        links = links_by_comparison(rows)
        assert {(r.a, r.b) for r in close_raters(table, block_users=5).collect()} == links
        expected = rings_by_peeling(links)
        assert {r.user_id: (r.ring_id, r.n_members, r.n_links) for r in rating_rings(table).collect()} == expected
        sizes.add(len(expected))
    assert max(sizes) > 3


def test_seven_days_count_and_a_moment_more_does_not(spark):
    later = START + timedelta(days=7)
    rows = [(u, b, 1.0, t) for b in ("x", "y") for u, t in
            (("first", START), ("in time", later), ("late", later + timedelta(microseconds=1)))]
    assert {(r.a, r.b) for r in close_raters(spark.createDataFrame(rows, SCHEMA)).collect()} == {("first", "in time"), ("in time", "late")}


def test_core_drops_chains_and_keeps_cycles(spark):
    cycle, chain = [(1, 2), (2, 3), (3, 1), (2, 1)], [(3, 4), (4, 5), (5, 6), (6, 6)]
    edges = spark.createDataFrame(cycle + chain, "a long, b long")
    assert {(r.a, r.b) for r in graph.core(edges, 2).collect()} == {(a, b) for a in (1, 2, 3) for b in (1, 2, 3) if a != b}
    assert graph.core(edges.where("a > 2"), 2).count() == 0
    assert rating_rings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (7, 7)], "a long, b long")
    roots = {r.id: r.root for r in graph.connected_components(edges).collect()}
    assert roots == {**{i: 1 for i in range(1, 31)}, 40: 40, 50: 40}


def test_raters_of_the_most_rated_item_do_not_meet(spark, monkeypatch):
    """They are linked by it only if they share another item too."""
    everyone = [(f"u{n}", "top", f"2020-01-0{1 + n}") for n in range(6)]
    rows = everyone + [("u0", "x", "2020-03-01"), ("u1", "x", "2020-03-02"), ("u2", "x", "2020-05-01"), ("u3", "y", "2020-05-01")]
    ratings = spark.createDataFrame(rows, "user_id string, business_id string, t string").selectExpr(
        "user_id", "business_id", "5.0D AS stars", "CAST(t AS timestamp) AS rated_at")
    met = []
    pairs = rings.pair_rows
    monkeypatch.setattr(rings, "pair_rows", lambda placed, *rest: met.append(placed) or pairs(placed, *rest))
    assert [tuple(r) for r in rings.close_raters(ratings).collect()] == [("u0", "u1")]
    assert met[0].where("place.business_id = 'top'").isEmpty()

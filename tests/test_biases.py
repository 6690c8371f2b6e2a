"""Biases and friends' tendencies against a direct solution of the same equations."""

from __future__ import annotations

import random

import numpy as np

from starcast.operators import biases as B
from starcast.operators.places import CELLS, cell_widths, nearest_places
from starcast.plans import biases


def small_world():
    draw = random.Random(4)
    ratings = {(f"u{draw.randrange(12)}", f"b{draw.randrange(9)}"): float(draw.randrange(1, 6)) for _ in range(60)}
    friends = {"u0": "u1, u2, u2, u0", "u3": "", "u4": "None", "u20": "u21, u0", "u21": "u20", "u22": "u23", "u1": "u0, u20, ghost"}
    return ratings, friends


def solved(ratings):
    users, items = sorted({u for u, _ in ratings}), sorted({i for _, i in ratings})
    at = {name: k for k, name in enumerate([*users, *items])}
    mean, a, b = np.mean(list(ratings.values())), 5.0 * np.eye(len(at)), np.zeros(len(at))
    for (u, i), stars in ratings.items():
        for one, other in ((u, i), (i, u)):
            a[at[one], at[one]] += 1
            a[at[one], at[other]] += 1
            b[at[one]] += stars - mean
    found = np.linalg.solve(a, b)
    return mean, {name: found[k] for name, k in at.items()}


def test_biases_and_tendencies_solve_their_equations(spark):
    ratings, friends = small_world()
    reduced = spark.createDataFrame([(u, i, s) for (u, i), s in ratings.items()], "user_id string, business_id string, stars double")
    mean, users, items = B.fit_biases(reduced)
    expected_mean, expected = solved(ratings)
    got = {r.id: r.bias for table in (users, items) for r in table.collect()}
    assert abs(mean - expected_mean) < 1e-12 and got.keys() == expected.keys()
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-7

    profiles = spark.createDataFrame(list(friends.items()) * 2, "user_id string, friends string")
    tendencies = {r.id: r.x for r in B.friend_tendencies(reduced, B.friend_pairs(profiles), mean, items).collect()}
    circle = {u: set(text.split(", ")) - {u} if text not in ("", "None") else set() for u, text in friends.items()}
    t = dict.fromkeys({u for u, _ in ratings} | {u for u in circle if circle[u]}, 0.0)
    for _ in range(300):
        t = {u: (sum(s - mean - expected[i] for (v, i), s in ratings.items() if v == u)
                 + 5 * 0.85 * (sum(t.get(f, 0.0) for f in circle.get(u, ())) / max(1, len(circle.get(u, ())))))
             / (sum(v == u for v, _ in ratings) + 5) for u in t}
    assert tendencies.keys() == t.keys()
    assert max(abs(tendencies[u] - t[u]) for u in t) < 1e-7


def test_no_ratings_give_no_biases(spark):
    empty = spark.createDataFrame([], "user_id string, business_id string, stars double")
    mean, users, items = B.fit_biases(empty)
    assert mean == 0 and users.count() == items.count() == 0


def test_friends_predict_every_held_out_pair(spark, odd):
    rows = biases.friend_rating_predict(spark, odd).collect()
    pairs = spark.read.parquet(f"{odd}/val_reviews.parquet").select("user_id", "business_id").distinct().count()
    assert len(rows) == pairs and all(np.isfinite(r.prediction) for r in rows)


def test_nearest_places_across_the_date_line_and_the_poles(spark):
    spots = {"east": (0.5, 179.99), "west": (0.5, -179.98), "pole": (89.99, 0.0), "other side": (89.99, 180.0), "far": (-40.0, 10.0)}
    rows = spark.createDataFrame([(k, *v) for k, v in spots.items()], "business_id string, latitude double, longitude double")
    got = {r.business_id: r for r in nearest_places(rows, rows, 1).collect()}
    assert got["east"].neighbour_id == "west" and got["east"].distance_km == 3.336
    assert got["pole"].neighbour_id == "other side" and got["pole"].distance_km == 2.224
    assert len(got) == 5 and nearest_places(rows, rows.limit(0), 1).count() == 0


def test_solver_rounds_use_numbers(spark, monkeypatch):
    """Ids, which take more room, stay out of the rounds."""
    seen, solve = [], B.solve_spread
    monkeypatch.setattr(B, "solve_spread", lambda start, *rest: seen.append(start.schema["id"].dataType.simpleString()) or solve(start, *rest))
    rows = spark.createDataFrame([("u", "i", 4.0), ("u", "j", 2.0), ("v", "i", 5.0)], "user_id string, business_id string, stars double")
    mean, _, items = B.fit_biases(rows)
    B.friend_tendencies(rows, spark.createDataFrame([("u", "v")], "id string, friend string"), mean, items).collect()
    assert seen == ["bigint", "bigint"]


def test_crowded_places_are_met_in_narrow_cells(spark):
    """400 points within 3 km don't all meet each other."""
    draw = random.Random(5)
    town = [(1.0 - 1e-9, draw.random() / 2 ** 11, draw.random() / 2 ** 11) for _ in range(400)]
    crowded, sparse = (cell_widths(spark.createDataFrame(rows, "x double, y double, z double"), 14) for rows in (town, town[:9]))
    assert sparse == list(CELLS)
    assert crowded[0] == CELLS[0] / 8 and crowded[-len(CELLS):] == list(CELLS)

"""Category, attribute and flag functions on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starcast.functions.attributes import attribute_lookup, credit_card_flag, elite_flag, friends_count
from starcast.functions.categories import multi_hot_categories, restrict_categories, split_categories
from starcast.functions.scoring import blend_or_cf, cf_score
from starcast.operators.features import category_counts, fit_vocabulary, photo_counts

VOCAB = ["Food", "Bars"]


@pytest.mark.parametrize("text,restricted,flags", [
    ("Food, Gyms, Bars", "Food,Bars", (1, 1)),
    ("Food, Food", "Food,Food", (0, 1)),
    ("Gyms", "", (0, 0)),
    ("food", "", (0, 0)),
    ("Bars , Food", "Food", (0, 1)),
    (None, "noCategory", (0, 0)),
    ("", "", (0, 0)),
])
def test_restrict_and_flags(spark, text, restricted, flags):
    df = spark.createDataFrame([(text,)], "categories string")
    row = df.select(restrict_categories(F.col("categories"), VOCAB).alias("c"),
                    *multi_hot_categories(F.col("categories"), VOCAB)).first()
    assert row["c"] == restricted
    # Flags follow the sorted vocabulary: cat_0 = Bars, cat_1 = Food.
    assert (row["cat_0"], row["cat_1"]) == flags


def test_split_keeps_empty_and_repeats(spark):
    df = spark.createDataFrame([("",), ("a, a, ",), (None,)], "categories string")
    got = [r[0] for r in df.select(split_categories(F.col("categories"))).collect()]
    assert got == [[""], ["a", "a", ""], None]


@pytest.mark.parametrize("attrs,lookup,flag", [
    ({"BusinessAcceptsCreditCards": "True"}, "True", 1),
    (None, "False", 0),
    ({"WiFi": "free"}, None, 0),
    ({"BusinessAcceptsCreditCards": "False"}, "False", 0),
    ({"BusinessAcceptsCreditCards": "true"}, "true", 0),
    ({"BusinessAcceptsCreditCards": None}, None, 0),
    ({"businessacceptscreditcards": "True"}, None, 0),
])
def test_credit_card(spark, attrs, lookup, flag):
    df = spark.createDataFrame([(attrs,)], "attributes map<string,string>")
    row = df.select(attribute_lookup(F.col("attributes")).alias("a"),
                    credit_card_flag(F.col("attributes")).alias("f")).first()
    assert (row["a"], row["f"]) == (lookup, flag)


def test_elite_and_friends(spark):
    df = spark.createDataFrame([("2016, 2017", "a, b, a"), ("None", "None"), ("", ""), (None, None)],
                               "elite string, friends string")
    rows = df.select(elite_flag(F.col("elite")).alias("e"), friends_count(F.col("friends")).alias("n")).collect()
    assert [(r["e"], r["n"]) for r in rows] == [(1, 3), (1, 0), (1, 0), (0, 0)]
    absent = df.select(elite_flag(F.col("elite"), ("None", "")).alias("e")).collect()
    assert [r["e"] for r in absent] == [1, 0, 0, 0]


def test_vocabulary_ties_by_name(spark):
    df = spark.createDataFrame([("b, a",), ("c, a",), ("c, b",), ("d",)], "categories string")
    assert fit_vocabulary(df, 2) == ["a", "b"]
    counts = {r["category"]: r["n"] for r in category_counts(df).collect()}
    assert counts == {"a": 2, "b": 2, "c": 2, "d": 1}


def test_photo_counts_count_copies(spark):
    rows = [("p1", "b1", "food"), ("p1", "b1", "food"), ("p2", "b1", "menu"), ("p3", "b2", "menu"),
            ("p4", "b3", "Food"), ("p5", "b3", "food "), ("p6", "b3", None)]
    df = spark.createDataFrame(rows, "photo_id string, business_id string, label string")
    assert {r[0]: r[1] for r in photo_counts(df).collect()} == {"b1": 2}


def test_cf_score_rules(spark):
    df = spark.createDataFrame([(None, 3.0, 4.0), (3.25, None, 4.0), (3.25, 3.0, None), (3.25, 3.0, 5.0)],
                               "u double, i double, nm double")
    got = [r[0] for r in df.select(cf_score(F.col("u"), F.col("i"), F.col("nm"))).collect()]
    assert got[:3] == [3.7, 3.25, 3.7]
    assert got[3] == pytest.approx(0.2 * 5 + 0.4 * 3.25 + 0.4 * 3.0)


def test_blend_uses_cf_without_model(spark):
    df = spark.createDataFrame([(3.221539, 4.0), (3.5, None)], "cf double, model double")
    got = [r[0] for r in df.select(blend_or_cf(F.col("cf"), F.col("model"))).collect()]
    assert got[0] == pytest.approx(3.961077, abs=1e-6)
    assert got[1] == 3.5

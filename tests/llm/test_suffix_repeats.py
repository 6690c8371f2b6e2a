"""Removal of repeated passages against a search for every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starcast.llm import suffix_repeats


def by_brute_force(texts, length):
    data = [(text or "").encode() for text in texts]
    seen = Counter(text[i:i + length] for text in data for i in range(len(text) - length + 1))
    out = []
    for text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        left = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(text), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return out


def made_up_texts():
    """Texts with shared, overlapping, periodic and nearly equal passages."""
    draw = random.Random(5)
    prose = lambda n: "".join(draw.choice("abcdefgh éж\0") for _ in range(n))
    passage, page = prose(260), prose(900)
    near = [page[:k] + "X" + page[k + 1:] for k in range(0, 900, 60)]
    return [None, "", "short", "short", passage[:190], "a" * 700, "b" * 200, "b" * 201, "xyz " * 120, "xyz " * 90 + prose(40),
            *[prose(150) + passage + prose(150) for _ in range(4)], passage + passage, passage[50:] + passage[:210],
            *near, page, page, prose(3000), *[prose(300) for _ in range(10)]]


@pytest.mark.parametrize("group_rows", [20_000, 3])
def test_removes_what_stands_twice(spark, monkeypatch, group_rows):
    monkeypatch.setattr(suffix_repeats, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(suffix_repeats, "BLOCK_BYTES", 2000)
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, bytes string, first int")
    found = suffix_repeats.remove_repeats(rows)
    assert found.columns == ["doc_id", "text", "bytes", "first", "rest"]
    got = found.orderBy("doc_id").select("rest.n_bytes", "rest.n_removed", "rest.n_spans", "rest.kept_sha256").collect()
    for text, row, expected in zip(texts, got, by_brute_force(texts, 200), strict=True):
        assert tuple(row) == expected, text
    assert suffix_repeats.remove_repeats(rows.limit(0)).count() == 0


def test_repeated_and_null_keys_are_rows_of_their_own(spark):
    rows = spark.createDataFrame([(None, "q" * 150), (None, "q" * 150), (1, "r" * 200), (1, "r" * 200)], "doc_id long, text string")
    got = suffix_repeats.remove_repeats(rows).groupBy("doc_id", "rest.n_removed").agg(F.count("*").alias("n")).collect()
    assert {tuple(r) for r in got} == {(None, 0, 2), (1, 200, 2)}


def test_sorting_order():
    draw = random.Random(3)
    strings = [bytes(draw.choices(b"ab\0", k=draw.randrange(60))) for _ in range(500)]
    strings += [b"a" * 40 + s for s in strings] + strings[:50]
    order, common = suffix_repeats.deep_shallow_order(strings, 104)
    assert [strings[i] for i in order] == sorted(strings)
    for at in range(1, len(order)):
        a, b = strings[order[at - 1]], strings[order[at]]
        assert common[at] == next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

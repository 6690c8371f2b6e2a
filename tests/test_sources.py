"""Upload-line parsing, the ratings store, JSON readers and the CSV sink."""

from __future__ import annotations

import csv
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from starcast.sources import jsonl as J
from starcast.sources.tables import read_table


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"starcast-{prefix}-")


# Made-up upload lines covering the dirty forms.
LINES = [
    "user_id,business_id,stars", "u1,b1,4", "u1,b1, 4.0", "u2,b2,4.0 \r", "u3,b3,4.0,1600000000",
    '"u4","b4",5', "", "u5,b5,five", "u6,b6,N/A", "u7,b7,4,5", "u8,b8,null", "u9;b9;4.0",
    "u10,b10", "u11,b11,0", "u12,b12,6", "u13,b13,-1", "u14,b14,4.5", "u15,b15,2.0e0",
    "user_id,business_id,stars\r", " user_id,business_id,stars", ",b16,3", '"u,17",b17,"3"',
]


@pytest.fixture(scope="module")
def upload_lines(spark):
    rows = [("up/a.csv", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "upload_file string, line_no bigint, line string")


@pytest.mark.parametrize("name,reader", [("business_profiles", J.read_business_json),
                                         ("user_profiles", J.read_user_json)])
def test_json_round_trip_is_exact(spark, odd, name, reader):
    source = read_table(spark, odd, name)
    folder = _fresh("json")
    J.write_json_lines(source, folder)
    back = reader(spark, folder)
    assert back.schema == source.schema

    def comparable(df):
        # Maps cannot take part in set operations; their sorted entries can.
        return df.select(*[F.array_sort(F.map_entries(c)).alias(c) if c == "attributes" else F.col(c)
                           for c in df.columns])

    a, b = comparable(back), comparable(source)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_photo_json_keeps_three_fields(spark, odd):
    source = read_table(spark, odd, "business_photos")
    folder = _fresh("json")
    J.write_json_lines(source, folder)
    back = J.read_photo_json(spark, folder)
    assert back.columns == ["business_id", "photo_id", "label"]
    assert back.exceptAll(source.select(*back.columns)).count() == 0
    assert back.count() == source.count()


def test_profile_ingest_counts(spark, sf001):
    sources = {}
    for name in ("user_profiles", "business_profiles", "business_photos"):
        folder = _fresh("json")
        J.write_json_lines(read_table(spark, sf001, name), folder)
        sources[name] = folder
    counts = {r[0]: r[1] for r in J.ingest_profiles(spark, sources, _fresh("profiles")).collect()}
    for name in sources:
        assert counts[name] == read_table(spark, sf001, name).count()

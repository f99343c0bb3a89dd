"""Labels derived from dataset names, including names that break the pattern."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockflow.functions import acquisition_era, data_tier, name_conforms, processing_era
from stockflow.functions.dataset_names import DATASET_NAME_PATTERN, name_parts

# (name, era, processing era, tier); "null" is the string label, None is SQL NULL.
CASES = [
    ("/P/Era2016B-v1/RAW", "Era2016B", "v1", "RAW"),
    ("/P/B-C-D/AOD", "B", "C-D", "AOD"),
    ("/P-Q/B-v1/GEN-SIM", "B", "v1", "GEN-SIM"),
    ("/P/Online/RAW", "null", "null", "null"),
    ("/P/-v1/RAW", "null", "v1", "RAW"),
    ("/P/B-v1/", "B", "v1", "null"),
    ("/P/B^x-v1/RAW", "null", "null", "null"),
    ("/P/B-v1/RAW/x", "null", "null", "null"),
    ("P/B-v1/RAW", "null", "null", "null"),
    (None, None, None, None),
]


@pytest.mark.parametrize("name,era,proc,tier", CASES)
def test_name_parts(spark, name, era, proc, tier):
    df = spark.createDataFrame([(name,)], "dataset_name string")
    row = df.select(
        acquisition_era("dataset_name").alias("e"),
        processing_era("dataset_name").alias("p"),
        data_tier("dataset_name").alias("t"),
    ).first()
    assert (row.e, row.p, row.t) == (era, proc, tier)


def test_conforming_names(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "dataset_name string")
    got = {r.dataset_name: r.ok for r in df.select("dataset_name", name_conforms("dataset_name").alias("ok")).collect()}
    assert got["/P/Era2016B-v1/RAW"] is True
    assert got["/P/B-C-D/AOD"] is True
    assert got["/P/-v1/RAW"] is False
    assert got["/P/B-v1/"] is False
    assert got["/P/Online/RAW"] is False
    assert got[None] is None


def test_labels_keep_case_and_long_names(spark):
    long_primary = "X" * 280
    df = spark.createDataFrame([(f"/{long_primary}/eRa-pRoc/tIeR",)], "dataset_name string")
    row = df.select(acquisition_era("dataset_name").alias("e"), data_tier("dataset_name").alias("t")).first()
    assert (row.e, row.t) == ("eRa", "tIeR")


# Names built from the characters that matter to the pattern.
_ALPHABET = ["/", "-", "^", "a", "B", "\n", " ", "é"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.sampled_from(_ALPHABET), max_size=14).map("".join), min_size=20, max_size=20))
def test_string_parts_equal_the_pattern(spark, names):
    df = spark.createDataFrame([(n,) for n in names] + [("/p/e-p/t",)], "dataset_name string")
    parts = df.select(
        "dataset_name",
        name_parts("dataset_name").alias("p"),
        *[F.regexp_extract("dataset_name", DATASET_NAME_PATTERN, g).alias(f"g{g}") for g in (2, 3, 4)],
    ).collect()
    for r in parts:
        assert (r.p.era, r.p.processing, r.p.tier) == (r.g2, r.g3, r.g4), r.dataset_name

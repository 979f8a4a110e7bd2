"""Property tests against plain-Python brute force."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staywise.functions.duration import months_in, years_in
from staywise.operators import quantiles
from staywise.operators.quantiles import exact_medians

values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False)), max_size=60)


@settings(max_examples=25, deadline=None)
@given(values, st.sampled_from([50, 100_000]))
def test_exact_medians_match_numpy(spark, xs, accuracy):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = exact_medians(df, ["x"], accuracy)["x"]
    present = [x for x in xs if x is not None]
    if not present:
        assert got is None
    else:
        assert got == float(np.median(present))


words = st.sampled_from(["1", "12", "1.5", " ", "\t", " ", "year", "years", "month", "months", "yr", "Years", "x", "-", "·"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(words, max_size=4).map("".join), min_size=1, max_size=20))
def test_duration_parse_matches_python_regex(spark, texts):
    def first(t, unit):
        m = re.search(r"([0-9]+)[ \t\n\x0b\f\r]+" + unit, t)
        return int(m.group(1)) if m else 0

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", years_in(F.col("t")).alias("y"), months_in(F.col("t")).alias("m")).collect()
    for r in got:
        assert (r.y, r.m) == (first(r.t, "year"), first(r.t, "month")), r.t


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 50).map(float), st.floats(-1e3, 1e3, allow_nan=False)), min_size=1, max_size=300))
def test_exact_medians_with_narrowed_brackets_match_numpy(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = exact_medians(df, ["x"], slices=50, max_collect=5)["x"]
    present = [x for x in xs if x is not None]
    assert got == (float(np.median(present)) if present else None)


@pytest.mark.parametrize("values, passes", [([7.0] * 3000 + [float(i) for i in range(2000)], 1), ([float(i * i % 7919) for i in range(4999)], 2)])
def test_medians_take_few_passes(spark, monkeypatch, values, passes):
    """One where a value dominates, two to shrink 5,000 values to 100 and count these."""
    calls, count = [], quantiles.counted_parts
    monkeypatch.setattr(quantiles, "counted_parts", lambda *args: calls.append(1) or count(*args))
    df = spark.createDataFrame([(v, None) for v in values], "x double, empty double").repartition(4)
    assert quantiles.exact_medians(df, ["x", "empty"], slices=200, max_collect=150) == {"x": float(np.median(values)), "empty": None}
    assert len(calls) == passes

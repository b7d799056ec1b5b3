"""Exact interpolated quantiles."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import quantiles


def test_small_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    cols = quantiles.exact_quantiles(df, "x", [0.25, 0.5, 0.75, 0.0, 1.0])
    got = spark.range(1).select(*cols).first()
    assert list(got) == pytest.approx([1.75, 2.5, 4.75, 1.0, 10.0])


def test_empty_gives_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert spark.range(1).select(*quantiles.exact_quantiles(df, "x", [0.5])).first()[0] is None


def test_many_values_match_numpy(spark):
    rng = np.random.default_rng(4)
    values = rng.integers(0, 400, 6000).astype(float)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(5)
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = spark.range(1).select(*quantiles.exact_quantiles(df, F.col("x"), probs)).first()
    assert list(got) == pytest.approx(list(np.quantile(values, probs)))

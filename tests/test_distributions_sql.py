"""Distribution statistics against their DuckDB reference SQL."""

import pytest

from tillroll.operators import distributions as D
from tillroll.plans import profiles

from conftest import duck
from helpers import assert_same_rows

CASES = [
    ("price_histogram", profiles.price_histogram, D.PRICE_HISTOGRAM_SQL, ["bin"]),
    ("low_price_histogram", profiles.low_price_histogram, D.LOW_PRICE_HISTOGRAM_SQL, ["bin"]),
    ("age_histogram", profiles.age_histogram, D.AGE_HISTOGRAM_SQL, ["bin"]),
    ("age_histogram_by_group", profiles.age_histogram_by_group, D.AGE_HISTOGRAM_BY_GROUP_SQL,
     ["grouping", "group_value", "bin"]),
    ("box_stats", profiles.box_stats, D.BOX_STATS_SQL, None),
    ("price_outliers", profiles.price_outliers, D.PRICE_OUTLIERS_SQL, None),
    ("monthly_box_stats", profiles.monthly_box_stats, D.MONTHLY_BOX_STATS_SQL, ["month"]),
    ("price_density", profiles.price_density, D.PRICE_DENSITY_SQL, ["point"]),
    ("price_trend", profiles.price_trend, D.PRICE_TREND_SQL, ["article_id"]),
    ("discount_bands", profiles.discount_bands, D.DISCOUNT_BANDS_SQL, ["article_id", "discount_pct"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql, keys):
    tables = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables), duck(tables), sql, keys, rel=1e-7, abs_tol=1e-9)


def test_approx_quantiles_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = profiles.approx_price_quantiles(spark, tables).toPandas()
    prices = duck(tables).execute("SELECT price FROM purchases WHERE price IS NOT NULL").df()["price"]
    n = len(prices)
    assert len(got) == 7
    assert list(got["price"]) == sorted(got["price"])
    for q, p in zip(got["quantile"], got["price"]):
        assert (prices < p).sum() <= (q + 0.01) * n
        assert (prices <= p).sum() >= (q - 0.01) * n


def test_markdown_rungs_round_exact_halves_to_even(spark):
    # 25% off 7.14 is 5.355, a half that rounds to the even cent above.
    rows = [(1, 7.14 / 590), (1, 5.36 / 590)]
    got = {r["discount_pct"]: r["rung_price"] for r in
           D.discount_bands(spark.createDataFrame(rows, "article_id long, price double")).collect()}
    assert got == {0: 7.14, 25: 5.36}

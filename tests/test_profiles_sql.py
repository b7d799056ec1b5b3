"""Profiling, cleaning and sales jobs against their DuckDB reference SQL."""

import pytest

from tillroll.operators import cleaning, profiling, sales
from tillroll.plans import profiles
from tillroll.sources import validation

from conftest import duck
from helpers import assert_same_rows

CASES = [
    ("table_info", profiles.table_info, profiling.TABLE_INFO_SQL, ["table_name", "column_name"]),
    ("null_profile", profiles.null_profile, profiling.NULL_PROFILE_SQL, ["table_name", "column_name"]),
    ("distinct_counts", profiles.distinct_counts, profiling.DISTINCT_COUNTS_SQL, ["table_name", "column_name"]),
    ("value_counts", profiles.value_counts, profiling.VALUE_COUNTS_SQL, ["value"]),
    ("article_distributions", profiles.article_distributions, profiling.ARTICLE_DISTRIBUTIONS_SQL, ["attribute", "value"]),
    ("customer_distributions", profiles.customer_distributions, profiling.CUSTOMER_DISTRIBUTIONS_SQL, ["attribute", "value"]),
    ("hierarchy_counts", profiles.hierarchy_counts, profiling.HIERARCHY_COUNTS_SQL, None),
    ("top_product_types", profiles.top_product_types, profiling.TOP_PRODUCT_TYPES_SQL, ["rank"]),
    ("channel_share", profiles.channel_share, profiling.CHANNEL_SHARE_SQL, ["sales_channel_id"]),
    ("describe_numeric", profiles.describe_numeric, profiling.DESCRIBE_NUMERIC_SQL, ["column_name"]),
    ("clean_customers", profiles.clean_customers, cleaning.CLEAN_CUSTOMERS_SQL, ["customer_id"]),
    ("fill_mean", profiles.fill_mean, cleaning.FILL_MEAN_SQL, ["customer_id"]),
    ("collapse_rare", profiles.collapse_rare, cleaning.COLLAPSE_RARE_SQL, ["attribute", "value"]),
    ("prepare_articles", profiles.prepare_articles, cleaning.PREPARE_ARTICLES_SQL, ["article_id"]),
    ("prepare_customers", profiles.prepare_customers, cleaning.PREPARE_CUSTOMERS_SQL, ["customer_id"]),
    ("sold_quantity", profiles.sold_quantity, sales.SOLD_QUANTITY_SQL, ["article_id"]),
    ("sold_quantity_summary", profiles.sold_quantity_summary, sales.SOLD_QUANTITY_SUMMARY_SQL, None),
    ("customer_purchase_counts", profiles.customer_purchase_counts, sales.CUSTOMER_PURCHASE_COUNTS_SQL, ["customer_id"]),
    ("top_sellers", profiles.top_sellers, sales.TOP_SELLERS_SQL, ["rank"]),
    ("top_customers", profiles.top_customers, sales.TOP_CUSTOMERS_SQL, ["rank"]),
    ("purchase_rank_curve", profiles.purchase_rank_curve, sales.PURCHASE_RANK_CURVE_SQL, ["rank"]),
    ("pareto_share", profiles.pareto_share, sales.PARETO_SHARE_SQL, None),
    ("daily_counts", profiles.daily_counts, sales.DAILY_COUNTS_SQL, ["t_dat"]),
    ("date_range", profiles.date_range, sales.DATE_RANGE_SQL, None),
    ("yearly_counts", profiles.yearly_counts, sales.YEARLY_COUNTS_SQL, ["year"]),
    ("monthly_price_stats", profiles.monthly_price_stats, sales.MONTHLY_PRICE_STATS_SQL, ["year", "month"]),
    ("seasonal_price_stats", profiles.seasonal_price_stats, sales.SEASONAL_PRICE_STATS_SQL, ["month"]),
    ("peak_trough_days", profiles.peak_trough_days, sales.PEAK_TROUGH_DAYS_SQL, ["kind", "t_dat"]),
    ("price_points", profiles.price_points, sales.PRICE_POINTS_SQL, ["article_id", "shop_price"]),
    ("age_group_share", profiles.age_group_share, sales.AGE_GROUP_SHARE_SQL, ["age_band"]),
    ("top_product_share", profiles.top_product_share, sales.TOP_PRODUCT_SHARE_SQL, ["prod_name"]),
    ("top_seller_mix", profiles.top_seller_mix, sales.TOP_SELLER_MIX_SQL, ["attribute", "value"]),
    ("best_seller_age_report", profiles.best_seller_age_report, sales.BEST_SELLER_AGE_REPORT_SQL, ["report", "level"]),
    ("article_price_history", profiles.article_price_history, sales.ARTICLE_PRICE_HISTORY_SQL, None),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql, keys):
    tables = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables), duck(tables), sql, keys)


def test_valid_purchases_sql(spark, data_root):
    tables = f"{data_root}/odd"
    from tillroll.sources.tables import read_purchases
    df = validation.valid_purchases(read_purchases(spark, tables))
    assert_same_rows(df, duck(tables), validation.VALID_PURCHASES_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_bound(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    exact = {(r[0], r[1]): r[2] for r in profiles.distinct_counts(spark, tables).collect()}
    approx = {(r[0], r[1]): r[2] for r in profiles.approx_distinct_counts(spark, tables).collect()}
    assert exact.keys() == approx.keys() and len(exact) == 37
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(1, 0.05 * n), (key, n, approx[key])

"""Source jobs: CSV round trip, sampling, validation, enriched and compact tables."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.plans import profiles, tables as TJ
from tillroll.sources import sampling, validation
from tillroll.sources.tables import SCHEMAS, read_articles, read_purchases

from conftest import duck
from helpers import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_round_trip_keeps_every_value(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    src = read_articles(spark, tables)
    back = TJ.csv_scan(spark, tables)
    assert back.count() == src.count()
    norm = src.withColumn("detail_desc", F.when(F.col("detail_desc") == "", None).otherwise(F.col("detail_desc")))
    assert norm.exceptAll(back).count() == 0 and back.exceptAll(norm).count() == 0


def test_csv_tricky_text(spark):
    # Made-up catalogue text with commas, doubled quotes, line breaks, blanks and null-like tokens.
    from tillroll.sources.tables import ARTICLES_SCHEMA
    from tillroll.sources import csv_io
    from tillroll.session import fresh_dir
    base = {f.name: None for f in ARTICLES_SCHEMA.fields}
    texts = ['a, b', 'say ""hi""', 'line1\nline2', '  padded  ', 'NA', 'None', 'N/A', 'émile; ü', 'x' * 12000, None, '']
    rows = []
    for i, t in enumerate(texts):
        r = dict(base, article_id=i, prod_name=f'name "{i}", ok', detail_desc=t)
        rows.append(tuple(r[f.name] for f in ARTICLES_SCHEMA.fields))
    df = spark.createDataFrame(rows, ARTICLES_SCHEMA)
    path = fresh_dir(spark, "csv_test")
    csv_io.write_csv(df, path)
    got = {r["article_id"]: (r["prod_name"], r["detail_desc"]) for r in csv_io.read_csv(spark, path).collect()}
    for i, t in enumerate(texts):
        assert got[i] == (f'name "{i}", ok', None if t == '' else t)


def test_purchase_validation_counts(spark, data_root):
    tables = f"{data_root}/odd"
    raw = read_purchases(spark, tables)
    result = validation.write_validated(spark, raw)
    valid = validation.read_valid(spark, result["dir"])
    quarantine = validation.read_quarantine(spark, result["dir"])
    assert result["counts"]["input"] == raw.count()
    assert result["counts"]["valid"] + result["counts"]["quarantined"] == raw.count()
    assert_same_rows(valid, duck(tables), validation.VALID_PURCHASES_SQL)
    reasons = {r["reason"] for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"bad_date", "null_price"} and "bad_date" in reasons


def test_sample_rows_bounds_and_stability(spark, data_root):
    tables = f"{data_root}/sf0.1"
    raw = read_purchases(spark, tables)
    n = raw.count()
    s1 = sampling.sample_rows(raw, 0.001, 5)
    c = s1.count()
    f = 0.001
    assert abs(c - n * f) <= 4 * (n * f * (1 - f)) ** 0.5 + 1
    again = sampling.sample_rows(raw.repartition(13), 0.001, 5)
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, again.collect()))
    assert s1.exceptAll(raw).count() == 0
    other = sampling.sample_rows(raw, 0.001, 6)
    assert sorted(map(tuple, other.collect())) != sorted(map(tuple, s1.collect()))


def test_sample_rows_treats_copies_independently(spark):
    # 20,000 identical made-up rows: about half are kept at fraction 0.5.
    rows = [("2020-01-01", "c", 1, 0.1, 1)] * 20000
    df = spark.createDataFrame(rows, "t_dat string, customer_id string, article_id long, price double, sales_channel_id int")
    kept = sampling.sample_rows(df, 0.5, 1).count()
    assert abs(kept - 10000) <= 4 * (20000 * 0.25) ** 0.5 + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_enriched_and_compact(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    con = duck(tables)
    enriched = TJ.enriched_purchases(spark, tables)
    assert len(enriched.columns) == 35
    assert_same_rows(enriched, con, TJ.ENRICHED_PURCHASES_SQL)
    compact = TJ.compact_purchases(spark, tables)
    assert [f.dataType.simpleString() for f in compact.schema.fields] == ["date", "bigint", "int", "double", "int"]
    assert_same_rows(compact, con, TJ.COMPACT_PURCHASES_SQL)


def test_catalogue_texts_are_not_moved_with_every_purchase(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        purchases, articles, customers = (spark.createDataFrame([], SCHEMAS[t]) for t in ("purchases", "articles", "customers"))
        plan = TJ.enrich(purchases, articles, customers)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert len(joins) == 2 and "article_id" in joins[0] and "customer_id" in joins[1]


def test_compact_keys_and_collision(spark, data_root):
    tables = f"{data_root}/sf0.01"
    assert_same_rows(profiles.compact_customer_id(spark, tables), duck(tables), cleaning.COMPACT_CUSTOMER_ID_SQL,
                     ["customer_id"])
    # Made-up ids: two ids sharing their last 16 hex digits must fail; short and non-hex ids get no key.
    df = spark.createDataFrame([("a" * 48 + "00000000000000ff",), ("b" * 48 + "00000000000000ff",)], "customer_id string")
    with pytest.raises(ValueError):
        cleaning.compact_customer_ids(df)
    tails = spark.createDataFrame([("x" * 48 + "7fffffffffffffff",), ("y" * 48 + "8000000000000000",),
                                   ("z" * 48 + "ffffffffffffffff",), ("abc",), ("q" * 48 + "zzzzzzzzzzzzzzzz",)],
                                  "customer_id string")
    got = [r["customer_key"] for r in cleaning.compact_customer_ids(tails).collect()]
    assert got == [9223372036854775807, -9223372036854775808, -1, None, None]


def test_age_bands_sql(spark, data_root):
    tables = f"{data_root}/odd"
    assert_same_rows(profiles.age_bands(spark, tables), duck(tables), cleaning.AGE_BANDS_SQL, ["customer_id"])

"""Baskets and returning customers against brute force and DuckDB."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from conftest import duck
from tillroll.operators import baskets, retention
from tillroll.sources.tables import PURCHASES_SCHEMA, read_purchases


def log(spark, rows):
    return spark.createDataFrame([(day, c, a, None, 1) for day, c, a in rows], PURCHASES_SCHEMA)


def comparable(rows):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(baskets.bought_together, baskets.BOUGHT_TOGETHER_SQL),
                                      (retention.customer_retention, retention.CUSTOMER_RETENTION_SQL)])
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    got = comparable(job(read_purchases(spark, path)).collect())
    assert got and got == comparable(duck(path).execute(sql).fetchall())


def test_pairs_match_brute_force_when_baskets_are_cut(spark):
    rng = random.Random(1)
    rows = [(f"2020-01-{rng.randint(1, 3):02}", rng.choice("abc"), rng.randint(1, 40)) for _ in range(300)]
    rows += rows[:50] + [("2020-02-30", "a", 1), (" 2020-01-01", "a", 2), ("2020-01-09", "z", 7)]
    found = {}
    for day, c, a in rows[:-3] + rows[-1:]:
        found.setdefault((day, c), set()).add(a)
    sold = Counter(a for b in found.values() for a in b)
    pairs = Counter(p for b in found.values() for p in combinations(sorted(b), 2))
    want = [(a, b, n, sold[a], sold[b], n * len(found) / (sold[a] * sold[b])) for (a, b), n in pairs.items()]
    for chunk in (3, 200):
        assert comparable(baskets.bought_together(log(spark, rows), chunk).collect()) == comparable(want)


def test_a_basket_of_the_whole_catalogue_is_spread_over_tasks(spark):
    big = baskets.baskets(log(spark, [("2020-01-01", "a", i) for i in range(5000)])).checkpoint()
    pairs = baskets.basket_pairs(big)
    per_task = [r["count"] for r in pairs.selectExpr("spark_partition_id() AS p").groupBy("p").count().collect()]
    assert sum(per_task) == 5000 * 4999 // 2 and max(per_task) < sum(per_task) / 3


def test_months_without_returning_customers_stay_in_the_grid(spark):
    rows = [("2019-11-30", "a", 1), ("2019-11-02", "b", 1), ("2020-02-01", "a", 2), ("2020-02-03", "c", 2), ("2019-13-01", "d", 2)]
    got = retention.customer_retention(log(spark, rows * 2)).orderBy("cohort", "months_since").collect()
    assert [tuple(r) for r in got] == [
        (date(2019, 11, 1), 0, 2, 2, 1.0), (date(2019, 11, 1), 1, 2, 0, 0.0), (date(2019, 11, 1), 2, 2, 0, 0.0),
        (date(2019, 11, 1), 3, 2, 1, 0.5), (date(2020, 2, 1), 0, 1, 1, 1.0)]


def test_empty_log(spark):
    empty = log(spark, [("x", "a", 1)])
    assert baskets.bought_together(empty).count() == retention.customer_retention(empty).count() == 0

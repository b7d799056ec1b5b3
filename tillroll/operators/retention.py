"""How many customers come back in the months after their first purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.days import day_valid_sql, valid_day

CUSTOMER_RETENTION_SQL = f"""
WITH months AS (SELECT DISTINCT customer_id, date_trunc('month', {day_valid_sql()})::DATE AS month FROM purchases
                WHERE {day_valid_sql()} IS NOT NULL),
     firsts AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY customer_id),
     sizes AS (SELECT cohort, count(*) AS customers FROM firsts GROUP BY cohort),
     grid AS (SELECT cohort, customers, unnest(range(0, 1 + date_diff('month', cohort, (SELECT max(month) FROM months)))) AS n FROM sizes),
     seen AS (SELECT cohort, date_diff('month', cohort, month) AS n, count(*) AS active FROM months JOIN firsts USING (customer_id)
              GROUP BY ALL)
SELECT cohort, n::INTEGER AS months_since, customers, coalesce(active, 0) AS active, coalesce(active, 0) / customers::DOUBLE AS retention
FROM grid LEFT JOIN seen USING (cohort, n)
"""


def month_number(day: Column) -> Column:
    """Months since year 0, so that differences count calendar months."""
    return F.year(day) * 12 + F.month(day) - 1


def customer_retention(purchases: DataFrame) -> DataFrame:
    """One row per cohort and month up to the last one with a purchase, months without a returning customer included.

    A customer's months are brought together once, as a set that a log of any
    length keeps small; everything after that is counts per cohort and month.
    """
    months = (purchases.select("customer_id", month_number(valid_day("t_dat")).alias("month")).where("month IS NOT NULL")
              .groupBy("customer_id").agg(F.collect_set("month").alias("months")))
    counts = (months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
              .groupBy("first", "month").agg(F.count(F.lit(1)).alias("active")))
    # Per cohort one small map from month to active customers; all cohorts run to the last month of the log.
    cohorts = counts.groupBy("first").agg(F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("found"))
    last = counts.select(F.max("month")).scalar()
    active = F.coalesce(F.try_element_at("found", F.col("first") + F.col("months_since")), F.lit(0))
    customers = F.element_at("found", F.col("first"))
    return (cohorts.select("first", "found", F.explode(F.sequence(F.lit(0), last - F.col("first"))).alias("months_since"))
            .select(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
                    "months_since", customers.alias("customers"), active.alias("active"), (active / customers).alias("retention")))

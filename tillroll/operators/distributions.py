"""Distribution statistics: the numbers behind histograms, box plots, density
curves, price trends and markdown ladders.

Bounds (minimum, maximum, quartiles, bandwidth) are scalar subqueries that
Spark evaluates once; the per-row work is a native expression followed by a
partial aggregation, so only per-bin or per-group rows shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.days import day_valid_sql, epoch_seconds, valid_day
from tillroll.functions.numeric import cents, cents_sql, percent, shop_price
from tillroll.operators.cleaning import clean_customers
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.sales import daily_counts

PRICE_BINS = 50
LOW_PRICE_BINS = 30
LOW_PRICE_LIMIT = 0.1
DENSITY_POINTS = 200
WHISKER = 1.5
APPROX_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# Markdown rungs: percent off the list price, 0, 5, ..., 95.
DISCOUNT_STEP, DISCOUNT_MAX = 5, 95


def _bin_of(x: Column, lo: Column, w: Column, n: Column) -> Column:
    raw = (F.lit(1) + F.floor((x - lo) / w)).cast("long")
    return F.when(w == 0, F.lit(1)).otherwise(F.least(n.cast("long"), raw)).cast("int")


def equal_width_histogram(values: DataFrame, column: str, bins, count_name: str = "rows") -> DataFrame:
    """Percent of rows in equal-width bins over [min, max]; empty bins kept.

    ``bins`` is an int or a scalar column (for data-dependent bin counts).
    The last bin holds the maximum; with min = max a single bin holds all.
    """
    x = F.col(column)
    present = values.where(x.isNotNull()).select(x.alias("x"))
    stats = present.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n_rows"))
    lo, hi, total = (stats.select(c).scalar() for c in ("lo", "hi", "n_rows"))
    n = F.lit(bins) if isinstance(bins, int) else bins
    w = (hi - lo) / n
    counts = present.groupBy(_bin_of(F.col("x"), lo, w, n).alias("bin")).agg(F.count(F.lit(1)).alias("_c"))
    # One row per bin, generated from the one-row statistics table.
    grid = stats.where(F.col("n_rows") > 0).select(
        F.explode(F.sequence(F.lit(1), F.when(hi == lo, F.lit(1)).otherwise(n).cast("int"))).alias("bin"))
    full = grid.join(counts, "bin", "left")
    c = F.coalesce(F.col("_c"), F.lit(0)).cast("long")
    return full.select("bin", (lo + (F.col("bin") - 1) * w).alias("lower"), (lo + F.col("bin") * w).alias("upper"),
                       c.alias(count_name), percent(c, total).alias("percent"))


def price_histogram(purchases: DataFrame, bins: int = PRICE_BINS) -> DataFrame:
    return equal_width_histogram(purchases, "price", bins)


def low_price_histogram(purchases: DataFrame, limit: float = LOW_PRICE_LIMIT, bins: int = LOW_PRICE_BINS) -> DataFrame:
    return equal_width_histogram(purchases.where(F.col("price") < F.lit(limit)), "price", bins)


def age_histogram(customers: DataFrame) -> DataFrame:
    n = customers.select(F.count_distinct("age")).scalar()
    return equal_width_histogram(customers, "age", n, count_name="customers")


AGE_GROUPINGS = ["Active", "FN", "club_member_status", "fashion_news_frequency"]


def age_histogram_by_group(customers: DataFrame) -> DataFrame:
    """Age histogram per grouping and group value, on bins shared by all."""
    clean = clean_customers(customers).where(F.col("age").isNotNull())
    n_bins = clean.select(F.count_distinct("age")).scalar()
    stats = clean.agg(F.min("age").alias("lo"), F.max("age").alias("hi"), F.count(F.lit(1)).alias("n_rows"))
    lo, hi, total = (stats.select(c).scalar() for c in ("lo", "hi", "n_rows"))
    w = (hi - lo) / n_bins
    texts = clean.select(
        "age",
        F.col("Active").cast("bigint").cast("string").alias("Active"),
        F.col("FN").cast("bigint").cast("string").alias("FN"),
        "club_member_status", "fashion_news_frequency")
    long = texts.unpivot("age", AGE_GROUPINGS, "grouping", "group_value")
    counts = long.groupBy("grouping", "group_value", _bin_of(F.col("age"), lo, w, n_bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("_c"))
    groups = long.select("grouping", "group_value").distinct()
    last = F.when(hi == lo, F.lit(1)).otherwise(n_bins).cast("int")
    grid = groups.select("grouping", "group_value", F.explode(F.sequence(F.lit(1), last)).alias("bin"))
    full = grid.join(counts, ["grouping", "group_value", "bin"], "left")
    c = F.coalesce(F.col("_c"), F.lit(0)).cast("long")
    return full.select("grouping", "group_value", "bin", (lo + (F.col("bin") - 1) * w).alias("lower"),
                       (lo + F.col("bin") * w).alias("upper"), c.alias("customers"), percent(c, total).alias("percent"))


def _fences(values: DataFrame, column: str):
    q1, med, q3 = exact_quantiles(values, column, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    return q1, med, q3, iqr, q1 - F.lit(WHISKER) * iqr, q3 + F.lit(WHISKER) * iqr


def box_stats(purchases: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier counts of all non-null prices."""
    priced = purchases.where(F.col("price").isNotNull()).select("price")
    q1, med, q3, iqr, low, high = _fences(priced, "price")
    p = F.col("price")
    return priced.agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.when(p >= low, p)).alias("lower_whisker"),
        F.max(F.when(p <= high, p)).alias("upper_whisker"),
        F.count_if(p < low).alias("outliers_low"), F.count_if(p > high).alias("outliers_high")).select(
        F.col("rows").cast("long"), q1.alias("q1"), med.alias("median"), q3.alias("q3"), iqr.alias("iqr"),
        "lower_whisker", "upper_whisker", F.col("outliers_low").cast("long"), F.col("outliers_high").cast("long"))


def price_outliers(purchases: DataFrame) -> DataFrame:
    """Purchase rows outside the box-plot fences, tagged 'low' or 'high'."""
    priced = purchases.where(F.col("price").isNotNull())
    _, _, _, _, low, high = _fences(priced, "price")
    p = F.col("price")
    side = F.when(p < low, F.lit("low")).when(p > high, F.lit("high"))
    return priced.select("t_dat", "customer_id", "article_id", "price", "sales_channel_id",
                         side.alias("side")).where(F.col("side").isNotNull())


def monthly_box_stats(purchases: DataFrame) -> DataFrame:
    """Box statistics of the daily purchase counts within each month."""
    days = daily_counts(purchases)
    q = days.groupBy("month").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile(F.col("purchases").cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    q = q.select("month", "days", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fenced = q.select("*", (F.col("q1") - F.lit(WHISKER) * iqr).alias("_lo"), (F.col("q3") + F.lit(WHISKER) * iqr).alias("_hi"))
    joined = days.join(fenced, "month")
    v = F.col("purchases")
    return joined.groupBy("month", "days", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers")).select(
        "month", F.col("days").cast("long"), "q1", "median", "q3", F.col("lower_whisker").cast("long"),
        F.col("upper_whisker").cast("long"), F.col("outliers").cast("long"))


def price_density(purchases: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of price on an evenly spaced grid.

    Prices are first counted per distinct value; each distinct value then
    contributes to every grid point through a generator, and the partial sums
    aggregate per point.  Work is distinct prices x grid points.
    """
    priced = purchases.where(F.col("price").isNotNull()).select("price")
    stats = priced.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("price").alias("s"),
                       F.min("price").alias("lo"), F.max("price").alias("hi"))
    n, s, lo, hi = (stats.select(c).scalar() for c in ("n", "s", "lo", "hi"))
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    start = lo - F.lit(3.0) * h
    step = (hi - lo + F.lit(6.0) * h) / F.lit(points - 1)
    distinct = priced.groupBy("price").agg(F.count(F.lit(1)).alias("c"))
    contrib = distinct.select("price", "c", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    x = start + (F.col("point") - 1) * step
    z = (x - F.col("price")) / h
    sums = contrib.groupBy("point").agg(F.sum(F.col("c") * F.exp(-(z * z) / F.lit(2.0))).alias("_s"))
    norm = F.lit(1.0) / (n * h * F.lit(math.sqrt(2 * math.pi)))
    return sums.where((n >= 2) & (s > 0)).select(
        F.col("point").cast("int"), (start + (F.col("point") - 1) * step).alias("x"), (norm * F.col("_s")).alias("density"))


def price_trend(purchases: DataFrame) -> DataFrame:
    """Per-article least-squares line of price on epoch seconds.

    Spark's regression aggregates keep centred sums (numerically stable and
    mergeable across partitions); the 95% band at x is
    line(x) +- 1.96 * resid_std * sqrt(1/n + (x - mean_x)^2 / sxx).
    """
    v = purchases.select("article_id", valid_day("t_dat").alias("d"), "price").where(
        F.col("d").isNotNull() & F.col("price").isNotNull())
    x = epoch_seconds("d").cast("double")
    y = F.col("price")
    agg = v.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("rows"), F.regr_avgx(y, x).alias("mean_x"), F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"), F.regr_syy(y, x).alias("syy"), F.regr_avgy(y, x).alias("mean_y"))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    sse = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    resid = F.when((F.col("rows") >= 3) & (F.col("sxx") > 0), F.sqrt(sse / (F.col("rows") - 2)))
    return agg.select("article_id", F.col("rows").cast("long"), "mean_x", "sxx", slope.alias("slope"),
                      (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"), resid.alias("resid_std"))


def discount_bands(purchases: DataFrame) -> DataFrame:
    """Sales per article at the nearest 5% markdown rung of its list price.

    Rows are counted per (article, shop price) first; each such point then
    compares itself with the 20 rungs in integer cents, so ties go exactly
    to the smaller discount.
    """
    points = (purchases.where(F.col("price").isNotNull())
              .groupBy("article_id", shop_price("price").alias("shop_price"))
              .agg(F.count(F.lit(1)).alias("c")))
    top = points.groupBy("article_id").agg(F.max("shop_price").alias("top"))
    with_top = points.join(top, "article_id")
    steps = F.sequence(F.lit(0), F.lit(DISCOUNT_MAX), F.lit(DISCOUNT_STEP))

    def in_cents(c):
        return F.round(c * F.lit(100.0)).cast("long")

    def rung(i):
        # In hundredths of a cent the markdown is exact, so halves are seen as halves.
        exact = in_cents(F.col("top")) * (100 - i)
        whole, rest = F.floor(exact / 100), exact % 100
        price = whole + F.when((rest > 50) | ((rest == 50) & (whole % 2 == 1)), 1).otherwise(0)
        return F.struct(F.abs(price - in_cents(F.col("shop_price"))).alias("d"), i.alias("i"),
                        (price / F.lit(100.0)).alias("rung_price"))

    placed = with_top.select("article_id", "c", F.array_min(F.transform(steps, rung)).alias("n"))
    return placed.groupBy("article_id", F.col("n.i").cast("int").alias("discount_pct"),
                          F.col("n.rung_price").alias("rung_price")).agg(F.sum("c").alias("purchases")).select(
        "article_id", "discount_pct", "rung_price", F.col("purchases").cast("long"))


def approx_price_quantiles(purchases: DataFrame, probabilities=APPROX_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate price percentiles (Greenwald-Khanna, rank error 1/accuracy)."""
    priced = purchases.where(F.col("price").isNotNull())
    q = priced.agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx("price", [float(p) for p in probabilities], accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("quantile"), F.col("q").alias("price"))
    return q.where(F.col("n") > 0).select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.price").alias("price"))


_DAY = day_valid_sql("t_dat")


def _histogram_sql(source: str, column: str, bins: str, count_name: str) -> str:
    return f"""
WITH v AS (SELECT {column} AS x FROM {source} WHERE {column} IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n_rows, {bins} AS nb FROM v),
c AS (SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE least(s.nb, 1 + CAST(floor((x - s.lo) / ((s.hi - s.lo) / s.nb)) AS BIGINT)) END AS bin,
             count(*) AS c FROM v, s GROUP BY 1),
g AS (SELECT CAST(unnest(range(1, CASE WHEN s.hi = s.lo THEN 1 ELSE s.nb END + 1)) AS INTEGER) AS bin FROM s WHERE s.n_rows > 0)
SELECT g.bin, s.lo + (g.bin - 1) * ((s.hi - s.lo) / s.nb) AS lower, s.lo + g.bin * ((s.hi - s.lo) / s.nb) AS upper,
       CAST(coalesce(c.c, 0) AS BIGINT) AS {count_name}, 100.0 * coalesce(c.c, 0) / s.n_rows AS percent
FROM g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
"""


PRICE_HISTOGRAM_SQL = _histogram_sql("purchases", "price", str(PRICE_BINS), "rows")
LOW_PRICE_HISTOGRAM_SQL = _histogram_sql(f"(SELECT price FROM purchases WHERE price < {LOW_PRICE_LIMIT})", "price",
                                         str(LOW_PRICE_BINS), "rows")
AGE_HISTOGRAM_SQL = _histogram_sql("customers", "age", "(SELECT count(DISTINCT age) FROM customers)", "customers")

AGE_HISTOGRAM_BY_GROUP_SQL = """
WITH c AS (SELECT age, CAST(CAST(coalesce(Active, 0.0) AS BIGINT) AS VARCHAR) AS Active,
                  CAST(CAST(coalesce(FN, 0.0) AS BIGINT) AS VARCHAR) AS FN,
                  coalesce(club_member_status, 'N/A') AS club_member_status,
                  CASE WHEN fashion_news_frequency IS NULL OR fashion_news_frequency = 'NONE' THEN 'None'
                       ELSE fashion_news_frequency END AS fashion_news_frequency
           FROM customers WHERE age IS NOT NULL),
s AS (SELECT min(age) AS lo, max(age) AS hi, count(*) AS n_rows, count(DISTINCT age) AS nb FROM c),
l AS (SELECT 'Active' AS grouping, Active AS group_value, age FROM c
      UNION ALL SELECT 'FN', FN, age FROM c
      UNION ALL SELECT 'club_member_status', club_member_status, age FROM c
      UNION ALL SELECT 'fashion_news_frequency', fashion_news_frequency, age FROM c),
k AS (SELECT grouping, group_value,
             CASE WHEN s.hi = s.lo THEN 1 ELSE least(s.nb, 1 + CAST(floor((age - s.lo) / ((s.hi - s.lo) / s.nb)) AS BIGINT)) END AS bin,
             count(*) AS n FROM l, s GROUP BY 1, 2, 3),
g AS (SELECT DISTINCT grouping, group_value FROM l),
b AS (SELECT CAST(unnest(range(1, CASE WHEN s.hi = s.lo THEN 1 ELSE s.nb END + 1)) AS INTEGER) AS bin FROM s WHERE s.n_rows > 0)
SELECT g.grouping, g.group_value, b.bin, s.lo + (b.bin - 1) * ((s.hi - s.lo) / s.nb) AS lower,
       s.lo + b.bin * ((s.hi - s.lo) / s.nb) AS upper, CAST(coalesce(k.n, 0) AS BIGINT) AS customers,
       100.0 * coalesce(k.n, 0) / s.n_rows AS percent
FROM g CROSS JOIN b CROSS JOIN s LEFT JOIN k ON k.grouping = g.grouping AND k.group_value = g.group_value AND k.bin = b.bin
"""

_FENCES = """q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS med, quantile_cont(price, 0.75) AS q3
              FROM purchases WHERE price IS NOT NULL),
f AS (SELECT q1, med, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)"""

BOX_STATS_SQL = f"""
WITH {_FENCES}
SELECT CAST(count(*) AS BIGINT) AS rows, any_value(f.q1) AS q1, any_value(f.med) AS median, any_value(f.q3) AS q3,
       any_value(f.iqr) AS iqr, min(CASE WHEN price >= f.lo THEN price END) AS lower_whisker,
       max(CASE WHEN price <= f.hi THEN price END) AS upper_whisker,
       CAST(count(*) FILTER (WHERE price < f.lo) AS BIGINT) AS outliers_low,
       CAST(count(*) FILTER (WHERE price > f.hi) AS BIGINT) AS outliers_high
FROM purchases, f WHERE price IS NOT NULL
"""

PRICE_OUTLIERS_SQL = f"""
WITH {_FENCES}
SELECT t_dat, customer_id, article_id, price, sales_channel_id,
       CASE WHEN price < f.lo THEN 'low' ELSE 'high' END AS side
FROM purchases, f WHERE price IS NOT NULL AND (price < f.lo OR price > f.hi)
"""

MONTHLY_BOX_STATS_SQL = f"""
WITH d AS (SELECT d AS t_dat, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS n
           FROM (SELECT {_DAY} AS d FROM purchases) WHERE d IS NOT NULL GROUP BY 1, 2),
q AS (SELECT month, count(*) AS days, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS med,
             quantile_cont(n, 0.75) AS q3 FROM d GROUP BY 1)
SELECT q.month, CAST(q.days AS BIGINT) AS days, q.q1, q.med AS median, q.q3,
       CAST(min(CASE WHEN d.n >= q.q1 - 1.5 * (q.q3 - q.q1) THEN d.n END) AS BIGINT) AS lower_whisker,
       CAST(max(CASE WHEN d.n <= q.q3 + 1.5 * (q.q3 - q.q1) THEN d.n END) AS BIGINT) AS upper_whisker,
       CAST(count(*) FILTER (WHERE d.n < q.q1 - 1.5 * (q.q3 - q.q1) OR d.n > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM d JOIN q ON d.month = q.month GROUP BY q.month, q.days, q.q1, q.med, q.q3
"""

PRICE_DENSITY_SQL = f"""
WITH v AS (SELECT price FROM purchases WHERE price IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(price) AS sd, min(price) AS lo, max(price) AS hi FROM v),
h AS (SELECT n, sd, lo, hi, sd * pow(CAST(n AS DOUBLE), -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(unnest(range(1, {DENSITY_POINTS + 1})) AS INTEGER) AS point),
p AS (SELECT price, count(*) AS c FROM v GROUP BY 1)
SELECT g.point, (h.lo - 3.0 * h.h) + (g.point - 1) * ((h.hi - h.lo + 6.0 * h.h) / {DENSITY_POINTS - 1}) AS x,
       (1.0 / (h.n * h.h * sqrt(2 * pi()))) *
       sum(p.c * exp(-(pow(((h.lo - 3.0 * h.h) + (g.point - 1) * ((h.hi - h.lo + 6.0 * h.h) / {DENSITY_POINTS - 1}) - p.price) / h.h, 2)) / 2.0)) AS density
FROM g CROSS JOIN h CROSS JOIN p GROUP BY g.point, h.lo, h.hi, h.h, h.n
"""

PRICE_TREND_SQL = f"""
WITH v AS (SELECT article_id, CAST(epoch(CAST({_DAY} AS TIMESTAMP)) AS DOUBLE) AS x, price AS y FROM purchases
           WHERE ({_DAY}) IS NOT NULL AND price IS NOT NULL),
a AS (SELECT article_id, count(*) AS n, regr_avgx(y, x) AS mean_x, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy,
             regr_syy(y, x) AS syy, regr_avgy(y, x) AS mean_y FROM v GROUP BY 1)
SELECT article_id, CAST(n AS BIGINT) AS rows, mean_x, sxx,
       CASE WHEN sxx > 0 THEN sxy / sxx END AS slope,
       mean_y - (CASE WHEN sxx > 0 THEN sxy / sxx END) * mean_x AS intercept,
       CASE WHEN n >= 3 AND sxx > 0 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0.0) / (n - 2)) END AS resid_std
FROM a
"""

DISCOUNT_BANDS_SQL = f"""
WITH p AS (SELECT article_id, {cents_sql('price * 590')} AS shop_price, count(*) AS c FROM purchases
           WHERE price IS NOT NULL GROUP BY 1, 2),
t AS (SELECT article_id, max(shop_price) AS top FROM p GROUP BY 1),
r AS (SELECT t.article_id, i.i, {cents_sql('CAST(t.top AS DECIMAL(18, 2)) * (100 - i.i) / 100')} AS rung_price
      FROM t CROSS JOIN (SELECT unnest(range(0, {DISCOUNT_MAX + 1}, {DISCOUNT_STEP})) AS i) i),
m AS (SELECT p.article_id, p.shop_price, p.c, r.i, r.rung_price,
             row_number() OVER (PARTITION BY p.article_id, p.shop_price
                                ORDER BY abs(CAST(round(r.rung_price * 100) AS BIGINT) - CAST(round(p.shop_price * 100) AS BIGINT)), r.i) AS o
      FROM p JOIN r ON r.article_id = p.article_id)
SELECT article_id, CAST(i AS INTEGER) AS discount_pct, rung_price, CAST(sum(c) AS BIGINT) AS purchases
FROM m WHERE o = 1 GROUP BY 1, 2, 3
"""

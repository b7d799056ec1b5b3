"""Cleaning and encoding of the catalogue and the customer register.

Fitted state (rare levels, the mean age) is computed by Spark aggregations
and kept as small tables or scalars that scoring reuses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.bands import AGE_BANDS, age_band, age_band_sql, band_order
from tillroll.functions.keys import customer_key, customer_key_sql

# Attributes collapsed to 'other' when rare, with their rarity thresholds as
# stated for a catalogue of BASE_CATALOGUE_ROWS rows, and output names.
RARE_ATTRIBUTES = [
    ("graphical_appearance_name", 2000, "modified_graphical_appearance_name"),
    ("product_group_name", 2000, "modified_product_group_name"),
    ("section_name", 3328, "modified_section_name"),
    ("garment_group_name", 4874, "modified_garment_group_name"),
    ("product_type_name", 1320, "modified_product_type"),
]
BASE_CATALOGUE_ROWS = 105_542
OTHER = "other"

# Club status values and the indicator column each one sets.
STATUS_INDICATORS = [("ACTIVE", "club_member_status_ACTIVE"), ("N/A", "club_member_status_NA"),
                     ("NO CARD", "club_member_status_NOCARD"), ("ON-HOLD", "club_member_status_ONHOLD")]


def clean_customers(customers: DataFrame) -> DataFrame:
    """Flags null -> 0.0, status null -> 'N/A', news null or 'NONE' -> 'None'."""
    news = F.col("fashion_news_frequency")
    return customers.select(
        "customer_id",
        F.coalesce(F.col("FN"), F.lit(0.0)).alias("FN"),
        F.coalesce(F.col("Active"), F.lit(0.0)).alias("Active"),
        F.coalesce(F.col("club_member_status"), F.lit("N/A")).alias("club_member_status"),
        F.when(news.isNull() | (news == F.lit("NONE")), F.lit("None")).otherwise(news).alias("fashion_news_frequency"),
        "age", "postal_code")


def mean_age(customers: DataFrame):
    """The unrounded mean of known ages, as a scalar-subquery column."""
    return customers.select(F.avg("age")).scalar()


def fill_mean(customers: DataFrame, mean=None) -> DataFrame:
    """Null ages become the mean of the known ages (over all customers)."""
    m = mean_age(customers) if mean is None else F.lit(mean)
    return customers.select("customer_id", F.coalesce(F.col("age"), m).alias("age"))


def age_bands(customers: DataFrame) -> DataFrame:
    band = age_band("age")
    return customers.select("customer_id", band.alias("age_band"), band_order(band).alias("band_order"))


def collapse_rare(articles: DataFrame, attributes=RARE_ATTRIBUTES,
                  base_rows: int = BASE_CATALOGUE_ROWS) -> DataFrame:
    """Per attribute and value: catalogue rows, rarity and the mapped value.

    Thresholds scale with the catalogue: base * N / base_rows, inclusive.
    """
    names = [a for a, _, _ in attributes]
    total = articles.select(F.count(F.lit(1))).scalar()
    base = F.create_map(*[x for a, b, _ in attributes for x in (F.lit(a), F.lit(float(b)))])
    long = articles.select(*names).unpivot([], names, "attribute", "value")
    counts = (long.where(F.col("value").isNotNull()).groupBy("attribute", "value")
              .agg(F.count(F.lit(1)).alias("articles")))
    threshold = base[F.col("attribute")] * total / F.lit(float(base_rows))
    rare = F.col("articles") <= threshold
    return counts.select("attribute", "value", "articles", rare.alias("rare"),
                         F.when(rare, F.lit(OTHER)).otherwise(F.col("value")).alias("mapped_value"))


def frequent_levels(mapping: DataFrame, attributes=RARE_ATTRIBUTES,
                    base_rows: int = BASE_CATALOGUE_ROWS) -> dict[str, list[str]]:
    """The levels kept as themselves, per attribute, as a small fitted artefact.

    A kept level covers more than base * N / base_rows catalogue rows,
    so at most base_rows / base levels per attribute can be kept: the
    list is bounded by the thresholds, never by the catalogue's size.
    """
    bound = sum(int(base_rows // b) + 1 for _, b, _ in attributes)
    rows = (mapping.where(~F.col("rare")).select("attribute", "value")
            .orderBy("attribute", "value").limit(bound + 1).collect())
    if len(rows) > bound:
        raise ValueError("more frequent levels than the rarity thresholds allow")
    kept: dict[str, list[str]] = {a: [] for a, _, _ in attributes}
    for r in rows:
        kept.setdefault(r["attribute"], []).append(r["value"])
    return kept


def apply_rare_mapping(articles: DataFrame, kept: dict[str, list[str]], attributes=RARE_ATTRIBUTES) -> DataFrame:
    """Add the ``modified_*`` columns: kept levels stay, others become 'other'.

    A projection with the fitted level lists inlined, so the catalogue is
    read once and no join or shuffle is needed.
    """
    cols = []
    for attr, _, out_name in attributes:
        c = F.col(attr)
        levels = kept.get(attr, [])
        keep = c.isin(levels) if levels else F.lit(False)
        cols.append(F.when(c.isNull(), F.lit(None).cast("string")).when(keep, c).otherwise(F.lit(OTHER)).alias(out_name))
    return articles.select("*", *cols)


def prepare_articles(articles: DataFrame, mapping: DataFrame | None = None,
                     kept: dict[str, list[str]] | None = None) -> DataFrame:
    """Id, perceived colour value, index group and five rare-collapsed columns."""
    if kept is None:
        kept = frequent_levels(collapse_rare(articles) if mapping is None else mapping)
    base = articles.select("article_id", "perceived_colour_value_name", "index_group_name",
                           *[a for a, _, _ in RARE_ATTRIBUTES])
    mapped = apply_rare_mapping(base, kept)
    return mapped.select("article_id", "perceived_colour_value_name", "index_group_name",
                         *[o for _, _, o in RARE_ATTRIBUTES])


def prepare_customers(customers: DataFrame, mean=None) -> DataFrame:
    """Active (null -> 0.0), mean-imputed age and one-hot club status."""
    m = mean_age(customers) if mean is None else F.lit(mean)
    status = F.coalesce(F.col("club_member_status"), F.lit("N/A"))
    return customers.select(
        "customer_id",
        F.coalesce(F.col("Active"), F.lit(0.0)).alias("Active"),
        F.coalesce(F.col("age"), m).alias("age"),
        *[F.when(status == F.lit(v), 1).otherwise(0).cast("int").alias(n) for v, n in STATUS_INDICATORS])


def compact_customer_ids(customers: DataFrame, check: bool = True) -> DataFrame:
    """customer_id with its signed 64-bit key; raises when two ids share a key."""
    keyed = customers.select("customer_id", customer_key("customer_id").alias("customer_key"))
    if check:
        assert_unique_keys(keyed, "customer_key", "customer_id")
    return keyed


def assert_unique_keys(df: DataFrame, key: str, ident: str) -> None:
    """Fail when two different ``ident`` values map to one non-null ``key``."""
    clashes = (df.where(F.col(key).isNotNull()).select(key, ident).distinct()
               .groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    found = clashes.limit(1).collect()
    if found:
        raise ValueError(f"two different {ident} values share {key} {found[0][key]}")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


CLEAN_CUSTOMERS_SQL = """
SELECT customer_id, coalesce(FN, 0.0) AS FN, coalesce(Active, 0.0) AS Active,
       coalesce(club_member_status, 'N/A') AS club_member_status,
       CASE WHEN fashion_news_frequency IS NULL OR fashion_news_frequency = 'NONE' THEN 'None'
            ELSE fashion_news_frequency END AS fashion_news_frequency,
       age, postal_code
FROM customers
"""

FILL_MEAN_SQL = """
SELECT customer_id, coalesce(age, (SELECT avg(age) FROM customers)) AS age FROM customers
"""

COLLAPSE_RARE_SQL = "WITH n AS (SELECT count(*) AS n FROM articles), c AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS attribute, {a} AS value, CAST(count(*) AS BIGINT) AS articles, {b}.0 AS base "
    f"FROM articles WHERE {a} IS NOT NULL GROUP BY {a}" for a, b, _ in RARE_ATTRIBUTES) + """)
SELECT attribute, value, articles, articles <= base * n.n / 105542.0 AS rare,
       CASE WHEN articles <= base * n.n / 105542.0 THEN 'other' ELSE value END AS mapped_value
FROM c, n
"""

PREPARE_ARTICLES_SQL = "WITH m AS (" + COLLAPSE_RARE_SQL + ")\nSELECT a.article_id, a.perceived_colour_value_name, a.index_group_name, " + \
    ", ".join(f"m{i}.mapped_value AS {o}" for i, (_, _, o) in enumerate(RARE_ATTRIBUTES)) + "\nFROM articles a " + \
    " ".join(f"LEFT JOIN m m{i} ON m{i}.attribute = '{a}' AND m{i}.value = a.{a}"
             for i, (a, _, _) in enumerate(RARE_ATTRIBUTES))

PREPARE_CUSTOMERS_SQL = """
SELECT customer_id, coalesce(Active, 0.0) AS Active,
       coalesce(age, (SELECT avg(age) FROM customers)) AS age,
       CAST(CASE WHEN coalesce(club_member_status, 'N/A') = 'ACTIVE' THEN 1 ELSE 0 END AS INTEGER) AS club_member_status_ACTIVE,
       CAST(CASE WHEN coalesce(club_member_status, 'N/A') = 'N/A' THEN 1 ELSE 0 END AS INTEGER) AS club_member_status_NA,
       CAST(CASE WHEN coalesce(club_member_status, 'N/A') = 'NO CARD' THEN 1 ELSE 0 END AS INTEGER) AS club_member_status_NOCARD,
       CAST(CASE WHEN coalesce(club_member_status, 'N/A') = 'ON-HOLD' THEN 1 ELSE 0 END AS INTEGER) AS club_member_status_ONHOLD
FROM customers
"""


def _reference_sql():
    bands = age_band_sql("age")
    order = "CASE " + " ".join(f"WHEN ({bands}) = '{label}' THEN {i}"
                               for i, (label, _) in enumerate(AGE_BANDS, start=1)) + " END"
    age_sql = f"SELECT customer_id, {bands} AS age_band, CAST({order} AS INTEGER) AS band_order FROM customers"
    key_sql = f"SELECT customer_id, {customer_key_sql('customer_id')} AS customer_key FROM customers"
    return age_sql, key_sql


AGE_BANDS_SQL, COMPACT_CUSTOMER_ID_SQL = _reference_sql()

"""Point-in-time training examples for purchase prediction.

For each customer a pivot day is drawn among their purchases before a cutoff.
Purchases up to the pivot describe the customer's taste (lifetime and last
seven days); purchases in the six days after it are positives, and as many
never-bought catalogue articles, drawn uniformly, are negatives.

Everything is expressed as joins and aggregations keyed by customer: no
per-customer Python, no customer x catalogue pairs.  Only the vocabularies
(one row per feature level, bounded by the catalogue's levels) are brought
to the driver, because they fix the feature layout.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.draws import fast_index, fast_uniform, md5_uniform
from tillroll.functions.names import clean_name_col
from tillroll.operators.cleaning import STATUS_INDICATORS
from tillroll.operators.lookups import possibly_in
from tillroll.operators.ranking import rank_rows
from tillroll.sources.validation import valid_purchases

CUTOFF = "2020-09-15"
SEED = 42
HORIZON_DAYS = 7
FEATURES = ["sales_channel_id", "perceived_colour_value_name", "index_group_name",
            "modified_graphical_appearance_name", "modified_product_group_name", "modified_section_name",
            "modified_garment_group_name", "modified_product_type"]
TARGET_FEATURES = FEATURES[1:]
CATALOGUE_FEATURES = TARGET_FEATURES
VALIDATION_SHARE = 0.2


def joined_purchases(purchases: DataFrame, prepared_articles: DataFrame) -> DataFrame:
    """Valid purchases of catalogue articles with the seven article features."""
    return valid_purchases(purchases).join(prepared_articles, "article_id")


def sample_pivot(joined: DataFrame, cutoff: str = CUTOFF, seed: int = SEED) -> DataFrame:
    """One pivot day per customer, drawn uniformly over their rows before the cutoff.

    Rows are first counted per (customer, day), which partial aggregation
    shrinks before any shuffle.  Day d with r_d rows gets the key
    -ln(U_d) / r_d (U_d a hash of seed, customer and day): an exponential
    variable of rate r_d, so the smallest key falls on d with probability
    r_d / sum(r).  The draw depends only on the seed and the data.
    """
    per_day = (joined.where(F.col("t_dat") < F.lit(cutoff).cast("date"))
               .groupBy("customer_id", "t_dat").agg(F.count(F.lit(1)).alias("r")))
    return per_day.groupBy("customer_id").agg(
        F.sum("r").alias("eligible_rows"), F.min_by("t_dat", pivot_key(seed)).alias("pivot"))


def pivot_key(seed: int) -> Column:
    """The key of a customer's day with ``r`` rows; the day with the smallest one is the pivot."""
    return -F.log(md5_uniform(seed, F.col("customer_id"), F.col("t_dat"))) / F.col("r")


def with_sampled_pivot(joined: DataFrame, cutoff: str = CUTOFF, seed: int = SEED) -> DataFrame:
    """Each row with the pivot that ``sample_pivot`` draws for its customer; customers without one are left out.

    Rows are brought together by customer once, and the draw is made where they are.
    """
    counted = (joined.where("customer_id IS NOT NULL").repartition("customer_id")
               .withColumn("r", F.count(F.lit(1)).over(Window.partitionBy("customer_id", "t_dat"))))
    drawn = F.when(F.col("t_dat") < F.lit(cutoff).cast("date"), F.struct(pivot_key(seed).alias("key"), F.col("t_dat").alias("day")))
    return (counted.withColumn("drawn", drawn).withColumn("pivot", F.min("drawn").over(Window.partitionBy("customer_id"))["day"])
            .where("pivot IS NOT NULL").drop("r", "drawn"))


def purchases_with_pivots(purchases: DataFrame, prepared_articles: DataFrame, add_pivot: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Joined purchases with the column ``pivot`` that ``add_pivot`` gives them; it may leave rows out.

    The purchases are brought together by customer with short codes for their
    articles' levels, which are turned back into text afterwards.
    """
    levels = {f: [] for f in CATALOGUE_FEATURES}
    for feature, level, _ in collect_vocabulary(target_vocabulary(prepared_articles, CATALOGUE_FEATURES)):
        levels[feature].append(level)
    codes = F.array(*[F.array_position(F.lit(known), F.col(f)).cast("short") if known else F.lit(None).cast("short")
                      for f, known in levels.items()])
    joined = joined_purchases(purchases, prepared_articles.select("article_id", codes.alias("codes")))
    return add_pivot(joined).select(
        "t_dat", "customer_id", "article_id", "price", F.col("sales_channel_id").cast("string").alias("sales_channel_id"),
        *[F.get(F.lit(known or [""]), F.col("codes")[i] - 1).alias(f) for i, (f, known) in enumerate(levels.items())], "pivot")


def prepare_transactions(purchases: DataFrame, prepared_articles: DataFrame, cutoff: str = CUTOFF,
                         seed: int = SEED) -> DataFrame:
    """Joined purchases of customers holding a pivot, with that pivot."""
    return purchases_with_pivots(purchases, prepared_articles, lambda joined: with_sampled_pivot(joined, cutoff, seed))


def day_offset() -> Column:
    return F.datediff("t_dat", "pivot")


def in_history() -> Column:
    return day_offset() <= 0


def in_recent(horizon: int = HORIZON_DAYS) -> Column:
    return (day_offset() > -horizon) & (day_offset() <= 0)


def in_label(horizon: int = HORIZON_DAYS) -> Column:
    return (day_offset() > 0) & (day_offset() < horizon)


def pivot_windows(prepared: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    return prepared.select("customer_id", "article_id", "t_dat", "pivot", day_offset().cast("int").alias("day_offset"),
                           in_history().alias("in_history"), in_recent(horizon).alias("in_recent"),
                           in_label(horizon).alias("in_label"))


def _ordered_vocabulary(long: DataFrame, features: list[str], suffix: str = "") -> DataFrame:
    order = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    levels = long.where(F.col("level").isNotNull()).select("feature", "level").distinct()
    named = levels.select("feature", "level", F.col("feature").alias("_f"),
                          clean_name_col(F.concat_ws("_", "feature", "level")).alias("name"),
                          order[F.col("feature")].alias("_order"))
    # One row per level of a few features: small enough for one task.
    ranked = named.withColumn("position", F.row_number().over(Window.orderBy("_order", "level")))
    return ranked.select("feature", "level", F.concat(F.col("name"), F.lit(suffix)).alias("name"),
                         (F.col("position") - 1).cast("int").alias("position"))


def feature_vocabulary(prepared: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Observed levels of the training features, ordered feature-first."""
    long = prepared.select(*features).unpivot([], features, "feature", "level")
    return _ordered_vocabulary(long, features)


def target_features(prepared_articles: DataFrame, features: list[str] = TARGET_FEATURES) -> DataFrame:
    """Long-form candidate indicators: one row per article and non-null feature."""
    long = prepared_articles.select("article_id", *features).unpivot("article_id", features, "feature", "level")
    return long.where(F.col("level").isNotNull()).select(
        "article_id", "feature", "level",
        clean_name_col(F.concat(F.col("feature"), F.lit("_"), F.col("level"), F.lit("_target"))).alias("name"))


def target_vocabulary(prepared_articles: DataFrame, features: list[str] = TARGET_FEATURES) -> DataFrame:
    long = prepared_articles.select(*features).unpivot([], features, "feature", "level")
    return _ordered_vocabulary(long, features, "_target")


def collect_vocabulary(vocab: DataFrame) -> list[tuple[str, str, str]]:
    """(feature, level, name) in position order; the table is bounded by levels."""
    rows = vocab.orderBy("position").collect()
    return [(r["feature"], r["level"], r["name"]) for r in rows]


def distinct_names(entries: list[tuple[str, str, str]]) -> list[tuple[str, list[tuple[str, str]]]]:
    """Group vocabulary entries by name, keeping first-seen order."""
    out: dict[str, list[tuple[str, str]]] = {}
    for feature, level, name in entries:
        out.setdefault(name, []).append((feature, level))
    return list(out.items())


def level_positions(vocab: list[tuple[str, str, str]]) -> Column:
    """Vocabulary positions of a row's levels, followed by ``len(vocab)``, which every row has.

    Null levels and those outside the vocabulary have no position.
    """
    levels: dict[str, list[Column]] = {}
    for i, (feature, level, _) in enumerate(vocab):
        levels.setdefault(feature, []).extend([F.lit(level), F.lit(i)])
    return F.array_compact(F.array(*[F.try_element_at(F.create_map(*known), F.col(feature)).cast("short")
                                     for feature, known in levels.items()], F.lit(len(vocab)).cast("short")))


def customer_profiles(prepared: DataFrame, vocab: list[tuple[str, str, str]],
                      horizon: int = HORIZON_DAYS) -> DataFrame:
    """One row per customer with lifetime and recent level shares, in vocabulary order.

    Purchases are brought together by customer once, with the positions of
    their levels, and the profile is built where they are. They are first
    counted per combination of levels, which shrinks a busy customer to what
    the catalogue tells apart. Only levels that occur are counted; the zeros
    are filled in at the end. A window without purchases has zeros throughout.
    """
    recent, sums = F.col("recent"), ("n", "n_7d", "paid", "paid_7d")
    combinations = (prepared.where(in_history())
                    .select("customer_id", "pivot", level_positions(vocab).alias("levels"), in_recent(horizon).alias("recent"), "price")
                    .repartition("customer_id").groupBy("customer_id", "pivot", "levels")
                    .agg(F.count(F.lit(1)).alias("n"), F.count_if(recent).alias("n_7d"), F.sum("price").alias("paid"),
                         F.sum(F.when(recent, F.col("price")).otherwise(0.0)).alias("paid_7d")))
    counts = (combinations.withColumn("level", F.explode("levels")).groupBy("customer_id", "pivot", "level")
              .agg(*[F.sum(c).alias(c) for c in sums]))
    return filled_profiles(counts, vocab)


def filled_profiles(counts: DataFrame, vocab: list[tuple[str, str, str]]) -> DataFrame:
    """Profiles in vocabulary order from the counts per customer, pivot and level that occurs.

    ``counts`` has ``n`` and ``paid`` up to the pivot and ``n_7d`` and
    ``paid_7d`` of the recent window; level ``len(vocab)`` holds the totals.
    """
    found = counts.groupBy("customer_id", "pivot").agg(
        F.map_from_entries(F.collect_list(F.struct("level", F.struct("n", "n_7d", "paid", "paid_7d")))).alias("found"))
    totals = found.select("*", F.try_element_at("found", F.lit(len(vocab))).alias("all"))

    def shares(count: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(len(vocab) - 1)), lambda i: F.coalesce(
            F.try_element_at("found", i)[count], F.lit(0)) / F.greatest(F.col("all")[count], F.lit(1)))

    def mean(paid: str, count: str) -> Column:
        return F.col("all")[paid] / F.greatest(F.col("all")[count], F.lit(1))

    return totals.select("customer_id", "pivot", F.col("all.n").cast("double").alias("num_purchase"),
                         mean("paid", "n").alias("avg_price"), F.col("all.n_7d").cast("double").alias("num_purchase_7d"),
                         mean("paid_7d", "n_7d").alias("avg_price_7d"), shares("n").alias("history"),
                         shares("n_7d").alias("recent"))


def _long_profile(profiles: DataFrame, vocab, shares: str, suffix: str) -> DataFrame:
    extra = [f"num_purchase{suffix}", f"avg_price{suffix}"]
    names = F.array(*[F.lit(name + suffix) for _, _, name in vocab], *[F.lit(c) for c in extra])
    pairs = F.arrays_zip(names.alias("name"), F.concat(shares, F.array(*extra)).alias("value"))
    return profiles.select("customer_id", "pivot", F.inline(pairs).alias("name", "value"))


def history_profile(prepared: DataFrame, vocab: list[tuple[str, str, str]]) -> DataFrame:
    return _long_profile(customer_profiles(prepared, vocab), vocab, "history", "")


def recent_profile(prepared: DataFrame, vocab: list[tuple[str, str, str]]) -> DataFrame:
    return _long_profile(customer_profiles(prepared, vocab), vocab, "recent", "_7d")


def positive_labels(prepared: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    return prepared.where(in_label(horizon)).select("customer_id", "pivot", "t_dat", "article_id",
                                                    F.lit(1).alias("label"))


def dense_catalogue(articles: DataFrame) -> DataFrame:
    """Catalogue article ids numbered 0 .. N-1 in id order."""
    ids = articles.select("article_id").distinct()
    return rank_rows(ids, [F.asc("article_id")], "idx").select(
        (F.col("idx") - 1).cast("long").alias("idx"), "article_id")


def negative_samples(positives: DataFrame, articles: DataFrame, purchases: DataFrame, seed: int = SEED) -> DataFrame:
    """Per labelled customer, min(k, eligible) distinct never-bought articles.

    Customer c's draws form an endless sequence j = 1, 2, ...: draw j is
    catalogue position hash(seed, c, j) mod N.  The sample is the first
    min(k, eligible) distinct draws the customer never bought, which is a
    uniform sample without replacement.  Rounds extend the sequence only for
    customers still short; each round draws about twice the expected need
    (scaled by N / eligible), so the work per customer stays proportional to
    k, or to the catalogue size for customers who bought most of it.
    """
    sizes = positives.groupBy("customer_id").agg(F.count(F.lit(1)).alias("k"))
    return draw_unbought(sizes, articles, purchases, seed).select("customer_id", "article_id", F.lit(0).alias("label"))


def draw_unbought(sizes: DataFrame, articles: DataFrame, purchases: DataFrame, seed: int = SEED,
                  keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """The samples of ``negative_samples``, ``k`` articles for each row of ``sizes``.

    ``keys`` name its rows, ``customer_id`` first; each has draws of its own.
    """
    catalogue = dense_catalogue(articles).checkpoint(eager=True)
    n_articles = catalogue.count()
    # Most purchases are of customers without labels; they aren't sent on.
    bought = (possibly_in(purchases.select("customer_id", "article_id"), sizes, "customer_id")
              .join(catalogue, "article_id").select("customer_id", "idx")
              .groupBy("customer_id").agg(F.collect_set("idx").alias("bought")))
    none = F.array().cast("array<bigint>")
    eligible = F.lit(n_articles) - F.size("bought")
    state = (sizes.join(bought, "customer_id", "left").withColumn("bought", F.coalesce("bought", none))
             .select(*keys, "bought", eligible.alias("eligible"), F.least(F.col("k"), eligible).alias("need"),
                     F.lit(0).cast("long").alias("drawn"), none.alias("picked"))
             .where(F.col("need") > 0).checkpoint())
    missing = F.col("need") - F.size("picked")
    size = (F.ceil(F.lit(2.0) * missing * F.lit(float(n_articles)) / F.col("eligible")) + F.lit(8)).cast("long")
    draws = F.transform(F.sequence(F.col("drawn") + 1, F.col("drawn") + size),
                        lambda j: fast_index(seed, F.lit(n_articles), *[F.col(c) for c in keys], j).cast("long"))
    # What is left of the draws keeps their order and has no repeats.
    fresh = F.array_except(draws, F.concat("bought", "picked"))
    complete = state.where("false").select(*keys, "picked")
    # Nobody needs more articles than are eligible, so every customer gets there in the end.
    while not state.isEmpty():
        state = (state.select(*keys, "bought", "eligible", "need", (F.col("drawn") + size).alias("drawn"),
                              F.concat("picked", F.slice(fresh, F.lit(1), missing.cast("int"))).alias("picked")).checkpoint())
        complete = complete.unionByName(state.where(F.size("picked") == F.col("need")).select(*keys, "picked"))
        state = state.where(F.size("picked") < F.col("need"))
    return complete.select(*keys, F.explode("picked").alias("idx")).join(catalogue, "idx").select(*keys, "article_id")


def labelled_examples(positives: DataFrame, negatives: DataFrame) -> DataFrame:
    """Positives (by day, then article) then negatives (by article), numbered.

    Identical positive rows are counted per (customer, day, article) first;
    a running sum over those groups gives each group its first number and the
    group expands into its copies.  The per-customer ordering therefore sorts
    distinct (day, article) pairs, never raw repeated rows.
    """
    groups = positives.groupBy("customer_id", "pivot", "t_dat", "article_id").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy("customer_id").orderBy("t_dat", "article_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = groups.select("customer_id", "pivot", "article_id", "_c", F.sum("_c").over(running).alias("_end"))
    pos = numbered.select("customer_id", "pivot", "article_id", F.lit(1).alias("label"),
                          F.explode(F.sequence(F.col("_end") - F.col("_c") + 1, F.col("_end"))).alias("example_no"))
    k = groups.groupBy("customer_id", "pivot").agg(F.sum("_c").alias("_k"))
    neg_w = Window.partitionBy("customer_id").orderBy("article_id")
    neg = (negatives.join(k, "customer_id")
           .select("customer_id", "pivot", "article_id", "label",
                   (F.col("_k") + F.row_number().over(neg_w)).alias("example_no")))
    return pos.unionByName(neg).select("customer_id", "pivot", F.col("example_no").cast("int"),
                                       "article_id", F.col("label").cast("int"))


def customer_blocks(prepared: DataFrame, prepared_customers: DataFrame, vocab) -> DataFrame:
    """customer_features per registered customer: shares, counts, recent price and register fields.

    Customers without purchases have zeros for them.
    """
    known = prepared_customers.join(customer_profiles(prepared, vocab), "customer_id", "left")
    return known.select("customer_id", customer_values(vocab).alias("customer_features"))


def customer_values(vocab) -> Column:
    """customer_features of a row that has a customer's profile and register fields."""
    none = F.array_repeat(F.lit(0.0), len(vocab))

    def one(*names: str) -> Column:
        return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in names])

    return F.concat(F.coalesce("history", none), one("num_purchase"), F.coalesce("recent", none),
                    one("num_purchase_7d", "avg_price_7d", "Active"), F.array("age"), one(*[c for _, c in STATUS_INDICATORS]))


def article_blocks(prepared_articles: DataFrame, target_vocab) -> DataFrame:
    """article_features per article: one 0/1 entry per target name."""
    entries = []
    for _, pairs in distinct_names(target_vocab):
        hit = None
        for feature, level in pairs:
            cond = F.col(feature) == F.lit(level)
            hit = cond if hit is None else (hit | cond)
        entries.append(F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)))
    return prepared_articles.select("article_id", F.array(*entries).alias("article_features"))


def assemble_features(examples: DataFrame, customer_block: DataFrame, article_block: DataFrame) -> DataFrame:
    """Examples with both feature blocks; a ``split`` that they have already is kept.

    The customer's block is by far the longer one, so it comes last and isn't moved again.
    """
    return (examples.join(article_block, "article_id").join(customer_block, "customer_id")
            .select("customer_id", "example_no", "article_id", "pivot", F.col("label").cast("double").alias("label"),
                    "customer_features", "article_features", *(["split"] if "split" in examples.columns else [])))


def train_val_split(examples: DataFrame, seed: int = SEED, share: float = VALIDATION_SHARE,
                    exact: bool = False) -> DataFrame:
    """Assign each example to 'train' or 'validation' from a hash of its key.

    By default each example goes to validation independently with
    probability ``share``.  With ``exact=True`` the validation part is a
    simple random sample of exactly round(share * n) examples: examples are
    ranked by the same hash (a distributed ranking) and the lowest ranks go
    to validation.  Both depend only on the seed and the keys.
    """
    u = fast_uniform(seed, F.col("customer_id"), F.col("example_no"))
    keyed = examples.select("customer_id", "example_no", u.alias("_u"))
    if not exact:
        return keyed.select("customer_id", "example_no",
                            F.when(F.col("_u") < F.lit(share), F.lit("validation")).otherwise(F.lit("train")).alias("split"))
    n = keyed.count()
    quota = int(math.floor(share * n + 0.5))
    ranked = rank_rows(keyed, [F.asc("_u"), F.asc("customer_id"), F.asc("example_no")], "_r")
    return ranked.select("customer_id", "example_no",
                         F.when(F.col("_r") <= F.lit(quota), F.lit("validation")).otherwise(F.lit("train")).alias("split"))


def feature_width(vocab_size: int) -> int:
    return 2 * vocab_size + 9



# Reference SQL (DuckDB) for the deterministic stages.  The pivot draw uses
# the same md5-derived uniform numbers, so it is reproduced exactly.
def _sql_reference():
    from tillroll.functions.draws import md5_uniform_sql
    from tillroll.operators.cleaning import PREPARE_ARTICLES_SQL
    from tillroll.sources.validation import VALID_PURCHASES_SQL

    joined = f"(SELECT v.* FROM ({VALID_PURCHASES_SQL}) v JOIN articles a ON a.article_id = v.article_id)"
    pivot = f"""
WITH d AS (SELECT customer_id, t_dat, count(*) AS r FROM {joined} j WHERE t_dat < DATE '{CUTOFF}' GROUP BY 1, 2)
SELECT customer_id, CAST(sum(r) AS BIGINT) AS eligible_rows,
       arg_min(t_dat, -ln({md5_uniform_sql(SEED, 'customer_id', 't_dat')}) / r) AS pivot
FROM d GROUP BY 1
"""
    feats = ", ".join(f"pa.{f}" for f in CATALOGUE_FEATURES)
    prepared = f"""
SELECT v.t_dat, v.customer_id, v.article_id, v.price, CAST(v.sales_channel_id AS VARCHAR) AS sales_channel_id,
       {feats}, p.pivot
FROM ({VALID_PURCHASES_SQL}) v JOIN ({PREPARE_ARTICLES_SQL}) pa ON pa.article_id = v.article_id
JOIN ({pivot}) p ON p.customer_id = v.customer_id
"""
    windows = f"""
SELECT customer_id, article_id, t_dat, pivot, CAST(t_dat - pivot AS INTEGER) AS day_offset,
       t_dat - pivot <= 0 AS in_history, t_dat - pivot > -{HORIZON_DAYS} AND t_dat - pivot <= 0 AS in_recent,
       t_dat - pivot > 0 AND t_dat - pivot < {HORIZON_DAYS} AS in_label
FROM ({prepared})
"""
    long = " UNION ALL ".join(f"SELECT {i} AS o, '{f}' AS feature, {f} AS level FROM pr" for i, f in enumerate(FEATURES))
    vocab = f"""
WITH pr AS ({prepared}), l AS (SELECT DISTINCT o, feature, level FROM ({long}) WHERE level IS NOT NULL)
SELECT feature, level, regexp_replace(feature || '_' || level, '[^A-Za-z0-9_]', '', 'g') AS name,
       CAST(row_number() OVER (ORDER BY o, level) - 1 AS INTEGER) AS position
FROM l
"""
    tlong = " UNION ALL ".join(f"SELECT article_id, '{f}' AS feature, {f} AS level FROM pa" for f in TARGET_FEATURES)
    target = f"""
WITH pa AS ({PREPARE_ARTICLES_SQL})
SELECT article_id, feature, level, regexp_replace(feature || '_' || level || '_target', '[^A-Za-z0-9_]', '', 'g') AS name
FROM ({tlong}) WHERE level IS NOT NULL
"""

    def profile(window: str, suffix: str, count_name: str, price_name: str) -> str:
        hits = " UNION ALL ".join(
            f"SELECT customer_id, '{f}' AS feature, {f} AS level FROM pr WHERE {window}" for f in FEATURES)
        return f"""
WITH pr AS ({prepared}), v AS ({vocab}),
c AS (SELECT customer_id, pivot, count(*) FILTER (WHERE {window}) AS n, avg(price) FILTER (WHERE {window}) AS p
      FROM pr GROUP BY 1, 2),
h AS (SELECT customer_id, feature, level, count(*) AS k FROM ({hits}) GROUP BY 1, 2, 3)
SELECT c.customer_id, c.pivot, v.name || '{suffix}' AS name, coalesce(h.k, 0) / c.n AS value
FROM c CROSS JOIN v LEFT JOIN h ON h.customer_id = c.customer_id AND h.feature = v.feature AND h.level = v.level
UNION ALL SELECT customer_id, pivot, '{count_name}', CAST(n AS DOUBLE) FROM c
UNION ALL SELECT customer_id, pivot, '{price_name}', p FROM c
"""
    hist = profile("t_dat <= pivot", "", "num_purchase", "avg_price")
    recent = profile(f"t_dat <= pivot AND t_dat > pivot - {HORIZON_DAYS}", "_7d", "num_purchase_7d", "avg_price_7d")
    positives = f"""
SELECT customer_id, pivot, t_dat, article_id, 1 AS label FROM ({prepared})
WHERE t_dat > pivot AND t_dat < pivot + {HORIZON_DAYS}
"""
    # "pivot" is a keyword in DuckDB, so the column is always quoted.
    return tuple(re.sub(r'(?<![\w"])pivot(?![\w"])', '"pivot"', q)
                 for q in (pivot, prepared, windows, vocab, target, hist, recent, positives))


(SAMPLE_PIVOT_SQL, PREPARE_TRANSACTIONS_SQL, PIVOT_WINDOWS_SQL, FEATURE_VOCABULARY_SQL, TARGET_FEATURES_SQL,
 HISTORY_PROFILE_SQL, RECENT_PROFILE_SQL, POSITIVE_LABELS_SQL) = _sql_reference()

"""Global row numbering and running totals equal a plain window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import rank_rows, running_total


def test_distributed_numbering_and_totals_match_window(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"), F.col("id")).repartition(7)
    order = [F.desc("v"), F.asc("id")]
    window = Window.orderBy(*order)
    want = {r["id"]: (r["n"], r["s"]) for r in df.select("id", F.row_number().over(window).alias("n"),
                                                        F.sum("v").over(window).alias("s")).collect()}
    assert {r["id"]: r["rank"] for r in rank_rows(df, order).collect()} == {k: n for k, (n, _) in want.items()}
    assert {r["id"]: r["running"] for r in running_total(df, order, "v").collect()} == {k: s for k, (_, s) in want.items()}

"""Rows that a later join wouldn't need are left out, however many keys are wanted."""

from pyspark.sql import functions as F

from tillroll.operators.lookups import possibly_in


def test_a_million_wanted_keys_still_leave_most_others_out(spark):
    wanted = spark.range(1_000_000)
    left = possibly_in(spark.range(900_000, 1_100_000), wanted, "id").agg(
        F.count_if(F.col("id") < 1_000_000).alias("wanted"), F.count_if(F.col("id") >= 1_000_000).alias("others")).first()
    assert left["wanted"] == 100_000
    assert left["others"] < 5_000

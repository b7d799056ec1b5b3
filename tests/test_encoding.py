"""Column-name cleaning and one-hot encoding."""

from tillroll.operators.encoding import one_hot, sanitize_columns


def test_sanitize_deduplicates_ignoring_case(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["Active", "ACTIVE", "NO CARD", "a-b"])
    assert sanitize_columns(df).columns == ["Active", "ACTIVE_2", "NOCARD", "ab"]


def test_one_hot_nulls_and_unknown_levels(spark):
    df = spark.createDataFrame([("ACTIVE",), (None,), ("LEFT",)], "s string")
    got = one_hot(df, "s", ["ACTIVE", "NO CARD"], prefix="club_member_status").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 0), (0, 0), (0, 0)]
    assert one_hot(df, "s", ["ACTIVE"]).columns == ["s", "s_ACTIVE"]

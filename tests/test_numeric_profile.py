"""Tests for profiling numeric columns that are mostly null."""

from hearthlens.operators.profiling import numeric_profile
from hearthlens.workspace import create_small_df


def test_nulls_are_counted_but_filtered_before_grouping(spark, capsys):
    rows = [(None, 1.0, None), (None, None, None), (4, 2.0, None), (None, 6.0, None)]
    df = create_small_df(spark, rows, "a int, b double, c int")
    profile_df = numeric_profile(df, df.columns)
    assert profile_df.columns == [
        "variable",
        "n",
        "na_count",
        "na_percent",
        "min",
        "mean",
        "max",
    ]
    expected = [
        ("a", 4, 3, 75.0, 4.0, 4.0, 4.0),
        ("b", 4, 1, 25.0, 1.0, 3.0, 6.0),
        ("c", 4, 4, 100.0, *[None] * 3),
    ]
    assert sorted(profile_df.collect()) == expected
    assert numeric_profile(df.limit(0), df.columns).count() == 0
    profile_df.explain()
    assert "isnotnull(value" in capsys.readouterr().out

"""Tests for general-purpose DataFrame helpers."""

from riskweir.operators.frames import with_pushdown_barrier


def test_pushdown_barrier_handles_special_characters_in_column_names(spark):
    df = spark.sql("SELECT 1 AS costly, 2 AS `a.b`, 3 AS `c``d`, 4 AS `e f`")
    result_df = with_pushdown_barrier(df, "costly")
    assert result_df.columns == ["a.b", "c`d", "e f", "costly"]
    assert tuple(result_df.first()) == (2, 3, 4, 1)

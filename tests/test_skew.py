"""Hub-aware joins return exactly what a plain join returns."""

from __future__ import annotations

import pytest

from ccpivot.operators.skew import heavy_keys, skew_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_equals_plain_join(spark, how):
    # One key holds most rows; key 5 has no partner.
    big = spark.createDataFrame([(0, i) for i in range(300)] + [(k, k) for k in range(1, 6)], "k long, v long")
    small = spark.createDataFrame([(k, k * 10) for k in range(5)], "k long, w long")
    heavy = heavy_keys(big, ["k"], max_heavy=2, min_rows=50)
    assert [r.k for r in heavy.collect()] == [0]
    got = sorted(map(tuple, skew_join(big, small, ["k"], how, heavy).collect()), key=str)
    want = sorted(map(tuple, big.join(small, ["k"], how).collect()), key=str)
    assert got == want


def test_heavy_keys_are_bounded(spark):
    # Every key holds the same share: at most max_heavy of them can be heavy.
    df = spark.createDataFrame([(k,) for k in range(100) for _ in range(3)], "k long")
    assert heavy_keys(df, ["k"], max_heavy=10, min_rows=1).count() <= 10

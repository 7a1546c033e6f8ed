"""Joins with a batch's keys give the same rows whether the keys are broadcast or not."""

import pytest

from ledgerlake.operators.joins import anti_join_on_keys, rows_of_big_matching_small


@pytest.mark.parametrize("most_bytes", [0, 40, 1 << 20])
def test_keys_on_both_sides_of_the_size_bound(spark, most_bytes):
    big = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("c", 4), ("a", 5)], "k string, v int")
    small = spark.createDataFrame([("a",), ("a",), (None,), ("x" * 30,)], "k string")
    kept = anti_join_on_keys(big, small, ["k"], most_bytes)
    assert {r.v for r in kept.collect()} == {2, 3, 4}
    shared = rows_of_big_matching_small(big, small, ["k"], most_bytes)
    assert [r.k for r in shared.collect()] == ["a"]
    # The two distinct keys take 63 bytes.
    plan = shared._jdf.queryExecution().optimizedPlan().toString()
    assert ("strategy=broadcast" in plan) == (most_bytes >= 63)


def test_no_keys(spark):
    big = spark.createDataFrame([("a", 1)], "k string, v int")
    assert anti_join_on_keys(big, big.limit(0), ["k"], 10).count() == 1

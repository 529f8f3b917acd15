"""Tests that skew-aware operators match their standard equivalents and balance rows across tasks."""

import random
from itertools import accumulate

import pytest

from tests.comparison import assert_same_rows
from tests.rows import make_df
from tokenwharf.operators.running import RunningAggregate, with_running_aggregates
from tokenwharf.operators.skew import HotKeys, lookup
from tokenwharf.schemas import INT32, INT64, TEXT, build_schema


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 7 and a sixth have a null key."""
    return spark.range(6000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 997 END AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, without_broadcast, facts, how):
    rows = [
        {"key": key, "label": label}
        for key, label in [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (5000, "e")]
    ]
    dimension_df = make_df(spark, build_schema(key=INT32, label=TEXT), rows)
    assert_same_rows(
        lookup(facts, dimension_df, "key", how), facts.join(dimension_df, "key", how)
    )


def test_salting_distributes_duplicate_rows(spark, without_broadcast):
    duplicates_df = spark.range(6400, numPartitions=64).selectExpr("7 AS key")
    hot_keys = HotKeys.find(duplicates_df, ["key"])
    assert (
        max(
            row_count
            for *_, row_count in hot_keys.scatter(duplicates_df)
            .groupBy(hot_keys.join_keys)
            .count()
            .collect()
        )
        < 6400 / 8
    )


def test_salting_distributes_hot_keys_across_partitions(without_broadcast, facts):
    hot_keys = HotKeys.find(facts, ["key"])
    assert sorted(hot_keys.slices.values()) == [22, 43]
    partition_ids_df = (
        hot_keys.scatter(facts)
        .repartition(8, *hot_keys.join_keys)
        .selectExpr("spark_partition_id() AS task")
    )
    assert (
        max(
            row_count
            for _, row_count in partition_ids_df.groupBy("task").count().collect()
        )
        < 6000 / 5
    )


def test_uniform_keys_are_not_salted(without_broadcast, facts):
    assert HotKeys.find(facts, ["id"]).join_keys == ["id"]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_carry_across_chunks(spark, keys):
    rng = random.Random(3)
    rows = [
        {
            "key": rng.choice("ab") if keys else "a",
            "position": position,
            "value": rng.choice([None, *range(-5, 6)]),
        }
        for position in sorted(rng.sample(range(-200, 200), 150))
    ]
    result_df = with_running_aggregates(
        make_df(spark, build_schema(key=TEXT, position=INT64, value=INT64), rows),
        keys,
        "position",
        chunk_bits=3,
        highest=RunningAggregate("max", "value", "before"),
        total=RunningAggregate("sum", "value", "through"),
        lowest=RunningAggregate("min", "value", "after"),
    )
    expected = []
    for key in "ab":
        group_rows = [row for row in rows if row["key"] == key]
        group_values = [row["value"] for row in group_rows]
        for index, (row, total) in enumerate(
            zip(group_rows, accumulate(value or 0 for value in group_values))
        ):
            preceding = set(group_values[:index]) - {None}
            following = set(group_values[index + 1 :]) - {None}
            expected.append(
                (
                    *row.values(),
                    max(preceding, default=None),
                    total,
                    min(following, default=None),
                )
            )
    assert_same_rows(result_df, expected)

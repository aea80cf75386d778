"""Tests for per-key operators on skewed data, where one hot key has a third of the rows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    lit,
    nullif,
    row_number,
    sequence,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from pairday.operators import skew
from pairday.operators.baskets import distribute_stripes
from pairday.operators.components import connected_components
from pairday.operators.pairs import filter_qualifying_rows
from pairday.session import session_settings
from tests.compare import assert_rows_equal, collect_rows

NUM_ROWS = 30_000
NUM_PARTITIONS = 24


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    """Disable AQE and automatic broadcast joins, which would hide shuffle skew on small data."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
        skew.BROADCAST_ROWS_CONF: "100",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def rows(spark):
    row_id = col("id")
    return spark.range(NUM_ROWS).select(
        "id",
        when(row_id % 3 == 0, -1).otherwise(row_id % 5000).alias("key"),
        timestamp_seconds(row_id * 7919 % 20_000).alias("time"),
        (row_id % 7 == 0).alias("has_a"),
        (row_id % 11 < 5).alias("has_b"),
    )


def assert_partitions_balanced(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    assert max(sizes) < 2 * sum(sizes) / NUM_PARTITIONS


def test_qualifying_rows_match_running_window_without_skew(rows):
    running_window = Window.partitionBy("key").orderBy("time", "id")
    has_both = bool_or("has_a").over(running_window) & bool_or("has_b").over(
        running_window
    )

    result_df = filter_qualifying_rows(rows, ["key"], ["time", "id"])

    assert_rows_equal(
        result_df,
        collect_rows(rows.withColumn("both", has_both).filter("both").drop("both")),
    )
    assert_partitions_balanced(result_df)


@pytest.mark.parametrize("all_at_once", [False, True])
def test_running_aggregates_match_window_without_skew(rows, all_at_once):
    if all_at_once:
        rows = rows.withColumn("time", timestamp_seconds(lit(0)))
    running_window = Window.partitionBy("key").orderBy("time", "id")
    a_time = when(col("has_a"), col("time"))

    result_df = skew.with_running_aggregates(
        rows, ["key"], ["time", "id"], {"n": lit(1)}, {"a": a_time}
    )

    expected_df = rows.select(
        "id", row_number().over(running_window), F.max(a_time).over(running_window)
    )
    assert_rows_equal(result_df.select("id", "n", "a"), collect_rows(expected_df))
    assert_partitions_balanced(result_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_lookup_is_joined_without_broadcast_or_skew(spark, rows, how):
    lookup_df = spark.range(-1, 3000).select(
        col("id").alias("key"), (col("id") * 2).alias("v")
    )

    result_df = skew.lookup_join(rows, lookup_df, ["key"], ["id"], how)

    assert_rows_equal(result_df, collect_rows(rows.join(lookup_df, "key", how)))
    assert_partitions_balanced(result_df)


def test_lookup_is_broadcast_only_within_row_threshold(spark, rows, capsys):
    for num_rows, expect_broadcast in ((100, True), (101, False)):
        skew.lookup_join(
            rows, spark.range(num_rows).toDF("key"), ["key"], ["id"]
        ).explain()
        assert ("SortMergeJoin" not in capsys.readouterr().out) == expect_broadcast


def test_salting_replicates_lookup_rows_only_for_hot_keys(spark, rows):
    _, salted_lookup_df = skew.salt_join_inputs(
        rows, spark.range(-1, 5000).toDF("key"), ["key"], ["id"]
    )

    num_salt_buckets = NUM_ROWS // 3 // skew.ROWS_PER_SALT_BUCKET
    assert_rows_equal(
        salted_lookup_df.groupBy("key").count(),
        [(-1, num_salt_buckets), *((key, 1) for key in range(5000))],
    )


@pytest.mark.parametrize("busy_keys", [1, 100])
def test_group_aggregates_match_window_for_any_hot_key_count(
    rows, monkeypatch, busy_keys
):
    monkeypatch.setattr(skew, "BUSY_KEYS", busy_keys)
    rows = rows.withColumn("key", nullif(col("key") % 90, lit(3)))

    result_df = skew.with_group_aggregates(
        rows, ["key"], {"last": F.max("id")}, ["id"], col("key") != 4
    )

    expected_df = rows.withColumn("last", F.max("id").over(Window.partitionBy("key")))
    assert_rows_equal(result_df, collect_rows(expected_df.filter("key != 4")))


def test_group_aggregates_are_computed_once(rows, capsys):
    skew.with_group_aggregates(rows, ["key"], {"last": F.max("id")}, ["id"]).explain()
    assert capsys.readouterr().out.count("partial_max") == 1


def test_large_basket_pairs_are_balanced_across_partitions(spark):
    num_skus = 3000
    basket_df = spark.range(1).select(
        "id", sequence(lit(1), lit(num_skus)).alias("skus")
    )

    pairs_df = distribute_stripes(basket_df, "id").select(
        "sku", explode("skus").alias("other")
    )

    assert (
        pairs_df.filter("sku < other").count()
        == pairs_df.count()
        == num_skus * (num_skus - 1) // 2
    )
    assert_partitions_balanced(pairs_df)


def test_connected_components_merges_long_chains_and_large_stars_across_partitions(
    spark,
):
    nodes = [f"n{i}" for i in range(1500)]
    random.Random(0).shuffle(nodes)
    chain = nodes[:800]
    star = nodes[800:1498]
    pair = nodes[1498:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        pair,
        pair[::-1],
    ]
    edges_df = spark.createDataFrame(edges, "node string, parent string").repartition(
        NUM_PARTITIONS
    )

    expected = [
        (n, min(component))
        for component in (chain, star, pair)
        for n in component
        if n != min(component)
    ]
    assert_rows_equal(connected_components(edges_df), expected)

"""Large tables are dealt out to tasks of bounded size, and joined without broadcasting what grows with them (all values made up for the tests)."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from leaguelens import jobs
from leaguelens.operators import fold, spread


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def partitions(df):
    """Partitions of every shuffle by ``k``, the last one first."""
    return [int(n) for n in re.findall(r"hashpartitioning\(k#.*?, (\d+)\)", plan(df))]


def test_partitions_grow_with_the_rows(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 100)
    assert spread(df, ["k"], rows_per_task=500).rdd.getNumPartitions() == 8
    dealt = spread(df, ["k"], rows_per_task=20)
    assert dealt.rdd.getNumPartitions() == 50
    assert dealt.select("k", F.spark_partition_id().alias("part")).distinct().count() == 100


def test_no_task_sorts_what_it_sends_to_very_many_partitions(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 500)
    dealt = spread(df, ["k"], rows_per_task=4)
    assert partitions(dealt) == [250, 200] and dealt.count() == 1000
    assert dealt.select("k", F.spark_partition_id().alias("part")).distinct().count() == 500


@pytest.mark.parametrize("most, want", [(4, [200]), (0.5, [2000, 200, 2000, 200])])
def test_grouping_sends_to_few_partitions_at_a_time(spark, most, want):
    df = spark.range(1000).withColumn("k", F.col("id") % 500)
    assert partitions(fold(df, ["k"], "n", F.count(F.lit(1)), F.sum, rows_per_task=most)) == want


@pytest.mark.parametrize("often", [0, 400])
def test_folding_matches_plain_counts(spark, often):
    rows = [(None, "x")] * often + [(f"k{i % 150}", None if i % 3 else "y") for i in range(300)]
    df = spark.createDataFrame(rows, "a string, b string").repartition(5)
    want = sorted(map(tuple, df.groupBy("a", "b").count().collect()), key=str)
    for most in (10_000, 50):
        got = fold(df, ["a", "b"], "n", F.count(F.lit(1)), F.sum, rows_per_task=most)
        assert sorted(map(tuple, got.collect()), key=str) == want


def test_only_dimensions_are_broadcast(spark, sf_small):
    # the weights; for single stats the categories too, but neither roster positions nor player names
    assert plan(jobs.optimal_lineup(spark, sf_small)).count("BroadcastExchange") == 1
    assert plan(jobs.player_stats_points(spark, sf_small)).count("BroadcastExchange") == 2


def test_stats_are_shuffled_once_for_season_points(spark, sf_small):
    stats = [line for line in plan(jobs.player_season_points(spark, sf_small)).splitlines() if "hashpartitioning(league_key" in line and "player_key" in line]
    assert len(stats) == 1


def test_free_agents_read_the_stats_once(spark, sf_small):
    scans = [line for line in plan(jobs.free_agents(spark, sf_small)).splitlines() if "FileScan" in line and "stat_value" in line]
    assert len(scans) == 1

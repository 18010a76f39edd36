"""Tests for skew handling and ranking. Hot keys may change partitioning but must not change results."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, floor, spark_partition_id

from tests.settings import changed_settings, physical_plan, capture_write_plans
from wardsight.operators import ranking, skew
from wardsight.operators.frames import create_local_df
from wardsight.plans import topic_features


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one key, many null keys, and more hot keys than the limit."""
    keys = [0] * 200 + [None] * 60 + list(range(1, 9)) * 25 + list(range(100, 240))
    return create_local_df(spark, enumerate(keys), "id bigint, key bigint").repartition(
        5
    )


@pytest.fixture
def lookup(spark):
    return create_local_df(
        spark,
        [(0, "a"), (0, "b"), (None, "c"), (1, "d"), (8, "e"), (100, "f")],
        "key bigint, v string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(skewed, lookup, as_if_large, how):
    joined_df = skew.lookup_join(skewed, lookup, "key", how)
    assert physical_plan(joined_df).count("RoundRobinPartitioning") == 1
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(lookup, "key", how).collect()
    )


def test_lookup_join_spreads_hot_keys_across_partitions(skewed, lookup, as_if_large):
    partition_ids_df = skew.lookup_join(
        skewed.drop("id"), lookup, "key", "left"
    ).select("key", spark_partition_id())
    partitions_per_key = Counter(key for key, _ in set(partition_ids_df.collect()))
    assert (
        partitions_per_key[0] > 1
        and partitions_per_key[None] > 1
        and partitions_per_key[100] == 1
    )


@pytest.mark.parametrize(
    "job", [topic_features.admission_topic_mean, topic_features.combined_examples]
)
def test_text_column_is_scanned_once_without_broadcasts(
    spark, awkward, as_if_large, monkeypatch, job
):
    plans = capture_write_plans(monkeypatch)
    original_hot_keys = skew.hot_keys

    def hot_keys_spy(df, keys, *aggregates):
        plans.append(physical_plan(df.select(*keys)))
        return original_hot_keys(df, keys, *aggregates)

    monkeypatch.setattr(skew, "hot_keys", hot_keys_spy)
    final_plan = physical_plan(job(spark, awkward))
    assert "".join([*plans, final_plan]).count("text:string") == 1


def test_lookup_is_broadcast_based_on_measured_size(spark, skewed, lookup, monkeypatch):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "BroadcastHashJoin" in physical_plan(
            skew.lookup_join(skewed, lookup, "key")
        )
        monkeypatch.setattr(
            skew, "BROADCAST_BYTES", skew.measure_size_bytes(lookup) - 1
        )
        assert "Broadcast" not in physical_plan(skew.lookup_join(skewed, lookup, "key"))


def test_apply_per_group_spreads_hot_groups_and_colocates_others(skewed, as_if_large):
    partition_ids_df = skew.apply_per_group(
        skewed, "key", "size", lambda df: df.withColumn("task", spark_partition_id())
    )
    rows = partition_ids_df.collect()
    assert {row.key: row.size for row in rows} == Counter(
        row.key for row in skewed.dropna().collect()
    )
    partitions_per_key = Counter(
        key for key, _ in {(row.key, row.task) for row in rows}
    )
    assert partitions_per_key[0] > 1
    assert partitions_per_key[8] == 1


def test_partition_size_stays_bounded_as_group_count_grows(spark, monkeypatch):
    monkeypatch.setattr(skew, "GATHERED_BYTES", 20_000)

    def max_partition_size(n_rows):
        df = spark.range(n_rows).selectExpr("id DIV 4 AS key")
        partition_ids_df = skew.apply_per_group(
            df,
            "key",
            "size",
            lambda sized_df: sized_df.withColumn("task", spark_partition_id()),
        )
        sizes = dict(
            partition_ids_df.filter("size = 4").groupBy("task").count().collect()
        ).values()
        assert sum(sizes) == n_rows
        return max(sizes)

    n_rows = 4_000 * spark.sparkContext.defaultParallelism
    assert max_partition_size(5 * n_rows) < 1.5 * max_partition_size(n_rows)


def test_earliest_rows_keep_ties_and_skip_nulls(spark):
    df = create_local_df(
        spark,
        [(1, 5), (1, 5), (1, 6), (1, None), (2, None), (None, 1)],
        "key int, moment int",
    )
    assert ranking.get_earliest_rows(df, "key", col("moment")).collect() == [
        (1, 5),
        (1, 5),
    ]


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group_handles_small_and_large_limits(spark, limit):
    df = spark.range(3000).withColumn("key", (col("id") < 2).cast("int"))
    top_df = ranking.top_n_per_group(df, "key", [desc("id")], limit, "rank")
    expected = [(3000 - rank, 0, rank) for rank in range(1, limit + 1)] + [
        (1, 1, 1),
        (0, 1, 2),
    ]
    assert sorted(top_df.collect()) == sorted(expected)


def test_global_running_sums_accumulate_across_range_partitions(spark, as_if_large):
    running_sums_df, grand_totals = ranking.add_global_running_sums(
        spark.range(500), desc("id"), {"total": "id"}
    )
    assert "SinglePartition" not in physical_plan(running_sums_df)
    assert dict(running_sums_df.collect()) == {
        n: sum(range(n, 500)) for n in range(500)
    }
    assert grand_totals == {"total": sum(range(500))}


def test_running_sums_by_key_accumulate_across_spans(spark):
    df = spark.range(100).selectExpr("id", "id % 3 AS key", "id AS total")
    running_sums_df = ranking.running_sums_by_key(
        df, ["key"], "id", floor(col("id") / 10), ["total"]
    )
    assert sorted(running_sums_df.collect()) == [
        (n, n % 3, sum(range(n % 3, n + 1, 3))) for n in range(100)
    ]


def test_row_numbers_support_multi_column_order_without_extra_shuffle(
    spark, as_if_large
):
    df = spark.range(50, numPartitions=3).withColumn("n", col("id") % 4)
    numbered_df = ranking.add_row_numbers(df, [desc("n"), "id"], "number", start=7)
    assert "Exchange" not in physical_plan(numbered_df)
    expected = enumerate(
        sorted(range(50), key=lambda value: (-(value % 4), value)), start=7
    )
    assert sorted((row["number"], row["id"]) for row in numbered_df.collect()) == list(
        expected
    )

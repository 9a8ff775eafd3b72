"""Compare running aggregates, row numbers and salted joins with their native Spark equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, spark_partition_id

from gatehouse.operators import ordered
from gatehouse.operators.labels import LabelLookup, count_labels
from gatehouse.operators.latest import latest_per_key
from gatehouse.operators.skew import HotKeys, salted_join
from gatehouse.schemas import LONG, STRING, build_schema
from gatehouse.scratch import materialize
from tests.comparing import assert_same_rows, collect_column, rows_of
from tests.made_up import frame


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame dominated by one hot key, with nulls in every column except ``id``."""
    choice = random.Random(11).choice
    rows = [
        {
            "id": row_id,
            "key": choice(["hot"] * 12 + [None, None, "a", "b", "y", "z"]),
            "time": choice([None, 1, 1, 1, 2, 3]),
            "tag": choice([None, "", "x"]),
            "amount": choice([None, *range(-50, 50)]),
        }
        for row_id in range(600)
    ]
    return frame(
        spark,
        rows,
        build_schema(id=LONG, key=STRING, time=LONG, tag=STRING, amount=LONG),
    )


@pytest.mark.parametrize("keys", [["key"], ["key", "tag"], []])
def test_running_aggregates_match_window_functions(skewed, keys):
    amount = col("amount")
    order_cols = ["time", "id"]
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    pairs = {
        "n": (ordered.count_before(), count("*").over(preceding)),
        "total": (
            ordered.sum_before(amount),
            coalesce(F.sum(amount).over(preceding), lit(0)),
        ),
        "rest": (
            ordered.sum_after(amount),
            coalesce(F.sum(amount).over(following), lit(0)),
        ),
        "peak": (ordered.max_before(amount), F.max(amount).over(preceding)),
        "floor": (ordered.min_after(amount), F.min(amount).over(following)),
    }
    if "tag" not in keys:
        tag_window = preceding.partitionBy(*keys, "tag")
        pairs["n_alike"] = (ordered.count_before("tag"), count("*").over(tag_window))
        pairs["least_alike"] = (
            ordered.min_before(amount, "tag"),
            F.min(amount).over(tag_window),
        )
    actual_df = ordered.with_running(
        skewed, keys, order_cols, **{name: pair[0] for name, pair in pairs.items()}
    )
    expected_df = skewed.withColumns({name: pair[1] for name, pair in pairs.items()})
    assert_same_rows(rows_of(actual_df), rows_of(expected_df))


@pytest.mark.parametrize("n_rows", [0, 1, 2])
def test_running_count_handles_group_too_small_to_split(spark, n_rows):
    counts_df = ordered.with_running(
        spark.range(n_rows), [], ["id"], n=ordered.count_before()
    )
    assert collect_column(counts_df.orderBy("id"), "n") == list(range(n_rows))


def test_hot_groups_are_scanned_twice_regardless_of_subgroup_columns(skewed, capsys):
    aggregates = {
        f"n_{name}": ordered.count_before(name) for name in (None, "tag", "amount")
    }
    ordered.with_running(
        materialize(skewed), ["key"], ["time", "id"], **aggregates
    ).explain()
    assert capsys.readouterr().out.count("FileScan") == 2


def test_hot_group_is_split_into_enough_blocks_for_large_cluster(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    df = session.range(300_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    groups = ordered.OrderedGroups.of(df, ["key"], ["id"])
    block_cols = set(groups.blocks.columns) - {"id"}
    assert (
        groups.blocks.groupBy(*block_cols).count().agg(F.max("count")).first()[0] < 100
    )
    counts_df = groups.with_running(n=ordered.count_before()).rows
    assert counts_df.where("n = if(key = -1, id DIV 3, 0)").count() == 300_000


def test_hot_group_is_distributed_across_tasks(skewed):
    counts_df = ordered.with_running(
        skewed, ["key"], ["time", "id"], n=ordered.count_before()
    )
    per_task_df = counts_df.groupBy(spark_partition_id()).agg(
        count("n").alias("n_rows"), F.max("n")
    )
    assert max(collect_column(per_task_df, "n_rows")) < 0.4 * skewed.count()


@pytest.mark.parametrize("n_rows", [3_000, 10_000, 40_000])
def test_rows_sorted_per_task_stay_bounded_as_input_grows(spark, monkeypatch, n_rows):
    monkeypatch.setattr("gatehouse.operators.skew.ROWS_PER_TASK", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    df = session.range(n_rows).selectExpr(
        "if(id % 10 = 0, -1, id) AS key", "id % 20 tag", "id"
    )
    aggregates = {"n": ordered.count_before(), "n_alike": ordered.count_before("tag")}
    counts_df = ordered.with_running(df, ["key"], ["id"], **aggregates)
    correct_df = counts_df.where(
        "n = if(key = -1, id DIV 10, 0) AND n_alike = if(key = -1, id DIV 20, 0)"
    )
    rows_per_task = collect_column(
        correct_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(rows_per_task) == n_rows
    assert max(rows_per_task) < 2000


def test_row_numbers_are_consecutive_and_follow_input_order(skewed):
    numbered_df = ordered.with_row_number(
        skewed.orderBy(desc("id")), "number", start=10
    )
    assert all(row["number"] == 609 - row["id"] for row in rows_of(numbered_df))


def test_row_numbers_are_consecutive_across_empty_partitions(spark):
    df = spark.range(0, 100, numPartitions=10).where("id BETWEEN 25 AND 34 OR id = 70")
    assert collect_column(ordered.with_row_number(df, "n").orderBy("id"), "n") == list(
        range(11)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    rows = [
        {"key": key, "value": n}
        for n, key in enumerate(["hot", "hot", "a", None, "other"])
    ]
    right_df = frame(spark, rows, build_schema(key=STRING, value=LONG))
    salted_df = salted_join(skewed, right_df, ["key"], ["id"], how)
    assert_same_rows(rows_of(salted_df), rows_of(skewed.join(right_df, "key", how)))


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    right_df = skewed.select("key").distinct().hint("merge")
    joined_df = salted_join(skewed, right_df, ["key"], ["id"]).withColumn(
        "task", spark_partition_id()
    )
    assert len({row["task"] for row in rows_of(joined_df) if row["key"] == "hot"}) > 2


def test_salted_join_rejects_join_type_that_would_duplicate_replicated_rows(skewed):
    with pytest.raises(ValueError, match="full"):
        HotKeys.find(skewed, "key").join(skewed, skewed, ["id"], "full")


def test_label_lookup_returns_same_rows_above_broadcast_threshold(skewed):
    features = {
        "first": col("key"),
        "second": col("tag"),
        "third": lit(None).cast("string"),
    }
    label_counts_df = count_labels(skewed.where("key != 'z'"), features)
    broadcast_lookup, shuffle_lookup = (
        LabelLookup(label_counts_df, "n_rows", limit) for limit in (2**20, 0)
    )
    assert [broadcast_lookup.n_labels(name) for name in features] == [4, 2, 0]
    joined_dfs = (
        lookup.attach(skewed, features, ["id"])
        for lookup in (broadcast_lookup, shuffle_lookup)
    )
    assert_same_rows(*map(rows_of, joined_dfs))


def test_latest_per_key_returns_entire_row_regardless_of_partitioning(skewed):
    expected = list({row["key"]: row for row in rows_of(skewed.orderBy("id"))}.values())
    for df in (skewed, skewed.repartition(7), skewed.union(skewed)):
        assert_same_rows(rows_of(latest_per_key(df, ["key"], ["id"])), expected)

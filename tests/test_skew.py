"""Tests that the skew helpers match plain Python results on both the regular and skewed code paths."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc, spark_partition_id

from quietdesk.operators.components import connected_components
from quietdesk.operators.skew import SkewAwareGroups, attach, rank, top_per_group
from quietdesk.schemas import LONG, STRING, schema
from tests.support import (
    create_dataframe,
    get_physical_plan,
    temporary_settings,
    collect_sorted_tuples,
)

VALUES_BY_KEY = {
    "hot": list(range(0, 300, 3)),
    "warm": list(range(7, 20)),
    "small": [5, 8],
    "single": [1],
}


@pytest.fixture
def rows(spark):
    records = [
        {"key": key, "value": value}
        for key, values in VALUES_BY_KEY.items()
        for value in values
    ]
    return create_dataframe(
        spark,
        random.Random(0).sample(records, len(records)),
        schema(key=STRING, value=LONG),
    )


def compute_expected_rows(reference_fn):
    return sorted(
        (key, *pair)
        for key, values in VALUES_BY_KEY.items()
        for pair in zip(values, reference_fn(values))
    )


def test_row_numbers_running_totals_and_lag(rows, either_route):
    groups = SkewAwareGroups.of(rows, ["key"])
    assert collect_sorted_tuples(
        groups.numbered([desc("value")], "n")
    ) == compute_expected_rows(lambda values: range(len(values), 0, -1))
    assert collect_sorted_tuples(
        groups.running_totals(["value"], total=col("value"))
    ) == compute_expected_rows(accumulate)
    assert collect_sorted_tuples(
        groups.with_previous(["value"], "previous")
    ) == compute_expected_rows(lambda values: [None, *values])


def test_skewed_group_is_split_across_partitions_and_paginated(rows, hot_groups):
    groups = SkewAwareGroups.of(rows, ["key"])
    partition_ids_df = (
        groups.numbered(["value"], "n")
        .filter("key = 'hot'")
        .select(spark_partition_id())
    )
    assert len(set(partition_ids_df.collect())) > 3
    pages = groups.paginate(["value"], "values")
    assert pages.union().agg(F.max(array_size("values"))).first()[0] == 5
    assert dict(collect_sorted_tuples(pages.join_pages("values"))) == VALUES_BY_KEY


def test_top_n_with_limit_above_single_task_threshold(spark, rows, hot_groups):
    assert collect_sorted_tuples(rank(rows, [desc("value")], 7), "rank", "value") == [
        (n, 300 - 3 * n) for n in range(1, 8)
    ]
    with temporary_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}
    ):
        assert collect_sorted_tuples(
            top_per_group(rows, ["key"], ["value"], 3, "n")
        ) == compute_expected_rows(lambda values: [1, 2, 3])


def test_attaching_aggregate_allows_aqe_skew_join(spark):
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS load"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    with temporary_settings(spark, skew_join_settings):
        joined_df = attach(skewed_df, skewed_df.groupBy("key").count(), ["key"]).agg(
            F.max("count"), F.max("load")
        )
        assert joined_df.collect()[0][0] == 100_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_components_follow_long_chains_and_stay_within_accounts(spark, either_route):
    nodes = [f"n{index:03}" for index in range(60)]
    chain = random.Random(0).sample(nodes[:40], 40)
    edges = [("a", *endpoints) for endpoints in zip(chain, chain[1:])]
    edges += [("a", nodes[59], leaf) for leaf in nodes[40:]] * 2
    edges += [("b", nodes[50], nodes[3])]
    edge_schema = schema(account=STRING, node=STRING, other=STRING)
    components_df = connected_components(
        create_dataframe(
            spark, (dict(zip(edge_schema.names, edge)) for edge in edges), edge_schema
        )
    )
    assert collect_sorted_tuples(components_df) == [
        *(("a", node, nodes[0]) for node in nodes[1:40]),
        *(("a", node, nodes[40]) for node in nodes[41:]),
        ("b", nodes[50], nodes[3]),
    ]

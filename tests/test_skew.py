"""Test that scans and joins stay correct under skew and distribute hot keys across partitions."""

import random
from functools import reduce
from operator import or_

from kerbline.operators.frames import first_per_key
from kerbline.operators.ordered import (
    bit_or_before,
    max_before,
    last_non_null_before,
    scan,
    total,
)
from kerbline.operators.skew import skew_safe_join, tiled_join
from kerbline.session import ROWS_PER_TASK
from tests.comparison import assert_same_rows

NO_COALESCE_CONFIG = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def largest_partition_share(df) -> float:
    partition_ids = df.selectExpr("spark_partition_id() AS task", "*").toPandas()[
        "task"
    ]
    return partition_ids.value_counts(normalize=True).max()


def test_running_aggregates_match_python_reference(spark, either_size):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{n % 9}"]),
            n,
            rng.choice([None] * 9 + [n % 40]),
        )
        for n in range(400)
    ]
    expected = []
    for key, n, value in rows:
        preceding = [row[2] for row in rows[:n] if row[0] == key]
        non_null = [x for x in preceding if x is not None]
        row_number = len(preceding) + 1
        aggregates = (
            (max(non_null), non_null[-1], reduce(or_, non_null))
            if non_null
            else (None, None, None)
        )
        expected.append(
            (key, n, value, row_number, row_number * (row_number + 1) // 2, *aggregates)
        )

    result_df = scan(
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "key string, n long, value long"
        ),
        ["key"],
        ["n"],
        place=total(),
        places=total("place"),
        peak=max_before("value"),
        last=last_non_null_before("value"),
        bits=bit_or_before("value"),
    )
    assert_same_rows(result_df.collect(), expected)


def test_scan_distributes_large_group_across_partitions(spark, configure):
    configure({**NO_COALESCE_CONFIG, ROWS_PER_TASK: 1000})
    numbered_df = scan(
        spark.range(20_000).selectExpr("id", "1 AS key"), ["key"], ["id"], n=total()
    )
    assert numbered_df.where("n != id + 1").isEmpty()
    assert largest_partition_share(numbered_df) < 0.3


def test_first_per_key_limits_groups_before_shuffle(spark, capsys):
    first_per_key(
        spark.range(9).selectExpr("id", "id % 2 AS key"), ["key"], "id DESC"
    ).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_skew_safe_join_splits_hot_key_with_aggregated_lookup(spark, configure):
    configure(
        {
            **NO_COALESCE_CONFIG,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 12).selectExpr(
        "xxhash64(id) AS id", "IF(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = (
        spark.range(90_000).selectExpr("id % 90000 AS key").groupBy("key").count()
    )
    assert largest_partition_share(skewed_df.join(lookup_df, "key")) > 0.5
    assert largest_partition_share(skew_safe_join(skewed_df, lookup_df, ["key"])) < 0.15


def test_tiled_join_returns_each_pair_once_and_distributes_hot_key(spark, configure):
    configure({**NO_COALESCE_CONFIG, ROWS_PER_TASK: 25})
    left_df = spark.range(300).selectExpr("id AS a", "IF(id < 200, 0, id % 7) AS key")
    right_df = spark.range(250).selectExpr("id AS b", "IF(id < 150, 0, id % 9) AS key")
    joined_df = tiled_join(left_df, right_df, ["key"])
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )
    assert largest_partition_share(joined_df) < 0.25


def test_skew_safe_join_matches_keys_of_different_types(spark):
    df = spark.sql("SELECT 1 AS key")
    lookup_df = spark.sql("SELECT 1L AS key, 'found' AS detail")
    assert skew_safe_join(df, lookup_df, ["key"]).collect() == [(1, "found")]

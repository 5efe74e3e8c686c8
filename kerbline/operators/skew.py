"""Joins that stay parallel when the join keys are skewed."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame

from kerbline.operators.frames import summarise
from kerbline.scratch import stage
from kerbline.session import rows_per_task, shuffle_partitions


def has_large_group(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> bool:
    """Return whether any key has more than `limit` rows (default: the per-task row limit)."""
    limit = rows_per_task(df.sparkSession) if limit is None else limit
    return not df.groupBy(*keys).count().filter(f"count > {limit}").isEmpty()


def skew_safe_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame that may have hot keys to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides were shuffled
    specifically for that join and no downstream step relies on its partitioning. Adding a hash of
    the keys as an extra join key guarantees both. Spark still broadcasts `lookup_df` if it is
    small enough.
    """

    def with_key_hash(df: DataFrame, other_df: DataFrame) -> DataFrame:
        # Equal values of different types hash differently, so both sides hash the wider type.
        other_types = (other_df.schema[key].dataType.simpleString() for key in keys)
        widened_keys = (
            f"coalesce({key}, CAST(NULL AS {data_type}))"
            for key, data_type in zip(keys, other_types)
        )
        return df.selectExpr("*", f"xxhash64({', '.join(widened_keys)}) AS _spread")

    left_df = with_key_hash(skewed_df, lookup_df)
    right_df = with_key_hash(lookup_df, skewed_df)
    return left_df.join(right_df, [*keys, "_spread"], how).drop("_spread")


def get_tiling_threshold(df: DataFrame) -> int:
    """Return the maximum rows per key on each side that a single task should cross join."""
    return isqrt(rows_per_task(df.sparkSession))


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key, such as dense grid cells.

    A many-to-many hot key is expensive long before it is large in bytes, so AQE misses the skew.
    Each side of a hot key is salted into buckets, and each pair of buckets is joined as a separate
    tile. Every matching pair of rows is still returned exactly once.

    Neither side is ever broadcast: both have usually been exploded, which size estimates ignore.
    """
    bucket_size = 4 * get_tiling_threshold(left_df)
    all_keys_df = left_df.selectExpr(*keys, "true AS _left").union(
        right_df.selectExpr(*keys, "false")
    )
    hot_keys_df = summarise(
        all_keys_df,
        keys,
        _left_parts=f"ceil(count_if(_left) / {bucket_size})",
        _right_parts=f"ceil(count_if(NOT _left) / {bucket_size})",
    ).filter("greatest(_left_parts, _right_parts) > 1")
    if hot_keys_df.isEmpty():
        return left_df.join(right_df.hint("merge"), list(keys))
    hot_keys_df = stage(hot_keys_df).rows

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = f"xxhash64({', '.join(df.columns)})"
        return skew_safe_join(df, hot_keys_df, keys, "left").selectExpr(
            *df.columns,
            f"pmod({salt}, greatest({side}_parts, 1)) AS {side}_part",
            f"explode(sequence(0L, greatest({other_side}_parts, 1) - 1)) AS {other_side}_part",
        )

    tile_cols = ["_left_part", "_right_part"]
    # Use an explicit partition count, or AQE would coalesce the tiles as they are small in bytes.
    num_partitions = shuffle_partitions(left_df.sparkSession)
    left_tiles_df = salt_and_replicate(left_df, "_left", "_right").repartition(
        num_partitions, *keys, *tile_cols
    )
    right_tiles_df = salt_and_replicate(right_df, "_right", "_left").repartition(
        num_partitions, *keys, *tile_cols
    )
    return left_tiles_df.join(right_tiles_df.hint("merge"), [*keys, *tile_cols]).drop(
        *tile_cols
    )

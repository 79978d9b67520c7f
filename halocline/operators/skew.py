"""Skew-resistant joins for data in which one key holds a large share of the rows.

Adaptive query execution splits a skewed partition only when both sides come directly from a shuffle,
and detects skew by size in bytes. These helpers cover the other cases: a side that was just grouped by
the join key, and many-to-many joins whose cost depends on the number of pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from halocline.functions.sql import aliased_columns
from halocline.operators.columns import union_by_name
from halocline.runtime import materialize, get_parallelism, will_broadcast

TILE_COLUMNS = ["__left_tile", "__right_tile"]

# Only the hottest keys are split. Any other key accounts for less than 1 / MAX_SPLIT_KEYS of the work.
MAX_SPLIT_KEYS = 100_000
MIN_ROWS_PER_SALT = 1000
MIN_TILE_ROWS = 256
TILES_PER_TASK = 2
PAIRS_PER_PARTITION = 5_000_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: list[str],
    row_id_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with a modest number of rows per key.

    Unless the lookup is small enough to broadcast, each hot key is salted with a hash of ``row_id_expr``
    to spread its rows over several tasks, and its lookup rows are replicated for every salt.
    ``how`` is "inner", "left", "left_semi" or "left_anti".
    """
    if will_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    counts_df = (
        df.groupBy(key)
        .agg(*aliased_columns(__rows="count(*)"))
        .filter(f"__rows > {MIN_ROWS_PER_SALT}")
    )
    num_salts_expr = f"least(ceil(__rows / {MIN_ROWS_PER_SALT}), {4 * get_parallelism(df.sparkSession)}) AS __salts"
    hot_keys_df = broadcast(
        counts_df.orderBy(desc("__rows"), *key)
        .limit(MAX_SPLIT_KEYS)
        .selectExpr(*key, num_salts_expr)
    )
    salted_df = df.join(hot_keys_df, key, "left").selectExpr(
        "* EXCEPT (__salts)", _hash_bucket_expr("__salt", row_id_expr)
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").selectExpr(
        "* EXCEPT (__salts)", _explode_buckets_expr("__salt")
    )
    return salted_df.join(replicated_df, [*key, "__salt"], how).drop("__salt")


def tile_skewed_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    key: list[str],
    left_id_expr: str,
    right_id_expr: str,
    max_rows: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split each hot key's pairs into a grid of tiles, and partition both sides by ``key`` and `TILE_COLUMNS`.

    Each row is hashed by its id expression on one axis of the grid and replicated along the other, so every
    left-right pair of a key falls in exactly one tile. To limit replication, tiles are as large as a
    balanced load allows, up to about ``max_rows`` rows per side.
    If few keys occur on both sides, the rows of all other keys are dropped before the shuffle.
    """
    parallelism = get_parallelism(left_df.sparkSession)
    keys_df = union_by_name(
        [
            right_df.selectExpr(*key, "false AS is_left"),
            left_df.selectExpr(*key, "true AS is_left"),
        ]
    )
    counts_df = keys_df.groupBy(key).agg(
        *aliased_columns(
            left_rows="count_if(is_left)", right_rows="count_if(NOT is_left)"
        )
    )
    pair_counts_df = counts_df.selectExpr(
        "*", "double(left_rows) * right_rows AS pairs"
    ).filter("pairs > 0")
    sorted_keys_df = pair_counts_df.orderBy(desc("pairs"), *key)
    tile_size_expr = f"greatest(sqrt(sum(pairs) OVER () / {TILES_PER_TASK * parallelism}), {MIN_TILE_ROWS})"
    grids_df = materialize(
        sorted_keys_df.limit(MAX_SPLIT_KEYS)
        .selectExpr("*", f"least(ceil({tile_size_expr}), {max_rows or 'NULL'}) AS side")
        .selectExpr(
            "*",
            "ceil(left_rows / side) AS __left_tiles",
            "ceil(right_rows / side) AS __right_tiles",
        )
    )
    key_count, pair_count = grids_df.selectExpr(
        "count(*)", "coalesce(sum(pairs), 0)"
    ).first()
    how = "inner" if key_count < MAX_SPLIT_KEYS else "left"
    # Tiles are hash partitioned. Heavy workloads get extra partitions so that large tiles rarely collide.
    num_partitions = parallelism * min(
        1 + int(pair_count / parallelism / PAIRS_PER_PARTITION), 4 * TILES_PER_TASK
    )
    layout_df = broadcast(grids_df.select(*key, "__left_tiles", "__right_tiles"))

    def assign_tiles(
        df: DataFrame, row_id_expr: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        tiled_df = df.join(layout_df, key, how).selectExpr(
            "*",
            _hash_bucket_expr(hashed_axis, row_id_expr),
            _explode_buckets_expr(replicated_axis),
        )
        return tiled_df.drop("__left_tiles", "__right_tiles").repartition(
            num_partitions, *key, *TILE_COLUMNS
        )

    return assign_tiles(left_df, left_id_expr, *TILE_COLUMNS), assign_tiles(
        right_df, right_id_expr, *reversed(TILE_COLUMNS)
    )


def _hash_bucket_expr(bucket_column: str, row_id_expr: str) -> str:
    """Build SQL that hashes a row to a bucket. ``<bucket_column>s`` holds the bucket count, null for unsplit keys."""
    return f"pmod(xxhash64({row_id_expr}), coalesce({bucket_column}s, 1)) AS {bucket_column}"


def _explode_buckets_expr(bucket_column: str) -> str:
    return (
        f"explode(sequence(0L, coalesce({bucket_column}s, 1) - 1)) AS {bucket_column}"
    )

"""Split a large table by a key set too large to broadcast, using a Bloom filter to avoid a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from halocline.functions.sql import aliased_columns, quoted
from halocline.operators.columns import with_expressions, union_by_name

# Maximum Bloom filter size in 64-bit words. A saturated filter only sends more false positives to the exact join.
SIEVE_WORDS = 500_000

_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(__hash, {shift}) & 63))" for shift in (40, 46, 52)
)


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the semi join and the anti join of ``df`` with ``keys_df``, on all columns of ``keys_df``.

    A broadcast Bloom filter lets most unmatched rows skip the exact join and keep their order.
    """
    key = list(map(quoted, keys_df.columns))
    columns = list(map(quoted, df.columns))
    common_types = [
        data_type for _, data_type in union_by_name([df.select(key), keys_df]).dtypes
    ]
    hash_expr = f"xxhash64({', '.join(f'CAST({name} AS {data_type})' for name, data_type in zip(key, common_types))})"
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key)

    def with_bloom_hash(input_df: DataFrame) -> DataFrame:
        return with_expressions(
            with_expressions(input_df, __hash=hash_expr),
            __word=f"pmod(__hash, {SIEVE_WORDS})",
        )

    distinct_keys_df = keys_df.filter(key_not_null).distinct()
    bloom_filter_df = (
        with_bloom_hash(distinct_keys_df)
        .groupBy("__word")
        .agg(*aliased_columns(__bits=f"bit_or({_BLOOM_MASK_EXPR})"))
    )
    probed_df = with_bloom_hash(df).join(broadcast(bloom_filter_df), "__word", "left")
    may_match = f"{key_not_null} AND __bits IS NOT NULL AND (__bits | {_BLOOM_MASK_EXPR}) = __bits"
    joined_df = (
        probed_df.filter(may_match)
        .select(columns)
        .join(
            with_expressions(distinct_keys_df, __matches="true"),
            keys_df.columns,
            "left",
        )
    )
    unmatched_dfs = probed_df.filter(f"NOT ({may_match})"), joined_df.filter(
        "__matches IS NULL"
    )
    return joined_df.filter("__matches IS NOT NULL").select(columns), union_by_name(
        part_df.select(columns) for part_df in unmatched_dfs
    )

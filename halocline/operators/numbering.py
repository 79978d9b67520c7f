"""Ordered calculations over a whole table, or one very large group, without a single-partition window.

The sort key range is split into segments of similar size. Each segment is processed independently,
then adjusted by an offset: the total of all preceding segments.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from halocline.functions.sql import literal, aliased_columns
from halocline.operators.columns import with_expressions
from halocline.runtime import get_parallelism

SEGMENT = "__segment"

# Sampled boundaries produce uneven segments, so use many per task to balance the load.
SEGMENTS_PER_TASK = 16
MAX_SEGMENTS = 65_536


def with_segments(df: DataFrame, order: list[str]) -> DataFrame:
    """Add a `SEGMENT` id that is non-decreasing in ``order`` and equal for tied rows.

    The boundaries are a bounded sample embedded in the plan, so a retried task assigns each row
    to the same segment. Range partitioning would resample in each job.
    """
    sort_key_expr = f"struct({', '.join(order)})"
    keys_df = df.selectExpr(f"{sort_key_expr} AS cut")
    target_segments = min(
        SEGMENTS_PER_TASK * get_parallelism(df.sparkSession), MAX_SEGMENTS
    )
    sample_df = keys_df.sample(min(1.0, target_segments / max(1, df.count())), seed=1)
    (boundaries,) = sample_df.selectExpr(
        "transform(sort_array(collect_set(cut)), cut -> to_json(cut))"
    ).first()

    # Binary search with one step per projection, so that it stays in generated code.
    segmented_df = with_expressions(df, __key=sort_key_expr, **{SEGMENT: "0"})
    for step in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
        pivots_expr = f"from_json({literal(f'[{','.join(boundaries[step - 1 :: 2 * step])}]')}, 'array<{keys_df.dtypes[0][1]}>')"
        segmented_df = with_expressions(
            segmented_df,
            **{
                SEGMENT: f"2 * {SEGMENT} + if(get({pivots_expr}, {SEGMENT}) <= __key, 1, 0)"
            },
        )
    return segmented_df.drop("__key")


def add_running_total(
    df: DataFrame, order: list[str], value_expr: str, output_column: str
) -> DataFrame:
    """Add the cumulative sum of the integer expression ``value_expr``, including the current row."""
    segmented_df = with_segments(df, order)
    offsets_df = (
        segmented_df.groupBy(SEGMENT)
        .agg(*aliased_columns(total=f"sum({value_expr})"))
        .selectExpr(SEGMENT, f"sum(total) OVER (ORDER BY {SEGMENT}) - total AS __carry")
    )
    segment_sum_expr = f"sum({value_expr}) OVER (PARTITION BY {SEGMENT} ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)"
    # Safe to broadcast: one offset per segment, so at most about MAX_SEGMENTS rows.
    joined_df = with_expressions(
        segmented_df, **{output_column: segment_sum_expr}
    ).join(broadcast(offsets_df), SEGMENT, "left")
    return with_expressions(
        joined_df, **{output_column: f"{output_column} + __carry"}
    ).drop(SEGMENT, "__carry")


def add_row_numbers(
    df: DataFrame, order: list[str], output_column: str = "row_num"
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ascending by the ``order`` columns."""
    return add_running_total(df, order, "1L", output_column)


def get_top_rows(
    df: DataFrame, order: list[str], limit: int | None, output_column: str = "row_num"
) -> DataFrame:
    """Return the first ``limit`` rows in ascending order, numbered from 1, or all rows if ``limit`` is None."""
    if limit is None:
        return add_row_numbers(df, order, output_column)
    if limit > MAX_SEGMENTS:
        return add_row_numbers(df, order, output_column).filter(
            f"{output_column} <= {limit:d}"
        )
    top_df = df.orderBy(order).limit(limit)
    return with_expressions(
        top_df,
        **{output_column: f"bigint(row_number() OVER (ORDER BY {', '.join(order)}))"},
    )

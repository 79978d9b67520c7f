"""Schema-agnostic DataFrame transformations that discover columns at runtime."""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from halocline.functions.missing import is_floating, nan_to_null
from halocline.functions.sql import literal, quoted
from halocline.functions.text import is_clean, fast_repair_text, repair_text_array

_MORE_PARTITIONS_THAN_ANY_INPUT = 10_000_000


def with_expressions(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expression strings."""
    return (
        df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})
        if expressions
        else df
    )


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark counts NaN as a value and sorts it above every number."""
    float_cols = [field.name for field in df.schema if is_floating(field.dataType)]
    return with_expressions(
        df, **{name: nan_to_null(quoted(name)) for name in float_cols}
    )


def with_repaired_text(df: DataFrame, leave: Collection[str] = ()) -> DataFrame:
    """Repair all string columns except those in ``leave``.

    Most per-level quality flags are escaped but well-formed, so only rows with other defects take the slow path.
    """
    temp_cols = {
        name: f"__quick_{i}"
        for i, name in enumerate(text_columns(df))
        if name not in leave
    }
    if not temp_cols:
        return df
    fast_df = with_expressions(
        df,
        **{
            temp_col: fast_repair_text(quoted(name))
            for name, temp_col in temp_cols.items()
        },
    )
    slow_expr = repair_text_array(f"array({', '.join(map(quoted, temp_cols))})")
    checked_df = with_expressions(
        fast_df,
        __slow=f"if({' AND '.join(map(is_clean, temp_cols.values()))}, NULL, {slow_expr})",
    )
    repair_exprs = {
        name: f"coalesce(__slow[{i}], {temp_col})"
        for i, (name, temp_col) in enumerate(temp_cols.items())
    }
    return with_expressions(checked_df, **repair_exprs).drop(
        "__slow", *temp_cols.values()
    )


def add_missing_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add a typed null column for each entry of ``types`` that is missing from the DataFrame."""
    existing_cols = set(df.columns)
    return with_expressions(
        df,
        **{
            name: f"CAST(NULL AS {dtype})"
            for name, dtype in types.items()
            if name not in existing_cols
        },
    )


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Make names unique, ignoring case, by appending the first unused suffix (``_1``, ``_2``, ...) to duplicates."""
    unique_names: dict[str, str] = {}
    for name in names:
        candidates = (f"{name}_{suffix}" if suffix else name for suffix in count())
        unique_name = next(
            candidate
            for candidate in candidates
            if candidate.lower() not in unique_names
        )
        unique_names[unique_name.lower()] = unique_name
    return list(unique_names.values())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Spark 4.1 skips the shuffle after a union of co-partitioned inputs, but may then execute it as a plain union,
    which splits groups across partitions. As a workaround, a no-op ``coalesce`` hides one input's partitioning.
    """
    *other_dfs, last_df = dfs
    inputs = (
        [*other_dfs, last_df.coalesce(_MORE_PARTITIONS_THAN_ANY_INPUT)]
        if other_dfs
        else [last_df]
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), inputs
    )


def union_with_table_name(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Combine per-table results with `union_by_name`, adding a leading ``table_name`` column."""
    return union_by_name(
        df.selectExpr(f"{literal(table)} AS table_name", "*")
        for table, df in dfs_by_table.items()
    )

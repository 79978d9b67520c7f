"""Approximate quantile binning of numeric features, and aggregation of examples by bin combination.

Missing values (null or NaN) sort above every number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from halocline.functions.sql import literal_list, aliased_columns
from halocline.operators.columns import with_expressions, union_by_name

MAX_BINS = 64

# Values are counted in log-scale buckets about 1/_GRID wide: relative to the value, or absolute near zero.
_GRID = 2048


def as_number(feature: str) -> str:
    return f"coalesce(double({feature}), double('NaN'))"


def quantile_bin_edges(
    df: DataFrame, features: Sequence[str], array_feature: str | None = None
) -> tuple[list[list[float]], int]:
    """Return each feature's inclusive upper bin edges (omitting the last bin's) and the number of examples.

    If ``array_feature`` is given, each element of that array counts as one example.
    Unlike a quantile sketch, fixed-bucket counts do not depend on how the input is partitioned.
    """
    scalar_exprs = ", ".join(
        as_number("NULL" if feature == array_feature else feature)
        for feature in features
    )
    weight = f"greatest(array_size({array_feature}), 0)" if array_feature else "1"
    values_df = df.selectExpr(
        f"{weight} AS weight", f"array({scalar_exprs}) AS shared"
    ).filter("weight > 0")
    values_df = values_df.selectExpr("weight", "posexplode(shared) AS (feature, value)")
    if array_feature:
        elements_df = df.selectExpr(
            f"{features.index(array_feature)} AS feature",
            f"explode({array_feature}) AS value",
        )
        scalars_df = values_df.filter(f"feature != {features.index(array_feature)}")
        values_df = union_by_name(
            [
                scalars_df,
                with_expressions(elements_df, value=as_number("value"), weight="1"),
            ]
        )
    buckets_df = values_df.groupBy(
        "feature",
        *aliased_columns(step=f"rint(signum(value) * log1p(abs(value)) * {_GRID})"),
    ).agg(*aliased_columns(top="max(value)", n="sum(weight)"))
    mid_quantile = "(sum(n) OVER (PARTITION BY feature ORDER BY step) - n / 2) / sum(n) OVER (PARTITION BY feature)"
    grouped = buckets_df.selectExpr(
        "*", f"floor({MAX_BINS} * {mid_quantile}) AS bin"
    ).groupBy("feature", "bin")
    bin_stats = sorted(
        grouped.agg(*aliased_columns(top="max(top)", n="sum(n)")).collect()
    )
    cuts = [
        [row.top for row in bin_stats if row.feature == i][:-1]
        for i in range(len(features))
    ]
    return cuts, sum(row.n for row in bin_stats if row.feature == 0)


def aggregate_by_bins(
    df: DataFrame,
    features: Sequence[str],
    cuts: Sequence[Sequence[float]],
    target: str,
    by: str,
) -> DataFrame:
    """Group examples by ``by`` and ``bins``, and compute the target's ``count``, ``mean`` and ``scatter``.

    ``scatter`` is the sum of squared deviations from the mean. The number of bin combinations bounds the
    output size, regardless of the number of examples.
    """
    binned_df, bin_cols = _with_bin_columns(
        df, features, cuts, [by, *aliased_columns(target=f"double({target})")]
    )
    grouped = binned_df.groupBy(by, *bin_cols)
    stats_df = grouped.agg(
        *aliased_columns(
            count="count(*)", mean="avg(target)", scatter="var_pop(target) * count(*)"
        )
    )
    return stats_df.selectExpr(
        by, f"array({', '.join(bin_cols)}) AS bins", "count", "mean", "scatter"
    )


def with_bins(
    df: DataFrame,
    features: Sequence[str],
    cuts: Sequence[Sequence[float]],
    keep_cols: Sequence[Column | str],
) -> DataFrame:
    """Select ``keep_cols`` and a ``bins`` array holding each feature's bin index."""
    binned_df, bin_cols = _with_bin_columns(df, features, cuts, keep_cols)
    return with_expressions(binned_df, bins=f"array({', '.join(bin_cols)})").drop(
        *bin_cols
    )


def _with_bin_columns(
    df: DataFrame,
    features: Sequence[str],
    cuts: Sequence[Sequence[float]],
    keep_cols: Sequence[Column | str],
) -> tuple[DataFrame, list[str]]:
    """Return a DataFrame of ``keep_cols`` plus one bin index column per feature, and the new column names."""
    names = [f"feature_{i}" for i in range(len(features))]
    values_df = df.select(
        *keep_cols, *aliased_columns(**dict(zip(names, map(as_number, features))))
    )
    # Binary search with one step per projection, because a single expression would be too large to compile.
    binned_df = with_expressions(values_df, **{f"{name}_bin": "0" for name in names})
    for step in (1 << bit for bit in reversed(range(max(map(len, cuts)).bit_length()))):
        step_exprs = {
            f"{name}_bin": _bisect_step(name, edges, step)
            for name, edges in zip(names, cuts)
            if step <= len(edges)
        }
        binned_df = with_expressions(binned_df, **step_exprs)
    binned_df = with_expressions(
        binned_df, **{name: f"tinyint({name}_bin)" for name in names}
    )
    return binned_df.drop(*(f"{name}_bin" for name in names)), names


def _bisect_step(column: str, cuts: Sequence[float], step: int) -> str:
    """Build one binary search step, which narrows a value's range from ``2 * step`` bins to ``step`` bins."""
    return f"2 * {column}_bin + if(get(array({literal_list(cuts[step - 1 :: 2 * step])}), {column}_bin) < {column}, 1, 0)"

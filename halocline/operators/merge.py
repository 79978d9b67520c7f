"""Upserts that distinguish a column missing from an update from a column explicitly set to null."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from halocline.functions.sql import aliased_columns, quoted
from halocline.operators.arrays import cast_or_null
from halocline.operators.columns import union_by_name
from halocline.schema import METADATA_PREFIX

RANK_PREFIX = f"{METADATA_PREFIX}rank_"
_BEFORE_ALL = f"{-(2**63)}L"
_ORDER = f"{METADATA_PREFIX}order"

# Planning time for an explode or aggregation is superlinear in the column count. Wider data uses `UnpivotedColumns`.
MAX_FLAT_COLUMNS = 256


@dataclass(frozen=True)
class UnpivotedColumns:
    """Column values in long format, one row per value, so that plan size is independent of the column count.

    Besides the key, ``rows`` holds the update's ``__order``, the column's index in ``types`` as ``__slot``,
    and the value as ``__number`` or ``__text``. A column missing from an update has no row.
    """

    rows: DataFrame
    types: Mapping[str, str]

    def write_into(self, target_df: DataFrame, key: list[str]) -> DataFrame:
        """Apply the latest value, if any, for each key and column. Only the final projection lists the columns."""
        latest_df = self.rows.groupBy(*key, "__slot").agg(
            *aliased_columns(cell="max_by(struct(__slot, __number, __text), __order)")
        )
        collected_df = latest_df.groupBy(key).agg(
            *aliased_columns(cells="sort_array(collect_list(cell))")
        )
        gap_expr = "cell.__slot - coalesce(get(cells, place - 1).__slot, -1) - 1"
        padded_expr = f"flatten(transform(cells, (cell, place) -> concat(array_repeat(NULL, {gap_expr}), array(cell))))"
        dense_df = collected_df.selectExpr(*key, f"{padded_expr} AS cells")
        arrays_df = dense_df.select(
            *key,
            *aliased_columns(
                __slots="cells.__slot",
                __numbers="cells.__number",
                __texts="cells.__text",
            ),
        )

        select_exprs = {name: quoted(name) for name in target_df.columns}
        for slot, (name, data_type) in enumerate(self.types.items()):
            value_expr = cast_or_null(
                f"get({'__texts' if data_type == 'string' else '__numbers'}, {slot})",
                data_type,
            )
            merged_expr = (
                f"if(get(__slots, {slot}) IS NULL, {select_exprs[name]}, {value_expr})"
                if name in select_exprs
                else value_expr
            )
            select_exprs[name] = f"{merged_expr} AS {quoted(name)}"
        return target_df.join(arrays_df, key, "left").selectExpr(*select_exprs.values())


def upsert_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key: list[str],
    columns: list[str],
    order: str,
    carried: Mapping[str, str] | None = None,
    insert_only: Collection[str] = (),
    remember_order: bool = False,
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``, returning one row per key with any new ``columns`` appended.

    Each of ``columns`` takes its value, even if null, from the source row with the highest ``order``
    (a bigint expression) that provides it. If no source row does, the target value is retained.

    Args:
        carried: Maps each column that only some source rows provide to the condition identifying those rows.
        insert_only: The subset of ``columns`` set by a key's first row and never updated.
        remember_order: Store the ``order`` that set each column alongside it. A later merge then cannot
            overwrite the value with an older row, so the result is independent of batch order.

    This is a single aggregation over both sides, so multiple updates to a key are combined before the shuffle.
    For very wide tables, columns that are not being updated skip the aggregation and are joined back.
    """
    carried = carried or {}
    rank_columns = {
        name: RANK_PREFIX + name
        for name in columns
        if name in carried or remember_order
    }
    target_columns = [
        name for name in target_df.columns if name not in rank_columns.values()
    ]
    existing_ranks = [
        rank
        for rank in rank_columns.values()
        if remember_order and rank in target_df.columns
    ]

    passthrough_columns = [name for name in target_columns if name not in key + columns]
    if len(passthrough_columns) > MAX_FLAT_COLUMNS:
        narrow_df = target_df.drop(*passthrough_columns)
        merged_df = upsert_rows(
            narrow_df,
            source_df,
            key,
            columns,
            order,
            carried,
            insert_only,
            remember_order,
        )
        wide_df = merged_df.join(
            target_df.select(*map(quoted, key + passthrough_columns)), key, "left"
        )
        return wide_df.select(
            *map(quoted, dict.fromkeys([*target_columns, *merged_df.columns]))
        )

    ranked_target_df = target_df.selectExpr(
        *map(quoted, target_columns),
        f"{_BEFORE_ALL} AS {_ORDER}",
        *(
            f"coalesce({quoted(rank) if rank in existing_ranks else 'NULL'}, {_BEFORE_ALL}) AS {quoted(rank)}"
            for rank in rank_columns.values()
        ),
    )
    ranked_source_df = source_df.selectExpr(
        *map(quoted, key + columns),
        f"{order} AS {_ORDER}",
        *(
            f"if({carried.get(name, 'true')}, {order}, NULL) AS {quoted(rank)}"
            for name, rank in rank_columns.items()
        ),
    )

    def build_merge_expr(name: str) -> str:
        if name not in columns:
            return f"any_value({quoted(name)}, true)"
        return f"{'min_by' if name in insert_only else 'max_by'}({quoted(name)}, {quoted(rank_columns.get(name, _ORDER))})"

    output_columns = list(dict.fromkeys([*target_columns, *key, *columns]))
    value_aggs = {
        name: build_merge_expr(name) for name in output_columns if name not in key
    }
    rank_aggs = {
        rank: f"max({quoted(rank)})" for rank in rank_columns.values() if remember_order
    }
    combined_df = union_by_name([ranked_target_df, ranked_source_df])
    if not value_aggs:
        return combined_df.select(key).distinct()
    return (
        combined_df.groupBy(key)
        .agg(*aliased_columns(**value_aggs, **rank_aggs))
        .selectExpr(*map(quoted, [*output_columns, *rank_aggs]))
    )


def find_new_keys(
    target_df: DataFrame, source_df: DataFrame, key: list[str]
) -> DataFrame:
    """Return the distinct keys of ``source_df`` that are not in ``target_df``."""
    return source_df.select(key).distinct().join(target_df, key, "left_anti")

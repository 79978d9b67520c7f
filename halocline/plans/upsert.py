"""Upsert rows into a keyed table at a cost that scales with the batch size rather than the table size.

A scan of the key columns finds the files that contain the batch's keys, and only those files are rewritten.
Rows are written in key order, so each key spans few files and Parquet statistics can skip the rest.
"""

from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halocline.functions.sql import is_one_of, quoted
from halocline.operators.columns import union_by_name, add_missing_columns
from halocline.operators.merge import MAX_FLAT_COLUMNS, UnpivotedColumns, upsert_rows
from halocline.operators.sieve import split_by_keys
from halocline.operators.versions import VERSION_ORDER, get_latest_versions
from halocline.runtime import together, will_broadcast
from halocline.schema import TABLE_KEYS, VERSIONED_TABLES, get_key_schema
from halocline.sources.warehouse import FILE_URL, Change, Replace, Rewrite, Warehouse

# Maximum number of leading key values to push down to a scan for pruning with Parquet statistics.
MAX_PUSHDOWN_VALUES = 2_000

# A merge known to have at most this many rows writes one small file, which avoids sampling for range partitioning.
MAX_ROWS_IN_ONE_TASK = 250_000


def may_have_duplicate_keys(warehouse: Warehouse, table: str) -> bool:
    """Return whether a table may contain duplicate keys because no job has deduplicated it yet."""
    return (
        table in VERSIONED_TABLES
        and warehouse.has(table)
        and not warehouse.files(table).key
    )


def upsert(
    warehouse: Warehouse,
    table: str,
    incoming: DataFrame,
    touched: DataFrame,
    columns: list[str],
    order: str,
    carried: Mapping[str, str] | None = None,
    insert_only: Collection[str] = (),
    remember_order: bool = False,
    cells: UnpivotedColumns | None = None,
    incoming_rows: int | None = None,
    few_keys: bool = False,
) -> Change:
    """Build a change that upserts ``incoming`` into a table's current rows, creating the table if needed.

    ``touched`` contains the keys (floats, or floats and cycles) present in ``incoming``. If all are new, no
    file is rewritten. Superseded versions are dropped from rewritten files; the rest are left for maintenance.
    In a versioned table, each new key gets a ``row_id`` higher than all existing ones.

    ``cells`` holds additional, unpivoted columns of ``incoming``. ``incoming_rows`` is an upper bound on its
    row count, if known. ``few_keys`` indicates that ``touched`` is broadcast regardless of its estimated size.
    See `upsert_rows` for the other arguments.
    """
    key = TABLE_KEYS[table]
    stored = warehouse.read(table, if_absent=get_key_schema(table))
    # Spark infers this filter only for a semi-join. Adding it explicitly lets the anti-join reuse the same exchange.
    touched = touched.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in touched.columns)
    )
    affected_files, max_row_id = together(
        warehouse.spark,
        lambda: (
            find_files_with_keys(warehouse, table, touched, few_keys)
            if warehouse.has(table)
            else {}
        ),
        lambda: get_max_row_id(warehouse, table) if table in VERSIONED_TABLES else 0,
    )
    if table in VERSIONED_TABLES:
        stored = add_missing_columns(stored, {"row_id": "bigint"})
        incoming = incoming.withColumn("row_id", max_row_id + 1 + expr(order))
        columns, insert_only = [*columns, "row_id"], [*insert_only, "row_id"]

    def merge_into(existing: DataFrame) -> DataFrame:
        merged = upsert_rows(
            existing,
            incoming,
            key,
            columns,
            order,
            carried,
            insert_only,
            remember_order,
        )
        merged = cells.write_into(merged, key) if cells else merged
        is_small = (
            incoming_rows is not None
            and incoming_rows + sum(affected_files.values()) <= MAX_ROWS_IN_ONE_TASK
        )
        if is_small and len(merged.columns) <= MAX_FLAT_COLUMNS:
            return merged.coalesce(1).sortWithinPartitions(key)
        return cluster_by_key(merged, key)

    if not warehouse.has(table):
        return Replace(table, merge_into(stored), key)
    existing = warehouse.read_files(table, list(affected_files))
    needs_dedup = may_have_duplicate_keys(warehouse, table) and any(
        name in existing.columns for name in VERSION_ORDER
    )
    matched, unmatched = _split_stored_by_keys(
        get_latest_versions(existing, key) if needs_dedup else existing,
        touched,
        few_keys,
    )
    return Rewrite(
        table,
        union_by_name([unmatched, merge_into(matched)]),
        list(affected_files),
        key if needs_dedup else [],
    )


def update(
    warehouse: Warehouse, table: str, updates: DataFrame, touched: DataFrame
) -> Change:
    """Build a change that replaces the stored rows matching the keys in ``touched`` with ``updates``."""
    updates = cluster_by_key(updates, touched.columns)
    if not warehouse.has(table):
        return Replace(table, updates)
    affected_files = list(find_files_with_keys(warehouse, table, touched))
    _, unmatched = _split_stored_by_keys(
        warehouse.read_files(table, affected_files), touched
    )
    return Rewrite(table, union_by_name([unmatched, updates]), affected_files)


def read_matching(warehouse: Warehouse, table: str, keys: DataFrame) -> DataFrame:
    """Return the stored rows that match ``keys``."""
    return _split_stored_by_keys(
        _push_down_key_filter(warehouse.read(table), keys), keys
    )[0]


def find_files_with_keys(
    warehouse: Warehouse, table: str, keys: DataFrame, few_keys: bool = False
) -> dict[str, int]:
    """Return the matching row count for each file that contains any of ``keys``, sorted by path."""
    matched, _ = _split_stored_by_keys(
        _push_down_key_filter(warehouse.read(table), keys).select(
            *keys.columns, FILE_URL
        ),
        keys,
        few_keys,
    )
    return {
        unquote(url): count
        for url, count in sorted(matched.groupBy("file_path").count().collect())
    }


def get_max_row_id(warehouse: Warehouse, table: str) -> int:
    """Return the table's maximum ``row_id``, or 0 if none is positive.

    IDs increase with each load, so a large table's newest folder is read first. Parquet statistics then
    prune the row groups with no higher ID, which is usually all of them.
    """
    if (
        not warehouse.has(table)
        or "row_id" not in (stored := warehouse.read(table)).columns
    ):
        return 0
    max_row_id = 0
    later_parts = warehouse.files(table).parts[1:]
    latest_part = (
        [warehouse.read_files(table, later_parts[-1:])]
        if later_parts and not will_broadcast(stored)
        else []
    )
    for df in [*latest_part, stored]:
        (max_row_id,) = (
            df.filter(f"row_id > {max_row_id}")
            .selectExpr(f"coalesce(max(row_id), {max_row_id})")
            .first()
        )
    return max_row_id


def cluster_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Range-partition and sort by ``key`` so that each output file covers a narrow key range."""
    return df.repartitionByRange(*key).sortWithinPartitions(key)


def _push_down_key_filter(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table on the leading key column to enable row group pruning, if ``keys`` has few values."""
    if will_broadcast(stored):
        return stored
    leading_key = quoted(keys.columns[0])
    values = [
        value
        for (value,) in keys.select(leading_key)
        .distinct()
        .limit(MAX_PUSHDOWN_VALUES + 1)
        .collect()
    ]
    return (
        stored.filter(is_one_of(leading_key, values))
        if len(values) <= MAX_PUSHDOWN_VALUES
        else stored
    )


def _split_stored_by_keys(
    stored: DataFrame, keys: DataFrame, few_keys: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into (matched, unmatched) by ``keys``, preserving the layout of the unmatched rows."""
    if not (few_keys or will_broadcast(keys) or will_broadcast(stored)):
        return split_by_keys(stored, keys)
    matched, unmatched = (
        stored.join(keys, keys.columns, how) for how in ("left_semi", "left_anti")
    )
    return matched, unmatched.selectExpr(*map(quoted, stored.columns))

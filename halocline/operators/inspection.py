"""Determine, from decoded files alone, what each file would add to the tables and whether it passes validation."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame

from halocline.functions.sensors import coefficients, equation_type, sampling_summary
from halocline.functions.sql import literal, literal_list, aliased_columns
from halocline.operators.arrays import (
    LEVEL_AXIS,
    as_integers,
    as_texts,
    has_non_numeric_text,
    with_records_and_levels,
)
from halocline.operators.columns import with_expressions, union_by_name
from halocline.operators.skew import salted_join
from halocline.schema import METADATA_PREFIX, FILE_KINDS, LEVEL_KEY, PROFILE_KINDS

# A file's sort key within a load: the rank of its kind, then its file_id.
ArrivalOrder = tuple[int, int]
PRELOAD_ARRIVAL: ArrivalOrder = (-1, 0)

# Status of a validated file, assuming no other file in the same load has the same name.
BASE_STATUS_SQL = """CASE
    WHEN kind IS NULL THEN 'ignored'
    WHEN outage IS NOT NULL THEN 'waiting'
    WHEN known THEN 'skipped'
    WHEN reason IS NOT NULL THEN 'failed'
    ELSE 'loaded' END"""

# Long free-text fields are not stored. Each is replaced by a short category or by the numbers parsed from it.
_SUMMARIES = {
    "predeployment_calib_equation": ("calibration_equation_type", equation_type),
    "vertical_sampling_scheme": ("sampling_scheme_summary", sampling_summary),
}
_COEFFICIENT_TEXT = "predeployment_calib_coefficient"

# Record columns populated by the loader.
_AUDIT_COLUMNS = ("row_id", "last_updated")


def inspect_files(decoded_df: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Return one row per decoded file or slice, with ``keep_cols`` and the data for its target tables.

    - ``records``, ``levels``, ``record_count``, ``level_count``: see `with_records_and_levels`;
    - ``first_record``, ``first_level``: the slice's offsets within its file;
    - ``floats``, ``cycles``: each record's key;
    - ``record_rows``: the number of distinct keys, or the record count if the file kind has no key;
    - ``blank_key``, ``unusable_cycle``: whether any record has a missing key or a non-integer cycle number;
    - ``offered``: each incoming column's table, name and type, and whether it contains non-numeric text.
    """
    is_metadata = f"startswith(name, '{METADATA_PREFIX}')"
    aligned_df = with_records_and_levels(decoded_df).selectExpr(
        *keep_cols,
        "error",
        "coalesce(starts[record_axis], 0) AS first_record",
        f"coalesce(starts['{LEVEL_AXIS}'], 0) AS first_level",
        "record_count",
        f"if({_kind_in(PROFILE_KINDS)}, level_count, 0) AS level_count",
        f"map_filter(records, (name, _) -> NOT ({is_metadata} OR name IN ({literal_list(_AUDIT_COLUMNS)}))) AS records",
        f"map_filter(levels, (name, _) -> NOT ({is_metadata} OR name IN ({literal_list(LEVEL_KEY)}))) AS levels",
        f"transform(records['{_COEFFICIENT_TEXT}'].texts, text -> {coefficients('text')}) AS coefficients",
    )
    keyed_df = with_expressions(
        aligned_df,
        records=_with_free_text_replaced(),
        floats=as_texts("records['platform_number']"),
        cycles=as_integers("records['cycle_number']"),
    )
    needs_platform = _kind_has_key_column("platform_number")
    needs_cycle = _kind_has_key_column("cycle_number")
    table_expr = f"CASE kind {' '.join(f'WHEN {literal(k.name)} THEN {literal(k.table)}' for k in FILE_KINDS)} END"
    return with_expressions(
        keyed_df,
        record_rows=f"bigint(if(record_count = 0, 0, coalesce(array_size({_distinct_keys()}), record_count)))",
        blank_key=f"""record_count > 0 AND ({needs_platform} AND {_any_blank("floats")}
            OR {needs_cycle} AND {_any_blank(as_texts("records['cycle_number']"))})""",
        unusable_cycle=f"{needs_cycle} AND exists(cycles, cycle -> cycle IS NULL)",
        offered=f"""concat(
            if(record_count > 0 AND first_level = 0, {_offered("records", table_expr)}, array()),
            if(record_count > 0 AND level_count > 0, {_offered("levels", "'measurements'")}, array()))""",
    ).drop("coefficients")


def aggregate_file_slices(inspected_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Aggregate slices into one row per file, with ``group_cols`` and the inspection results but no data arrays."""
    agg_exprs = {
        "error": "max(error)",
        "record_count": "max(first_record + record_count)",
        "level_count": "max(if(level_count > 0, first_level + level_count, 0))",
        "blank_key": "any(blank_key)",
        "unusable_cycle": "any(unusable_cycle)",
        "offered": "array_distinct(flatten(sort_array(collect_set(offered))))",
    }
    slices_df = inspected_df.filter("slices > 1")
    key_counts_df = (
        slices_df.selectExpr("file_id", f"explode({_distinct_keys()})")
        .distinct()
        .groupBy("file_id")
        .count()
    )
    aggregated_df = (
        slices_df.groupBy(group_cols)
        .agg(*aliased_columns(**agg_exprs))
        .join(key_counts_df, "file_id", "left")
    )
    summary_df = with_expressions(
        aggregated_df, record_rows="coalesce(count, record_count)"
    ).drop("count")
    return union_by_name(
        [inspected_df.filter("slices <= 1").select(summary_df.columns), summary_df]
    )


def with_validation_errors(
    inspected_df: DataFrame, numeric_cols: Mapping[tuple[str, str], ArrivalOrder]
) -> DataFrame:
    """Add the ``reason`` and ``message`` of each file's first validation error. Both are null for a valid file.

    ``numeric_cols`` maps each (table, column) pair to the ``arrival`` at which that column became numeric.
    """
    # Use a single JSON literal to keep downstream query plans small, regardless of the number of columns.
    arrivals = {
        ".".join(name): {"rank": rank, "file_id": file_id}
        for name, (rank, file_id) in numeric_cols.items()
    }
    numeric_since = f"from_json({literal(json.dumps(arrivals))}, 'map<string, struct<rank: int, file_id: bigint>>')"
    conflicts = f"filter(offered, o -> o.non_numeric AND {numeric_since}[o.table_name || '.' || o.name] < arrival).name"
    error_expr = f"""CASE
        WHEN error IS NOT NULL THEN array('unreadable', error)
        WHEN blank_key THEN array('missing_key', 'a record has no float number or no cycle number')
        WHEN size({conflicts}) > 0 THEN array('type_conflict', 'text is no number in ' || array_join({conflicts}, ', '))
        WHEN unusable_cycle THEN array('type_conflict', 'a cycle number is not an integer') END"""
    return with_expressions(
        with_expressions(inspected_df, fault=error_expr),
        reason="fault[0]",
        message="fault[1]",
    ).drop("fault")


def with_load_status(validated_df: DataFrame) -> DataFrame:
    """Add the ``status`` each file would get if files were loaded sequentially in ``arrival`` order.

    For each filename not ``known`` from earlier loads, the first valid file is 'loaded'. Earlier files with
    that name are 'failed' and later ones are 'skipped'. This takes one aggregation and one join.
    A file with an ``outage`` is 'waiting' regardless of its name, and does not block other files.
    """
    valid_df = validated_df.filter(f"{BASE_STATUS_SQL} = 'loaded'")
    first_valid_df = valid_df.groupBy("filename").agg(
        *aliased_columns(first_sound="min(arrival)")
    )
    status = f"if(arrival > first_sound AND {BASE_STATUS_SQL} IN ('loaded', 'failed'), 'skipped', {BASE_STATUS_SQL})"
    return with_expressions(
        salted_join(validated_df, first_valid_df, ["filename"], "file_id", "left"),
        status=status,
    ).drop("first_sound")


def _with_free_text_replaced() -> str:
    def build_variable(
        data_type: str, numbers: str = "NULL", texts: str = "NULL"
    ) -> str:
        return f"""named_struct('type', '{data_type}', 'axes', CAST(NULL AS ARRAY<STRING>),
            'numbers', CAST({numbers} AS ARRAY<DOUBLE>), 'texts', CAST({texts} AS ARRAY<STRING>))"""

    replacements = [f"""if(map_contains_key(records, '{source}'),
            map('{name}', {build_variable("string", texts=f"transform(records['{source}'].texts, text -> {summarize('text')})")}),
            map())""" for source, (name, summarize) in _SUMMARIES.items()]
    coeff_names = (
        "array_distinct(flatten(transform(coefficients, found -> map_keys(found))))"
    )
    coeff_variable = build_variable(
        "double", numbers="transform(coefficients, found -> found[name])"
    )
    replacements.append(
        f"coalesce(map_from_entries(transform({coeff_names}, name -> struct(name, {coeff_variable}))), map())"
    )
    return f"""aggregate(
        array({", ".join(replacements)}),
        map_filter(records, (name, _) -> name NOT IN ({literal_list([*_SUMMARIES, _COEFFICIENT_TEXT])})),
        (kept, added) -> map_concat(map_filter(kept, (name, _) -> NOT map_contains_key(added, name)), added))"""


def _kind_in(kinds) -> str:
    return f"kind IN ({literal_list(kind.name for kind in kinds)})"


def _kind_has_key_column(column: str) -> str:
    return _kind_in(kind for kind in FILE_KINDS if column in kind.key)


def _distinct_keys() -> str:
    """Return an expression for a file's distinct record keys, which is null if the file kind has no key."""
    return f"""array_distinct(CASE
        WHEN {_kind_has_key_column("cycle_number")} THEN zip_with(cycles, floats, (c, f) -> concat(c, ' ', f))
        WHEN {_kind_has_key_column("platform_number")} THEN floats END)"""


def _any_blank(texts: str) -> str:
    return f"(exists({texts}, text -> text IS NULL OR text = '') IS NOT FALSE)"


def _offered(variables: str, table_expr: str) -> str:
    return f"""transform(map_entries({variables}), entry -> struct({table_expr} AS table_name, entry.key AS name,
        entry.value.type AS type, {has_non_numeric_text("entry.value")} AS non_numeric))"""

"""Point lookups by key, without full table scans or rewrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructField, TimestampNTZType, TimestampType

from halocline.functions.sql import literal, quoted
from halocline.operators.columns import union_with_table_name, replace_nans_with_null
from halocline.runtime import create_local_dataframe
from halocline.schema import LEDGER, VERSIONED_TABLES, is_metadata_column
from halocline.sources.warehouse import Warehouse

_FIELD_SCHEMA = """table_name string, row_key bigint, column_name string,
    text_value string, number_value double, time_value timestamp"""


def record_lookup(
    spark: SparkSession,
    data_dir: str,
    platform_number: str | None = None,
    cycle_number: int | None = None,
    filename: str | None = None,
) -> DataFrame:
    """Look up stored records by float and cycle, by filename, or both, and return one row per field.

    Matching is exact, and results include old versions and padding levels. ``row_key`` identifies the source
    row within its table. Each value is returned in the column for its data type. Unknown keys return no rows.
    """
    if (platform_number is None) != (cycle_number is None) or (
        platform_number is None and filename is None
    ):
        raise ValueError("Give a float together with a cycle, or a file name, or both.")
    keys_by_table = {} if filename is None else {LEDGER: {"filename": filename}}
    if platform_number is not None:
        profile_key = {"platform_number": platform_number, "cycle_number": cycle_number}
        keys_by_table |= dict.fromkeys([*VERSIONED_TABLES, "measurements"], profile_key)
        keys_by_table["float_meta"] = {"platform_number": platform_number}
    warehouse = Warehouse(spark, data_dir)
    matches = {
        table: _unpivot_fields(lookup_by_key(warehouse, table, **key))
        for table, key in keys_by_table.items()
        if warehouse.has(table)
    }
    return (
        union_with_table_name(matches)
        if matches
        else create_local_dataframe(spark, [], _FIELD_SCHEMA)
    )


def first_dive_lookup(
    spark: SparkSession, data_dir: str, platform_number: str = "8019417"
) -> DataFrame:
    """Look up a float's first cycle and metadata file to confirm that it has been ingested."""
    return record_lookup(
        spark, data_dir, platform_number, 1, f"{platform_number}_meta.nc"
    )


def lookup_by_key(warehouse: Warehouse, table: str, **key: str | int) -> DataFrame:
    """Return the rows matching the given key values. Predicate pushdown skips row groups that cannot match."""
    return warehouse.read(table).filter(
        " AND ".join(f"{quoted(name)} = {literal(key[name])}" for name in key)
    )


def _unpivot_fields(df: DataFrame) -> DataFrame:
    row_key = next((name for name in ("row_id", "n_levels") if name in df.columns), "0")
    field_structs = ", ".join(
        _field_struct_expr(field)
        for field in df.schema
        if not is_metadata_column(field.name)
    )
    return replace_nans_with_null(df).selectExpr(
        f"bigint({row_key}) AS row_key", f"inline(array({field_structs}))"
    )


def _field_struct_expr(field: StructField) -> str:
    text_expr = number_expr = time_expr = "NULL"
    match field.dataType:
        case NumericType():
            number_expr = quoted(field.name)
        case TimestampType():
            time_expr = quoted(field.name)
        case TimestampNTZType():
            time_expr = f"string({quoted(field.name)}) || 'Z'"
        case _:
            text_expr = quoted(field.name)
    return f"""struct({literal(field.name)} AS column_name, string({text_expr}) AS text_value,
        double({number_expr}) AS number_value, CAST({time_expr} AS TIMESTAMP_LTZ) AS time_value)"""

"""Jobs that read source files directly, independent of the ledger and the stored tables.

All jobs read the inbox table in ``data_dir``, or the drop folders on the filesystem if ``drop_dir`` is given.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from halocline.functions.sql import literal, aliased_columns
from halocline.functions.time import juld_to_timestamp
from halocline.operators.arrays import (
    as_texts,
    cast_or_null,
    explode_cells,
    repeat_each,
    with_records_and_levels,
)
from halocline.operators.columns import with_expressions, union_by_name
from halocline.runtime import scratch
from halocline.schema import FILE_KINDS, PROFILE_KINDS
from halocline.sources.deliveries import decode_kinds, read_deliveries
from halocline.sources.netcdf import Projection
from halocline.sources.warehouse import Replace, Warehouse

log = logging.getLogger(__name__)

DECODED_FILES = "decoded_files"
UNREADABLE_FILES = "unreadable_files"
MEASUREMENT_CSV = "measurement_csv"

# Columns of the CSV export, in output order.
EXPORT_PROFILE_COLUMNS = (
    "platform_number",
    "cycle_number",
    "direction",
    "juld",
    "latitude",
    "longitude",
)
EXPORT_READINGS = (
    "pres",
    "temp",
    "psal",
    "pres_adjusted",
    "temp_adjusted",
    "psal_adjusted",
)


def measurement_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Export the measurements from all profile files to one CSV table and return the written table.

    Overwrites the previous export. Unreadable files are recorded in a separate error table.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    projection = Projection(EXPORT_PROFILE_COLUMNS + EXPORT_READINGS)
    export_metrics = Observation()
    error_metrics = Observation()
    with scratch(spark) as materialize:
        decoded = materialize(
            decode_kinds(
                read_deliveries(warehouse, drop_dir),
                PROFILE_KINDS,
                projection,
                in_slices=True,
            )
        )
        committed = warehouse.commit(
            Replace(
                MEASUREMENT_CSV,
                flatten_profiles(decoded).observe(
                    export_metrics, *aliased_columns(n="count(*)")
                ),
                format="csv",
            ),
            Replace(
                f"{MEASUREMENT_CSV}_errors",
                _select_unreadable_files(decoded).observe(
                    error_metrics, *aliased_columns(n="count(*)")
                ),
            ),
        )
    if error_metrics.get["n"]:
        log.warning(
            "Left out %d unreadable files; see table %s_errors",
            error_metrics.get["n"],
            MEASUREMENT_CSV,
        )
    log.info(
        "Wrote %d rows to %s",
        export_metrics.get["n"],
        committed.files(MEASUREMENT_CSV).parts[0],
    )
    return committed.read(MEASUREMENT_CSV)


def flatten_profiles(decoded: DataFrame) -> DataFrame:
    """Return one row per level that has a pressure, temperature or salinity, with its profile key, time and position."""

    def repeat_per_level(values: str) -> str:
        return repeat_each(values, "level_count")

    def coordinate_expr(name: str) -> str:
        return f"coalesce(levels['{name}'].numbers, {repeat_per_level(f"records['{name}'].numbers")})"

    arrays = {
        "platform_number": repeat_per_level(as_texts("records['platform_number']")),
        "cycle_number": repeat_per_level("records['cycle_number'].numbers"),
        "direction": repeat_per_level(as_texts("records['direction']")),
        "juld": repeat_per_level("records['juld'].numbers"),
        "latitude": coordinate_expr("latitude"),
        "longitude": coordinate_expr("longitude"),
        **{name: f"levels['{name}'].numbers" for name in EXPORT_READINGS},
    }
    levels = explode_cells(
        with_records_and_levels(decoded),
        {"record": "record_count", "level": "level_count"},
        arrays,
    )
    return with_expressions(
        levels.filter("coalesce(pres, temp, psal) IS NOT NULL").select(*arrays),
        platform_number="nullif(platform_number, '')",
        cycle_number=cast_or_null("cycle_number", "bigint"),
        direction="nullif(direction, '')",
        juld=juld_to_timestamp("juld"),
    )


def decode_files_to_parquet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Write each file's dimensions, attributes and values to Parquet and return per-variable statistics.

    Each file is one row of `DECODED_FILES`. Large files have one row per ``slice``, each with the full header,
    so no row or task holds an entire large file. Concatenate the slices in order to get a variable's values.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    projection = Projection(headers=True, every_value=True)
    files = decode_kinds(
        read_deliveries(warehouse, drop_dir), FILE_KINDS, projection, in_slices=True
    )
    staged = warehouse.stage(Replace(DECODED_FILES, files))
    decoded = warehouse.including(staged).read(DECODED_FILES)
    warehouse.publish(
        staged
        | warehouse.stage(Replace(UNREADABLE_FILES, _select_unreadable_files(decoded)))
    )
    aggregations = {name: f"sum({name})" for name in ("value_count", "missing_count")}
    aggregations |= {
        f"{func}_{kind}": f"{func}({func}_{kind})"
        for kind in ("number", "text")
        for func in ("min", "max")
    }
    slice_stats = _compute_variable_stats(decoded.filter("slices > 1")).groupBy(
        "file_id", "variable_name"
    )
    return union_by_name(
        [
            _compute_variable_stats(decoded.filter("slices = 1")),
            slice_stats.agg(*aliased_columns(**aggregations)),
        ]
    )


def _compute_variable_stats(decoded: DataFrame) -> DataFrame:
    return (
        decoded.selectExpr(
            "file_id", "inline(arrays_zip(variables.key, variables.data))"
        )
        .filter("key IS NOT NULL")
        .selectExpr(
            "file_id",
            "key AS variable_name",
            "bigint(coalesce(array_size(data.numbers), array_size(data.texts))) AS value_count",
            "array_compact(data.numbers) AS numbers",
            "array_remove(data.texts, '') AS texts",
        )
        .selectExpr(
            *("file_id", "variable_name", "value_count"),
            "value_count - coalesce(array_size(numbers), array_size(texts)) AS missing_count",
            "array_min(numbers) AS min_number",
            "array_max(numbers) AS max_number",
            "array_min(texts) AS min_text",
            "array_max(texts) AS max_text",
        )
    )


def file_variable_catalog(
    spark: SparkSession,
    data_dir: str,
    drop_dir: str | None = None,
    first_values: int = 5,
) -> DataFrame:
    """Catalog every variable of every readable file with its type, shape, units and first values."""
    projection = Projection(headers=True, first_values=first_values)
    units = "transform(filter(attributes, a -> a.name = 'units'), a -> coalesce(a.text, string(a.number)))"
    return (
        decode_kinds(
            read_deliveries(Warehouse(spark, data_dir), drop_dir),
            FILE_KINDS,
            projection,
        )
        .selectExpr(
            "file_id",
            "map_from_arrays(dimensions.name, dimensions.size) AS size_of",
            "variables",
        )
        .selectExpr("file_id", "size_of", "inline(variables)")
        .selectExpr(
            "file_id",
            "name AS variable_name",
            "stored_type AS data_type",
            "array_join(dimensions, ',') AS dimensions",
            "array_join(transform(dimensions, dimension -> string(size_of[dimension])), ',') AS shape",
            f"get({units}, 0) AS units",
            "data.numbers AS first_numbers",
            "data.texts AS first_texts",
        )
    )


def file_header_catalog(
    spark: SparkSession, data_dir: str, drop_dir: str | None = None
) -> DataFrame:
    """Catalog the dimensions, global attributes and variable attributes of every readable file."""

    def entries_expr(
        items: str,
        entry_type: str,
        variable: str,
        text: str,
        number: str,
        unlimited: str = "NULL",
    ) -> str:
        return f"""transform({items}, item -> struct({literal(entry_type)} AS entry, {variable} AS variable_name,
            item.name AS item_name, string({text}) AS text_value, double({number}) AS number_value,
            boolean({unlimited}) AS is_unlimited))"""

    dimensions = entries_expr(
        "dimensions", "dimension", "''", "NULL", "item.size", "item.unlimited"
    )
    global_attrs = entries_expr(
        "attributes", "global_attribute", "''", "item.text", "item.number"
    )
    variable_attrs = entries_expr(
        "v.attributes", "variable_attribute", "v.name", "item.text", "item.number"
    )
    deliveries = read_deliveries(Warehouse(spark, data_dir), drop_dir)
    decoded = decode_kinds(
        deliveries, FILE_KINDS, Projection(headers=True, first_values=0)
    )
    return decoded.selectExpr(
        "file_id",
        f"inline(concat({dimensions}, {global_attrs}, flatten(transform(variables, v -> {variable_attrs}))))",
    )


def _select_unreadable_files(decoded: DataFrame) -> DataFrame:
    return decoded.filter("error IS NOT NULL").select(
        "file_id", "filename", "kind", "error"
    )

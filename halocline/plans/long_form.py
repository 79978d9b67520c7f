"""Long-format tables with one row per value. They recover data dropped by ingestion, which keeps one row per record.

Jobs that read files use the inbox table in ``data_dir``, or the drop folders if ``drop_dir`` is given.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from halocline.functions.geo import is_valid_position
from halocline.functions.sql import literal, literal_list, aliased_columns
from halocline.functions.text import repair_text
from halocline.functions.time import juld_to_timestamp
from halocline.operators.arrays import (
    as_integers,
    as_texts,
    axis_size,
    explode_cells,
    align_to_axes,
    with_records_and_levels,
)
from halocline.operators.columns import with_expressions, union_by_name
from halocline.operators.encoding import widen
from halocline.operators.numbering import add_running_total
from halocline.plans import views
from halocline.runtime import materialize
from halocline.schema import LEDGER, LEVEL_KEY, PROF, PROFILE_KEY, RTRAJ, TECH, FileKind
from halocline.sources.deliveries import decode_kinds, read_deliveries
from halocline.sources.netcdf import Projection
from halocline.sources.warehouse import Replace, Warehouse

# Maps each parameter of the long measurement table, sorted by name, to its adjusted value and QC flag columns.
LONG_PARAMETERS = {
    "chla": (None, None),
    "doxy": (None, None),
    "pres": ("pres_adjusted", None),
    "psal": ("psal_adjusted", "psal_qc"),
    "temp": ("temp_adjusted", "temp_qc"),
}

_DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?\z"
_KEY_ARRAYS = {
    "platform_number": as_texts("grid['platform_number']"),
    "cycle_number": as_integers("grid['cycle_number']"),
}


def long_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``measurements`` unpivoted to one numbered row per level and non-null parameter.

    Row numbers come from a running total of values per level, computed before the unpivot, so far
    fewer rows are sorted and shuffled than are written.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    value_count = " + ".join(f"int({name} IS NOT NULL)" for name in LONG_PARAMETERS)
    levels = with_expressions(
        views.values(warehouse, "measurements"), value_count=value_count
    )
    numbered_levels = add_running_total(
        levels, LEVEL_KEY, "value_count", "values_so_far"
    )
    qc_exprs = {
        qc_column: repair_text(qc_column)
        for _, qc_column in LONG_PARAMETERS.values()
        if qc_column
    }

    row_num_expr = "values_so_far - value_count"
    stack_args = []
    for name, (adjusted_column, qc_column) in LONG_PARAMETERS.items():
        row_num_expr += f" + int({name} IS NOT NULL)"
        stack_args.append(
            f"{row_num_expr}, '{name}', {name}, double({adjusted_column or 'NULL'}), string({qc_column or 'NULL'})"
        )
    unpivot_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (row_num, parameter, reading, adjusted, qc)"
    long_df = (
        with_expressions(numbered_levels, **qc_exprs)
        .selectExpr(*LEVEL_KEY, unpivot_expr)
        .filter("reading IS NOT NULL")
        .selectExpr(
            "row_num",
            *PROFILE_KEY,
            "n_levels AS level_index",
            "parameter",
            "reading",
            "adjusted",
            "qc",
        )
    )
    return warehouse.save("long_measurements", long_df)


def profile_parameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Write and return the parameters listed in each profile, with the number of non-null levels for each."""
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    parameter_names = as_texts("grid['station_parameters']")
    first_level = f"int(cell DIV {axis_size('N_PARAM')}) * level_count + 1"
    readings = f"slice(levels[lower(parameter)].numbers, {first_level}, level_count)"
    valid_levels = f"transform({parameter_names}, (parameter, cell) -> coalesce(array_size(array_compact({readings})), 0L))"
    cells = _explode_grid(
        _read_files(warehouse, drop_dir, PROF),
        ["station_parameters"],
        {"record_index": "N_PROF", "parameter_index": "N_PARAM"},
        {"parameter": parameter_names, "valid_levels": valid_levels},
    )
    return warehouse.save("parameters", cells.filter("parameter != ''"))


def profile_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Write and return the processing steps recorded for each profile."""
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    variables = ["history_parameter", "history_action"]
    cells = _explode_grid(
        _read_files(warehouse, drop_dir, PROF, variables),
        variables,
        {"record_index": "N_PROF", "history_index": "N_HISTORY"},
        {
            "parameter": as_texts("grid['history_parameter']"),
            "history_action": as_texts("grid['history_action']"),
        },
    )
    return warehouse.save("history", cells.filter("parameter IS NOT NULL"))


def profile_calibrations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Write and return the calibrations applied to each profile's parameters, as unparsed text."""
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    variables = {
        "parameter": "station_parameters",
        "coefficient_text": "scientific_calib_coefficient",
    }
    cells = _explode_grid(
        _read_files(warehouse, drop_dir, PROF, variables.values()),
        variables.values(),
        {
            "record_index": "N_PROF",
            "calib_index": "N_CALIB",
            "parameter_index": "N_PARAM",
        },
        {
            column: as_texts(f"grid['{variable}']")
            for column, variable in variables.items()
        },
    )
    return warehouse.save("calibration", cells.filter("coefficient_text != ''"))


def tech_parameters_by_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Return the latest value per float, cycle and parameter from the full engineering logs.

    Writes both that table and a pivoted one with a row per cycle and a column per parameter.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    variables = {
        "name": "technical_parameter_name",
        "value": "technical_parameter_value",
    }
    entries = _explode_grid(
        _read_files(warehouse, drop_dir, TECH, variables.values()),
        variables.values(),
        {"entry_index": "N_TECH_PARAM"},
        {
            column: as_texts(f"grid['{variable}']")
            for column, variable in variables.items()
        },
    )
    latest_values = (
        entries.filter(
            "platform_number != '' AND cycle_number IS NOT NULL AND name != ''"
        )
        .groupBy(*PROFILE_KEY, *aliased_columns(parameter="lower(name)"))
        .agg(
            *aliased_columns(
                text_value="max_by(value, struct(file_id, entry_index))",
                entries="count(*)",
            )
        )
        .selectExpr(
            *(*PROFILE_KEY, "parameter", "text_value"),
            f"if(text_value RLIKE {literal(_DECIMAL_PATTERN)}, double(text_value), NULL) AS number_value",
            "entries",
        )
    )
    staged = warehouse.stage(Replace("tech_parameters", latest_values))
    long_df = warehouse.including(staged).read("tech_parameters")
    wide_df = widen(long_df, PROFILE_KEY, "parameter", "text_value")
    warehouse.publish(
        staged | warehouse.stage(Replace("tech_parameters_wide", wide_df))
    )
    return long_df


def trajectory_cycles(
    spark: SparkSession, data_dir: str, drop_dir: str | None = None
) -> DataFrame:
    """Summarize trajectory files per cycle, with the ascent end time and the number of valid position fixes."""
    cycle_variables = ["cycle_number_index", "juld_ascent_end", "grounded"]
    event_variables = ["latitude", "longitude"]
    files = _read_files(
        Warehouse(spark, data_dir), drop_dir, RTRAJ, cycle_variables + event_variables
    )
    files = materialize(files.select("file_id", "sizes", "data"))
    cycle_arrays = {
        "cycle_number": as_integers("grid['cycle_number_index']"),
        "juld": "grid['juld_ascent_end'].numbers",
        "grounded": as_texts("grid['grounded']"),
    }
    cycles = _explode_grid(
        files, cycle_variables, {"cycle_index": "N_CYCLE"}, cycle_arrays
    )
    position_arrays = {name: f"grid['{name}'].numbers" for name in event_variables}
    events = _explode_grid(
        files, event_variables, {"event_index": "N_MEASUREMENT"}, position_arrays
    )
    fix_counts = (
        events.filter(is_valid_position()).groupBy("file_id", "cycle_number").count()
    )
    return cycles.join(fix_counts, ["file_id", "cycle_number"], "left").selectExpr(
        "file_id",
        "cycle_index",
        *PROFILE_KEY,
        f"{juld_to_timestamp()} AS ascent_end",
        "grounded",
        "coalesce(count, 0) AS fixes",
    )


def sanity_row_counts(
    spark: SparkSession, data_dir: str, drop_dir: str | None = None
) -> DataFrame:
    """Return row counts for profiles, the four long tables and the ledger, without building the long tables."""
    warehouse = Warehouse(spark, data_dir)

    def sum_row_counts(df: DataFrame, **count_exprs: str) -> DataFrame:
        totals = df.agg(
            *aliased_columns(
                **{
                    table: f"coalesce(sum({expr}), 0)"
                    for table, expr in count_exprs.items()
                }
            )
        )
        return totals.unpivot([], list(count_exprs), "table_name", "row_count")

    variables = [
        "station_parameters",
        "history_parameter",
        "scientific_calib_coefficient",
    ]
    parameters, history, calibration = (
        as_texts(f"data['{variable}']") for variable in variables
    )
    values_per_level = " + ".join(
        f"int({name} IS NOT NULL)" for name in LONG_PARAMETERS
    )
    counts_from_files = sum_row_counts(
        _read_files(warehouse, drop_dir, PROF, variables),
        parameters=f"array_size(array_remove({parameters}, ''))",
        history=f"array_size({history})",
        calibration=f"array_size(array_remove({calibration}, ''))",
    )
    return union_by_name(
        [
            sum_row_counts(warehouse.read("core_profiles"), profiles="1"),
            sum_row_counts(
                views.values(warehouse, "measurements"), measurements=values_per_level
            ),
            counts_from_files,
            sum_row_counts(warehouse.read(LEDGER), processedfiles="1"),
        ]
    )


def _read_files(
    warehouse: Warehouse,
    drop_dir: str | None,
    kind: FileKind,
    variables: Collection[str] | None = None,
) -> DataFrame:
    projection = Projection(None if variables is None else {*PROFILE_KEY, *variables})
    return with_records_and_levels(
        decode_kinds(read_deliveries(warehouse, drop_dir), [kind], projection)
    )


def _explode_grid(
    files: DataFrame,
    variables: Collection[str],
    axes: Mapping[str, str],
    arrays: dict[str, str],
) -> DataFrame:
    """Explode each file into one row per grid cell, with its float, cycle and values from ``arrays``.

    ``axes`` maps index columns to axis names. ``arrays`` holds SQL expressions over ``grid``,
    a map column of the ``variables`` aligned to those axes.
    """
    selected_variables = f"map_filter(data, (name, _) -> name IN ({literal_list([*PROFILE_KEY, *variables])}))"
    aligned_df = with_expressions(
        files, grid=align_to_axes(selected_variables, map(literal, axes.values()))
    )
    shape = {index: axis_size(axis) for index, axis in axes.items()}
    return explode_cells(aligned_df, shape, _KEY_ARRAYS | arrays, ["file_id"])

"""Spark SQL expressions that flatten the N-dimensional variables of decoded files into table rows.

Every table is built in two steps. `align_to_axes` aligns variables to common axes by repeating or
transposing their values, and `explode_cells` zips them into one row per cell. Neither step shuffles
or copies a file's arrays onto its output rows.

In this module, *variable* is an expression of type ``struct<type, axes, numbers, texts>``, and
*variables* is an expression for a map of those structs, keyed by lowercase name.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from halocline.functions.sql import literal, literal_list, quoted
from halocline.operators.columns import with_expressions

# Candidate record axes, in priority order. A file with none of them has a single record.
RECORD_AXES = ("N_PROF", "N_MEASUREMENT", "N_CYCLE")
LEVEL_AXIS = "N_LEVELS"

# Variables that supply a record's position and time, even when stored as per-level coordinates.
RECORD_COORDINATES = ("latitude", "longitude", "juld")

_DECIMAL_NUMBER = r"\A[-+]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?\d++)?\z"
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def with_variable_map(decoded_df: DataFrame) -> DataFrame:
    """Add ``data`` (a map of the file's variables by name) and ``record_axis`` ('' for a single record)."""
    when_clauses = " ".join(
        f"WHEN map_contains_key(sizes, '{axis}') THEN '{axis}'" for axis in RECORD_AXES
    )
    return with_expressions(
        decoded_df,
        data="map_from_entries(transform(filter(variables, v -> v.key IS NOT NULL), v -> struct(v.key, v.data)))",
        record_axis=f"CASE {when_clauses} ELSE '' END",
    )


def with_records_and_levels(decoded_df: DataFrame) -> DataFrame:
    """Add the ``records`` and ``levels`` variable maps, plus ``record_count`` and ``level_count``.

    ``records`` holds variables on the record axis, and the first value of any other variable with at
    most one axis. ``levels`` holds variables on the level axis, alone or with the record axis.
    Higher-rank variables are excluded from both.
    """
    level_axis = literal(LEVEL_AXIS)
    record_variables = f"""map_filter(data, (name, v) -> if(array_contains(v.axes, {level_axis}),
        name IN ({literal_list(RECORD_COORDINATES)}) AND array_contains(coordinates, name),
        size(v.axes) <= 1))"""
    level_variables = f"""map_filter(data, (name, v) ->
        v.axes IN (array({level_axis}), array(record_axis, {level_axis}), array({level_axis}, record_axis)))"""
    return with_expressions(
        with_variable_map(decoded_df),
        records=align_to_axes(record_variables, ["record_axis"]),
        levels=align_to_axes(level_variables, ["record_axis", level_axis]),
        record_count="if(data IS NULL, 0, coalesce(sizes[record_axis], 1))",
        level_count=axis_size(LEVEL_AXIS),
    )


def axis_size(axis: str) -> str:
    return f"coalesce(sizes[{literal(axis)}], 0)"


def align_to_axes(variables: str, axes: Iterable[str]) -> str:
    """Align variables to ``axes`` (expressions for axis names), with one value per cell in row-major order.

    Values repeat along any axis a variable lacks. Along an axis not in ``axes``, only the first value is used.
    """
    target_axes = f"array({', '.join(axes)})"
    stride = """if(array_contains(v.axes, axis),
        aggregate(slice(v.axes, int(array_position(v.axes, axis)) + 1, size(v.axes)), 1, (n, a) -> n * sizes[a]),
        0)"""
    offsets = f"""aggregate(
        transform({target_axes}, axis -> struct(coalesce(sizes[axis], 1) AS size, {stride} AS stride)),
        array(0),
        (starts, step) -> flatten(transform(starts,
            start -> transform(array_repeat(start, step.size), (base, i) -> base + i * step.stride))))"""
    return f"""transform_values({variables}, (_, v) -> if(v.axes = {target_axes}, v, struct(
        v.type AS type,
        {target_axes} AS axes,
        if(v.numbers IS NULL, NULL, transform({offsets}, i -> get(v.numbers, i))) AS numbers,
        if(v.texts IS NULL, NULL, transform({offsets}, i -> get(v.texts, i))) AS texts)))"""


def repeat_each(values: str, times: str) -> str:
    """Repeat each array element consecutively, e.g. to expand record values to one per level."""
    return f"flatten(transform({values}, one -> array_repeat(one, {times})))"


def has_non_numeric_text(variable: str) -> str:
    return f"(exists({variable}.texts, one -> NOT one RLIKE {literal(_DECIMAL_NUMBER)}) IS TRUE)"


def as_texts(variable: str) -> str:
    """Cast a variable's values to strings, formatting integers without a decimal point."""
    formatted = f"if({variable}.type = 'bigint', string(bigint(one)), string(one))"
    return (
        f"coalesce({variable}.texts, transform({variable}.numbers, one -> {formatted}))"
    )


def as_numbers(variable: str) -> str:
    """Cast a variable's values to doubles. Non-numeric text becomes null."""
    parsed = f"if(one RLIKE {literal(_DECIMAL_NUMBER)}, double(one), NULL)"
    return f"coalesce({variable}.numbers, transform({variable}.texts, one -> {parsed}))"


def as_integers(variable: str) -> str:
    return f"transform({as_numbers(variable)}, number -> {cast_or_null('number', 'bigint')})"


def cast_or_null(value: str, data_type: str) -> str:
    """Cast a decoded double or string to ``data_type``, returning null if the cast fails."""
    return f"try_cast({f'rint({value})' if data_type in _INTEGER_TYPES else value} AS {data_type})"


def explode_cells(
    files_df: DataFrame,
    shape: Mapping[str, str],
    arrays: Mapping[str, str],
    keep_cols: Iterable[str] = (),
) -> DataFrame:
    """Explode each file's arrays into one row per grid cell.

    Args:
        shape: Maps each axis's zero-based index column name to the axis size, outermost axis first.
        arrays: Maps each output column to a flat array of values. Null or short arrays are padded with nulls.
        keep_cols: Columns of ``files_df`` to repeat on every row.
    """
    keep_cols = list(keep_cols)
    size_cols = [f"__size_{axis}" for axis in range(len(shape))]
    zip_args = ", ".join(f"__array_{i}" for i in range(len(arrays)))
    cells_df = files_df.selectExpr(
        *keep_cols,
        *(f"{size} AS {name}" for name, size in zip(size_cols, shape.values())),
        *(
            f"coalesce({values}, array()) AS __array_{i}"
            for i, values in enumerate(arrays.values())
        ),
    ).selectExpr(
        *keep_cols,
        *size_cols,
        f"posexplode(arrays_zip({zip_args}, array_repeat(true, {' * '.join(size_cols)}))) AS (__position, __cell)",
    )
    indexes = [
        f"int(__position DIV ({' * '.join(['1', *size_cols[axis + 1 :]])}) % {size_cols[axis]}) AS {name}"
        for axis, name in enumerate(shape)
    ]
    values = [f"__cell.__array_{i} AS {quoted(name)}" for i, name in enumerate(arrays)]
    return cells_df.filter(f"__position < {' * '.join(size_cols)}").selectExpr(
        *keep_cols, *indexes, *values
    )

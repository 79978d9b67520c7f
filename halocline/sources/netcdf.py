"""Decode NetCDF classic files (32- and 64-bit offsets) into a fixed nested schema on the executors.

Python only converts bytes to typed arrays. The Spark expressions in `halocline.operators.arrays`
map those arrays to tables. Large files are never fully loaded into memory: record offsets are
computed from the header, and only the required byte ranges are read.
"""

import math
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import nullcontext
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from halocline.operators.arrays import LEVEL_AXIS, RECORD_AXES
from halocline.sources.drop_folders import ByteRangeReader, FileSystemCache

_ATTRIBUTES_TYPE = "array<struct<name: string, text: string, number: double>>"

# `axes` and `sizes` exclude string-length dimensions. `key` is the lowercase name, or null if a later variable
# with the same name shadows it. Values are flattened in row-major order into either `numbers` or `texts`.
# When slicing by record, `sizes` holds the slice's shape and `starts` holds its offset along each axis.
DECODED_SCHEMA = f"""
    error string,
    dimensions array<struct<name: string, size: bigint, unlimited: boolean>>,
    attributes {_ATTRIBUTES_TYPE},
    sizes map<string, int>,
    starts map<string, int>,
    coordinates array<string>,
    variables array<struct<
        name: string, key: string, stored_type: string, dimensions: array<string>, attributes: {_ATTRIBUTES_TYPE},
        data: struct<type: string, axes: array<string>, numbers: array<double>, texts: array<string>>>>
"""

# NetCDF type codes mapped to type names and big-endian dtypes.
_TYPES = {
    1: ("byte", np.dtype("i1")),
    2: ("char", np.dtype("u1")),
    3: ("short", np.dtype(">i2")),
    4: ("int", np.dtype(">i4")),
    5: ("float", np.dtype(">f4")),
    6: ("double", np.dtype(">f8")),
}
# Data offset width for each file signature, and the tags that identify header lists.
_OFFSET_BYTES = {b"CDF\x01": 4, b"CDF\x02": 8}
_DIMENSION_TAG = 10
_VARIABLE_TAG = 11
_ATTRIBUTE_TAG = 12
_UNKNOWN_RECORD_COUNT = 0xFFFFFFFF

# Flush decoded rows to Spark after this many input bytes, regardless of the input batch size.
_FLUSH_BYTES = 1 << 20
_SIGNATURE_PROBE_BYTES = 40
_MAX_RANGE_BYTES = 64 << 20


class Projection(NamedTuple):
    """The parts of each file to decode. Jobs specify this because Spark cannot push projections down into Python.

    Attributes:
        variables: Lowercase variable names to decode. Defaults to all.
        headers: Whether to include original names, stored types, dimensions and attributes.
        first_values: Number of leading values per variable to preview in catalogs. Defaults to all.
        every_value: Whether to slice each variable's flattened values into ordered chunks instead of by record.
    """

    variables: Collection[str] | None = None
    headers: bool = False
    first_values: int | None = None
    every_value: bool = False


class UnreadableFileError(ValueError):
    """The content is not NetCDF classic, or its header or data is truncated."""


class _Declaration(NamedTuple):
    """The part of a variable's header entry that is independent of dimension sizes."""

    name: str
    key: str
    dimension_ids: list[int]
    attributes: dict[str, str | list[float]]
    stored_type: str
    dtype: np.dtype
    encoded: bytes


class _Variable(NamedTuple):
    """A variable's layout. ``slab`` is the byte length of the data at ``begin``, or of one record if interleaved."""

    declared: _Declaration
    dimensions: list[str]
    begin: int
    slab: int
    is_interleaved: bool


class _ClassicFile:
    """Header parser and data reader for a NetCDF classic file.

    Files in an archive tend to declare the same variables. ``declaration_cache`` holds declarations
    from earlier files, keyed by byte prefix, which avoids most of the parsing.
    """

    def __init__(
        self,
        content: bytes | ByteRangeReader,
        declaration_cache: dict[bytes, _Declaration],
    ):
        self._content = content
        self._at = 4
        self._seen = declaration_cache
        if content[:4] not in _OFFSET_BYTES:
            raise UnreadableFileError(_describe_unsupported_format(content[:4]))
        self._offset_bytes, record_count = _OFFSET_BYTES[content[:4]], self._number()
        self.sizes = dict(
            self._list(_DIMENSION_TAG, lambda: (self._name(), self._number()))
        )
        self.unlimited = next(
            (name for name, size in self.sizes.items() if size == 0), None
        )
        self.attributes = dict(self._list(_ATTRIBUTE_TAG, self._attribute))
        self.variables = self._list(
            _VARIABLE_TAG, partial(self._variable, list(self.sizes))
        )

        # Variables on the unlimited dimension are interleaved, padded to four bytes unless there is only one.
        record_vars = [
            variable for variable in self.variables if variable.is_interleaved
        ]
        self._record_bytes = sum(
            var.slab + (-var.slab % 4 if len(record_vars) > 1 else 0)
            for var in record_vars
        )
        if record_count == _UNKNOWN_RECORD_COUNT:
            start = min(
                (variable.begin for variable in record_vars), default=len(content)
            )
            record_count = max(0, len(content) - start) // max(1, self._record_bytes)
        if self.unlimited is not None:
            self.sizes[self.unlimited] = record_count
        self._check_extent()

    def raw(self, variable: _Variable, window: Mapping[str, range]) -> bytes:
        """Read the variable's raw bytes, restricted to the given range along each axis in ``window``."""
        declaration, dimensions, begin, slab, is_interleaved = variable
        if not window and not is_interleaved:
            return self._content[begin : begin + slab]
        sizes = [*map(self.sizes.get, dimensions), declaration.dtype.itemsize]
        strides = [math.prod(sizes[axis + 1 :]) for axis in range(len(sizes))]
        strides[0] = self._record_bytes if is_interleaved else strides[0]
        spans = [
            window.get(name, range(size))
            for name, size in zip([*dimensions, None], sizes)
        ]
        return self._gather(begin, spans, strides) if all(spans) else b""

    def share(
        self, variable: _Variable, item_size: int, number: int, num_slices: int
    ) -> bytes:
        """Read slice ``number`` of ``num_slices`` from the variable's raw values, each ``item_size`` bytes long."""
        if not 0 < item_size <= variable.slab:
            # The variable is a single string stored along the unlimited dimension.
            return b"" if number else self.raw(variable, {})
        record_count = self.sizes[self.unlimited] if variable.is_interleaved else 1
        spans = _runs(record_count, variable.slab // item_size, number, num_slices)
        strides = [self._record_bytes, item_size, 1]
        return (
            self._gather(variable.begin, [*spans, range(item_size)], strides)
            if spans and all(spans)
            else b""
        )

    def _gather(self, begin: int, spans: list[range], strides: list[int]) -> bytes:
        """Read a hyperslab, recursively splitting it in half if its enclosing byte range is too large."""
        start, last = (
            begin + sum(span[end] * stride for span, stride in zip(spans, strides))
            for end in (0, -1)
        )
        if last - start < _MAX_RANGE_BYTES:
            return np.ndarray(
                list(map(len, spans)), "u1", self._content[start : last + 1], 0, strides
            ).tobytes()
        axis, span = next(
            (axis, span) for axis, span in enumerate(spans) if len(span) > 1
        )
        halves = span[: len(span) // 2], span[len(span) // 2 :]
        return b"".join(
            self._gather(begin, [*spans[:axis], half, *spans[axis + 1 :]], strides)
            for half in halves
        )

    def _check_extent(self) -> None:
        if any(size >= 2**31 for size in self.sizes.values()):
            raise UnreadableFileError("the header declares a negative dimension")
        for declaration, _, begin, slab, is_interleaved in self.variables:
            slab_count = self.sizes[self.unlimited] if is_interleaved else 1
            if not slab:
                raise UnreadableFileError(
                    f"{declaration.name} has an unlimited dimension that is not its first"
                )
            if slab_count and begin + (
                slab_count - 1
            ) * self._record_bytes + slab > len(self._content):
                raise UnreadableFileError(
                    f"the file ends inside the data of {declaration.name}"
                )

    def _take(self, num_bytes: int) -> bytes:
        start, self._at = self._at, self._at + num_bytes + -num_bytes % 4
        if self._at > len(self._content):
            raise UnreadableFileError("the file ends inside its header")
        return self._content[start : start + num_bytes]

    def _number(self) -> int:
        return int.from_bytes(self._take(4))

    def _name(self) -> str:
        name = self._take(self._number()).decode(errors="ignore")
        if not name:
            raise UnreadableFileError("the header has an empty name")
        return name

    def _type(self) -> tuple[str, np.dtype]:
        code = self._number()
        if code not in _TYPES:
            raise UnreadableFileError(f"the header names an unknown type, {code}")
        return _TYPES[code]

    def _list(self, expected_tag: int, read_item: Callable) -> list:
        tag, count = self._number(), self._number()
        if tag != expected_tag and (tag, count) != (0, 0):
            raise UnreadableFileError("the header is malformed")
        return [read_item() for _ in range(count)]

    def _attribute(self) -> tuple[str, str | list[float]]:
        name, (stored_type, dtype) = self._name(), self._type()
        raw = self._take(self._number() * dtype.itemsize)
        return name, (
            _text(raw) if stored_type == "char" else np.frombuffer(raw, dtype).tolist()
        )

    def _declaration(self) -> _Declaration:
        start = self._at
        prefix = self._content[start : start + _SIGNATURE_PROBE_BYTES]
        cached = self._seen.get(prefix)
        if (
            cached
            and self._content[start : start + len(cached.encoded)] == cached.encoded
        ):
            self._at += len(cached.encoded)
            return cached
        name = self._name()
        dimension_ids = [self._number() for _ in range(self._number())]
        attributes, (stored_type, dtype) = (
            dict(self._list(_ATTRIBUTE_TAG, self._attribute)),
            self._type(),
        )
        # Spark would substitute ${...} in a column name, even between backticks.
        key = name.lower().replace("${", "$_{")
        encoded = self._content[start : self._at]
        self._seen[prefix] = _Declaration(
            name, key, dimension_ids, attributes, stored_type, dtype, encoded
        )
        return self._seen[prefix]

    def _variable(self, dimension_names: list[str]) -> _Variable:
        declaration = self._declaration()
        begin = int.from_bytes(self._take(4 + self._offset_bytes)[4:])
        try:
            dimensions = [
                dimension_names[dimension_id]
                for dimension_id in declaration.dimension_ids
            ]
        except IndexError:
            raise UnreadableFileError(
                f"{declaration.name} lies on a dimension that is not declared"
            ) from None
        is_interleaved = dimensions[:1] == [self.unlimited]
        slab = math.prod(
            map(self.sizes.get, dimensions[is_interleaved:]),
            start=declaration.dtype.itemsize,
        )
        return _Variable(declaration, dimensions, begin, slab, is_interleaved)


def _describe_unsupported_format(content: bytes) -> str:
    if not content:
        return "the file is empty"
    if content.startswith(b"\x89HDF"):
        return "the file is HDF5 (NetCDF-4); convert it to the classic format"
    return "the file does not start with a NetCDF classic signature"


def _text(raw: bytes) -> str:
    """Decode and clean bytes like `halocline.functions.text.clean_text`, since Arrow strings must be valid UTF-8."""
    return raw.decode(errors="ignore").strip().strip("\0")


_BYTE_TO_TEXT = [_text(bytes([code])) for code in range(256)]


def _get_value_axes(variables: list[_Variable]) -> set[str]:
    """Return the dimensions that index values. One used only as the last axis of char variables is a string length."""
    return {
        name
        for var in variables
        for name in var.dimensions[: -1 if var.declared.stored_type == "char" else None]
    }


def _runs(
    num_rows: int, num_columns: int, number: int, num_slices: int
) -> list[range] | None:
    """Return the row and column ranges of a grid slice. Split by row, and also by column if there are too few rows."""
    row_splits = max(1, min(num_slices, num_rows))
    column_splits = max(1, min(num_slices // row_splits, num_columns))
    if number >= row_splits * column_splits:
        return None
    axis_splits = zip(
        (num_rows, num_columns),
        divmod(number, column_splits),
        (row_splits, column_splits),
    )
    return [
        range(size * index // splits, size * (index + 1) // splits)
        for size, index, splits in axis_splits
    ]


def _compute_slice_window(
    sizes: Mapping[str, int], number: int, num_slices: int
) -> dict[str, range] | None:
    """Return a slice's index range on each axis. Split by record, and also by level if there are too few records.

    All other axes are restricted to their first index. The slice may be empty.
    """
    record_axis = next((axis for axis in RECORD_AXES if axis in sizes), None)
    if not (
        spans := _runs(
            sizes.get(record_axis, 1), sizes.get(LEVEL_AXIS, 1), number, num_slices
        )
    ):
        return None
    spans_by_axis = dict(zip((record_axis, LEVEL_AXIS), spans))
    return {
        axis: spans_by_axis.get(axis, range(min(1, size)))
        for axis, size in sizes.items()
    }


def _decode_variable(
    file: _ClassicFile,
    variable: _Variable,
    value_axes: set[str],
    window: Mapping[str, range],
    max_values: int | None,
    value_slice: tuple[int, int] | None,
) -> dict:
    declaration = variable.declared
    axes = variable.dimensions
    has_string_axis = not value_axes.issuperset(axes)
    item_size = file.sizes[axes[-1]] if has_string_axis else declaration.dtype.itemsize
    raw = (
        file.share(variable, item_size, *value_slice)
        if value_slice
        else file.raw(variable, window)
    )
    raw = raw[: None if max_values is None else max_values * item_size]
    if declaration.stored_type != "char":
        return {"axes": axes, **_decode_numbers(raw, declaration)}
    if not has_string_axis:
        return {
            "type": "string",
            "axes": axes,
            "texts": [_BYTE_TO_TEXT[code] for code in raw],
        }
    if not item_size:
        return {
            "type": "string",
            "axes": [],
            "texts": [] if value_slice and value_slice[0] else [""],
        }
    texts = [
        _text(raw[start : start + item_size]) for start in range(0, len(raw), item_size)
    ]
    return {"type": "string", "axes": axes[:-1], "texts": texts}


def _decode_numbers(raw: bytes, declaration: _Declaration) -> dict:
    """Decode to doubles (lossless for all classic types), replace fill values with NaN, and apply scale and offset."""
    numeric_attrs = {
        name: value
        for name, value in declaration.attributes.items()
        if value and isinstance(value, list)
    }
    numbers = np.frombuffer(raw, declaration.dtype).astype(np.float64)
    for fill_value in numeric_attrs.get("_FillValue", []) + numeric_attrs.get(
        "missing_value", []
    ):
        numbers[numbers == fill_value] = np.nan
    is_packed = "scale_factor" in numeric_attrs or "add_offset" in numeric_attrs
    if is_packed:
        numbers = (
            numbers * numeric_attrs.get("scale_factor", [1])[0]
            + numeric_attrs.get("add_offset", [0])[0]
        )
    return {
        "type": "double" if is_packed or declaration.dtype.kind == "f" else "bigint",
        "numbers": numbers,
    }


def _attribute_rows(attributes: dict[str, str | list[float]]) -> list[tuple]:
    return [
        (
            (name, value, None)
            if isinstance(value, str)
            else (name, None, value[0] if value else None)
        )
        for name, value in attributes.items()
    ]


def decode_content(
    content: bytes | ByteRangeReader,
    projection: Projection = Projection(),
    declaration_cache: dict | None = None,
    number: int = 0,
    slices: int = 1,
) -> dict | None:
    """Decode a file, or slice ``number`` of it, into a `DECODED_SCHEMA` row. Unreadable files set only ``error``.

    Return None for any slice after the first that has no data assigned to it.
    """
    try:
        file = _ClassicFile(
            content, {} if declaration_cache is None else declaration_cache
        )
    except UnreadableFileError as error:
        return None if number else {"error": str(error)}
    value_axes = _get_value_axes(file.variables)
    sizes, window = {
        name: size for name, size in file.sizes.items() if name in value_axes
    }, {}
    value_slice = (number, slices) if slices > 1 and projection.every_value else None
    if (
        slices > 1
        and not value_slice
        and (window := _compute_slice_window(sizes, number, slices)) is None
    ):
        return None
    if projection.first_values is not None and isinstance(content, ByteRangeReader):
        window = {
            axis: range(min(size, projection.first_values))
            for axis, size in sizes.items()
        }
    variables_by_key = {variable.declared.key: variable for variable in file.variables}
    variables = []
    coordinate_attrs = [file.attributes.get("coordinates")]
    for variable in file.variables:
        name, key, _, attributes, stored_type, _, _ = variable.declared
        coordinate_attrs.append(attributes.get("coordinates"))
        if projection.variables is None or key in projection.variables:
            data = _decode_variable(
                file, variable, value_axes, window, projection.first_values, value_slice
            )
            row = {
                "key": key if variables_by_key[key] is variable else None,
                "data": data,
            }
            if projection.headers:
                row |= {
                    "name": name,
                    "stored_type": stored_type,
                    "dimensions": variable.dimensions,
                }
                row["attributes"] = _attribute_rows(attributes)
            variables.append(row)
    dimensions = [
        (name, size, name == file.unlimited) for name, size in file.sizes.items()
    ]
    return {
        "dimensions": dimensions if projection.headers else None,
        "attributes": _attribute_rows(file.attributes) if projection.headers else None,
        "sizes": [
            (axis, len(window[axis]) if window else size)
            for axis, size in sizes.items()
        ],
        "starts": [(axis, span.start) for axis, span in window.items()],
        "coordinates": sorted(
            {
                name
                for text in coordinate_attrs
                if isinstance(text, str)
                for name in text.lower().split()
            }
        ),
        "variables": variables,
    }


def decode(
    files_df: DataFrame,
    projection: Projection = Projection(),
    keep_content: bool = True,
) -> DataFrame:
    """Decode each file from its ``content`` bytes or its ``location``, adding the `DECODED_SCHEMA` columns.

    Each file is split into at most ``slices`` rows. If ``slice`` is set, only that slice is returned. With
    ``keep_content``, slice 0 retains ``content``. Missing content or 0 slices produces a row of nulls.
    """
    decoded_schema = StructType.fromDDL(f"slice int, {DECODED_SCHEMA}")
    arrow_type = to_arrow_type(decoded_schema)

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], rows: list[dict]
    ) -> pa.RecordBatch:
        passthrough = batch.drop_columns(["content", "slice"]).take(row_indices)
        content_indices = [
            index if keep_content and not row["slice"] else None
            for index, row in zip(row_indices, rows)
        ]
        values = pa.array(rows, arrow_type, from_pandas=True).flatten()
        columns = [
            *passthrough.columns,
            batch["content"].take(pa.array(content_indices, pa.int32())),
            *values,
        ]
        return pa.RecordBatch.from_arrays(
            columns, [*passthrough.schema.names, "content", *arrow_type.names]
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_systems = FileSystemCache()
        for batch in batches:
            row_indices = []
            rows = []
            pending_bytes = 0
            declaration_cache = {}
            for index, file in enumerate(
                batch.select(["location", "slice", "slices"]).to_pylist()
            ):
                with (
                    file_systems.open(file["location"])
                    if file["location"]
                    else nullcontext()
                ) as handle:
                    content = (
                        batch["content"][index].as_py()
                        if handle is None
                        else ByteRangeReader(handle)
                    )
                    num_slices = 0 if content is None else file["slices"]
                    for slice_index in (
                        range(max(num_slices, 1))
                        if file["slice"] is None
                        else [file["slice"]]
                    ):
                        row = (
                            decode_content(
                                content,
                                projection,
                                declaration_cache,
                                slice_index,
                                num_slices,
                            )
                            if num_slices
                            else {}
                        )
                        if row is None:
                            break
                        row_indices.append(index)
                        rows.append(row | {"slice": slice_index})
                        pending_bytes += len(content or b"") // max(num_slices, 1)
                        if pending_bytes >= _FLUSH_BYTES:
                            yield build_output_batch(batch, row_indices, rows)
                            row_indices, rows, pending_bytes = [], [], 0
            if rows:
                yield build_output_batch(batch, row_indices, rows)

    passthrough_schema = StructType(
        [field for field in files_df.schema if field.name not in ("content", "slice")]
    )
    return files_df.mapInArrow(
        decode_batches,
        StructType(
            passthrough_schema.add("content", "binary").fields + decoded_schema.fields
        ),
    )

"""A NetCDF classic writer and a reference reader that is independent of the library's implementation."""

import io
import math
import struct
from dataclasses import dataclass, field

import numpy as np

_DTYPES = {1: "i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}
TYPE_NAMES = {
    "i1": "byte",
    "S1": "char",
    "i2": "short",
    "i4": "int",
    "f4": "float",
    "f8": "double",
}
FILL_VALUE = 99999


@dataclass
class Variable:
    dimensions: tuple[str, ...]
    stored: np.ndarray
    attributes: dict = field(default_factory=dict)


@dataclass
class NetCDFFile:
    variables: dict[str, Variable]
    sizes: dict[str, int]
    unlimited: str | None
    attributes: dict


def numbers(dimensions: str, values, dtype: str = ">f8", **attributes) -> Variable:
    """Build a numeric variable, replacing None with the fill value."""
    data = np.array(values, dtype=object)
    if any(value is None for value in data.flat):
        data, attributes = np.where(np.equal(data, None), FILL_VALUE, data), {
            "_FillValue": FILL_VALUE,
            **attributes,
        }
    return Variable(tuple(dimensions.split()), data.astype(dtype), attributes)


def texts(dimensions: str, values, width: int = 64) -> Variable:
    """Build a space-padded character variable whose last dimension is the string length."""
    data = np.array(values, dtype=object)
    raw = b"".join(
        (value if isinstance(value, bytes) else value.encode()).ljust(width)
        for value in data.flat
    )
    return Variable(
        (*dimensions.split(), f"STRING{width}"),
        np.frombuffer(raw, "S1").reshape(*data.shape, width),
    )


def letters(dimensions: str, values) -> Variable:
    """Build a character variable with one character per element."""
    return Variable(tuple(dimensions.split()), np.array(values, dtype="S1"))


def encode_netcdf(
    variables: dict[str, Variable],
    unlimited: str | None = None,
    version: int = 1,
    **attributes,
) -> bytes:
    sizes = {
        name: size
        for variable in variables.values()
        for name, size in zip(variable.dimensions, variable.stored.shape)
    }
    record_vars = [
        name
        for name, variable in variables.items()
        if variable.dimensions[:1] == (unlimited,)
    ]

    def get_slab_size(name: str) -> int:
        return (
            math.prod(variables[name].stored.shape[name in record_vars :])
            * variables[name].stored.itemsize
        )

    def encode_header(offsets: dict[str, int]) -> bytes:
        dimensions = [
            _name(name) + _pack_ints(0 if name == unlimited else size)
            for name, size in sizes.items()
        ]
        entries = [
            _name(name)
            + _pack_ints(
                len(variable.dimensions), *map(list(sizes).index, variable.dimensions)
            )
            + _encode_attributes(variable.attributes)
            + _pack_ints(
                _get_type_code(variable.stored),
                get_slab_size(name) + -get_slab_size(name) % 4,
            )
            + offsets.get(name, 0).to_bytes(4 * version)
            for name, variable in variables.items()
        ]
        metadata = (
            _encode_tagged_list(10, dimensions)
            + _encode_attributes(attributes)
            + _encode_tagged_list(11, entries)
        )
        return (
            b"CDF" + bytes([version]) + _pack_ints(sizes.get(unlimited, 0)) + metadata
        )

    offsets, position = {}, len(encode_header({}))
    fixed_vars = [name for name in variables if name not in record_vars]
    for name in fixed_vars + record_vars:
        offsets[name], position = (
            position,
            position + get_slab_size(name) + -get_slab_size(name) % 4,
        )
    pad = _pad_to_four_bytes if len(record_vars) > 1 else bytes
    records = [
        pad(variables[name].stored[i : i + 1].tobytes())
        for i in range(sizes.get(unlimited, 0))
        for name in record_vars
    ]
    return encode_header(offsets) + b"".join(
        [_pad_to_four_bytes(variables[name].stored.tobytes()) for name in fixed_vars]
        + records
    )


def decode_netcdf(content: bytes) -> NetCDFFile | None:
    """Parse a NetCDF classic file, returning None if it is truncated or in another format."""
    if content[:4] not in (b"CDF\x01", b"CDF\x02"):
        return None
    stream = io.BytesIO(content[4:])

    def read_padded(num_bytes: int) -> bytes:
        return struct.unpack(
            f"{num_bytes}s{-num_bytes % 4}x", stream.read(num_bytes + -num_bytes % 4)
        )[0]

    def read_int() -> int:
        return int.from_bytes(read_padded(4))

    def read_tagged_list(read_value) -> list:
        read_int()
        return [
            (read_padded(read_int()).decode(), read_value()) for _ in range(read_int())
        ]

    def read_attribute():
        dtype = np.dtype(_DTYPES[read_int()])
        raw = read_padded(read_int() * dtype.itemsize)
        return raw if dtype.kind == "S" else np.frombuffer(raw, dtype).tolist()

    def read_variable_entry() -> tuple:
        dimensions = tuple(list(sizes)[read_int()] for _ in range(read_int()))
        return (
            dimensions,
            dict(read_tagged_list(read_attribute)),
            np.dtype(_DTYPES[read_int()]),
            read_int(),
            read_padded(4 * content[3]),
        )

    try:
        num_records, sizes = read_int(), dict(read_tagged_list(read_int))
        attributes = dict(read_tagged_list(read_attribute))
        entries = dict(read_tagged_list(read_variable_entry))
        unlimited = next((name for name in sizes if sizes[name] == 0), None)
        sizes = {name: size or num_records for name, size in sizes.items()}
        slab_sizes = [
            size
            for dimensions, _, _, size, _ in entries.values()
            if unlimited in dimensions
        ]
        variables = {}
        for name, (
            dimensions,
            variable_attributes,
            dtype,
            _,
            offset,
        ) in entries.items():
            length = (
                math.prod(sizes[dim] for dim in dimensions if dim != unlimited)
                * dtype.itemsize
            )
            record_stride = sum(slab_sizes) if len(slab_sizes) > 1 else length
            starts = [
                int.from_bytes(offset) + i * record_stride
                for i in range(num_records if unlimited in dimensions else 1)
            ]
            data = np.frombuffer(
                b"".join(content[start : start + length] for start in starts), dtype
            )
            variables[name] = Variable(
                dimensions,
                data.reshape([sizes[dim] for dim in dimensions]),
                variable_attributes,
            )
    except (struct.error, ValueError):
        return None
    return NetCDFFile(variables, sizes, unlimited, attributes)


def _pack_ints(*values: int) -> bytes:
    return struct.pack(f">{len(values)}i", *values)


def _pad_to_four_bytes(raw: bytes) -> bytes:
    return raw + bytes(-len(raw) % 4)


def _name(name: str) -> bytes:
    return _pack_ints(len(name.encode())) + _pad_to_four_bytes(name.encode())


def _encode_tagged_list(tag: int, items: list[bytes]) -> bytes:
    return _pack_ints(tag if items else 0, len(items)) + b"".join(items)


def _get_type_code(values: np.ndarray) -> int:
    return next(
        code for code, dtype in _DTYPES.items() if values.dtype == np.dtype(dtype)
    )


def _encode_attributes(attributes: dict) -> bytes:
    arrays = {
        name: (
            np.frombuffer(value.encode(), "S1")
            if isinstance(value, str)
            else np.array(value, ">f8", ndmin=1)
        )
        for name, value in attributes.items()
    }
    return _encode_tagged_list(
        12,
        [
            _name(name)
            + _pack_ints(_get_type_code(array), array.size)
            + _pad_to_four_bytes(array.tobytes())
            for name, array in arrays.items()
        ],
    )

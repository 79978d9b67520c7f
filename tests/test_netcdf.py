"""Tests for the NetCDF decoder on handcrafted and corrupt input. All files are synthetic."""

import numpy as np
import pytest

from halocline.sources.netcdf import Projection, decode_content
from tests.support.array_files import letters, numbers, texts, encode_netcdf
from tests.support.awkward import make_corrupt_files

# Example from the NetCDF format specification: dim = 5; short vx(dim) = 3, 1, 4, 1, 5.
MINIMAL_FILE = bytes.fromhex(
    "43444601 00000000"
    "0000000a 00000001 00000003 64696d00 00000005"
    "00000000 00000000"
    "0000000b 00000001 00000002 76780000 00000001 00000000 00000000 00000000 00000003 0000000c 00000050"
    "0003 0001 0004 0001 0005 8001"
)

# 64-bit offset format with two records of two interleaved variables: byte a(t) = 1, -2; float b(t) = 1.5, -2.0.
INTERLEAVED_FILE = bytes.fromhex(
    "43444602 00000002"
    "0000000a 00000001 00000001 74000000 00000000"
    "00000000 00000000"
    "0000000b 00000002"
    "00000001 61000000 00000001 00000000 00000000 00000000 00000001 00000004 000000000000007c"
    "00000001 62000000 00000001 00000000 00000000 00000000 00000005 00000004 0000000000000080"
    "01000000 3fc00000 fe000000 c0000000"
)


def decode_numeric_variables(content: bytes) -> dict[str, list[float]]:
    return {
        var["key"]: var["data"]["numbers"].tolist()
        for var in decode_content(content)["variables"]
    }


def test_decodes_specification_example():
    assert decode_numeric_variables(MINIMAL_FILE) == {"vx": [3, 1, 4, 1, 5]}


def test_decodes_interleaved_records_with_known_or_unknown_record_count():
    streaming_file = INTERLEAVED_FILE[:4] + b"\xff" * 4 + INTERLEAVED_FILE[8:]
    assert (
        decode_numeric_variables(INTERLEAVED_FILE)
        == decode_numeric_variables(streaming_file)
        == {"a": [1, -2], "b": [1.5, -2]}
    )


@pytest.mark.parametrize("slices", [2, 3, 7, 100])
@pytest.mark.parametrize(
    ("unlimited", "length"), [(None, 3), ("T", 3), ("T", 0), ("WORD", 3), ("WORD", 0)]
)
def test_slices_partition_all_values_in_order(unlimited, length, slices):
    num_records, word_length = (
        length if axis == unlimited else 3 for axis in ("T", "WORD")
    )
    variables = {
        "cube": numbers(
            "T X Y", np.arange(num_records * 35).reshape(num_records, 5, 7), ">i2"
        ),
        "square": numbers("X X", np.arange(25).reshape(5, 5)),
        "scalar": numbers("", 1.5),
        "names": texts("T", [f"name {i}" for i in range(num_records)], width=7),
        "flags": letters("X", list("abcde")),
        "word": letters("WORD", list("xyz"[:word_length])),
    }
    content = encode_netcdf(variables, unlimited)

    def decode_values(**slice_kwargs) -> dict[str, list]:
        decoded = decode_content(content, Projection(every_value=True), **slice_kwargs)[
            "variables"
        ]
        return {
            var["key"]: list(var["data"].get("texts", var["data"].get("numbers")))
            for var in decoded
        }

    parts = [decode_values(number=i, slices=slices) for i in range(slices)]
    assert {
        name: [value for part in parts for value in part[name]] for name in variables
    } == decode_values()
    assert max(len(part["cube"]) for part in parts) <= 2 * 105 / slices


def test_truncation_at_any_offset_returns_error():
    assert all(
        decode_content(INTERLEAVED_FILE[:length])["error"]
        for length in range(len(INTERLEAVED_FILE))
    )


def test_decoding_corrupt_files_does_not_raise():
    cache = {}
    for _, _, content in make_corrupt_files(copies=60):
        with np.errstate(all="ignore"):
            decoded = decode_content(content, Projection(headers=True), cache)
        assert ("error" in decoded) != ("variables" in decoded)

"""Test jobs on an archive of three synthetic floats, small enough to compute every expected row by hand.

Day 26722 is 1 March 2023, and one degree of a great circle is 111.195 km.
"""

from datetime import UTC, date, datetime

import pyarrow as pa
import pytest

from halocline.cli import get_jobs
from tests.support.awkward import BYTES, NAN, REAL, TEXT, TIMESTAMP, WHOLE, write_table

MARCH = datetime(2023, 3, 1, 12)
APRIL = datetime(2023, 4, 1)
NEW_YEARS_EVE = datetime(2024, 12, 31)
LOADED_AT = datetime(2025, 1, 1, tzinfo=UTC)

KEY_FIELDS = {"platform_number": TEXT, "cycle_number": WHOLE}
POSITION_FIELDS = dict.fromkeys(["juld", "latitude", "longitude"], REAL)
PROFILE_FIELDS = {
    "row_id": WHOLE,
    **KEY_FIELDS,
    "direction": TEXT,
    **POSITION_FIELDS,
    "date_update": TEXT,
}

TABLES = {
    "float_meta": (
        dict.fromkeys(
            [
                "platform_number",
                "platform_type",
                "project_name",
                "pi_name",
                "date_update",
            ],
            TEXT,
        ),
        [("A", "APEX", " Alpha ", "n/a", "1"), ("B", "apex", r"\x42", None, None)],
    ),
    "core_profiles": (
        PROFILE_FIELDS,
        [
            (1, "A", 1, "A", 26722.5, 0.0, 1.0, "2"),
            (2, "A", 1, "D", 26000.0, 50.0, 50.0, "1"),
            (3, "A", 2, "D", 26753.0, 0.0, 2.0, None),
            (4, "B", 1, None, 27393.0, 0.0, -179.0, "1"),
            (5, "C", 1, "A", 999999.0, 5.0, 0.0, "1"),
        ],
    ),
    "bgc_profiles": (PROFILE_FIELDS, [(1, "A", 1, "A", 26722.5, -0.5, 1.0, "1")]),
    "float_tech": (
        {"row_id": WHOLE, **KEY_FIELDS, "date_update": TEXT},
        [(1, "A", 1, "1"), (2, "A", 1, "1")],
    ),
    "measurements": (
        {
            **KEY_FIELDS,
            "n_levels": WHOLE,
            **dict.fromkeys(["pres", "temp", "psal", "doxy"], REAL),
            "temp_qc": TEXT,
        },
        [
            ("A", 1, 0, -0.5, 20.0, 35.0, 200.0, r"\x31"),
            ("A", 1, 1, 60.0, 10.0, 35.0, 300.0, "4"),
            ("A", 2, 0, 10.0, NAN, None, None, None),
            ("B", 1, 0, 5.0, 2.0, None, None, "1"),
            ("C", 1, 0, None, None, 36.0, None, None),
        ],
    ),
    "trajectories": (
        KEY_FIELDS | POSITION_FIELDS,
        [
            ("A", 1, 26723.0, 0.0, -179.5),
            *[("A", 1, 26722.0, 0.0, 179.5)] * 2,
            ("D", 1, None, 0.0, 0.0),
        ],
    ),
    "processed_files": (
        {"filename": TEXT, "processed_at": TIMESTAMP},
        [("b.nc", LOADED_AT), ("a.nc", LOADED_AT), ("z.nc", None)],
    ),
    "user_requests": (
        {"request_id": WHOLE, "latitude": REAL, "longitude": REAL, "pressure": REAL}
        | {
            "wanted_year": pa.int32(),
            "wanted_month": pa.int32(),
            "direction": TEXT,
            **KEY_FIELDS,
        },
        [
            *[(1, 0.0, 1.5, 10.0, None, 3, "D", "A", 1)] * 2,
            (2, 123.0, 0.0, 10.0, 2023, 3, None, "A", 9),
        ],
    ),
    "staged_meta": (
        {
            "record_id": WHOLE,
            **dict.fromkeys(
                ["platform_number", "platform_type", "project_name", "pi_name"], BYTES
            ),
        }
        | dict.fromkeys(["sensors", "predeployment_calib_equation"], pa.list_(TEXT)),
        [
            (
                1,
                b" A\x00",
                b"AP\xffEX",
                b"a \x00",
                None,
                ["CTD"],
                ["pressure (psia), y=thermistor output", ""],
            ),
            (2, b"  ", b"x", b"x", b"x", None, None),
        ],
    ),
    "staged_profiles": (
        {
            "record_id": WHOLE,
            "platform_number": BYTES,
            "cycle_number": WHOLE,
            "vertical_sampling_scheme": BYTES,
        }
        | dict.fromkeys(["pres", "temp", "psal", "doxy", "nitrate"], pa.list_(REAL)),
        [
            *[
                (
                    1,
                    b"A ",
                    1,
                    b"Primary sampling:  mixed\n bins",
                    [1.0, NAN],
                    [9.0],
                    None,
                    [],
                    None,
                )
            ]
            * 2,
            (2, b"A", None, b"primary sampling: x", None, None, None, None, None),
        ],
    ),
    "embeddings": (
        {"vec_id": WHOLE, "embedding": pa.list_(pa.float32()), "label": pa.int32()},
        [
            (1, [1.0, 0.0], 7),
            (2, [3.0, 4.0], 8),
            (3, [2.0, 0.0], None),
            (4, [0.0, 0.0], 1),
            (5, [1.0], 1),
        ],
    ),
}
ARGUMENTS = {"record_lookup": ("A", 2, "a.nc")}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("by_hand")
    for name, (column_types, rows) in TABLES.items():
        write_table(path, name, column_types, rows)
    return str(path)


def test_record_lookup_returns_empty_for_unknown_key_and_rejects_partial_key(
    spark, folder
):
    assert get_jobs()["record_lookup"](spark, folder, "a", 2, "A.nc").isEmpty()
    with pytest.raises(ValueError, match="together with a cycle"):
        get_jobs()["record_lookup"](spark, folder, "A")

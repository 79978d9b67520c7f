"""A small archive made up mostly of edge cases. All data, including the corruption, is synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.array_files import letters, numbers, texts, encode_netcdf

NAN = math.nan
START_TIME = datetime(2025, 1, 1, tzinfo=UTC)
TIMESTAMP = pa.timestamp("us", "UTC")
TEXT = pa.string()
BYTES = pa.binary()
WHOLE = pa.int64()
REAL = pa.float64()

# The last two values normalize to the first during cleaning.
PLATFORM_NUMBERS = [
    "7000001",
    "7000002",
    "7000003",
    "7000004",
    "7000005",
    "Zé-9",
    "12",
    "7000001 ",
    r"\x37303030303031",
]
POSITIONS = [
    *[
        (0.0, 0.0),
        (0.0, 0.0),
        (0.3, -0.4),
        (-0.7, 0.5),
        (4.4, 0.0),
        (4.6, 0.0),
        (-45.0, 100.0),
    ],
    *[
        (10.0, 179.9),
        (10.2, -179.8),
        (10.0, 180.0),
        (10.0, -180.0),
        (90.0, 0.0),
        (89.7, 10.0),
        (89.7, -170.0),
    ],
    *[(-90.0, 33.0), (-99.999, -999.999), (NAN, 5.0), (None, None), (5.0, None)],
]
JULIAN_DAYS = [
    26722.0,
    26735.37,
    26735.37,
    26752.99999999999999,
    26752.9999,
    27087.5,
    27100.123456789,
    0.0,
    -1.0,
    999999.0,
    NAN,
    None,
]
VERSIONS = [
    "20230101000000",
    "20240101000000",
    "20240101000000",
    "",
    None,
    " 20250101000000",
]
STORED_TEXTS = [
    *[
        "Alpha",
        "ALPHA",
        "alpha",
        "it's ${odd}",
        "a`b.c",
        'two\nlines, "quoted"',
        "Zé\ufffd",
        "\u2003pad\x1c",
        "a \x00",
    ],
    *[
        r"\x41",
        r"\x41\x42",
        r"\x41 42",
        r"\xff34",
        r"\x313",
        r"\xzz",
        r" \x31",
        r"\x",
        "n/a",
        "Nan",
        "",
        None,
    ],
]
RAW_TEXTS = [
    b" Alpha  ",
    b"A\xffB",
    b"\xef\xbf\xbd\xfe\x010",
    b"a \x00",
    b"\x00\x00",
    b"\xc2\xa0x\xe2\x80",
    b"",
    None,
]
RAW_PLATFORM_NUMBERS = [
    b"7000001 ",
    b"7000002\x00",
    b"7000\xff003",
    b"7000777",
    b" 7000888",
    b"7000999",
    b"  ",
    None,
]
SAMPLING_SCHEMES = [
    b"Primary sampling:  averaged \n [2\xc2\xa0dbar]",
    b"Primary sampling:",
    b"x Primary sampling:y Primary sampling:",
    b"primary sampling: no",
    None,
]
EQUATIONS = [
    "pressure (psia); y=thermistor output",
    "y=thermistor output",
    "",
    "n/a",
    None,
]
COEFFICIENTS = [
    "PA0 = -1.5e-03, TA1=2",
    "A=1 A=2.",
    "G=1.5E-03 H=2e+02",
    "PTCA_0=7",
    "CPcor=1 A=.5 B=+1",
    "K\u2003=\xa03B=4",
    None,
]


def write_table(
    folder: Path, name: str, column_types: dict[str, pa.DataType], rows
) -> None:
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows],
        pa.schema(column_types),
    )
    pq.write_table(table, Path(folder, f"{name}.parquet"))


def write_inbox(folder: Path, files: list[tuple[str, str, bytes]]) -> None:
    column_types = {
        "file_id": WHOLE,
        "folder": TEXT,
        "filename": TEXT,
        "content": BYTES,
        "modified_at": TIMESTAMP,
    }
    rows = [
        (file_id, *file, START_TIME + timedelta(minutes=file_id))
        for file_id, file in enumerate(files, 1)
    ]
    write_table(folder, "inbox_files", column_types, rows)


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    _write_stored_tables(folder, rng)
    _write_staging_tables(folder, rng)
    _write_requests(folder, rng)
    _write_embeddings(folder, rng)
    write_inbox(folder, make_edge_case_files())
    _write_resent_files(folder)
    return str(folder)


def make_profile_file(
    floats=("7000001",),
    cycles=(1,),
    levels: int = 3,
    options: dict | None = None,
    **changes,
) -> bytes:
    """Build a NetCDF profile file. Extra keyword arguments add or replace variables; a None value removes one."""
    profile_count = len(floats)
    pressures = [
        [10.0 * level + record for level in range(levels)]
        for record in range(profile_count)
    ]
    variables = {
        "PLATFORM_NUMBER": texts("N_PROF", floats, 8),
        "CYCLE_NUMBER": numbers("N_PROF", cycles, ">i4"),
        "DIRECTION": letters("N_PROF", ["A", " ", "D"][:profile_count]),
        "JULD": numbers(
            "N_PROF",
            [26730.25 + record for record in range(profile_count)],
            units="days",
        ),
        "LATITUDE": numbers("N_PROF", [1.5] * profile_count),
        "LONGITUDE": numbers("N_PROF", [-2.5] * profile_count),
        "DATE_UPDATE": texts("", "20200101000000", 14),
        "PRES": numbers("N_PROF N_LEVELS", pressures, ">f4", units=" decibar\0"),
        "TEMP": numbers(
            "N_PROF N_LEVELS",
            [[0.1 * pressure for pressure in row] for row in pressures],
            ">f4",
        ),
    } | changes
    return encode_netcdf(
        {name: var for name, var in variables.items() if var is not None},
        **(options or {}),
    )


def make_meta_file(platform: str, coefficients: list[str], **changes) -> bytes:
    variables = {
        "PLATFORM_NUMBER": texts("", platform, 8),
        "PROJECT_NAME": texts("", b" Z\xc3\xa9\xff ta "),
        "PREDEPLOYMENT_CALIB_COEFFICIENT": texts("N_PARAM", coefficients),
        "PREDEPLOYMENT_CALIB_EQUATION": texts(
            "N_PARAM", EQUATIONS[: len(coefficients)]
        ),
    }
    return encode_netcdf(variables | changes, unlimited="N_PARAM")


def make_tech_file(cycles: list, names: list[str], values: list[str]) -> bytes:
    variables = {
        "PLATFORM_NUMBER": texts("", "7000002", 8),
        "CYCLE_NUMBER": numbers("N_TECH_PARAM", cycles, ">i4"),
        "TECHNICAL_PARAMETER_NAME": texts("N_TECH_PARAM", names, 15),
        "TECHNICAL_PARAMETER_VALUE": texts("N_TECH_PARAM", values, 7),
    }
    return encode_netcdf(variables, unlimited="N_TECH_PARAM")


def make_trajectory_file(platform: str, cycles: list, latitudes: list) -> bytes:
    variables = {
        "PLATFORM_NUMBER": texts("", platform, 8),
        "CYCLE_NUMBER": numbers("N_MEASUREMENT", cycles, ">i4"),
        "LATITUDE": numbers("N_MEASUREMENT", latitudes),
        "LONGITUDE": numbers("N_MEASUREMENT", [3.0] * len(cycles)),
        "POSITION_QC": letters("N_MEASUREMENT", ["1"] * len(cycles)),
        "CYCLE_NUMBER_INDEX": numbers("N_CYCLE", [1, None, 2], ">i4"),
        "JULD_ASCENT_END": numbers("N_CYCLE", [None, 26000.5, -4.0]),
        "GROUNDED": letters("N_CYCLE", ["Y", " ", "N"]),
    }
    return encode_netcdf(variables, unlimited="N_MEASUREMENT", version=2)


def make_edge_case_files() -> list[tuple[str, str, bytes]]:
    """Return (folder, filename, content) for each edge-case file, in arrival order."""
    two_profiles = {"floats": ["7000002", "7000009"], "cycles": [2, 2]}
    detailed_file = make_profile_file(
        **two_profiles,
        PSAL=numbers("N_LEVELS N_PROF", [[34.0, 35.0], [None, 35.1], [34.2, NAN]]),
        TEMP_QC=letters("N_PROF N_LEVELS", [["1", " ", "\0"], ["4", "1", "1"]]),
        STATION_PARAMETERS=texts(
            "N_PROF N_PARAM", [["PSAL", "", "temp_qc"], ["psal", "DOXY", "Pres"]], 16
        ),
        SCIENTIFIC_CALIB_COEFFICIENT=texts(
            "N_PROF N_CALIB N_PARAM", [[["a", "", "none"], ["b", "c", ""]]] * 2, 6
        ),
        HISTORY_PARAMETER=texts(
            "N_HISTORY N_PROF", [["PRES", ""], ["TEMP", "PSAL"], ["X", "Y"]], 5
        ),
        options={"unlimited": "N_HISTORY", "title": " odd\0", "revision": [3, 4]},
    )
    packed_temp = numbers(
        "N_PROF N_LEVELS",
        [[100, -7, 300]],
        ">i2",
        _FillValue=-7,
        scale_factor=0.002,
        add_offset=15.0,
    )
    level_positions = {
        "LATITUDE": numbers("N_LEVELS", [7.0, 7.1, None]),
        "LONGITUDE": numbers("N_LEVELS", [8.0] * 3),
    }
    pres_with_coordinates = numbers(
        "N_PROF N_LEVELS", [[1.0, -9.0, None]], coordinates="LATITUDE", missing_value=-9
    )
    no_record_variables = {
        "PLATFORM_NUMBER": texts("N_PROF", [], 8),
        "NEVER_ADDED": numbers("", 1.0),
    }
    return [
        (
            "sprof_files",
            "early.nc",
            make_profile_file(
                levels=2, DOXY=numbers("N_PROF N_LEVELS", [[200.0, None]])
            ),
        ),
        (
            "prof_files",
            "deep.nc",
            make_profile_file(levels=9, ICE_CHECKS=numbers("N_PROF", [2], "i1")),
        ),
        ("prof_files", "detailed.nc", detailed_file),
        ("prof_files", "cut.nc", detailed_file[:-7]),
        ("prof_files", "cut.nc", detailed_file[:60]),
        (
            "prof_files",
            "cut.nc",
            make_profile_file(
                cycles=[3], TEMP=packed_temp, JULD=numbers("N_PROF", [None])
            ),
        ),
        ("prof_files", "cut.nc", b"broken, but its name is taken"),
        ("prof_files", "known.nc", make_profile_file(cycles=[50])),
        (
            "prof_files",
            "deep.nc",
            make_profile_file(cycles=[51], NEVER_ADDED=numbers("", 1.0)),
        ),
        (
            "prof_files",
            "twice.nc",
            make_profile_file(["7000003"] * 3, [4, 5, 4], options={"version": 2}),
        ),
        (
            "prof_files",
            "drifting.nc",
            make_profile_file(
                cycles=[6], **level_positions, PRES=pres_with_coordinates, TEMP=None
            ),
        ),
        (
            "prof_files",
            "spelled.nc",
            make_profile_file(cycles=[7], temp=numbers("N_LEVELS", [5, 6, 7], ">i2")),
        ),
        (
            "prof_files",
            "worded.nc",
            make_profile_file(cycles=[8], LATITUDE=texts("N_PROF", ["2 deg N"])),
        ),
        (
            "prof_files",
            "quoted.nc",
            make_profile_file(
                CYCLE_NUMBER=texts("N_PROF", ["9"]), LATITUDE=texts("N_PROF", ["-2.5"])
            ),
        ),
        (
            "prof_files",
            "numeric.nc",
            make_profile_file(cycles=[10], PLATFORM_NUMBER=numbers("", 7000004, ">i4")),
        ),
        (
            "prof_files",
            "icy.nc",
            make_profile_file(
                cycles=[11], ICE_CHECKS=texts("N_PROF", ["many"]), LATE=texts("", "x")
            ),
        ),
        (
            "prof_files",
            "icy.nc",
            make_profile_file(
                cycles=[12], LATE=numbers("", 1.5), **{"odd.name`": numbers("", 2.0)}
            ),
        ),
        (
            "prof_files",
            "scheme.nc",
            make_profile_file(
                **two_profiles,
                levels=1,
                VERTICAL_SAMPLING_SCHEME=texts("N_PROF", SAMPLING_SCHEMES[:2]),
            ),
        ),
        ("prof_files", "nameless.nc", make_profile_file(PLATFORM_NUMBER=None)),
        (
            "prof_files",
            "half.nc",
            make_profile_file(["7000001", "7000001"], [13, None]),
        ),
        (
            "prof_files",
            "none.nc",
            encode_netcdf(no_record_variables, unlimited="N_PROF"),
        ),
        ("prof_files", "shared.nc", make_profile_file(cycles=[14])),
        ("prof_files", "upper.NC", make_profile_file(cycles=[52])),
        ("prof_files/old", "nested.nc", make_profile_file(cycles=[53])),
        ("sprof_files", "empty.nc", b""),
        ("sprof_files", "hdf.nc", b"\x89HDF\r\n\x1a\n" + bytes(40)),
        (
            "sprof_files",
            "rich.nc",
            make_profile_file(
                **two_profiles,
                levels=2,
                PRES=None,
                NITRATE=numbers("N_LEVELS", [1.0, 2.0]),
            ),
        ),
        (
            "meta_files",
            "shared.nc",
            make_meta_file(
                "7000001", ["TA0=1 G=1.5E-03 TA0=2", "PA0=9"], PI_NAME=texts("", "")
            ),
        ),
        (
            "meta_files",
            "again.nc",
            make_meta_file("7000001", ["PA0=-3e-2"], LAUNCH_LATITUDE=numbers("", None)),
        ),
        ("meta_files", "sensorless.nc", make_meta_file("7000555", [])),
        ("meta_files", "blank.nc", make_meta_file("", ["Z=1"])),
        (
            "tech_files",
            "log.nc",
            make_tech_file(
                [1, 1, 2, None, 2],
                ["Volt", "VOLT", "cycle_number", "x", ""],
                ["1", "-2.50", "1e3", "4", "5"],
            ),
        ),
        (
            "tech_files",
            "log2.nc",
            make_tech_file([1, 3], ["volt", "Éclair"], ["", "7."]),
        ),
        ("tech_files", "silent.nc", make_tech_file([], [], [])),
        (
            "rtraj_files",
            "track.nc",
            make_trajectory_file(
                "7000001", [1, 1, 1, None, 2], [1.0, 1.0, None, 2.0, 95.0]
            ),
        ),
        ("rtraj_files", "anonymous.nc", make_trajectory_file("", [2], [4.0])),
        ("rtraj_files", "still.nc", make_trajectory_file("7000002", [], [])),
    ]


def make_corrupt_files(copies: int) -> list[tuple[str, str, bytes]]:
    """Return uniquely named copies of the files from `make_edge_case_files`, each with three bytes overwritten."""
    rng, corrupt_files = random.Random(1), []
    for index, (folder, _, content) in enumerate(make_edge_case_files() * copies):
        mutated = bytearray(content)
        for _ in range(3 if content else 0):
            mutated[rng.randrange(len(mutated))] = rng.choice([0, 1, 2, 6, 0x7F, 0xFF])
        corrupt_files.append((folder, f"{index}.nc", bytes(mutated)))
    return corrupt_files


def _write_resent_files(folder: Path) -> None:
    copies = [
        ("prof_files", "worded.nc", b"an older copy"),
        (
            "prof_files",
            "worded.nc",
            make_profile_file(
                ["7000002", "7000001"], [8, 1], HOPS=numbers("", 2, ">i4")
            ),
        ),
        ("prof_files", "half.nc", make_profile_file(cycles=[13])),
        (
            "prof_files",
            "half.nc",
            make_profile_file(cycles=[13], HOPS=texts("", "two")),
        ),
        ("prof_files", "hdf.nc", make_profile_file(cycles=[15])),
        (
            "sprof_files",
            "empty.nc",
            make_profile_file(levels=1, TEMP=numbers("N_LEVELS", [99.0])),
        ),
        ("meta_files", "blank.nc", make_meta_file("7000556", ["Z=1"])),
    ]
    column_types = {
        "copy_id": WHOLE,
        "folder": TEXT,
        "filename": TEXT,
        "content": BYTES,
    }
    write_table(
        folder,
        "resent_files",
        column_types,
        [(copy_id, *copy) for copy_id, copy in enumerate(copies)],
    )


def _write_stored_tables(folder: Path, rng: random.Random) -> None:
    choice = rng.choice
    metadata_columns = [
        "platform_type",
        "project_name",
        "pi_name",
        "data_centre",
        "calibration_equation_type",
    ]
    write_table(
        folder,
        "float_meta",
        {"platform_number": TEXT, "last_updated": TIMESTAMP}
        | dict.fromkeys(
            [
                *metadata_columns[:4],
                "date_update",
                "end_mission_status",
                "anomaly",
                "customisation",
                metadata_columns[4],
            ],
            TEXT,
        )
        | dict.fromkeys(["calib_ta0", "calib_pa0", "calib_ptcb2"], REAL),
        [
            (
                platform,
                choice([START_TIME, None]),
                *rng.choices(STORED_TEXTS, k=4),
                choice(VERSIONS),
            )
            + (
                ["R", "R ", "T", None][index % 4],
                choice([" n/a", "NONE", None]),
                "not specified",
                choice(STORED_TEXTS),
            )
            + (choice([1.5, NAN, None]), choice([NAN, None]), choice([0.0, -0.0, None]))
            for index, platform in enumerate(
                PLATFORM_NUMBERS[:2] + PLATFORM_NUMBERS[3:-1]
            )
        ],
    )
    id_fields = {"row_id": WHOLE, "platform_number": TEXT, "cycle_number": WHOLE}
    position_fields = dict.fromkeys(["juld", "latitude", "longitude"], REAL)
    profile_fields = (
        id_fields
        | {"direction": TEXT}
        | position_fields
        | {"date_update": TEXT, "data_mode": TEXT}
    )

    def make_profile_row(row_id: int) -> tuple:
        key = row_id, choice(PLATFORM_NUMBERS), rng.randrange(-1, 14)
        direction = choice(["A", "A", " D\t", r"\x41", "a", "", None])
        return (
            *key,
            direction,
            choice(JULIAN_DAYS[:7] + JULIAN_DAYS),
            *choice(POSITIONS),
            choice(VERSIONS),
            choice(STORED_TEXTS),
        )

    write_table(
        folder, "bgc_profiles", profile_fields, map(make_profile_row, range(60))
    )
    write_table(
        folder,
        "core_profiles",
        profile_fields
        | dict.fromkeys(
            ["data_centre", "sampling_scheme_summary", "firmware_version"], TEXT
        )
        | {"config_mission_number": WHOLE},
        [
            (
                *make_profile_row(n),
                choice(STORED_TEXTS),
                choice([" Not Specified", None]),
                choice([r"\x20", "0"]),
                choice([0, None]),
            )
            for n in range(200)
        ],
    )
    write_table(
        folder,
        "float_tech",
        id_fields
        | dict.fromkeys(
            ["date_update", "technical_parameter_name", "technical_parameter_value"],
            TEXT,
        ),
        [
            (
                n,
                choice(PLATFORM_NUMBERS),
                rng.randrange(3),
                choice(["", None]),
                choice(STORED_TEXTS),
                choice(["0.0", "3"]),
            )
            for n in range(40)
        ],
    )

    def sample_reading(low: float, high: float) -> float | None:
        return choice([round(rng.uniform(low, high), 3)] * 4 + [NAN, None])

    reading_columns = [
        "pres",
        "temp",
        "psal",
        "pres_adjusted",
        "temp_adjusted",
        "psal_adjusted",
        "doxy",
        "chla",
        "cndc",
    ]
    write_table(
        folder,
        "measurements",
        {"platform_number": TEXT, "cycle_number": WHOLE, "n_levels": WHOLE}
        | dict.fromkeys(reading_columns, REAL)
        | dict.fromkeys(["temp_qc", "psal_qc", "cndc_qc"], TEXT),
        [
            (
                platform,
                cycle,
                level,
                choice(
                    [sample_reading(0, 1500), sample_reading(-1, 60), -50.0, 12000.5]
                ),
                sample_reading(-2, 30),
                sample_reading(33, 36),
            )
            + (
                sample_reading(0, 9),
                sample_reading(0, 9),
                sample_reading(0, 9),
                sample_reading(-1, 300),
                choice([0.1, None]),
                choice([NAN, None]),
            )
            + (choice(STORED_TEXTS), choice(STORED_TEXTS), None)
            for platform in [*PLATFORM_NUMBERS, "7000404"]
            for cycle in range(12)
            for level in range(rng.randrange(8))
        ],
    )
    write_table(
        folder,
        "trajectories",
        {"platform_number": TEXT, "cycle_number": WHOLE}
        | position_fields
        | {"measurement_code": WHOLE},
        [
            (
                choice([PLATFORM_NUMBERS[0]] * 6 + PLATFORM_NUMBERS + ["", None]),
                choice([-1, 1, None]),
                choice(JULIAN_DAYS),
                *choice(POSITIONS),
                703,
            )
            for _ in range(900)
        ],
    )
    filenames = [
        "known.nc",
        "DEEP.nc",
        *(f"{choice('aZé')}{index}.nc" for index in range(70)),
    ]
    timestamps = [None, *(START_TIME - timedelta(days=days) for days in range(6))]
    write_table(
        folder,
        "processed_files",
        {"filename": TEXT, "processed_at": TIMESTAMP},
        [(name, choice(timestamps)) for name in filenames],
    )


def _write_staging_tables(folder: Path, rng: random.Random) -> None:
    choice = rng.choice

    def make_record_metadata(record_id: int) -> tuple:
        return (
            record_id,
            START_TIME + timedelta(hours=rng.randrange(200)),
            choice(VERSIONS),
        )

    def sample_array(values: list) -> list | None:
        return choice(
            [
                None,
                rng.choices(values, k=rng.randrange(4)),
                rng.choices(values, k=rng.randrange(10)),
            ]
        )

    common_fields = {
        "record_id": WHOLE,
        "received_at": TIMESTAMP,
        "date_update": TEXT,
        "platform_number": BYTES,
    }
    array_columns = [
        "sensors",
        "predeployment_calib_equation",
        "predeployment_calib_coefficient",
    ]
    meta_rows = [
        (
            *make_record_metadata(n),
            choice(RAW_PLATFORM_NUMBERS[:5] + RAW_PLATFORM_NUMBERS[6:]),
            *rng.choices(RAW_TEXTS, k=3),
        )
        + (
            sample_array(["CTD", None]),
            sample_array(EQUATIONS),
            sample_array(COEFFICIENTS),
        )
        for n in range(50)
    ]
    column_types = (
        common_fields
        | dict.fromkeys(["platform_type", "project_name", "pi_name"], BYTES)
        | dict.fromkeys(array_columns, pa.list_(TEXT))
    )
    write_table(folder, "staged_meta", column_types, _with_duplicates(meta_rows, rng))

    profile_rows = [
        (
            *make_record_metadata(n),
            choice(RAW_PLATFORM_NUMBERS),
            choice([1, 2, 3, 40, None]),
            choice(RAW_TEXTS),
            choice(JULIAN_DAYS),
            *choice(POSITIONS),
        )
        + (
            choice(SAMPLING_SCHEMES),
            *(sample_array([n + 0.5, n + 0.25, NAN, None]) for _ in range(5)),
        )
        for n in range(90)
    ]
    column_types = (
        common_fields
        | {
            "cycle_number": WHOLE,
            "direction": BYTES,
            "juld": REAL,
            "latitude": REAL,
            "longitude": REAL,
        }
        | {"vertical_sampling_scheme": BYTES}
        | dict.fromkeys(["pres", "temp", "psal", "doxy", "nitrate"], pa.list_(REAL))
    )
    write_table(
        folder, "staged_profiles", column_types, _with_duplicates(profile_rows, rng)
    )


def _write_requests(folder: Path, rng: random.Random) -> None:
    choice = rng.choice
    questions = [
        *[
            "What has float 7000002 reported?",
            "WHAT HAS FLOAT 7000002 REPORTED?",
            "float 12, cycle 3",
            "Is 9999999 lost?",
        ],
        *[
            "Compare 7000001 with 7000004 in March",
            "How salty was it around 0.1,-0.2 in march 2023?",
        ],
        *[
            "Température près de 10.1° / 179.95° 🌊",
            "Closest floats to 89.9, 0",
            "What is at 123.0, 5.0?",
        ],
        *[
            "oxygen against chlorophyll, March 2023",
            "BGC in 2024",
            "words " * 900 + "7000005",
            "hello",
            " \u2003",
            "",
            None,
        ],
    ]
    rows = [
        (
            n,
            START_TIME + timedelta(minutes=n),
            questions[n % len(questions)],
            *choice([*POSITIONS, (123.0, 0.0)]),
        )
        + (
            choice([0.0, 30.0, -25.0, 700.0, 1e300, NAN, None]),
            choice([2023, 2024, None]),
            choice([3, 3, 3, 2, 4, 13, None]),
        )
        + (
            choice(["A", "D", " D\t", "", "X", None]),
            choice([*PLATFORM_NUMBERS, None]),
            choice([1, 2, 99, None]),
        )
        for n in range(120)
    ]
    column_types = (
        {
            "request_id": WHOLE,
            "asked_at": TIMESTAMP,
            "question": TEXT,
            "latitude": REAL,
            "longitude": REAL,
            "pressure": REAL,
        }
        | {"wanted_year": pa.int32(), "wanted_month": pa.int32()}
        | {"direction": TEXT, "platform_number": TEXT, "cycle_number": WHOLE}
    )
    write_table(folder, "user_requests", column_types, _with_duplicates(rows, rng))


def _write_embeddings(folder: Path, rng: random.Random) -> None:
    vectors = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(600)]
    vectors += [vectors[0]] * 300 + [
        [2 * x for x in vectors[1]],
        [1.0, 0.0],
        [0.0, 1.0],
        [-1.0, 0.0],
        [3.0],
    ]
    vectors += [
        None,
        [],
        [0.0] * 6,
        [NAN] + [1.0] * 5,
        [math.inf] + [1.0] * 5,
        [None] + [1.0] * 5,
    ]
    rng.shuffle(vectors)
    column_types = {
        "vec_id": WHOLE,
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    write_table(
        folder,
        "embeddings",
        column_types,
        [(n - 5, vector, rng.choice([1, 2, None])) for n, vector in enumerate(vectors)],
    )


def _with_duplicates(rows: list, rng: random.Random) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 3)
    return rng.sample(all_rows, len(all_rows))

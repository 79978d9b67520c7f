"""The archive's tables, their keys, and the kinds of source file loaded into them.

A float dives in cycles, and each dive produces a profile of depth levels. Only the key columns are fixed:
every other column is added by the first file that contains it, and may be dropped by maintenance.
"""

from dataclasses import dataclass

FLOAT_KEY = ["platform_number"]
PROFILE_KEY = ["platform_number", "cycle_number"]
LEVEL_KEY = ["platform_number", "cycle_number", "n_levels"]

# n_levels is the zero-based index of a level, not a count.
KEY_TYPES = {
    "platform_number": "string",
    "cycle_number": "bigint",
    "n_levels": "bigint",
}

LEDGER = "processed_files"
ARCHIVE = "file_archive"
QUARANTINE = "quarantine"
WAITING = "waiting_files"

TABLE_KEYS = {
    "float_meta": FLOAT_KEY,
    "core_profiles": PROFILE_KEY,
    "bgc_profiles": PROFILE_KEY,
    "float_tech": PROFILE_KEY,
    "measurements": LEVEL_KEY,
    "trajectories": [],
    LEDGER: ["filename"],
}
STORED_TABLES = tuple(TABLE_KEYS)

# Tables that may hold multiple versions per key, ordered by date_update and then row_id.
VERSIONED_TABLES = ("core_profiles", "bgc_profiles", "float_tech")
MAINTAINED_TABLES = ("float_meta", *VERSIONED_TABLES, "measurements")

# Tables whose rows require a parent row in float_meta. Deleting the parent cascades to them.
CHILD_TABLES = ("core_profiles", "float_tech")


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


_POSITION_TYPES = _columns_of_type("double", "juld", "latitude", "longitude")
_PROFILE_TYPES = _POSITION_TYPES | _columns_of_type(
    "string", "direction", "date_update", "data_mode"
)

# Optional columns used by the analyses. Missing columns are read as null.
STANDARD_COLUMNS = {
    "float_meta": _columns_of_type(
        "string",
        "platform_type",
        "project_name",
        "pi_name",
        "date_update",
        "end_mission_status",
    )
    | _columns_of_type("timestamp", "last_updated"),
    "core_profiles": _PROFILE_TYPES
    | _columns_of_type("string", "sampling_scheme_summary"),
    "bgc_profiles": _PROFILE_TYPES,
    "float_tech": _columns_of_type(
        "string", "date_update", "technical_parameter_name", "technical_parameter_value"
    ),
    "measurements": _columns_of_type(
        "double",
        "pres",
        "temp",
        "psal",
        "pres_adjusted",
        "temp_adjusted",
        "psal_adjusted",
    )
    | _columns_of_type("double", "doxy", "chla", "nitrate")
    | _columns_of_type("string", "temp_qc", "psal_qc"),
    "trajectories": _POSITION_TYPES
    | _columns_of_type("string", "platform_number")
    | _columns_of_type("bigint", "cycle_number", "measurement_code"),
}

METADATA_PREFIX = "__"
SOURCE_FILE = f"{METADATA_PREFIX}file_id"


@dataclass(frozen=True)
class FileKind:
    """A kind of delivered file, with its drop folder and target table."""

    name: str
    folder: str
    table: str
    has_levels: bool = False

    @property
    def key(self) -> list[str]:
        return TABLE_KEYS[self.table]


META = FileKind("meta", "meta_files", "float_meta")
PROF = FileKind("prof", "prof_files", "core_profiles", has_levels=True)
TECH = FileKind("tech", "tech_files", "float_tech")
SPROF = FileKind("sprof", "sprof_files", "bgc_profiles", has_levels=True)
RTRAJ = FileKind("rtraj", "rtraj_files", "trajectories")

# In load order.
FILE_KINDS = (META, PROF, TECH, SPROF, RTRAJ)
PROFILE_KINDS = (PROF, SPROF)


def get_key_schema(table: str) -> str:
    """Return the DDL for a table's key columns, which is its schema before any file is loaded."""
    return ", ".join(f"{name} {KEY_TYPES[name]}" for name in TABLE_KEYS[table])


def is_metadata_column(column: str) -> bool:
    """Return whether a column holds ingestion metadata rather than ocean data."""
    return column == "row_id" or column.startswith(METADATA_PREFIX)

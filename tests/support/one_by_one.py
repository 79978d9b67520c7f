"""Reference implementation that loads files sequentially into dictionaries. The set-based load must match it."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from fractions import Fraction
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from halocline.schema import FILE_KINDS, KEY_TYPES, LEDGER, TABLE_KEYS, FileKind
from tests.support.array_files import NetCDFFile, Variable, decode_netcdf
from tests.support.compare import read_rows

RUN_TIME = datetime(2025, 2, 1)


def cleaned(raw: bytes) -> str:
    return re.sub(r"\A\0+|\0+\Z", "", str(raw, "utf-8", "ignore").strip())


def juld_to_datetime(juld: float | None) -> datetime | None:
    if juld is None or not 0 <= juld < 99999:
        return None
    return datetime(1950, 1, 1) + timedelta(
        microseconds=int(Fraction(juld) * 86_400_000_000 + Fraction(1, 2))
    )


@dataclass
class VariableValues:
    axes: tuple[str, ...]
    type: str
    cells: np.ndarray

    def at(self, **index: int):
        """Return the value at the given indexes, using index 0 for any unspecified axis."""
        return (
            self.cells[tuple(index.get(axis, 0) for axis in self.axes)]
            if self.cells.size
            else None
        )


class Dataset:
    """The decoded values, records and levels of a readable NetCDF file."""

    def __init__(self, file: NetCDFFile):
        self.file = file
        self.sizes = {
            name: size for name, size in file.sizes.items() if self._is_axis(name)
        }
        self.values = {
            name.lower(): self.decode(variable)
            for name, variable in file.variables.items()
        }
        self.axis = next(
            (
                name
                for name in ("N_PROF", "N_MEASUREMENT", "N_CYCLE")
                if name in self.sizes
            ),
            "none",
        )

    def _is_axis(self, name: str) -> bool:
        usages = [
            (var, position)
            for var in self.file.variables.values()
            for position, dim in enumerate(var.dimensions, 1)
            if dim == name
        ]
        return not all(
            var.stored.dtype.kind == "S" and position == var.stored.ndim
            for var, position in usages
        )

    def decode(self, variable: Variable) -> VariableValues:
        axes = tuple(name for name in variable.dimensions if name in self.sizes)
        cells = np.empty(variable.stored.shape[: len(axes)], object)
        attrs = variable.attributes
        packing_attrs = {"scale_factor", "add_offset"} & set(attrs)
        kind = variable.stored.dtype.kind
        for index in np.ndindex(cells.shape):
            raw = variable.stored[(*index, ...)]
            if kind == "S":
                cells[index] = cleaned(raw.tobytes())
            elif raw == raw and raw.item() not in attrs.get(
                "_FillValue", []
            ) + attrs.get("missing_value", []):
                cells[index] = (
                    raw.item() * attrs.get("scale_factor", [1])[0]
                    + attrs.get("add_offset", [0])[0]
                )
        return VariableValues(
            axes,
            (
                "string"
                if kind == "S"
                else "double" if kind == "f" or packing_attrs else "bigint"
            ),
            cells,
        )

    def at(self, name: str, **index: int):
        return self.values[name].at(**index) if name in self.values else None

    def key_at(self, **index: int) -> dict:
        return {
            name: cast_value(self.at(name, **index), KEY_TYPES[name])
            for name in ("platform_number", "cycle_number")
        }

    def indexes(self, axis: str) -> range:
        return range(self.sizes.get(axis, 1 if axis == "none" else 0))

    def record_types(self) -> dict[str, str]:
        declared_coordinates = b" ".join(
            var.attributes.get("coordinates", b"")
            for var in self.file.variables.values()
        )
        coordinates = set(declared_coordinates.decode().lower().split()) & {
            "latitude",
            "longitude",
            "juld",
        }
        return {
            name: var.type
            for name, var in self.values.items()
            if (name in coordinates if "N_LEVELS" in var.axes else len(var.axes) <= 1)
        }

    def level_types(self) -> dict[str, str]:
        return {
            name: var.type
            for name, var in self.values.items()
            if set(var.axes) - {self.axis} == {"N_LEVELS"}
        }

    def records(self) -> list[dict]:
        return [
            {name: self.at(name, **{self.axis: i}) for name in self.record_types()}
            for i in self.indexes(self.axis)
        ]

    def levels(self, record_index: int) -> list[dict]:
        columns = self.level_types()
        return [
            {"n_levels": level}
            | {
                name: self.at(name, N_LEVELS=level, **{self.axis: record_index})
                for name in columns
            }
            for level in self.indexes("N_LEVELS")
        ]


def cast_value(value, data_type: str):
    """Cast a value to ``data_type``. Raises ValueError when casting non-numeric text to a numeric type."""
    if value is None:
        return None
    return {
        "string": str,
        "double": float,
        "bigint": lambda number: round(float(number)),
    }[data_type](value)


@cache
def deliveries(data_dir: str) -> list[dict]:
    """Return the inbox files in arrival order, each with its ``kind`` and ``dataset`` (None if unavailable)."""
    files = sorted(read_rows(data_dir, "inbox_files"), key=lambda file: file["file_id"])
    for file in files:
        matching_kinds = [
            kind
            for kind in FILE_KINDS
            if kind.folder == file["folder"] and file["filename"].endswith(".nc")
        ]
        parsed = decode_netcdf(file["content"])
        file.update(
            kind=matching_kinds[0] if matching_kinds else None,
            dataset=parsed and Dataset(parsed),
        )
    return files


def iter_readable_datasets(
    data_dir: str, *kinds: FileKind
) -> Iterator[tuple[int, Dataset]]:
    return (
        (file["file_id"], file["dataset"])
        for file in deliveries(data_dir)
        if file["kind"] in kinds and file["dataset"]
    )


def _parse_free_text_fields(records: list[dict], column_types: dict[str, str]) -> None:
    """Replace the three free-text fields with their derived columns, updating both arguments in place."""
    for record in records:
        matches = re.finditer(
            r"([A-Z0-9]+)\s*=\s*(-?[0-9]+\.?[0-9]*(e-?[0-9]+)?)",
            record.pop("predeployment_calib_coefficient", "") or "",
        )
        coefficients = {
            f"calib_{match[1].lower()}": float(match[2]) for match in matches
        }
        column_types.update(dict.fromkeys(coefficients, "double"))
        record.update(coefficients)
        if "predeployment_calib_equation" in record:
            equation = record.pop("predeployment_calib_equation")
            is_standard = equation and re.match(
                r"(?s)(?=.*y=thermistor output)(?=.*pressure \(psia\))", equation
            )
            label = (
                "Standard Pressure/Temperature Formula"
                if is_standard
                else "Custom or Unknown Formula"
            )
            record["calibration_equation_type"] = (
                "not specified" if equation is None else label
            )
        if "vertical_sampling_scheme" in record:
            parts = (record.pop("vertical_sampling_scheme") or "").split(
                "Primary sampling:"
            )
            record["sampling_scheme_summary"] = (
                " ".join("".join(parts).split()) if parts[1:] else "not specified"
            )
    columns = {name for record in records for name in record}
    for name in columns | set(column_types):
        (
            column_types.setdefault(name, "string")
            if name in columns
            else column_types.pop(name)
        )


class SequentialLoader:
    """Load inbox files one at a time and expose the resulting tables, ledger, report and new columns."""

    def __init__(
        self,
        data_dir: str,
        kinds: tuple[FileKind, ...] = FILE_KINDS,
        by_kind: bool = True,
    ):
        self._tables = {}
        self.types = {}
        self.report = []
        self.new_columns = []
        for table, key_columns in TABLE_KEYS.items():
            path = Path(data_dir, f"{table}.parquet")
            rows = read_rows(data_dir, table) if path.exists() else []
            rows.sort(
                key=lambda row: (
                    row.get("date_update") is not None,
                    row.get("date_update"),
                    row.get("row_id", 0),
                )
            )
            self._tables[table] = {
                tuple(row[name] for name in key_columns) or index: row
                for index, row in enumerate(rows)
            }
            self.types[table] = (
                {}
                if path.exists()
                else {name: KEY_TYPES.get(name) for name in key_columns}
            )
            for field in pq.read_schema(path) if path.exists() else []:
                self.types[table][field.name] = {
                    pa.int64(): "bigint",
                    pa.float64(): "double",
                }.get(field.type, "string")
        files = [file for file in deliveries(data_dir) if file["kind"] in kinds]
        for file in sorted(
            files, key=lambda file: FILE_KINDS.index(file["kind"]) * by_kind
        ):
            outcome = {
                "kind": file["kind"].name,
                "record_rows": 0,
                "level_rows": 0,
            } | self.load(file)
            self.report.append(file | outcome)

    def rows(self, table: str) -> list[dict]:
        return list(self._tables[table].values())

    def retry(self, resent_files: list[dict]) -> list[dict]:
        """Retry each failed file using its latest copy, and return the report rows for the retries."""
        latest_copies = {
            (copy["folder"], copy["filename"]): copy
            for copy in sorted(resent_files, key=lambda row: row["copy_id"])
        }
        kinds_by_name = {kind.name: kind for kind in FILE_KINDS}
        retry_report = []
        for failed in (file for file in self.report if file["status"] == "failed"):
            file = (
                failed
                | {"reason": None}
                | latest_copies.get((failed["folder"], failed["filename"]), {})
            )
            parsed = decode_netcdf(file["content"])
            retry_file = file | {
                "kind": kinds_by_name[file["kind"]],
                "dataset": parsed and Dataset(parsed),
            }
            retry_report.append(file | self.load(retry_file))
        return retry_report

    def load(self, file: dict) -> dict:
        kind, dataset = file["kind"], file["dataset"]
        if (file["filename"],) in self._tables[LEDGER]:
            return {"status": "skipped"}
        if dataset is None:
            return {"status": "failed", "reason": "unreadable"}
        records = dataset.records()
        record_types = dataset.record_types()
        _parse_free_text_fields(records, record_types)
        if any(
            record.get(name) in (None, "") for record in records for name in kind.key
        ):
            return {"status": "failed", "reason": "missing_key"}
        levels = [
            level | {name: record[name] for name in kind.key}
            for index, record in enumerate(records)
            for level in (dataset.levels(index) if kind.has_levels else [])
        ]
        batches = [
            (kind.table, records, record_types),
            ("measurements", levels, dataset.level_types() | KEY_TYPES),
        ]
        try:
            typed_batches = [
                [
                    {
                        name: cast_value(
                            row.get(name), (source_types | self.types[table])[name]
                        )
                        for name in source_types
                    }
                    for row in rows
                ]
                for table, rows, source_types in batches
            ]
        except ValueError:
            return {"status": "failed", "reason": "type_conflict"}
        row_counts = [
            self._merge(table, rows, source_types, file["file_id"])
            for (table, _, source_types), rows in zip(batches, typed_batches)
        ]
        self._tables[LEDGER][file["filename"],] = {
            "filename": file["filename"],
            "processed_at": RUN_TIME,
            "is_new": True,
        }
        return {
            "status": "loaded",
            "record_rows": row_counts[0],
            "level_rows": row_counts[1],
            "records": typed_batches[0],
        }

    def _merge(
        self, table: str, rows: list[dict], source_types: dict[str, str], file_id: int
    ) -> int:
        for name in sorted(set(source_types) - set(self.types[table])) if rows else []:
            self.types[table][name] = source_types[name]
            new_column = {
                "table_name": table,
                "column_name": name,
                "data_type": source_types[name],
                "first_file_id": file_id,
            }
            self.new_columns.append(new_column)
        upserted_keys = set()
        for row in rows:
            key = tuple(row[name] for name in TABLE_KEYS[table]) or len(
                self._tables[table]
            )
            self._tables[table].setdefault(key, {"last_updated": RUN_TIME}).update(
                row, file_id=file_id, last_file_id=file_id
            )
            upserted_keys.add(key)
        return len(upserted_keys)


load_sequentially = cache(SequentialLoader)

"""Compare jobs that read files directly against plain Python loops over an independent reader's arrays."""

import re
from itertools import product

from halocline.plans import archive, long_form
from halocline.schema import FILE_KINDS, LEDGER, PROF, PROFILE_KINDS, RTRAJ, TECH
from halocline.sources.warehouse import Warehouse
from tests.support.array_files import TYPE_NAMES
from tests.support.compare import (
    query_duckdb,
    assert_same_rows,
    read_rows,
    collect_rows,
)
from tests.support.one_by_one import (
    cleaned,
    deliveries,
    iter_readable_datasets,
    juld_to_datetime,
)


def number(value) -> float | None:
    return None if value is None or isinstance(value, str) else float(value)


def test_measurement_export(spark, data_dir, tmp_path):
    expected = []
    for _, dataset in iter_readable_datasets(data_dir, *PROFILE_KINDS):
        for index, record in enumerate(dataset.records()):
            cycle = number(record.get("cycle_number"))
            profile = {
                name: str(record.get(name) or "") or None
                for name in ("platform_number", "direction")
            }
            profile |= {
                "cycle_number": None if cycle is None else int(cycle),
                "juld": juld_to_datetime(record.get("juld")),
            }
            for level in dataset.levels(index):
                row = {
                    name: number(level.get(name)) for name in archive.EXPORT_READINGS
                }
                if any(row[name] is not None for name in ("pres", "temp", "psal")):
                    expected.append(
                        profile
                        | row
                        | {
                            n: number((record | level).get(n))
                            for n in ("latitude", "longitude")
                        }
                    )
    result_df = archive.measurement_csv_export(spark, data_dir, str(tmp_path))
    assert_same_rows(result_df, expected)

    (csv_dir,) = Warehouse(spark, str(tmp_path)).files(archive.MEASUREMENT_CSV).parts
    exported = query_duckdb(
        data_dir, f"FROM read_csv('{csv_dir}/*.csv', header = true, all_varchar = true)"
    )
    assert (exported.column_names, exported.num_rows) == (
        result_df.columns,
        len(expected),
    )


def test_decoding_to_parquet_is_lossless(spark, data_dir, tmp_path):
    expected = []
    for file_id, dataset in iter_readable_datasets(data_dir, *FILE_KINDS):
        for name, values in dataset.values.items():
            value_type, cast = (
                ("text", str) if values.type == "string" else ("number", float)
            )
            non_missing = [
                cast(cell) for cell in values.cells.flat if cell not in (None, "")
            ]
            expected.append(
                {
                    "file_id": file_id,
                    "variable_name": name,
                    "value_count": values.cells.size,
                }
                | {"missing_count": values.cells.size - len(non_missing)}
                | {
                    f"min_{value_type}": min(non_missing, default=None),
                    f"max_{value_type}": max(non_missing, default=None),
                }
            )
    assert_same_rows(
        archive.decode_files_to_parquet(spark, data_dir, str(tmp_path)), expected
    )
    unreadable = [
        file for file in deliveries(data_dir) if file["kind"] and not file["dataset"]
    ]
    assert_same_rows(
        Warehouse(spark, str(tmp_path)).read(archive.UNREADABLE_FILES),
        unreadable,
        ["file_id"],
    )


def test_variable_catalog(spark, data_dir):
    expected = []
    for file_id, dataset in iter_readable_datasets(data_dir, *FILE_KINDS):
        for name, variable in dataset.file.variables.items():
            values = dataset.decode(variable)
            units = variable.attributes.get("units")
            preview = list(values.cells.flat)[:5]
            expected.append(
                {
                    "file_id": file_id,
                    "variable_name": name,
                    "data_type": TYPE_NAMES[variable.stored.dtype.str[1:]],
                }
                | {
                    "dimensions": ",".join(variable.dimensions),
                    "shape": ",".join(map(str, variable.stored.shape)),
                }
                | {"units": units and cleaned(units)}
                | (
                    {"first_texts": preview}
                    if values.type == "string"
                    else {"first_numbers": list(map(number, preview))}
                )
            )
    assert_same_rows(archive.file_variable_catalog(spark, data_dir), expected)


def test_header_catalog(spark, data_dir):
    expected = []
    for file_id, dataset in iter_readable_datasets(data_dir, *FILE_KINDS):
        file = dataset.file
        base_row = {"file_id": file_id, "variable_name": ""}
        for name, size in file.sizes.items():
            value_fields = {
                "number_value": float(size),
                "is_unlimited": name == file.unlimited,
            }
            expected.append(
                base_row | {"entry": "dimension", "item_name": name} | value_fields
            )
        for variable_name, owner in {"": file, **file.variables}.items():
            entry = {
                "entry": "variable_attribute" if variable_name else "global_attribute",
                "variable_name": variable_name,
            }
            for name, value in owner.attributes.items():
                value_fields = (
                    {"text_value": cleaned(value)}
                    if isinstance(value, bytes)
                    else {"number_value": float(value[0])}
                )
                expected.append(base_row | entry | {"item_name": name} | value_fields)
    assert_same_rows(archive.file_header_catalog(spark, data_dir), expected)


def iter_profile_cells(data_dir: str, **axes: str):
    """Yield (dataset, index by dimension, key columns) for every index combination of `axes` in each profile file."""
    for file_id, dataset in iter_readable_datasets(data_dir, PROF):
        for indexes in product(*map(dataset.indexes, axes.values())):
            cell = dict(zip(axes.values(), indexes))
            yield dataset, cell, {
                "file_id": file_id,
                **dict(zip(axes, indexes)),
                **dataset.key_at(**cell),
            }


def expected_parameters(data_dir: str) -> list[dict]:
    return [
        row
        | {
            "parameter": name,
            "valid_levels": sum(
                number(level.get(name.lower())) is not None
                for level in dataset.levels(cell["N_PROF"])
            ),
        }
        for dataset, cell, row in iter_profile_cells(
            data_dir, record_index="N_PROF", parameter_index="N_PARAM"
        )
        if (name := dataset.at("station_parameters", **cell))
    ]


def expected_history(data_dir: str) -> list[dict]:
    return [
        row
        | {"parameter": name, "history_action": dataset.at("history_action", **cell)}
        for dataset, cell, row in iter_profile_cells(
            data_dir, record_index="N_PROF", history_index="N_HISTORY"
        )
        if (name := dataset.at("history_parameter", **cell)) is not None
    ]


def expected_calibrations(data_dir: str) -> list[dict]:
    axes = {
        "record_index": "N_PROF",
        "calib_index": "N_CALIB",
        "parameter_index": "N_PARAM",
    }
    return [
        row
        | {
            "coefficient_text": text,
            "parameter": dataset.at("station_parameters", **cell),
        }
        for dataset, cell, row in iter_profile_cells(data_dir, **axes)
        if (text := dataset.at("scientific_calib_coefficient", **cell))
    ]


def test_profile_parameters(spark, data_dir):
    assert_same_rows(
        long_form.profile_parameters(spark, data_dir), expected_parameters(data_dir)
    )


def test_profile_history(spark, data_dir):
    assert_same_rows(
        long_form.profile_history(spark, data_dir), expected_history(data_dir)
    )


def test_profile_calibrations(spark, data_dir):
    assert_same_rows(
        long_form.profile_calibrations(spark, data_dir), expected_calibrations(data_dir)
    )


def test_sanity_row_counts_match_long_form_tables(spark, data_dir):
    levels = read_rows(data_dir, "measurements")
    assert dict(long_form.sanity_row_counts(spark, data_dir).collect()) == {
        "profiles": len(read_rows(data_dir, "core_profiles")),
        "measurements": sum(
            level[name] is not None
            for level in levels
            for name in long_form.LONG_PARAMETERS
        ),
        "parameters": len(expected_parameters(data_dir)),
        "history": len(expected_history(data_dir)),
        "calibration": len(expected_calibrations(data_dir)),
        "processedfiles": len(read_rows(data_dir, LEDGER)),
    }


def test_tech_parameters_in_long_and_wide_form(spark, data_dir, tmp_path):
    latest_by_key = {}
    for _, dataset in iter_readable_datasets(data_dir, TECH):
        for index in dataset.indexes("N_TECH_PARAM"):
            name, text = (
                dataset.at(f"technical_parameter_{suffix}", N_TECH_PARAM=index)
                for suffix in ("name", "value")
            )
            key = dataset.key_at(N_TECH_PARAM=index) | {"parameter": name.lower()}
            if not {None, ""} & set(key.values()):
                row = latest_by_key.setdefault(
                    tuple(key.values()), key | {"entries": 0}
                )
                value = (
                    float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
                )
                row.update(
                    text_value=text, number_value=value, entries=row["entries"] + 1
                )
    assert_same_rows(
        long_form.tech_parameters_by_cycle(spark, data_dir, str(tmp_path)),
        latest_by_key.values(),
    )

    wide_rows = collect_rows(
        Warehouse(spark, str(tmp_path)).read("tech_parameters_wide")
    )
    parameter_names = sorted({name for _, _, name in latest_by_key})
    unpivoted = {
        (*row_values[:2], name): text
        for row_values in (list(row.values()) for row in wide_rows)
        for name, text in zip(parameter_names, row_values[2:])
    }
    assert {key: text for key, text in unpivoted.items() if text is not None} == {
        k: r["text_value"] for k, r in latest_by_key.items()
    }


def test_trajectory_cycles(spark, data_dir):
    expected = []
    for file_id, dataset in iter_readable_datasets(data_dir, RTRAJ):
        valid_fix_cycles = [
            event["cycle_number"]
            for event in dataset.records()
            if None
            not in (event["latitude"], event["longitude"], event["cycle_number"])
            and abs(event["latitude"]) <= 90
            and abs(event["longitude"]) <= 180
        ]
        for index in dataset.indexes("N_CYCLE"):
            cycle = dataset.at("cycle_number_index", N_CYCLE=index)
            expected.append(
                {
                    "file_id": file_id,
                    "cycle_index": index,
                    "platform_number": dataset.at("platform_number"),
                }
                | {
                    "cycle_number": cycle,
                    "ascent_end": juld_to_datetime(
                        dataset.at("juld_ascent_end", N_CYCLE=index)
                    ),
                }
                | {
                    "grounded": dataset.at("grounded", N_CYCLE=index),
                    "fixes": valid_fix_cycles.count(cycle),
                }
            )
    assert_same_rows(long_form.trajectory_cycles(spark, data_dir), expected)

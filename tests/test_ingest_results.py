"""Compare set-based ingestion against a reference loader that processes files sequentially."""

import math
from collections import Counter, defaultdict
from hashlib import sha256
from statistics import fmean

import pytest

from halocline.operators.columns import replace_nans_with_null
from halocline.plans import ingest, retry
from halocline.schema import (
    ARCHIVE,
    LEDGER,
    META,
    PROF,
    PROFILE_KINDS,
    QUARANTINE,
    RTRAJ,
    SPROF,
    STORED_TABLES,
    TECH,
    is_metadata_column,
)
from halocline.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, read_rows, collect_rows
from tests.support.one_by_one import SequentialLoader, deliveries, load_sequentially


def get_profile_key(row: dict) -> tuple:
    return row["platform_number"], row["cycle_number"]


def assert_tables_match(warehouse: Warehouse, expected) -> None:
    for table in STORED_TABLES:
        actual_df = replace_nans_with_null(warehouse.read(table))
        columns = [name for name in actual_df.columns if not is_metadata_column(name)]
        assert set(columns) - {"last_updated", "processed_at"} == set(
            expected.types[table]
        ) - {
            "last_updated",
            "processed_at",
            "row_id",
        }
        assert_same_rows(actual_df, expected.rows(table), columns)


def test_run_once_reports_each_file_and_writes_every_column(spark, data_dir, tmp_path):
    expected = load_sequentially(data_dir)
    ignored_fields = {"status": "ignored", "record_rows": 0, "level_rows": 0}
    ignored = [
        file | ignored_fields for file in deliveries(data_dir) if not file["kind"]
    ]
    assert_same_rows(
        ingest.ingest_run_once(spark, data_dir, str(tmp_path)),
        expected.report + ignored,
    )
    assert_tables_match(Warehouse(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("job", "kinds", "table"),
    [
        (ingest.ingest_meta_files, (META,), "float_meta"),
        (ingest.ingest_profile_files, (PROF,), "core_profiles"),
        (ingest.ingest_measurements, PROFILE_KINDS, "measurements"),
        (ingest.ingest_tech_files, (TECH,), "float_tech"),
        (ingest.ingest_trajectory_files, (RTRAJ,), "trajectories"),
    ],
)
def test_ingest_by_file_kind(spark, load_dir, job, kinds, table):
    assert_same_rows(
        job(spark, load_dir), load_sequentially(load_dir, kinds).rows(table)
    )


def test_bgc_profiles_include_oxygen_level_counts(spark, load_dir):
    expected = load_sequentially(load_dir, (SPROF,))
    oxygen_counts = Counter(
        get_profile_key(level)
        for level in expected.rows("measurements")
        if level.get("doxy") is not None
    )
    rows = [
        row | {"oxygen_levels": oxygen_counts[get_profile_key(row)]}
        for row in expected.rows("bgc_profiles")
    ]
    assert_same_rows(ingest.ingest_bgc_files(spark, load_dir), rows)


def test_schema_evolution_reports_and_adds_columns_in_order(spark, load_dir, tmp_path):
    expected = load_sequentially(load_dir)
    assert_same_rows(
        ingest.ingest_schema_changes(spark, load_dir, str(tmp_path)),
        expected.new_columns,
    )
    for table, expected_types in expected.types.items():
        actual_types = Warehouse(spark, str(tmp_path)).read(table).dtypes
        assert [
            (name, dtype.replace("timestamp", "string"))
            for name, dtype in actual_types
            if name in expected_types
        ] == list(expected_types.items())


def test_ledger_adds_only_loaded_filenames(spark, load_dir):
    rows = [{"is_new": False} | row for row in load_sequentially(load_dir).rows(LEDGER)]
    assert_same_rows(ingest.ingest_ledger_update(spark, load_dir), rows)


def test_quarantine_reports_failure_reasons_and_replacements(spark, load_dir):
    report = load_sequentially(load_dir).report
    loaded_ids = {
        file["filename"]: file["file_id"]
        for file in report
        if file["status"] == "loaded"
    }
    failed = [
        file | {"replaced_by": loaded_ids.get(file["filename"])}
        for file in report
        if file["status"] == "failed"
    ]
    result = collect_rows(ingest.ingest_quarantine(spark, load_dir))
    assert_same_rows(
        result, failed, ["file_id", "filename", "kind", "reason", "replaced_by"]
    )
    assert all(row["message"] for row in result)


def test_retry_loads_resent_files_and_keeps_only_failures_in_quarantine(
    spark, data_dir, tmp_path
):
    expected = SequentialLoader(data_dir)
    warehouse_dir = str(tmp_path)
    retried = expected.retry(read_rows(data_dir, "resent_files"))
    for file in retried:
        if file["kind"] in ("prof", "sprof") and file.get("records"):
            last_profile_key = get_profile_key(file["records"][-1])
            levels = [
                row
                for row in expected.rows("measurements")
                if get_profile_key(row) == last_profile_key
            ]
            pres, temp = (
                [row[name] for row in levels if row.get(name) is not None]
                for name in ("pres", "temp")
            )
            file.update(
                max_pres=max(pres, default=None),
                mean_temp=fmean(temp) if temp else None,
            )
    assert_same_rows(
        retry.ingest_retry_quarantine(spark, data_dir, warehouse_dir), retried
    )

    warehouse = Warehouse(spark, warehouse_dir)
    failed = [file for file in retried if file["status"] == "failed"]
    assert_tables_match(warehouse, expected)
    assert_same_rows(
        warehouse.read(QUARANTINE), failed, ["file_id", "reason", "content"]
    )
    archived = [
        file for file in expected.report + retried if file["status"] != "failed"
    ]
    assert_same_rows(
        warehouse.read(ARCHIVE), archived, ["file_id", "status", "content"]
    )
    assert_same_rows(retry.retry_quarantine(spark, warehouse_dir), failed)


def test_archive_stores_content_of_loaded_and_skipped_files(spark, load_dir):
    archived = [
        file
        for file in load_sequentially(load_dir).report
        if file["status"] != "failed"
    ]
    rows = [
        file
        | {"size": len(file["content"]), "sha256": sha256(file["content"]).hexdigest()}
        for file in archived
    ]
    assert_same_rows(
        ingest.ingest_archive(spark, load_dir),
        [row | {"safe_to_clear": True} for row in rows],
    )


def test_initial_load_creates_tables_and_infers_types_from_first_file(
    spark, load_dir, tmp_path
):
    (tmp_path / "inbox_files.parquet").symlink_to(f"{load_dir}/inbox_files.parquet")
    expected = load_sequentially(str(tmp_path))
    warehouse_dir = str(tmp_path / "new")
    inventory = collect_rows(ingest.ingest_from_scratch(spark, load_dir, warehouse_dir))
    assert {row["table_name"]: row["row_count"] for row in inventory} == {
        table: len(expected.rows(table)) for table in STORED_TABLES
    }
    assert_tables_match(Warehouse(spark, warehouse_dir), expected)
    profiles_df = Warehouse(spark, warehouse_dir).read("core_profiles")
    assert (
        profiles_df.select("row_id").dropna().distinct().count() == profiles_df.count()
    )
    with pytest.raises(FileExistsError):
        ingest.ingest_from_scratch(spark, load_dir, warehouse_dir)


def test_restart_matches_uninterrupted_run(spark, load_dir):
    expected = load_sequentially(load_dir)
    counts = Counter(
        (table, row["platform_number"])
        for table in STORED_TABLES[:-1]
        for row in expected.rows(table)
    )
    rows = [
        {"table_name": table, "platform_number": platform, "row_count": n}
        for (table, platform), n in counts.items()
    ]
    assert_same_rows(ingest.ingest_restart(spark, load_dir), rows)


def test_batch_summary(spark, load_dir):
    batches = defaultdict(
        lambda: dict.fromkeys(["loaded", "skipped", "failed", "rows_loaded"], 0)
    )
    for index, file in enumerate(load_sequentially(load_dir).report):
        batch = batches[index // 15 + 1, file["kind"]]
        batch[file["status"]] += 1
        batch["rows_loaded"] += file["record_rows"] + file["level_rows"]
    rows = [
        {"batch_number": batch_number, "kind": kind} | counts
        for (batch_number, kind), counts in batches.items()
    ]
    assert_same_rows(
        ingest.ingest_batch_summary(spark, load_dir, files_per_batch=15), rows
    )


def test_backlog(spark, load_dir):
    states = {row["filename"]: "processed" for row in read_rows(load_dir, LEDGER)}
    groups = defaultdict(list)
    for file in deliveries(load_dir):
        groups[
            file["folder"],
            states.get(file["filename"], "new") if file["kind"] else "ignored",
        ].append(file)
        if file["kind"]:
            states.setdefault(file["filename"], "repeat")
    rows = [
        {
            "folder": folder,
            "state": state,
            "files": len(files),
            "total_bytes": sum(len(f["content"]) for f in files),
        }
        | {
            "oldest": min(f["modified_at"] for f in files),
            "newest": max(f["modified_at"] for f in files),
        }
        for (folder, state), files in groups.items()
    ]
    assert_same_rows(ingest.ingest_backlog(spark, load_dir), rows)

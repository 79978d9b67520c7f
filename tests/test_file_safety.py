"""Tests that ingestion loses no data when files are oversized or change mid-load. All files are synthetic."""

from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest

from halocline.plans import archive, ingest, loading
from halocline.plans.batch import Batch
from halocline.plans.retry import retry_quarantine
from halocline.schema import ARCHIVE, LEDGER, QUARANTINE, WAITING
from halocline.sources.deliveries import read_deliveries
from halocline.sources.drop_folders import ByteRangeReader, FileSystemCache
from halocline.sources.netcdf import decode_content
from halocline.sources.warehouse import Replace, Warehouse
from tests.support.array_files import numbers, texts, encode_netcdf
from tests.support.awkward import make_profile_file, make_trajectory_file
from tests.support.compare import assert_same_rows, read_rows, collect_rows
from tests.support.folders import drop, create_broken_symlink
from tests.support.one_by_one import load_sequentially
from tests.test_ingest_results import assert_tables_match

MAX_CELL_BYTES_TARGET = "halocline.sources.deliveries.MAX_CELL_BYTES"


def kept_bytes(warehouse: Warehouse, table: str) -> dict[str, bytes]:
    rows = warehouse.read(table).collect()
    return {
        row.filename: (
            Path(row.location[5:]).read_bytes() if row.location else row.content
        )
        for row in rows
    }


def test_sliced_load_matches_whole_file_load(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(MAX_CELL_BYTES_TARGET, 150)
    expected = load_sequentially(awkward_dir)
    report_df = ingest.ingest_run_once(spark, awkward_dir, str(tmp_path))
    assert_same_rows(report_df.filter("kind IS NOT NULL"), expected.report)
    warehouse = Warehouse(spark, str(tmp_path))
    assert_tables_match(warehouse, expected)
    stored_content = {
        row.file_id: row.content
        for table in (ARCHIVE, QUARANTINE)
        for row in warehouse.read(table).collect()
    }
    assert stored_content == {
        file["file_id"]: file["content"] for file in expected.report
    }


def test_read_only_jobs_return_same_rows_with_byte_range_reads(
    spark, awkward_dir, tmp_path, monkeypatch
):
    for file in read_rows(awkward_dir, "inbox_files"):
        drop(
            tmp_path,
            f"{file['folder']}/{file['file_id']}.nc",
            file["content"],
            minute=file["file_id"],
        )
    jobs = (
        archive.measurement_csv_export,
        archive.file_variable_catalog,
        archive.decode_files_to_parquet,
    )
    whole_file_results = [
        collect_rows(job(spark, awkward_dir, drop_dir=str(tmp_path))) for job in jobs
    ]
    monkeypatch.setattr(MAX_CELL_BYTES_TARGET, 150)
    monkeypatch.setattr("halocline.sources.netcdf._MAX_RANGE_BYTES", 10)
    for job, expected in zip(jobs, whole_file_results):
        assert_same_rows(job(spark, awkward_dir, drop_dir=str(tmp_path)), expected)


def test_decoding_to_parquet_slices_large_files_and_lists_unreadable_files_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(MAX_CELL_BYTES_TARGET, 1000)
    warehouse_dir = str(tmp_path / "warehouse")
    drop_dir = tmp_path / "drop"
    grid = np.arange(6000.0).reshape(2, 30, 100)
    drop(
        drop_dir,
        "tech_files/large.nc",
        encode_netcdf({"GRID": numbers("A B C", grid)}),
        minute=1,
    )
    drop(drop_dir, "tech_files/page.nc", b"<html>" * 1000, minute=2)
    create_broken_symlink(drop_dir, "tech_files/away.nc")
    (stats,) = archive.decode_files_to_parquet(
        spark, warehouse_dir, warehouse_dir, str(drop_dir)
    ).collect()
    assert stats[1:] == ("grid", 6000, 0, 0.0, 5999.0, None, None)

    warehouse = Warehouse(spark, warehouse_dir)
    slices_df = warehouse.read(archive.DECODED_FILES).filter("error IS NULL")
    slice_rows = sorted(
        slices_df.selectExpr(
            "slice", "variables[0].data.numbers AS run", "_metadata.file_name"
        ).collect()
    )
    assert [value for row in slice_rows for value in row.run] == grid.ravel().tolist()
    assert max(len(row.run) for row in slice_rows) <= 1000 / grid.itemsize
    assert len({row.file_name for row in slice_rows}) > 1
    assert sorted(
        row.filename for row in warehouse.read(archive.UNREADABLE_FILES).collect()
    ) == ["away.nc", "page.nc"]


def test_decoding_one_slice_reads_small_fraction_of_file(tmp_path):
    num_records = 400_000
    two_record_file = make_trajectory_file("7000001", [1, 2], [0.0, 1.0])
    record_size = len(two_record_file) - len(
        make_trajectory_file("7000001", [1], [0.0])
    )
    header = two_record_file[: -2 * record_size]
    record_pair = two_record_file[-2 * record_size :]
    (tmp_path / "long.nc").write_bytes(
        header[:4]
        + num_records.to_bytes(4)
        + header[8:]
        + record_pair * (num_records // 2)
    )

    class ByteCountingReader:
        def __init__(self, file):
            self.size = file.size
            self._read_at = file.read_at
            self.bytes_read = 0

        def read_at(self, num_bytes: int, offset: int) -> bytes:
            self.bytes_read += num_bytes
            return self._read_at(num_bytes, offset)

    with FileSystemCache().open(f"file:{tmp_path}/long.nc") as handle:
        reader = ByteCountingReader(handle)
        decoded = decode_content(ByteRangeReader(reader), number=7, slices=20)
        assert reader.bytes_read < reader.size() / 10
    (cycles,) = (
        variable["data"]["numbers"]
        for variable in decoded["variables"]
        if variable["key"] == "cycle_number"
    )
    assert np.array_equal(cycles, [1, 2] * (num_records // 40))
    assert dict(decoded["starts"])["N_MEASUREMENT"] == 7 * num_records // 20


def test_oversized_files_are_stored_intact_whether_loaded_skipped_or_failed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(MAX_CELL_BYTES_TARGET, 700)
    warehouse_dir = str(tmp_path / "warehouse")
    drop_dir = tmp_path / "drop"
    profile_kwargs = {"floats": ["7000001"] * 3, "cycles": [1, 2, 1], "levels": 200}
    files = {
        "prof_files/large.nc": make_profile_file(
            **profile_kwargs, ICE=numbers("N_PROF", [1, 2, 3], ">i4")
        ),
        "prof_files/last record bad.nc": make_profile_file(
            **profile_kwargs, ICE=texts("N_PROF", ["1", "2", "few"])
        ),
        "prof_files/page.nc": b"<html>" * 500,
        "rtraj_files/large.nc": b"skipped for its name" * 100,
    }
    for minute, (name, content) in enumerate(files.items()):
        drop(drop_dir, name, content, minute)
    archive_rows = ingest.ingest_archive(
        spark, warehouse_dir, warehouse_dir, str(drop_dir)
    ).collect()
    assert {f"{row.folder}/{row.filename}": row[-4:] for row in archive_rows} == {
        name: (status, len(files[name]), sha256(files[name]).hexdigest(), True)
        for name, status in (
            ("prof_files/large.nc", "loaded"),
            ("rtraj_files/large.nc", "skipped"),
        )
    }
    warehouse = Warehouse(spark, warehouse_dir)
    assert warehouse.read("measurements").count() == 400
    failure_reasons = dict(
        warehouse.read(QUARANTINE).select("filename", "reason").collect()
    )
    assert failure_reasons == {
        "last record bad.nc": "type_conflict",
        "page.nc": "unreadable",
    }
    assert kept_bytes(warehouse, QUARANTINE) == {
        name: files[f"prof_files/{name}"] for name in failure_reasons
    }

    warehouse.commit(
        Replace("core_profiles", warehouse.read("core_profiles").drop("ice"))
    )
    retried = {
        row.filename: (row.status, row.level_rows)
        for row in retry_quarantine(spark, warehouse_dir, warehouse_dir).collect()
    }
    assert retried == {"last record bad.nc": ("loaded", 400), "page.nc": ("failed", 0)}

    retry_snapshot = Warehouse(spark, warehouse_dir)
    assert ingest.find_orphaned_copies(retry_snapshot).isEmpty()
    Batch(retry_snapshot, read_deliveries(retry_snapshot, str(drop_dir)))
    assert [
        Path(row.location[5:]).read_bytes()
        for row in ingest.find_orphaned_copies(retry_snapshot).collect()
    ] == [b"<html>" * 500]

    (copy_uri,) = (
        warehouse.read(ARCHIVE).filter("status = 'skipped'").select("location").first()
    )
    Path(copy_uri[5:]).write_bytes(b"spoiled for the test")
    unsafe_df = ingest.verify_archive(spark, warehouse_dir, str(drop_dir)).filter(
        "NOT safe_to_clear"
    )
    assert [row.folder for row in unsafe_df.collect()] == ["rtraj_files"]


def test_modified_or_inaccessible_files_are_not_safe_to_clear(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    drop_dir = tmp_path / "drop"
    content = make_trajectory_file("7000001", [1], [5.0])
    for name in ("steady", "grows", "overwritten"):
        drop(
            drop_dir,
            f"rtraj_files/{name}.nc",
            content[: 100 if name == "grows" else None],
            minute=1,
        )
    create_broken_symlink(drop_dir, "rtraj_files/away.nc")

    empty_warehouse = Warehouse(spark, warehouse_dir)
    deliveries_df = read_deliveries(empty_warehouse, str(drop_dir))
    drop(drop_dir, "rtraj_files/grows.nc", content, minute=2)
    batch = Batch(empty_warehouse, deliveries_df)
    drop(drop_dir, "rtraj_files/overwritten.nc", content[::-1], minute=1)
    snapshot = empty_warehouse.publish(
        loading.stage_batch(batch, ingest.DEFAULT_RUN_TIME),
        loading.build_commit_metadata(batch),
    )

    assert kept_bytes(snapshot, ARCHIVE) == {
        "steady.nc": content,
        "overwritten.nc": content,
    }
    assert not snapshot.has(QUARANTINE)
    errors = {
        row.filename: row.read_error.split(":")[0]
        for row in snapshot.read(WAITING).collect()
    }
    assert errors == {"grows.nc": "FileChangedError", "away.nc": "FileNotFoundError"}
    safe_to_clear = dict(
        ingest.ingest_archive(spark, warehouse_dir, warehouse_dir, str(drop_dir))
        .select("filename", "safe_to_clear")
        .collect()
    )
    assert safe_to_clear == {
        "steady.nc": True,
        "grows.nc": True,
        "overwritten.nc": False,
    }


def test_corrupt_copy_aborts_load_before_commit(spark, tmp_path, monkeypatch):
    warehouse_dir = str(tmp_path / "warehouse")
    original_files = Batch.files
    drop(
        tmp_path,
        "rtraj_files/a.nc",
        make_trajectory_file("7000001", [1], [5.0]),
        minute=1,
    )

    def get_corrupted_files(batch: Batch, *statuses: str):
        return original_files(batch, *statuses).selectExpr(
            "* EXCEPT (content)", "overlay(content, X'00', 1) AS content"
        )

    monkeypatch.setattr(Batch, "files", get_corrupted_files)
    with pytest.raises(loading.CopyVerificationError):
        ingest.ingest_run_once(spark, warehouse_dir, warehouse_dir, str(tmp_path))
    assert not Warehouse(spark, warehouse_dir).has(LEDGER)

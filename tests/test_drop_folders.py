"""Tests for ingesting synthetic files from on-disk drop folders into an empty warehouse."""

import re
from pathlib import Path

import pytest

from halocline.operators.columns import with_expressions
from halocline.plans import ingest
from halocline.plans.loading import REPORT, load
from halocline.schema import ARCHIVE, QUARANTINE
from halocline.sources.deliveries import read_deliveries
from halocline.sources.warehouse import Replace, Warehouse
from tests.support.array_files import numbers, texts
from tests.support.awkward import (
    make_corrupt_files,
    make_profile_file,
    make_trajectory_file,
    write_inbox,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.folders import drop


def make_profile_at_latitude(latitude: float) -> bytes:
    return make_profile_file(LATITUDE=numbers("N_PROF", [latitude]))


@pytest.fixture
def folders(tmp_path) -> tuple[str, Path]:
    drop_dir = tmp_path / "drop box"
    drop(drop_dir, "prof_files/b.nc", make_profile_at_latitude(1.0), minute=1)
    drop(drop_dir, "prof_files/a.nc", make_profile_at_latitude(2.0), minute=2)
    drop(drop_dir, "prof_files/broken one.nc", b"<html>", minute=3)
    drop(drop_dir, "prof_files/notes.txt", b"hello", minute=4)
    drop(
        drop_dir,
        "prof_files/prof_files/nested.nc",
        make_profile_at_latitude(9.0),
        minute=5,
    )
    drop(
        drop_dir,
        "rtraj_files/track.nc",
        make_trajectory_file("7000001", [1, 1], [5.0, 5.0]),
        minute=6,
    )
    return str(tmp_path / "warehouse"), drop_dir


def test_backlog_skips_subfolders_and_missing_folders(spark, folders, tmp_path):
    warehouse_dir, drop_dir = folders
    backlog = (
        ingest.ingest_backlog(spark, warehouse_dir, str(drop_dir))
        .select("folder", "state", "files")
        .collect()
    )
    assert sorted(map(tuple, backlog)) == [
        ("prof_files", "ignored", 1),
        ("prof_files", "new", 3),
        ("rtraj_files", "new", 1),
    ]
    assert ingest.ingest_run_once(
        spark, warehouse_dir, warehouse_dir, str(tmp_path / "nowhere")
    ).isEmpty()


def test_ingest_is_idempotent_and_leaves_source_files_in_place(spark, folders):
    warehouse_dir, drop_dir = folders
    paths_before = sorted(drop_dir.rglob("*"))
    report = dict(
        ingest.ingest_run_once(spark, warehouse_dir, warehouse_dir, str(drop_dir))
        .select("filename", "status")
        .collect()
    )
    assert report == {
        "b.nc": "loaded",
        "a.nc": "loaded",
        "broken one.nc": "failed",
        "notes.txt": "ignored",
        "track.nc": "loaded",
    }
    first_snapshot = Warehouse(spark, warehouse_dir)
    assert [row.latitude for row in first_snapshot.read("core_profiles").collect()] == [
        2.0
    ]
    assert {
        row.filename: row.content for row in first_snapshot.read(QUARANTINE).collect()
    } == {"broken one.nc": b"<html>"}
    assert all(
        row.content == (drop_dir / row.folder / row.filename).read_bytes()
        for row in first_snapshot.read(ARCHIVE).collect()
    )
    assert {path.name for path in Path(warehouse_dir, ARCHIVE).glob("*/of_kind=*")} == {
        "of_kind=prof",
        "of_kind=rtraj",
    }

    assert (
        ingest.ingest_run_once(spark, warehouse_dir, warehouse_dir, str(drop_dir))
        .filter("status = 'loaded'")
        .isEmpty()
    )
    second_snapshot = Warehouse(spark, warehouse_dir)
    assert all(
        second_snapshot.files(table) == first_snapshot.files(table)
        for table in second_snapshot.tables()
        if table != REPORT
    )
    assert sorted(drop_dir.rglob("*")) == paths_before


def test_hidden_and_empty_files_are_not_skipped(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    drop_dir = tmp_path / "drop"
    for name in ("_a.nc", ".b.nc", "c [1]{2}%20*.nc"):
        drop(
            drop_dir,
            f"rtraj_files/{name}",
            make_trajectory_file("7000001", [1], [5.0]),
            minute=1,
        )
    drop(drop_dir, "rtraj_files/empty.nc", b"", minute=2)
    assert [
        (row.state, row.files)
        for row in ingest.ingest_backlog(spark, warehouse_dir, str(drop_dir)).collect()
    ] == [("new", 4)]
    (failed,) = ingest.ingest_quarantine(
        spark, warehouse_dir, warehouse_dir, str(drop_dir)
    ).collect()
    assert (failed.filename, failed.reason) == ("empty.nc", "unreadable")
    assert Warehouse(spark, warehouse_dir).read("trajectories").count() == 3


def test_content_is_not_shuffled_and_archived_files_are_not_reopened(
    spark, folders, as_if_large, monkeypatch
):
    warehouse_dir, drop_dir = folders
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def capture_write_plan(df):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return original_write(df)

    with monkeypatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(capture_write_plan))
        ingest.ingest_run_once(spark, warehouse_dir, warehouse_dir, str(drop_dir))
    shuffles = [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if re.match(r"\(\d+\) Exchange", node)
    ]
    assert shuffles and not any("content#" in node for node in shuffles)

    warehouse = Warehouse(spark, warehouse_dir)
    deliveries_df = read_deliveries(warehouse, str(drop_dir))
    # Point all but the quarantined file at an invalid directory so any attempt to open them fails.
    unreachable_df = with_expressions(
        deliveries_df,
        directory="if(filename = 'broken one.nc', directory, 'nowhere://')",
    )
    assert (
        load(warehouse, unreachable_df)
        .read(REPORT)
        .filter("status = 'skipped'")
        .count()
        == 3
    )


def test_wide_file_loads_and_reports_all_new_columns(spark, tmp_path):
    warehouse_dir = str(tmp_path)
    values = {f"v{i}": float(i) for i in range(2010)}
    wide_file = make_profile_file(
        **{name: numbers("", value) for name, value in values.items()}
    )
    later_files = [
        make_profile_file(V7=numbers("", -1.0)),
        make_profile_file(cycles=[2]),
    ]
    write_inbox(
        tmp_path,
        [
            ("prof_files", f"{i}.nc", content)
            for i, content in enumerate([wide_file, *later_files])
        ],
    )
    assert values.keys() <= {
        row.column_name
        for row in ingest.ingest_schema_changes(
            spark, warehouse_dir, warehouse_dir
        ).collect()
    }
    first_row, second_row = collect_rows(
        Warehouse(spark, warehouse_dir).read("core_profiles").orderBy("cycle_number")
    )
    assert {name: first_row[name] for name in values} == values | {"v7": -1.0}
    assert {second_row[name] for name in values} == {None}


def test_corrupt_files_do_not_block_valid_files(spark, tmp_path):
    write_inbox(
        tmp_path,
        [
            *make_corrupt_files(copies=12),
            ("prof_files", "good.nc", make_profile_file()),
        ],
    )
    report = dict(
        ingest.ingest_run_once(spark, str(tmp_path))
        .select("filename", "status")
        .collect()
    )
    assert report["good.nc"] == "loaded"
    assert "failed" in report.values()


def test_quarantined_file_loads_after_type_conflict_is_resolved(spark, tmp_path):
    warehouse_dir = str(tmp_path)
    numeric_file = make_profile_file(ICE_CHECKS=numbers("N_PROF", [2], ">i4"))
    write_inbox(
        tmp_path,
        [
            ("prof_files", "a.nc", numeric_file),
            ("prof_files", "b.nc", make_profile_file(ICE_CHECKS=texts("", "few"))),
        ],
    )
    assert [
        (row.reason, row.replaced_by)
        for row in ingest.ingest_quarantine(
            spark, warehouse_dir, warehouse_dir
        ).collect()
    ] == [("type_conflict", None)]
    warehouse = Warehouse(spark, warehouse_dir)
    row_ids = collect_rows(warehouse.read("core_profiles").select("row_id"))
    warehouse.commit(
        Replace("core_profiles", warehouse.read("core_profiles").drop("ice_checks"))
    )
    assert (
        ingest.ingest_quarantine(spark, warehouse_dir, warehouse_dir, retry=True)
        .first()
        .replaced_by
        == 2
    )
    assert_same_rows(
        Warehouse(spark, warehouse_dir).read("core_profiles"),
        [row_ids[0] | {"ice_checks": "few"}],
        ["row_id", "ice_checks"],
    )

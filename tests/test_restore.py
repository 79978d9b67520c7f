"""Tests that restore reproduces archived files exactly and modifies nothing else. Files and corruption are synthetic."""

from pathlib import Path

import pytest

from halocline.plans import ingest
from halocline.plans.restore import restore_drill, restore_files
from halocline.schema import ARCHIVE
from halocline.sources.warehouse import Replace, Warehouse
from tests.support.awkward import make_trajectory_file, write_inbox
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.folders import drop

SMALL_FILE = make_trajectory_file("7000001", [1], [5.0])
LARGE_FILE = make_trajectory_file("7000002", list(range(900)), [0.5] * 900)

# (delivered path, content, expected restore path), in arrival order.
DELIVERIES = [
    ("rtraj_files/small ü%20.nc", SMALL_FILE, "rtraj_files/small ü%20.nc"),
    ("rtraj_files/_large.nc", LARGE_FILE, "rtraj_files/_large.nc"),
    ("prof_files/empty.nc", b"", "failed/3/empty.nc"),
    ("tech_files/page.nc", b"<html>" * 1000, "failed/4/page.nc"),
]


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory) -> str:
    """Return the path of a warehouse with two deliveries archived inline and two as external files."""
    root = tmp_path_factory.mktemp("kept")
    for minute, (name, content, _) in enumerate(DELIVERIES):
        drop(root / "drop", name, content, minute)
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr("halocline.sources.deliveries.MAX_CELL_BYTES", 4000)
        ingest.ingest_run_once(
            spark, str(root / "home"), str(root / "home"), str(root / "drop")
        )
    return str(root / "home")


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def collect_outcomes(report_df) -> list[str]:
    return [row.outcome for row in sorted(report_df.collect())]


def test_restored_files_match_originals_and_reingest_to_same_rows(
    spark, home, tmp_path
):
    target_dir = tmp_path / "back"
    reingest_dir = str(tmp_path / "again")
    assert (
        collect_outcomes(restore_files(spark, home, str(target_dir)))
        == ["restored"] * 4
    )
    assert read_folder_contents(target_dir) == {
        path: content for _, content, path in DELIVERIES
    }
    for name, _, path in DELIVERIES:
        assert (target_dir / path).stat().st_mtime == (
            Path(home).parent / "drop" / name
        ).stat().st_mtime

    ingest.ingest_run_once(spark, reingest_dir, reingest_dir, str(target_dir))
    assert_same_rows(
        Warehouse(spark, reingest_dir).read("trajectories"),
        collect_rows(Warehouse(spark, home).read("trajectories")),
    )


def test_rerun_restores_missing_files_without_overwriting(spark, home, tmp_path):
    drop(tmp_path, DELIVERIES[0][2], SMALL_FILE, minute=99)
    drop(tmp_path, DELIVERIES[1][2], b"someone's own", minute=99)
    link = tmp_path / DELIVERIES[2][2]
    link.parent.mkdir(parents=True)
    link.symlink_to("nowhere")
    original_mtime = (tmp_path / DELIVERIES[0][2]).stat().st_mtime

    assert collect_outcomes(restore_files(spark, home, str(tmp_path))) == [
        "restored",
        "occupied",
        "occupied",
        "restored",
    ]
    assert (tmp_path / DELIVERIES[0][2]).stat().st_mtime == original_mtime
    assert (
        read_folder_contents(tmp_path)[DELIVERIES[1][2]] == b"someone's own"
        and link.is_symlink()
    )


@pytest.mark.parametrize(
    ("choice", "expected"),
    [
        ({"filename": "_large.nc"}, [1]),
        ({"status": "failed"}, [2, 3]),
        ({"kind": "tech", "status": "loaded"}, []),
    ],
)
def test_restores_only_files_matching_filters(spark, home, tmp_path, choice, expected):
    assert restore_files(spark, home, str(tmp_path), **choice).count() == len(expected)
    assert set(read_folder_contents(tmp_path)) == {
        DELIVERIES[index][2] for index in expected
    }


@pytest.mark.parametrize(
    ("copy_exists", "outcome"), [(True, "damaged"), (False, "interrupted")]
)
def test_corrupt_or_missing_content_is_reported_and_not_restored(
    spark, home, tmp_path, copy_exists, outcome
):
    if copy_exists:
        (tmp_path / "copy").write_bytes(LARGE_FILE[:-1] + b"?")
    warehouse = Warehouse.branch(spark, home)
    corrupt_df = warehouse.read(ARCHIVE).selectExpr(
        "* EXCEPT (content, location)",
        "substring(content, 2) AS content",
        f"nvl2(location, 'file:{tmp_path}/copy', NULL) AS location",
    )
    corrupt_warehouse_dir = str(warehouse.commit(Replace(ARCHIVE, corrupt_df)).root)
    report_df = restore_files(
        spark, corrupt_warehouse_dir, str(tmp_path / "back"), status="loaded"
    )
    assert collect_outcomes(report_df) == ["damaged", outcome]
    assert report_df.filter("error LIKE '%No such file%'").count() == (not copy_exists)
    assert read_folder_contents(tmp_path / "back") == {}


def test_duplicate_and_invalid_filenames_are_restored_inside_target_dir(
    spark, tmp_path
):
    names = ["a.nc", "a.nc", "../../outside.nc", "nul\0.nc", "é" * 200 + ".nc"]
    write_inbox(tmp_path, [("rtraj_files", name, SMALL_FILE) for name in names])
    assert (
        collect_outcomes(
            restore_drill(spark, str(tmp_path), target_dir=str(tmp_path / "back"))
        )
        == ["restored"] * 5
    )
    expected_paths = [
        "rtraj_files/a.nc",
        "skipped/2/a.nc",
        "renamed/3.nc",
        "renamed/4.nc",
        "renamed/5.nc",
    ]
    assert read_folder_contents(tmp_path / "back") == dict.fromkeys(
        expected_paths, SMALL_FILE
    )
    assert not (tmp_path / "outside.nc").exists()


def test_empty_warehouse_restores_no_files(spark, tmp_path):
    assert restore_files(spark, str(tmp_path)).isEmpty()

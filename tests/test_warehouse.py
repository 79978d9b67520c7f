"""Tests that commits are atomic, updates rewrite only affected files, and existing files are never deleted."""

import re
from pathlib import Path

import pytest

from halocline.plans.compaction import compact, compact_tables
from halocline.plans.upsert import get_max_row_id, read_matching, update, upsert
from halocline.runtime import (
    collect_bounded,
    scratch,
    get_shared_folder,
    create_local_dataframe,
)
from halocline.schema import PROFILE_KEY
from halocline.sources.storage import StoragePath
from halocline.sources.warehouse import Append, MissingTableError, Replace, Warehouse


def read_sorted_rows(warehouse: Warehouse, table: str) -> list[tuple]:
    return sorted(map(tuple, warehouse.read(table).collect()), key=lambda row: row[0])


def get_active_files(warehouse: Warehouse, table: str) -> set[str]:
    return {
        path
        for (path,) in warehouse.read(table)
        .selectExpr("input_file_name()")
        .distinct()
        .collect()
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    df = create_local_dataframe(
        spark, [(1, "a"), (2, "b"), (3, "c")], "k int, v string"
    ).coalesce(1)
    return Warehouse(spark, str(tmp_path / "home ü%20")).commit(Replace("t", df))


def test_failed_commit_leaves_all_tables_unchanged(spark, warehouse):
    failing_df = spark.range(1).selectExpr("string(raise_error('stop')) AS v")
    with pytest.raises(Exception, match="stop"):
        warehouse.commit(Replace("t", spark.range(5)), Replace("u", failing_df))
    reopened = Warehouse(spark, str(warehouse.root))
    assert (reopened.tables(), read_sorted_rows(reopened, "t")) == (
        ["t"],
        read_sorted_rows(warehouse, "t"),
    )
    with pytest.raises(MissingTableError):
        reopened.read("u")


def test_conflicting_commit_is_rejected(spark, warehouse):
    warehouse.commit(Replace("t", spark.range(1)))
    with pytest.raises(FileExistsError):
        warehouse.commit(Replace("t", spark.range(2)))
    assert Warehouse(spark, str(warehouse.root)).read("t").count() == 1


def test_columns_added_by_append_are_null_in_existing_rows(spark, warehouse):
    updated = warehouse.commit(
        Append("t", create_local_dataframe(spark, [(0.5, 4)], "w double, k int"))
    )
    assert read_sorted_rows(updated, "t") == [
        (1, "a", None),
        (2, "b", None),
        (3, "c", None),
        (4, None, 0.5),
    ]


def test_compaction_merges_appends_and_lists_superseded_folders(spark, warehouse):
    for key in range(4, 9):
        warehouse = warehouse.commit(
            Append("t", create_local_dataframe(spark, [(key, "x")], "k int, v string"))
        )
        assert Warehouse(spark, str(warehouse.root)).version == warehouse.version
    assert compact(warehouse) is warehouse
    warehouse_dir = str(warehouse.root)
    assert [
        tuple(row)
        for row in compact_tables(
            spark, warehouse_dir, warehouse_dir, max_folders=4
        ).collect()
    ] == [("t", 6, 4)]
    compacted = Warehouse(spark, warehouse_dir)
    assert (
        [key for key, _ in read_sorted_rows(compacted, "t")],
        len(compacted.superseded()),
    ) == (list(range(1, 9)), 3)


def test_update_rewrites_only_affected_files_and_reads_as_plain_scan(
    spark, warehouse, as_if_large, capsys
):
    warehouse = warehouse.commit(
        Replace("t", spark.range(2000).selectExpr("id AS k", "md5(string(id)) AS v"))
    )
    expected = dict(read_sorted_rows(warehouse, "t"))
    file_sets = [get_active_files(warehouse, "t")]
    for key in (2, 9999, 2):
        expected[key] = f"version {warehouse.version}"
        updates_df = create_local_dataframe(
            spark, [(key, expected[key])], "k int, v string"
        )
        warehouse = warehouse.commit(
            update(warehouse, "t", updates_df, updates_df.select("k"))
        )
        assert read_sorted_rows(Warehouse(spark, str(warehouse.root)), "t") == sorted(
            expected.items()
        )
        file_sets.append(get_active_files(warehouse, "t"))
    assert len(file_sets[0]) >= 10
    assert [len(before - after) for before, after in zip(file_sets, file_sets[1:])] == [
        1,
        0,
        1,
    ]

    warehouse.read("t").explain()
    assert not re.search("Join|Exchange|Union", capsys.readouterr().out)
    read_matching(warehouse, "t", updates_df.select("k")).explain("formatted")
    assert re.search(r"PushedFilters: .*EqualTo\(k,2\)", capsys.readouterr().out)

    # Superseded files are never scanned, so corrupting them must not affect the result.
    superseded_files = [
        Path(path.removeprefix("file:"))
        for path in warehouse.superseded()
        if path.endswith(".parquet")
    ]
    assert len(superseded_files) == 2
    for path in superseded_files:
        assert path.write_bytes(path.read_bytes()[:9])
    assert read_sorted_rows(compact(warehouse, max_folders=1), "t") == sorted(
        expected.items()
    )


def test_fully_rewritten_folder_is_dropped_from_table_metadata(spark, warehouse):
    updates_df = create_local_dataframe(spark, [(1, "new")], "k int, v string")
    updated = warehouse.commit(
        update(warehouse, "t", updates_df, updates_df.select("k"))
    )
    assert (updated.files("t").retired, updated.superseded()) == (
        [],
        warehouse.files("t").parts,
    )
    assert read_sorted_rows(updated, "t") == [(1, "new"), (2, "b"), (3, "c")]


@pytest.mark.parametrize(("limit", "is_ranged"), [(101, False), (100, True)])
def test_upsert_skips_range_partitioning_only_when_both_sides_are_known_to_be_small(
    spark, warehouse, monkeypatch, capsys, limit, is_ranged
):
    monkeypatch.setattr("halocline.plans.upsert.MAX_ROWS_IN_ONE_TASK", limit)
    key_exprs = (
        "'1' AS platform_number",
        "id DIV 100 AS cycle_number",
        "id % 100 AS n_levels",
    )
    initial = warehouse.commit(
        Replace("measurements", spark.range(500).selectExpr(*key_exprs, "0 AS reading"))
    )
    updates_df = spark.range(250, 251).selectExpr(*key_exprs, "1 AS reading")
    change = upsert(
        initial,
        "measurements",
        updates_df,
        updates_df.select(PROFILE_KEY),
        ["reading"],
        "0L",
        incoming_rows=1,
    )
    change.rows.explain()
    assert ("rangepartitioning" in capsys.readouterr().out) == is_ranged
    assert dict(
        initial.commit(change).read("measurements").groupBy("reading").count().collect()
    ) == {0: 499, 1: 1}


@pytest.mark.parametrize(("floats", "searches_again"), [(1, True), (2, False)])
def test_upsert_deduplicates_until_all_files_are_rewritten_in_one_commit(
    spark, warehouse, capsys, floats, searches_again
):
    def make_duplicate_profiles(platform_number: int):
        columns = (
            f"'{platform_number}' AS platform_number",
            "id % 2 AS cycle_number",
            "id AS row_id",
            "0 AS reading",
        )
        return spark.range(
            4 * platform_number, 4 * platform_number + 4, numPartitions=1
        ).selectExpr(*columns)

    def build_upsert(snapshot: Warehouse):
        updates_df = spark.range(floats).selectExpr(
            "string(id) AS platform_number", "0L AS cycle_number", "1 AS reading"
        )
        return upsert(
            snapshot,
            "core_profiles",
            updates_df,
            updates_df.select(PROFILE_KEY),
            ["reading"],
            "0L",
        )

    initial = warehouse.commit(
        Replace("core_profiles", make_duplicate_profiles(0))
    ).commit(Append("core_profiles", make_duplicate_profiles(1)))
    updated = initial.commit(build_upsert(initial))
    second_upsert = build_upsert(updated)
    second_upsert.rows.explain()
    assert ("Window" in capsys.readouterr().out) == searches_again
    assert updated.commit(second_upsert).read("core_profiles").count() == 8 - 2 * floats


def test_get_max_row_id_considers_all_folders(spark, warehouse, as_if_large):
    assert get_max_row_id(warehouse, "absent") == get_max_row_id(warehouse, "t") == 0
    for row_id, expected_max in (
        (-4, 0),
        (2**40, 2**40),
        (7, 2**40),
        (None, 2**40),
        (2**40 + 1, 2**40 + 1),
    ):
        warehouse = warehouse.commit(
            Append("t", create_local_dataframe(spark, [(row_id,)], "row_id bigint"))
        )
        assert get_max_row_id(warehouse, "t") == expected_max


def test_branch_commit_does_not_modify_source_warehouse(spark, warehouse, tmp_path):
    original_paths = sorted(tmp_path.rglob("*"))
    branch = Warehouse.branch(spark, str(warehouse.root))
    assert branch.commit(Append("t", branch.read("t"))).read("t").count() == 6
    assert sorted(tmp_path.rglob("*")) == original_paths


def test_csv_round_trip(spark, warehouse):
    rows = [
        (1, ' two\r\nlines, "quoted" \\', 0.1 + 0.2),
        (2, "#é", -1e-300),
        (3, None, None),
    ]
    updated = warehouse.commit(
        Replace(
            "t",
            create_local_dataframe(spark, rows, "k int, v string, x double"),
            format="csv",
        )
    )
    assert read_sorted_rows(updated, "t") == rows


def test_scratch_tables_are_written_to_shared_folder_and_deleted_on_exit(spark):
    with scratch(spark) as write_scratch_table:
        path = Path(
            write_scratch_table(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert path.exists()
        assert path.is_relative_to(get_shared_folder(spark))
    assert not path.exists()


def test_remove_rejects_externally_created_folder(spark, tmp_path):
    with pytest.raises(PermissionError):
        StoragePath(spark, str(tmp_path)).remove()
    assert tmp_path.exists()


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")

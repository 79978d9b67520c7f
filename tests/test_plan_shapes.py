"""Tests that physical plans retain the optimizations they need to scale."""

import re

import pytest

from halocline.plans import archive, explore, lookup, staged
from halocline.sources.warehouse import Warehouse


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(plan: str, table: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"{table}.parquet" in node]


@pytest.mark.parametrize(
    "job",
    [
        explore.float_directory,
        staged.clean_staged_text,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(
    spark, small_dir, as_if_large, plan_of, job
):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow", plan_of(job(spark, small_dir))
    )


def test_lookup_pushes_filters_down_to_scan(spark, small_dir, plan_of):
    result_df = lookup.lookup_by_key(
        Warehouse(spark, small_dir), "measurements", platform_number="1", cycle_number=2
    )
    assert "EqualTo(platform_number,1), EqualTo(cycle_number,2)" in plan_of(result_df)


def test_header_catalog_filters_files_before_single_decode_pass(
    spark, small_dir, plan_of
):
    plan = plan_of(archive.file_header_catalog(spark, small_dir))
    assert len(re.findall(r"\(\d+\) MapInArrow", plan)) == 1
    assert "PushedFilters: [In(folder" in find_table_scans(plan, "inbox_files")[0]


def test_preview_avoids_global_sort(spark, small_dir, plan_of):
    plan = plan_of(explore.table_preview(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan

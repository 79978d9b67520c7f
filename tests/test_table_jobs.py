"""Tests for the output and argument handling of maintenance, integrity, training and exploration jobs."""

import csv
import gzip
import io
import json
import shutil
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from halocline.plans import explore, integrity, staged
from halocline.schema import CHILD_TABLES, LEDGER, STORED_TABLES
from halocline.sources.warehouse import Replace, Warehouse
from tests.support.compare import assert_same_rows, read_rows, collect_rows


def copy_tables(source_dir: str, target_dir, *tables: str) -> str:
    for table in tables:
        shutil.copyfile(
            f"{source_dir}/{table}.parquet", target_dir / f"{table}.parquet"
        )
    return str(target_dir)


def test_union_of_accepted_and_rejected_rows_equals_input(spark, awkward_dir, tmp_path):
    integrity.orphan_rows(spark, awkward_dir, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    for table in CHILD_TABLES:
        combined_df = warehouse.read(f"{table}_accepted").union(
            warehouse.read(f"{table}_rejected")
        )
        assert_same_rows(
            combined_df.replace(float("nan"), None), read_rows(awkward_dir, table)
        )


def test_cascade_delete_and_float_registration_are_idempotent(
    spark, awkward_dir, tmp_path
):
    warehouse_dir = str(tmp_path)
    assert (
        not integrity.cascade_delete(spark, awkward_dir, warehouse_dir)
        .filter("rows_after = 0")
        .isEmpty()
    )
    assert (
        integrity.cascade_delete(spark, awkward_dir, warehouse_dir)
        .filter("rows_after != rows_before")
        .isEmpty()
    )
    assert (
        not staged.register_new_floats(spark, awkward_dir, warehouse_dir)
        .filter("is_new")
        .isEmpty()
    )
    assert (
        staged.register_new_floats(spark, awkward_dir, warehouse_dir)
        .filter("is_new")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "job", [staged.upsert_staged_profiles, staged.upsert_staged_levels]
)
def test_staged_upsert_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_run_rows = collect_rows(job(spark, awkward_dir, str(tmp_path)))
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path)).drop("action"), first_run_rows
    )
    assert not Warehouse(spark, str(tmp_path)).read(staged.KEYLESS_PROFILES).isEmpty()


def test_wide_coefficient_table_unpivots_to_long_table(spark, awkward_dir, tmp_path):
    long_df = staged.calibration_coefficients(spark, awkward_dir, str(tmp_path))
    wide_df = Warehouse(spark, str(tmp_path)).read("sensor_coefficients_wide")
    assert_same_rows(
        long_df,
        collect_rows(
            wide_df.unpivot(long_df.columns[:2], None, *long_df.columns[2:]).dropna()
        ),
    )


def test_inventory_matches_parquet_schemas_and_counts(spark, data_dir):
    arrow_to_spark_types = {"string": "string", "int64": "bigint", "double": "double"}
    expected = [
        {
            "table_name": table,
            "column_name": field.name,
            "ordinal": ordinal,
            "data_type": arrow_to_spark_types.get(str(field.type), "timestamp"),
        }
        | {"column_count": arrow_table.num_columns, "row_count": arrow_table.num_rows}
        for table in STORED_TABLES
        for arrow_table in [pq.read_table(f"{data_dir}/{table}.parquet")]
        for ordinal, field in enumerate(arrow_table.schema, 1)
    ]
    assert_same_rows(explore.warehouse_inventory(spark, data_dir), expected)


def test_report_contains_complete_stored_rows(spark, data_dir):
    report_rows = collect_rows(explore.warehouse_report(spark, data_dir))
    for table in STORED_TABLES:
        stored_rows, sample_rows = read_rows(data_dir, table), [
            row for row in report_rows if row["table_name"] == table
        ]
        assert sorted((row["row_num"], row["table_rows"]) for row in sample_rows) == [
            (n + 1, len(stored_rows)) for n in range(min(200, len(stored_rows)))
        ]
        timestamp_columns = {
            name
            for row in stored_rows
            for name, value in row.items()
            if isinstance(value, datetime)
        }
        parsed_rows = [
            {
                name: (
                    datetime.fromisoformat(value)
                    if value and name in timestamp_columns
                    else value
                )
                for name, value in fields.items()
            }
            for fields in (json.loads(row["row_json"]) for row in sample_rows)
        ]
        assert Counter(tuple(row.items()) for row in parsed_rows) <= Counter(
            tuple(row.items()) for row in stored_rows
        )


def test_report_flags_empty_and_unreadable_tables(spark, small_dir, tmp_path):
    warehouse_dir = copy_tables(small_dir, tmp_path, LEDGER)
    # Simulate an unreadable table with a file that is not valid Parquet.
    (tmp_path / "float_meta.parquet").write_text("not a table")
    Warehouse(spark, warehouse_dir).commit(Replace("float_tech", spark.range(0)))
    assert {
        row.table_name
        for row in explore.warehouse_report(
            spark, warehouse_dir, warehouse_dir
        ).collect()
    } == {LEDGER}
    assert set(Warehouse(spark, warehouse_dir).notes["report_problems"]) == {
        "float_meta",
        "float_tech",
    }


@pytest.mark.parametrize("table", STORED_TABLES)
def test_preview_supports_every_stored_table(spark, awkward_dir, table):
    row_numbers = [
        row.row_num
        for row in explore.table_preview(spark, awkward_dir, table).collect()
    ]
    assert row_numbers == list(
        range(1, min(20, len(read_rows(awkward_dir, table))) + 1)
    )


@pytest.mark.parametrize("limit", [0, -3, 2.5, True, None, "many"])
def test_preview_rejects_invalid_limits(spark, small_dir, limit):
    with pytest.raises(ValueError, match="positive whole number"):
        explore.table_preview(spark, small_dir, limit=limit)


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW float_meta",
        "INSERT INTO processed_files SELECT * FROM processed_files",
        "WITH f AS (SELECT * FROM processed_files) INSERT OVERWRITE processed_files SELECT * FROM f",
        "FROM processed_files INSERT INTO processed_files SELECT *",
        "SELECT 1); DROP VIEW float_meta; (SELECT 1",
        "SET spark.sql.shuffle.partitions = 1",
        "EXECUTE IMMEDIATE 'DROP VIEW float_meta'",
        "SELECT TRANSFORM(filename) USING 'cat' FROM processed_files",
        "WITH t AS (FROM range(1) MAP id USING 'cat' AS x) SELECT (SELECT max(x) FROM t)",
        "SELECT reflect('java.lang.Math', 'abs', -1)",
        "SELECT (SELECT CASE WHEN id = 0 THEN java_method('java.lang.Math', 'abs', -1) END FROM range(1))",
        "SELECT IDENTIFIER('try_' || 'reflect')('java.lang.Math', 'abs', -1)",
    ],
)
def test_sql_rejects_statements_that_can_have_side_effects(
    spark, small_dir, tmp_path, statement
):
    with pytest.raises(ValueError, match="read-only"):
        explore.sql_over_tables(
            spark, copy_tables(small_dir, tmp_path, LEDGER, "float_meta"), statement
        )


def test_sql_query_is_evaluated_once(spark, small_dir):
    result_df = explore.sql_over_tables(
        spark, small_dir, "SELECT now(), 'reflect ScriptTransformation'"
    )
    assert result_df.toDF("a", "b").collect() == result_df.toDF("c", "d").collect()


def test_sql_resolves_derived_tables_and_aliases(spark, small_dir, tmp_path):
    orphans_df = integrity.orphan_rows(spark, small_dir, str(tmp_path)).filter(
        "table_name = 'core_profiles'"
    )
    rejected_query = (
        "SELECT row_id FROM profiles EXCEPT SELECT row_id FROM core_profiles_accepted"
    )
    assert_same_rows(
        explore.sql_over_tables(spark, str(tmp_path), rejected_query),
        collect_rows(orphans_df),
    )


def test_sql_allows_comments_and_preserves_order_and_duplicate_column_names(
    spark, small_dir
):
    result_df = explore.sql_over_tables(
        spark,
        small_dir,
        "SELECT id, id FROM range(0, 900000, 1, 4) ORDER BY 1 DESC -- drop table;",
    )
    assert result_df.columns == ["id", "id"]
    assert result_df.toDF("a", "b").toArrow().column("a").to_pylist() == list(
        range(899_999, -1, -1)
    )

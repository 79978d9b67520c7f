"""Jobs that check and enforce primary and foreign key constraints on Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from halocline.functions.sql import aliased_columns
from halocline.functions.text import clean_text
from halocline.operators.columns import (
    with_expressions,
    union_by_name,
    union_with_table_name,
    add_missing_columns,
)
from halocline.operators.skew import salted_join
from halocline.plans import views
from halocline.schema import (
    CHILD_TABLES,
    FLOAT_KEY,
    KEY_TYPES,
    LEVEL_KEY,
    MAINTAINED_TABLES,
    PROFILE_KEY,
    TABLE_KEYS,
)
from halocline.sources.warehouse import Replace, Warehouse

STAGED_KEYS = {"staged_meta": FLOAT_KEY, "staged_profiles": PROFILE_KEY}


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null or duplicate primary keys in the stored and staged tables."""

    def find_violations(name: str, df: DataFrame) -> DataFrame:
        key_columns = STAGED_KEYS.get(name) or TABLE_KEYS[name]
        if name in STAGED_KEYS:
            df = with_expressions(
                df, platform_number=f"nullif({clean_text('platform_number')}, '')"
            )
        has_null = " OR ".join(f"{column} IS NULL" for column in key_columns)
        aggregates = aliased_columns(
            violation=f"if({has_null}, 'null_key', 'repeated_key')",
            row_count="count(*)",
        )
        return (
            df.groupBy(key_columns)
            .agg(*aggregates)
            .filter("violation = 'null_key' OR row_count > 1")
        )

    tables = Warehouse(spark, data_dir).read_existing(
        [*MAINTAINED_TABLES, *STAGED_KEYS]
    )
    violations = union_with_table_name(
        {name: find_violations(name, df) for name, df in tables.items()}
    )
    return add_missing_columns(violations, KEY_TYPES).select(
        "table_name", *LEVEL_KEY, "violation", "row_count"
    )


def orphan_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split profile and technical rows into accepted and rejected tables; return those rejected for an unknown float."""
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    floats = warehouse.read("float_meta")
    child_tables = warehouse.read_existing(CHILD_TABLES)
    committed = warehouse.commit(
        *(
            Replace(f"{name}_{suffix}", _filter_by_floats(df, floats, join_type))
            for name, df in child_tables.items()
            for suffix, join_type in (
                ("accepted", "left_semi"),
                ("rejected", "left_anti"),
            )
        )
    )
    return union_with_table_name(
        {
            name: committed.read(f"{name}_rejected").select("row_id", *PROFILE_KEY)
            for name in child_tables
        }
    )


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    where: str = "end_mission_status = 'R'",
) -> DataFrame:
    """Cascade-delete floats matching ``where`` (retrieved floats by default) and count rows before and after."""
    before = Warehouse.branch(spark, data_dir, output_dir)
    after = delete_floats(before, views.values(before, "float_meta").filter(where))

    def read_float_keys(warehouse: Warehouse, is_after: str) -> DataFrame:
        tables = warehouse.read_existing(["float_meta", *CHILD_TABLES])
        float_keys = union_with_table_name(
            {name: df.select(FLOAT_KEY) for name, df in tables.items()}
        )
        return with_expressions(float_keys, is_after=is_after)

    return (
        union_by_name(
            [read_float_keys(before, "false"), read_float_keys(after, "true")]
        )
        .groupBy("table_name", "platform_number")
        .agg(
            *aliased_columns(
                rows_before="count_if(NOT is_after)", rows_after="count_if(is_after)"
            )
        )
    )


def delete_floats(warehouse: Warehouse, floats: DataFrame) -> Warehouse:
    """Delete floats and their profile and technical rows, in a single commit across all three tables."""
    tables = warehouse.read_existing(["float_meta", *CHILD_TABLES])
    return warehouse.commit(
        *(
            Replace(
                name,
                _filter_by_floats(df, floats, "left_anti"),
                warehouse.files(name).key,
            )
            for name, df in tables.items()
        )
    )


def _filter_by_floats(df: DataFrame, floats: DataFrame, join_type: str) -> DataFrame:
    """Filter ``df`` with a "left_semi" or "left_anti" join against ``floats``, preserving its column order."""
    salt_column = "row_id" if "row_id" in df.columns else "platform_number"
    return salted_join(
        df, floats.select(FLOAT_KEY), FLOAT_KEY, salt_column, join_type
    ).to(df.schema)

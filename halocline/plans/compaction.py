"""Compaction of the small folders that accumulate across commits. Runs as a separate commit and changes no rows."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from halocline.plans.upsert import cluster_by_key
from halocline.runtime import run_concurrently, create_local_dataframe
from halocline.schema import TABLE_KEYS
from halocline.sources.storage import StoragePath
from halocline.sources.warehouse import Replace, TableFiles, Warehouse

MAX_FOLDERS = 32


def compact_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_folders: int = MAX_FOLDERS,
) -> DataFrame:
    """Compact the smallest folders of each table exceeding ``max_folders`` and return folder counts before and after."""
    before = Warehouse.branch(spark, data_dir, output_dir)
    after = compact(before, max_folders)
    counts = [
        (name, len(before.files(name).parts), len(after.files(name).parts))
        for name in after.written_tables()
    ]
    return create_local_dataframe(
        spark, counts, "table_name string, folders_before int, folders_after int"
    )


def compact(warehouse: Warehouse, max_folders: int = MAX_FOLDERS) -> Warehouse:
    """Compact tables exceeding ``max_folders`` to about half that many folders. Streaming readers are unaffected."""

    def compact_table(table: str) -> TableFiles:
        files = warehouse.files(table)
        key = TABLE_KEYS.get(table)
        candidate_parts = sorted(
            files.parts[1:], key=lambda part: -StoragePath(warehouse.spark, part).size()
        )
        small_parts = candidate_parts[max_folders // 2 :]
        rows = warehouse.read_files(table, small_parts, with_stamps=True)
        repartitioned = cluster_by_key(rows, key) if key else rows.hint("rebalance")
        compacted = warehouse.write(
            Replace(
                table, repartitioned, format=files.format, folders_by=files.folders_by
            )
        )
        retained = files.without(small_parts)
        return replace(retained, parts=retained.parts + compacted.parts)

    tables_to_compact = [
        table
        for table in warehouse.written_tables()
        if len(warehouse.files(table).parts) > max_folders
    ]
    return (
        warehouse.publish(
            dict(
                zip(
                    tables_to_compact,
                    run_concurrently(warehouse.spark, compact_table, tables_to_compact),
                )
            )
        )
        if tables_to_compact
        else warehouse
    )

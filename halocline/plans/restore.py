"""Restore archived and quarantined files to the file system with their original bytes.

Loaded files use the drop folder layout, so the target can serve as the ``drop_dir`` of another load. Skipped
and failed files may have duplicate names, so they go in sibling directories by status and ``file_id``.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from halocline.functions.sql import literal
from halocline.operators.columns import (
    with_expressions,
    union_by_name,
    add_missing_columns,
)
from halocline.plans.ingest import DEFAULT_RUN_TIME
from halocline.plans.loading import load
from halocline.runtime import materialize, create_unique_folder, create_local_dataframe
from halocline.schema import ARCHIVE, QUARANTINE
from halocline.sources.deliveries import (
    CONTENT_COLUMNS,
    DATA_FILE_SUFFIX,
    read_deliveries,
    export_retained_files,
)
from halocline.sources.storage import StoragePath
from halocline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_NAME_BYTES = 255

_RETAINED_FILE_COLUMNS = {
    **{
        "file_id": "bigint",
        "kind": "string",
        "folder": "string",
        "filename": "string",
        "status": "string",
    },
    **{"modified_at": "timestamp", "size": "bigint", **CONTENT_COLUMNS},
}

# Filenames from an inbox table may be invalid on a file system or allow path traversal outside the target.
_RESTORE_PATH_EXPR = f"""CASE
    WHEN filename RLIKE {literal(r"[/\x00]")} OR octet_length(filename) > {MAX_NAME_BYTES}
        THEN concat('renamed/', file_id, '{DATA_FILE_SUFFIX}')
    WHEN status = 'loaded' THEN concat(folder, '/', filename)
    ELSE concat(status, '/', file_id, '/', filename) END"""


def restore_files(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    filename: str | None = None,
    kind: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Restore retained files, optionally filtered by ``filename``, ``kind`` or ``status``, and report each outcome.

    ``target_dir`` defaults to a new folder under the shared folder. Each file is written atomically to its
    ``path`` and nothing is overwritten, so an interrupted run is safe to retry. ``outcome`` is one of:

    - 'restored': the target file was read back and matches the checksum recorded at load time;
    - 'occupied': the path already exists with different content;
    - 'damaged': the retained bytes no longer match the recorded checksum;
    - 'interrupted': a read or write failed with the reported ``error``.
    """
    target = (
        StoragePath(spark, target_dir)
        if target_dir
        else create_unique_folder(spark, "restored")
    )
    files = read_retained_files(Warehouse(spark, data_dir))
    for column, value in {"filename": filename, "kind": kind, "status": status}.items():
        if value is not None:
            files = files.filter(f"{column} = {literal(value)}")
    results = export_retained_files(
        with_expressions(files, path=_RESTORE_PATH_EXPR), str(target)
    )
    log.info("Restoring files to %s", target)
    report_columns = "file_id", "kind", "filename", "status", "path", "size", "sha256"
    return materialize(
        results.selectExpr(
            *report_columns,
            "coalesce(outcome, 'interrupted') AS outcome",
            "outage AS error",
        )
    )


def restore_drill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    target_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Ingest all pending files, then run `restore_files` to verify that each can be restored byte for byte."""
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    updated_warehouse = load(
        warehouse, read_deliveries(warehouse, drop_dir), run_time=run_time
    )
    return restore_files(spark, str(updated_warehouse.root), target_dir).drop(
        "status", "path"
    )


def read_retained_files(warehouse: Warehouse) -> DataFrame:
    """Return all archived and quarantined files with their ``status`` and content."""
    file_dfs = [
        create_local_dataframe(
            warehouse.spark,
            [],
            ", ".join(map(" ".join, _RETAINED_FILE_COLUMNS.items())),
        )
    ]
    for table, files in warehouse.read_existing([ARCHIVE, QUARANTINE]).items():
        with_status = (
            with_expressions(files, status="'failed'") if table == QUARANTINE else files
        )
        file_dfs.append(
            add_missing_columns(with_status, _RETAINED_FILE_COLUMNS).select(
                *_RETAINED_FILE_COLUMNS
            )
        )
    return with_expressions(
        union_by_name(file_dfs), sha256="coalesce(sha256, sha2(content, 256))"
    )

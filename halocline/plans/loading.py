"""Write a `Batch` to the warehouse: stage tables, ledger, archive and quarantine concurrently, then commit once."""

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from halocline.functions.sql import literal, aliased_columns
from halocline.operators.columns import with_expressions, union_by_name
from halocline.operators.numbering import add_row_numbers
from halocline.plans.batch import Batch
from halocline.plans.upsert import upsert
from halocline.runtime import (
    is_broadcastable_count,
    prepare_filter_keys,
    run_concurrently,
    scratch,
    create_local_dataframe,
)
from halocline.schema import (
    ARCHIVE,
    FILE_KINDS,
    LEDGER,
    PROFILE_KEY,
    QUARANTINE,
    SOURCE_FILE,
    TABLE_KEYS,
    WAITING,
    FileKind,
)
from halocline.sources.deliveries import CONTENT_COLUMNS, DELIVERY_COLUMNS, LAST_FILE_ID
from halocline.sources.warehouse import Append, Change, Replace, TableFiles, Warehouse

log = logging.getLogger(__name__)

REPORT = "load_report"
BATCH_COUNTS = "batch_counts"
SCHEMA_CHANGES = "schema_changes"
SCHEMA_CHANGE_COLUMNS = (
    "table_name string, column_name string, data_type string, first_file_id bigint"
)

# Commit metadata keys: the latest poll number and the total number of files finalized across all polls.
LAST_POLL = "last_poll"
FINALIZED_FILES = "settled_files"

# Finalized files are routed to these tables by status.
_STATUSES_BY_TABLE = {ARCHIVE: ("loaded", "skipped"), QUARANTINE: ("failed",)}


class CopyVerificationError(RuntimeError):
    """Raised when archived or quarantined copies do not match the source bytes. Nothing has been committed."""


def load(
    warehouse: Warehouse,
    deliveries: DataFrame,
    kinds: Collection[FileKind] = FILE_KINDS,
    by_kind: bool = True,
    run_time: datetime | None = None,
    notes: Mapping | None = None,
    poll: int | None = None,
    unsettled: bool = False,
    files_per_batch: int | None = None,
) -> Warehouse:
    """Load deliveries and return the updated warehouse. See `Batch` for ``kinds``, ``by_kind`` and ``unsettled``.

    Loads are atomic and idempotent: one interrupted before its commit changes nothing and can be retried, and
    rerunning a committed one loads nothing. ``run_time`` (default: now) is recorded in the ledger and on new floats.
    Each load starts a new poll unless a ``poll`` number is given.
    With ``files_per_batch``, the load's `batch_counts` are appended to the table of that name in the same commit.
    """
    with scratch(warehouse.spark) as persist:
        batch = Batch(warehouse, deliveries, kinds, by_kind, persist, unsettled)
        staged = stage_batch(batch, run_time or datetime.now(UTC), poll=poll)
        if files_per_batch:
            counts = with_expressions(
                batch_counts(batch, files_per_batch),
                poll=str(build_commit_metadata(batch, poll)[LAST_POLL]),
            )
            staged |= warehouse.stage(Append(BATCH_COUNTS, counts))
        committed = warehouse.publish(
            staged, {**build_commit_metadata(batch, poll), **(notes or {})}
        )
    for row in batch.counts:
        kind = row.kind or "other"
        log.info(
            "Commit %d: %d %s files %s, %d rows",
            committed.version,
            row.files,
            kind,
            row.status,
            row.rows_loaded,
        )
    return committed


def stage_batch(
    batch: Batch, run_time: datetime, tables_only: bool = False, poll: int | None = None
) -> dict[str, TableFiles]:
    """Write a batch's changes without publishing them. With ``tables_only``, write only the data tables."""
    now = literal(run_time)
    audit_columns = [
        "attempts",
        f"{build_commit_metadata(batch, poll)[LAST_POLL]} AS last_poll",
        "read_error",
        f"{now} AS stored_at",
    ]
    change_builders = [
        partial(_build_table_change, batch, table, now) for table in batch.tables
    ]
    if not tables_only:
        change_builders += [
            partial(_build_ledger_change, batch, now),
            partial(
                _build_file_storage_change,
                batch,
                ARCHIVE,
                ["status", "record_rows", "level_rows", *audit_columns],
                folders_by="kind",
            ),
            partial(
                _build_file_storage_change,
                batch,
                QUARANTINE,
                ["reason", "message", *audit_columns],
            ),
            partial(_build_waiting_change, batch, audit_columns),
            partial(_build_schema_change, batch),
            partial(_build_report_change, batch),
        ]

    def write_change(
        build_change: Callable[[], Change | None],
    ) -> tuple[str, TableFiles] | None:
        if not (change := build_change()):
            return None
        files = batch.warehouse.write(change)
        if change.table in _STATUSES_BY_TABLE:
            _verify_copies(batch, change.table, files)
        return change.table, files

    return dict(
        filter(
            None, run_concurrently(batch.warehouse.spark, write_change, change_builders)
        )
    )


def batch_counts(batch: Batch, files_per_batch: int) -> DataFrame:
    """Count loaded, skipped and failed files and loaded rows per kind and batch of ``files_per_batch`` data files."""
    return (
        add_row_numbers(batch.report.filter("kind IS NOT NULL"), ["arrival"])
        .groupBy(
            *aliased_columns(batch_number=f"(row_num - 1) DIV {files_per_batch:d} + 1"),
            "kind",
        )
        .agg(
            *aliased_columns(
                **{
                    status: f"count_if(status = '{status}')"
                    for status in ("loaded", "skipped", "failed")
                }
            ),
            *aliased_columns(rows_loaded="sum(record_rows + level_rows)"),
        )
    )


def build_commit_metadata(batch: Batch, poll: int | None = None) -> dict:
    """Build the commit metadata: the batch's counts, its poll number and the last assigned ``file_id``."""
    previous_metadata = batch.warehouse.notes
    last_id = max(
        [previous_metadata.get(LAST_FILE_ID, 0), *(row.last_id for row in batch.counts)]
    )
    counts = [
        {name: row[name] for name in ("kind", "status", "files", "rows_loaded")}
        for row in batch.counts
    ]
    return {
        LAST_FILE_ID: last_id,
        LAST_POLL: poll or previous_metadata.get(LAST_POLL, 0) + 1,
        FINALIZED_FILES: previous_metadata.get(FINALIZED_FILES, 0)
        + batch.total("to_put_away", "loaded", "skipped", "failed"),
        "last_load": counts,
    }


def _build_table_change(batch: Batch, table: str, now: str) -> Change | None:
    record_count = batch.total("record_rows", "loaded", table=table)
    if not record_count:
        return None
    if not TABLE_KEYS[table]:
        return Append(table, batch.rows(table))
    incoming_df, cells = batch.incoming(table)
    column_names = [] if cells else list(batch.columns(table))
    timestamp_columns = {"last_updated": now} if table == "float_meta" else {}
    profile_keys = batch.profile_keys(
        table, where="level_count > 0" if table == "measurements" else "true"
    )
    affected_keys = profile_keys.select(
        [name for name in PROFILE_KEY if name in TABLE_KEYS[table]]
    )
    return upsert(
        batch.warehouse,
        table,
        with_expressions(incoming_df, **timestamp_columns),
        prepare_filter_keys(affected_keys, record_count),
        columns=[*column_names, *timestamp_columns, SOURCE_FILE],
        order="__order",
        carried={
            name: f"__carried[{index}]" for index, name in enumerate(column_names)
        },
        insert_only=list(timestamp_columns),
        cells=cells,
        incoming_rows=(
            batch.total("rows_loaded", "loaded", table=table)
            if table == "measurements"
            else record_count
        ),
        few_keys=is_broadcastable_count(record_count),
    )


def _build_ledger_change(batch: Batch, now: str) -> Change | None:
    if not batch.total("files", "loaded") and batch.warehouse.has(LEDGER):
        return None
    return Append(
        LEDGER,
        batch.report.filter("status = 'loaded'").selectExpr(
            "filename", f"{now} AS processed_at"
        ),
    )


def _build_file_storage_change(
    batch: Batch, table: str, details: list[str], folders_by: str | None = None
) -> Change | None:
    """Build the archive or quarantine append from the exact bytes that were decoded. Source files are left in place."""
    if not batch.total("to_put_away", *_STATUSES_BY_TABLE[table]):
        return None
    return Append(
        table,
        batch.files(*_STATUSES_BY_TABLE[table]).selectExpr(*DELIVERY_COLUMNS, *details),
        folders_by,
    )


def _verify_copies(batch: Batch, table: str, files: TableFiles) -> None:
    """Read back the copies from `_build_file_storage_change` and verify their sizes and checksums.

    Files with a ``location`` were already verified when they were copied.
    """
    written_df = batch.warehouse.including({table: files}).read_files(
        table, files.parts[-1:]
    )
    is_valid_copy = (
        "location IS NOT NULL OR length(content) = size AND sha2(content, 256) = sha256"
    )
    valid_count = written_df.filter(is_valid_copy).count()
    expected_count = batch.total("to_put_away", *_STATUSES_BY_TABLE[table])
    if valid_count != expected_count:
        raise CopyVerificationError(
            f"{files.parts[-1]} holds true copies of {valid_count} files instead of {expected_count}."
        )


def _build_waiting_change(batch: Batch, history: list[str]) -> Change | None:
    """Build the waiting table overwrite from this batch's unreadable files and earlier ones that it did not retry."""
    waiting_dfs = [
        batch.files("waiting")
        .selectExpr(*DELIVERY_COLUMNS, *history)
        .drop(*CONTENT_COLUMNS)
    ]
    if (
        batch.warehouse.has(WAITING)
        and not (previous_df := batch.warehouse.read(WAITING)).isEmpty()
    ):
        waiting_dfs.append(previous_df.join(batch.report, "file_id", "left_anti"))
    elif not batch.total("to_put_away", "waiting"):
        return None
    return Replace(WAITING, union_by_name(waiting_dfs).hint("rebalance"))


def _build_schema_change(batch: Batch) -> Change | None:
    new_columns = [
        (column.table, column.name, column.data_type, column.arrival[1])
        for column in batch.new_columns
    ]
    return (
        Append(
            SCHEMA_CHANGES,
            create_local_dataframe(
                batch.warehouse.spark, new_columns, SCHEMA_CHANGE_COLUMNS
            ),
        )
        if new_columns
        else None
    )


def _build_report_change(batch: Batch) -> Change:
    output_columns = (
        "file_id",
        "folder",
        "filename",
        "kind",
        "status",
        "record_rows",
        "level_rows",
    )
    return Replace(REPORT, batch.report.select(*output_columns))

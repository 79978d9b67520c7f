"""Incremental polling for deliveries, at a cost that scales with pending files rather than the full history.

A poll processes new arrivals and retries files that could not be read earlier. The latter are tracked in
the ``waiting_files`` table with their attempt count and last error. Every other processed file is
finalized, either in the archive or in quarantine. Those two tables are only checked for candidate new
files, so an idle poll reads neither.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halocline.functions.sql import aliased_columns
from halocline.operators.columns import (
    with_expressions,
    union_by_name,
    add_missing_columns,
)
from halocline.operators.numbering import add_row_numbers
from halocline.plans.ingest import FILES_PER_BATCH
from halocline.plans.loading import LAST_POLL, load
from halocline.runtime import (
    Materializer,
    get_parallelism,
    scratch,
    create_local_dataframe,
)
from halocline.schema import ARCHIVE, QUARANTINE, WAITING
from halocline.sources.deliveries import (
    FOLDERS,
    FILE_IDENTITY_KEY,
    PATH_KEY,
    from_listing,
    from_table,
    list_drop_folders,
    assign_file_ids,
)
from halocline.sources.drop_folders import stat_files, resolve_file_keys
from halocline.sources.warehouse import Replace, Warehouse

# Table of checksums of the data files in the last listing, one per folder and modification day.
LISTED_DAYS = "listed_days"

_MODIFIED_DAY_EXPR = "unix_seconds(modified_at) DIV 86400"
_STATE_COLUMNS = {
    **{"file_id": "bigint", "filename": "string", "kind": "string", "status": "string"},
    **{
        "attempts": "int",
        "last_poll": "int",
        "record_rows": "bigint",
        "level_rows": "bigint",
    },
    **{"kept_bytes": "bigint", "read_error": "string"},
}


@dataclass(frozen=True)
class Poller:
    """Polls an inbox table or drop folders. See `load` for ``by_kind`` and ``run_time``.

    Every commit rewrites the table files that contain its keys. If ``commit_each_batch`` is false, all batches
    in a poll share one commit, so a backlog rewrites each file only once. Per-batch counts are then written
    to the ``batch_counts`` table.
    """

    by_kind: bool = True
    files_per_batch: int | None = FILES_PER_BATCH
    run_time: datetime | None = None
    commit_each_batch: bool = True

    def poll_inbox(
        self, warehouse: Warehouse, inbox: DataFrame, arrivals: DataFrame | None = None
    ) -> Warehouse:
        """Load the ``inbox`` files (see `from_table`) that are awaiting retry or whose ``file_id`` is in ``arrivals``.

        Duplicate arrival notifications are allowed.
        """
        with scratch(warehouse.spark) as materializer:
            ids = [
                warehouse.read(WAITING, if_absent="file_id bigint").select("file_id")
            ]
            if arrivals is not None:
                ids.append(
                    _exclude_finalized_files(
                        warehouse, materializer(arrivals.select("file_id")), ["file_id"]
                    )
                )
            ids = materializer(union_by_name(ids).distinct())
            min_id, max_id = ids.selectExpr("min(file_id)", "max(file_id)").first()
            if min_id is None:
                return warehouse.commit(notes={LAST_POLL: _next_poll_number(warehouse)})
            pending = inbox.filter(f"file_id BETWEEN {min_id} AND {max_id}").join(
                ids, "file_id", "left_semi"
            )
            return self.offer(warehouse, from_table(materializer(pending)))

    def poll_folders(
        self,
        warehouse: Warehouse,
        drop_dir: str,
        arrivals: DataFrame | None = None,
        reconcile: bool = True,
    ) -> Warehouse:
        """Load the drop folder files that are awaiting retry or whose ``key`` (folder/name) is in ``arrivals``.

        If ``reconcile`` is true, also list the folders to find unreported files of any age.
        An idle poll commits nothing.
        """
        with scratch(warehouse.spark) as materializer:
            candidates, checksums = [], None
            if arrivals is not None:
                candidates.append(_stat_reported_files(arrivals, drop_dir))
            if reconcile:
                changed, checksums = _list_files_for_changed_days(
                    warehouse, drop_dir, materializer
                )
                candidates.append(changed)
            pending = (
                [
                    _filter_pending_files(
                        warehouse, materializer(union_by_name(candidates))
                    )
                ]
                if candidates
                else []
            )
            if warehouse.has(WAITING):
                pending.append(
                    _stat_reported_files(
                        with_expressions(
                            warehouse.read(WAITING), key="folder || '/' || filename"
                        ),
                        drop_dir,
                    )
                )
            if (
                pending
                and not (
                    files := materializer(
                        union_by_name(pending).dropDuplicates(PATH_KEY)
                    )
                ).isEmpty()
            ):
                warehouse = self.offer(
                    warehouse, assign_file_ids(files, warehouse, materializer)
                )
            return (
                warehouse
                if checksums is None
                else warehouse.commit(Replace(LISTED_DAYS, checksums))
            )

    def offer(
        self,
        warehouse: Warehouse,
        deliveries: DataFrame,
        unsettled: bool = True,
        final_notes: Mapping | None = None,
    ) -> Warehouse:
        """Load deliveries as a single poll, publishing ``final_notes`` with the last commit."""
        ranges = self._batch_ranges(deliveries)
        poll_number = _next_poll_number(warehouse)
        load_batch = partial(
            load,
            by_kind=self.by_kind,
            run_time=self.run_time,
            poll=poll_number,
            unsettled=unsettled,
        )
        if not self.commit_each_batch:
            load_batch = partial(load_batch, files_per_batch=self.files_per_batch)
        for min_id, max_id in ranges:
            notes = final_notes if max_id == ranges[-1][1] else None
            warehouse = load_batch(
                warehouse,
                deliveries.filter(f"file_id BETWEEN {min_id} AND {max_id}"),
                notes=notes,
            )
        return warehouse

    def _batch_ranges(self, deliveries: DataFrame) -> list[tuple[int, int]]:
        """Return the inclusive ``file_id`` range of each commit, in ascending order."""
        count, min_id, max_id = deliveries.selectExpr(
            "count(*)", "min(file_id)", "max(file_id)"
        ).first()
        if not self.commit_each_batch or count <= (self.files_per_batch or count):
            return [(min_id, max_id)] if count else []
        numbered = add_row_numbers(deliveries.select("file_id"), ["file_id"])
        batches = numbered.groupBy(
            *aliased_columns(batch=f"(row_num - 1) DIV {self.files_per_batch:d}")
        )
        ranges = batches.agg(
            *aliased_columns(first="min(file_id)", last="max(file_id)")
        )
        return sorted((row.first, row.last) for row in ranges.collect())


def delivery_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status, attempt count, retained bytes and last read error of every data file submitted for loading."""
    exprs_by_table = {
        ARCHIVE: {"kept_bytes": "size"},
        QUARANTINE: {"kept_bytes": "size", "status": "'failed'"},
        WAITING: {"status": "'waiting'"},
    }
    states = [
        create_local_dataframe(
            spark, [], ", ".join(map(" ".join, _STATE_COLUMNS.items()))
        )
    ]
    for table, files in (
        Warehouse(spark, data_dir).read_existing(exprs_by_table).items()
    ):
        states.append(
            add_missing_columns(
                with_expressions(files, **exprs_by_table[table]), _STATE_COLUMNS
            ).select(*_STATE_COLUMNS)
        )
    return union_by_name(states).fillna(0, ["record_rows", "level_rows"])


def _next_poll_number(warehouse: Warehouse) -> int:
    return warehouse.notes.get(LAST_POLL, 0) + 1


def _stat_reported_files(records: DataFrame, drop_dir: str) -> DataFrame:
    """Return the data files referenced by the ``key`` column, with their current modification time and size."""
    keys = (
        records.select("key")
        .distinct()
        .repartition(get_parallelism(records.sparkSession), "key")
    )
    return from_listing(stat_files(resolve_file_keys(keys, drop_dir, FOLDERS))).filter(
        "kind IS NOT NULL"
    )


def _list_files_for_changed_days(
    warehouse: Warehouse, drop_dir: str, materializer: Materializer
) -> tuple[DataFrame, DataFrame | None]:
    """Return the files for days that changed since the last listing, and the new `LISTED_DAYS` (None if unchanged)."""
    listing = materializer(
        with_expressions(
            list_drop_folders(warehouse.spark, drop_dir).filter("kind IS NOT NULL"),
            day=_MODIFIED_DAY_EXPR,
        )
    )
    checksums = materializer(
        listing.groupBy("folder", "day").agg(
            *aliased_columns(checksum="bit_xor(xxhash64(filename, modified_at, size))")
        )
    )
    previous_checksums = warehouse.read(
        LISTED_DAYS, if_absent="folder string, day bigint, checksum bigint"
    )
    changed_days = checksums.join(previous_checksums, checksums.columns, "left_anti")
    if changed_days.isEmpty():
        return listing.limit(0).drop("day"), None
    return (
        listing.join(changed_days, ["folder", "day"], "left_semi").drop("day"),
        checksums,
    )


def _filter_pending_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the files that have not been finalized.

    A reported file that is missing may have been cleaned up, so it is matched by path alone.
    """
    present, missing = (
        files.filter(f"size IS {state}") for state in ("NOT NULL", "NULL")
    )
    return union_by_name(
        [
            _exclude_finalized_files(
                warehouse, present, FILE_IDENTITY_KEY, "modified_at"
            ),
            _exclude_finalized_files(warehouse, missing, PATH_KEY),
        ]
    )


def _exclude_finalized_files(
    warehouse: Warehouse,
    files: DataFrame,
    key: list[str],
    time_column: str | None = None,
) -> DataFrame:
    """Exclude archived and quarantined files, skipping history older than the earliest ``time_column`` in ``files``."""
    count, earliest = files.selectExpr(
        "count(*)", f"unix_micros(min({time_column or 'timestamp(NULL)'}))"
    ).first()
    time_filter = (
        "true" if earliest is None else f"{time_column} >= timestamp_micros({earliest})"
    )
    history_tables = warehouse.read_existing(
        [ARCHIVE, QUARANTINE] if count else []
    ).values()
    # Semi-join the history to the file keys first; a direct anti-join would shuffle the entire history.
    for finalized_keys in [
        table.filter(time_filter).select(key).join(files.select(key), key, "left_semi")
        for table in history_tables
    ]:
        files = files.join(finalized_keys, key, "left_anti")
    return files

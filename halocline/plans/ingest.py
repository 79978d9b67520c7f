"""Jobs that ingest delivered files and report on completed or pending loads.

All jobs read the inbox table in ``data_dir``, or the drop folders if ``drop_dir`` is given.
"""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from halocline.functions.sql import aliased_columns
from halocline.operators.columns import union_with_table_name, add_missing_columns
from halocline.operators.skew import salted_join
from halocline.operators.versions import get_latest_versions
from halocline.plans import views
from halocline.plans.batch import FILE_COPIES, Batch
from halocline.plans.explore import warehouse_inventory
from halocline.plans.loading import (
    REPORT,
    SCHEMA_CHANGES,
    SCHEMA_CHANGE_COLUMNS,
    batch_counts,
    load,
    stage_batch,
)
from halocline.plans.upsert import may_have_duplicate_keys
from halocline.runtime import (
    materialize,
    create_unique_folder,
    scratch,
    create_local_dataframe,
)
from halocline.schema import (
    ARCHIVE,
    FILE_KINDS,
    FLOAT_KEY,
    LEDGER,
    LEVEL_KEY,
    META,
    PROF,
    PROFILE_KEY,
    PROFILE_KINDS,
    QUARANTINE,
    RTRAJ,
    SOURCE_FILE,
    SPROF,
    STORED_TABLES,
    TECH,
    FileKind,
)
from halocline.sources.deliveries import (
    CONTENT_COLUMNS,
    DELIVERY_COLUMNS,
    PATH_KEY,
    list_drop_folders,
    read_deliveries,
    with_checksums,
)
from halocline.sources.drop_folders import list_files
from halocline.sources.warehouse import Warehouse

# A fixed default keeps job results deterministic. The CLI passes the current time instead.
DEFAULT_RUN_TIME = datetime(2025, 2, 1, tzinfo=UTC)

FILES_PER_BATCH = 1000


def ingest_run_once(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load all pending files once and report whether each was loaded, skipped, failed or ignored.

    An unreadable file in a drop folder gets the status 'waiting' and is retried by the next load.
    """
    warehouse = _load_pending_files(spark, data_dir, output_dir, drop_dir, run_time)
    return warehouse.read(REPORT).select(
        "file_id", "filename", "kind", "status", "record_rows", "level_rows"
    )


def ingest_meta_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert float metadata files into ``float_meta``, flattening the first sensor's calibration into columns."""
    warehouse = _load_pending_files(
        spark, data_dir, output_dir, drop_dir, run_time, [META]
    )
    extra_columns = {"launch_latitude": "double", "calibration_equation_type": "string"}
    extra_columns |= dict.fromkeys(["calib_ta0", "calib_pa0", "calib_g"], "double")
    return views.values(warehouse, "float_meta", **extra_columns).select(
        "platform_number",
        "platform_type",
        "project_name",
        "pi_name",
        "date_update",
        *extra_columns,
        "last_updated",
    )


def ingest_profile_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert profile files into ``core_profiles`` and ``measurements``; return profiles with their latest file ID."""
    warehouse = _load_pending_files(
        spark, data_dir, output_dir, drop_dir, run_time, [PROF]
    )
    return _with_source_file(
        warehouse, "core_profiles", "last_file_id", platform_type="string"
    ).select(
        *PROFILE_KEY,
        *("direction", "data_mode", "juld", "latitude", "longitude", "date_update"),
        *("platform_type", "sampling_scheme_summary", "last_file_id"),
    )


def ingest_bgc_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert biogeochemical files into ``bgc_profiles`` and ``measurements``; count oxygen levels per profile."""
    warehouse = _load_pending_files(
        spark, data_dir, output_dir, drop_dir, run_time, [SPROF]
    )
    oxygen_counts = (
        views.values(warehouse, "measurements")
        .filter("doxy IS NOT NULL")
        .groupBy(PROFILE_KEY)
        .count()
    )
    profiles = _with_source_file(
        warehouse, "bgc_profiles", "last_file_id", ice_checks="bigint"
    )
    return profiles.join(oxygen_counts, PROFILE_KEY, "left").selectExpr(
        *PROFILE_KEY,
        *("direction", "juld", "latitude", "longitude", "date_update", "ice_checks"),
        "coalesce(count, 0) AS oxygen_levels",
        "last_file_id",
    )


def ingest_measurements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert levels from both profile file kinds into ``measurements``. Each file updates only its own variables."""
    warehouse = _load_pending_files(
        spark, data_dir, output_dir, drop_dir, run_time, PROFILE_KINDS
    )
    output_columns = (
        "pres",
        "temp",
        "psal",
        "temp_adjusted",
        "doxy",
        "nitrate",
        "temp_qc",
    )
    return views.values(warehouse, "measurements").select(*LEVEL_KEY, *output_columns)


def ingest_tech_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the first entry of each engineering log into ``float_tech``."""
    warehouse = _load_pending_files(
        spark, data_dir, output_dir, drop_dir, run_time, [TECH]
    )
    output_columns = (
        "date_update",
        "technical_parameter_name",
        "technical_parameter_value",
        "data_centre",
        "last_file_id",
    )
    return _with_source_file(
        warehouse, "float_tech", "last_file_id", data_centre="string"
    ).select(*PROFILE_KEY, *output_columns)


def ingest_trajectory_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append trajectory records to ``trajectories``, loading each file exactly once."""
    warehouse = _load_pending_files(
        spark, data_dir, output_dir, drop_dir, run_time, [RTRAJ]
    )
    extra_columns = {"position_qc": "string", "juld_ascent_end": "double"}
    return _with_source_file(
        warehouse, "trajectories", "file_id", **extra_columns
    ).select(
        *PROFILE_KEY,
        "juld",
        "latitude",
        "longitude",
        "measurement_code",
        *extra_columns,
        "file_id",
    )


def ingest_schema_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load all pending files and list the columns added by schema evolution, with the file that set each type."""
    warehouse = _load_pending_files(spark, data_dir, output_dir, drop_dir, run_time)
    return warehouse.read(SCHEMA_CHANGES, if_absent=SCHEMA_CHANGE_COLUMNS)


def ingest_ledger_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load all pending files and return the ledger of loaded filenames, flagging those added by this run."""
    warehouse = _load_pending_files(spark, data_dir, output_dir, drop_dir, run_time)
    loaded_files = (
        warehouse.read(REPORT).filter("status = 'loaded'").select("filename", "status")
    )
    ledger = warehouse.read(LEDGER).join(loaded_files, "filename", "left")
    return ledger.selectExpr("filename", "processed_at", "status IS NOT NULL AS is_new")


def ingest_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    retry: bool = False,
) -> DataFrame:
    """Load all pending files and list the quarantined ones, with the failure reason and any replacement file.

    With ``retry``, reprocess the quarantined files instead of the pending ones.
    """
    if not retry:
        return list_quarantined_files(
            _load_pending_files(spark, data_dir, output_dir, drop_dir, run_time)
        )
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    if warehouse.has(QUARANTINE):
        failed_files = add_missing_columns(warehouse.read(QUARANTINE), CONTENT_COLUMNS)
        warehouse = load(
            warehouse, failed_files.select(DELIVERY_COLUMNS), run_time=run_time
        )
    return list_quarantined_files(warehouse)


def list_quarantined_files(warehouse: Warehouse) -> DataFrame:
    """List quarantined files, each with the ``file_id`` of any file later loaded under the same name."""
    failed_files = warehouse.read(
        QUARANTINE,
        "file_id bigint, filename string, kind string, reason string, message string",
    )
    replacements = (
        _read_archive(warehouse)
        .filter("status = 'loaded'")
        .selectExpr("filename", "file_id AS replaced_by")
    )
    joined = salted_join(failed_files, replacements, ["filename"], "file_id", "left")
    return joined.select(
        "file_id", "filename", "kind", "reason", "replaced_by", "message"
    )


def ingest_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load all pending files, then run `verify_archive` on the result."""
    return verify_archive(
        spark,
        str(_load_pending_files(spark, data_dir, output_dir, drop_dir, run_time).root),
        drop_dir,
    )


def verify_archive(
    spark: SparkSession, data_dir: str, drop_dir: str | None = None
) -> DataFrame:
    """List archived files with their checksums and flag the source files that are safe to delete.

    A file is ``safe_to_clear`` only if the file currently at its source path matches the archived checksum,
    so both copies are re-read. The flag is false if the file has changed or either copy is unreadable.
    """
    warehouse = Warehouse(spark, data_dir)
    deliveries = (
        list_drop_folders(spark, drop_dir) if drop_dir else read_deliveries(warehouse)
    )
    # Filenames are not unique in an inbox table, so its rows are matched by file ID.
    join_keys = PATH_KEY if drop_dir else ["file_id"]
    source_checksums = with_checksums(deliveries.filter("kind IS NOT NULL")).selectExpr(
        *join_keys, "sha256 AS present"
    )
    archived_files = materialize(
        with_checksums(add_missing_columns(_read_archive(warehouse), CONTENT_COLUMNS))
    )
    output_columns = (
        "file_id",
        "kind",
        *PATH_KEY,
        "status",
        "size",
        "sha256",
        "(sha256 = present) IS TRUE AS safe_to_clear",
    )
    return salted_join(
        archived_files, materialize(source_checksums), join_keys, "file_id", "left"
    ).selectExpr(*output_columns)


def find_orphaned_copies(warehouse: Warehouse) -> DataFrame:
    """Return the ``location`` of large-file copies orphaned by interrupted or retried loads, for retention cleanup."""
    copies_dir = warehouse.root / FILE_COPIES
    if not (load_dirs := copies_dir.names("v*-*")):
        return create_local_dataframe(warehouse.spark, [], "location string")
    copies = list_files(warehouse.spark, str(copies_dir), load_dirs).selectExpr(
        "concat(directory, '/', filename) AS location"
    )
    for stored_files in warehouse.read_existing([ARCHIVE, QUARANTINE]).values():
        copies = copies.join(
            add_missing_columns(stored_files, CONTENT_COLUMNS)
            .select("location")
            .dropna(),
            "location",
            "left_anti",
        )
    return copies


def ingest_from_scratch(
    spark: SparkSession,
    data_dir: str,
    new_dir: str | None = None,
    drop_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build a warehouse in ``new_dir`` from only the pending files and return its inventory.

    Use this for an initial load or a full rebuild: each table is created with the schema inferred from its first file.
    """
    new_warehouse = Warehouse(
        spark, new_dir or str(create_unique_folder(spark, "warehouse"))
    )
    if new_warehouse.tables():
        raise FileExistsError(f"{new_warehouse.root} already holds tables.")
    load(
        new_warehouse,
        read_deliveries(Warehouse(spark, data_dir), drop_dir),
        run_time=run_time,
    )
    return warehouse_inventory(spark, str(new_warehouse.root))


def ingest_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Simulate recovery from an interrupted load, then count each table's current rows per float.

    The first attempt stops after writing trajectory rows but before recording their files in the ledger.
    This is the worst case, because trajectories have no key to deduplicate on. The second attempt
    restarts from the state on disk, and a third replays all files.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    with scratch(spark) as persist:
        interrupted_batch = Batch(
            warehouse, read_deliveries(warehouse, drop_dir), [RTRAJ], keep=persist
        )
        stage_batch(interrupted_batch, run_time, tables_only=True)
    _load_pending_files(spark, data_dir, str(warehouse.root), drop_dir, run_time)
    replayed = _load_pending_files(
        spark, data_dir, str(warehouse.root), drop_dir, run_time
    )
    tables = replayed.read_existing(table for table in STORED_TABLES if table != LEDGER)
    float_keys = union_with_table_name(
        {
            name: _deduplicate_if_needed(replayed, name, df).select(FLOAT_KEY)
            for name, df in tables.items()
        }
    )
    return float_keys.groupBy("table_name", "platform_number").agg(
        *aliased_columns(row_count="count(*)")
    )


def ingest_batch_summary(
    spark: SparkSession,
    data_dir: str,
    drop_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Dry-run a load and report loaded, skipped and failed file counts and row totals per batch and file kind."""
    warehouse = Warehouse(spark, data_dir)
    return batch_counts(
        Batch(warehouse, read_deliveries(warehouse, drop_dir)), files_per_batch
    )


def ingest_backlog(
    spark: SparkSession, data_dir: str, drop_dir: str | None = None
) -> DataFrame:
    """Summarize the backlog by drop folder and processing state, without decoding any files."""
    warehouse = Warehouse(spark, data_dir)
    files = read_deliveries(warehouse, drop_dir).drop("content")
    ledger = warehouse.read(LEDGER, if_absent="filename string")
    first_file_ids = (
        files.filter("kind IS NOT NULL")
        .groupBy("filename")
        .agg(*aliased_columns(first_id="min(file_id)"))
    )
    state_expr = """CASE
        WHEN kind IS NULL THEN 'ignored'
        WHEN first_id IS NULL THEN 'processed'
        WHEN file_id > first_id THEN 'repeat'
        ELSE 'new' END"""
    return (
        salted_join(
            files,
            first_file_ids.join(ledger, "filename", "left_anti"),
            ["filename"],
            "file_id",
            "left",
        )
        .groupBy("folder", *aliased_columns(state=state_expr))
        .agg(
            *aliased_columns(
                files="count(*)",
                total_bytes="sum(size)",
                oldest="min(modified_at)",
                newest="max(modified_at)",
            )
        )
    )


def _load_pending_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    drop_dir: str | None,
    run_time: datetime,
    kinds: Collection[FileKind] = FILE_KINDS,
) -> Warehouse:
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    return load(
        warehouse, read_deliveries(warehouse, drop_dir), kinds, run_time=run_time
    )


def _read_archive(warehouse: Warehouse) -> DataFrame:
    schema = "file_id bigint, kind string, folder string, filename string, status string, size bigint, content binary"
    return warehouse.read(ARCHIVE, if_absent=schema)


def _with_source_file(
    warehouse: Warehouse, table: str, name: str, **also: str
) -> DataFrame:
    df = views.values(warehouse, table, **also, **{SOURCE_FILE: "bigint"})
    return _deduplicate_if_needed(warehouse, table, df).withColumnRenamed(
        SOURCE_FILE, name
    )


def _deduplicate_if_needed(
    warehouse: Warehouse, table: str, df: DataFrame
) -> DataFrame:
    return get_latest_versions(df) if may_have_duplicate_keys(warehouse, table) else df

"""Retry quarantined files after they have been resent."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from halocline.functions.sql import aliased_columns
from halocline.operators.columns import with_expressions, add_missing_columns
from halocline.operators.skew import salted_join
from halocline.operators.versions import deduplicate_by_key
from halocline.plans import views
from halocline.plans.batch import Batch
from halocline.plans.ingest import DEFAULT_RUN_TIME
from halocline.plans.loading import build_commit_metadata, load, stage_batch
from halocline.runtime import materialize
from halocline.schema import PROFILE_KEY, QUARANTINE
from halocline.sources.deliveries import (
    CONTENT_COLUMNS,
    DELIVERY_COLUMNS,
    PATH_KEY,
    read_deliveries,
)
from halocline.sources.warehouse import Replace, Warehouse

RESENT = "resent_files"

_RESENT_SCHEMA = "copy_id bigint, folder string, filename string, content binary"
_QUARANTINE_SCHEMA = """file_id bigint, folder string, filename string, modified_at timestamp, digest bigint,
    size bigint, kind string, content binary, reason string, message string"""


def ingest_retry_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Ingest all pending files, then run `retry_quarantine` on the result."""
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    warehouse_dir = str(
        load(warehouse, read_deliveries(warehouse, drop_dir), run_time=run_time).root
    )
    return retry_quarantine(spark, warehouse_dir, warehouse_dir, run_time)


def retry_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Retry each quarantined file, using its latest copy in ``resent_files`` if any, and report the outcome.

    A single commit loads the valid files and archives them, along with files whose name has since been
    loaded. The rest stay in quarantine with their current failure reason. For a loaded profile file, the
    report also includes statistics on the stored measurements of its last profile.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    quarantined = add_missing_columns(
        warehouse.read(QUARANTINE, _QUARANTINE_SCHEMA), CONTENT_COLUMNS
    )
    resent = warehouse.read(RESENT, _RESENT_SCHEMA).selectExpr(
        *PATH_KEY, "copy_id", "content AS fresh"
    )
    joined = salted_join(
        quarantined,
        deduplicate_by_key(resent, PATH_KEY, ["copy_id"]),
        PATH_KEY,
        "file_id",
        "left",
    )
    # Preserve each file's identity so that later loads of the drop folders still recognize it as processed.
    overrides = {"content": "fresh", "size": "length(fresh)", "location": "NULL"}
    updated_files = with_expressions(
        joined,
        **{
            name: f"if(fresh IS NULL, {name}, {value})"
            for name, value in overrides.items()
        },
    )
    retry_files = materialize(updated_files.select(*DELIVERY_COLUMNS, "copy_id"))

    staged_warehouse = warehouse.including(
        warehouse.stage(Replace(QUARANTINE, quarantined.limit(0)))
    )
    batch = Batch(staged_warehouse, retry_files.drop("copy_id"))
    updated_warehouse = staged_warehouse.publish(
        stage_batch(batch, run_time), build_commit_metadata(batch)
    )

    last_profiles = materialize(batch.last_profiles())
    levels = views.values(updated_warehouse, "measurements", optional=True).join(
        last_profiles, PROFILE_KEY, "left_semi"
    )
    profile_stats = levels.groupBy(PROFILE_KEY).agg(
        *aliased_columns(max_pres="max(pres)", mean_temp="avg(temp)")
    )
    return (
        batch.report.join(retry_files.select("file_id", "copy_id"), "file_id")
        .join(
            salted_join(last_profiles, profile_stats, PROFILE_KEY, "file_id"),
            "file_id",
            "left",
        )
        .selectExpr(
            *(
                "file_id",
                "filename",
                "kind",
                "copy_id",
                "status",
                "if(status = 'failed', reason, NULL) AS reason",
            ),
            *("record_rows", "level_rows", "max_pres", "mean_temp"),
        )
    )

"""Streaming upserts from staged records. Results are independent of row order and micro-batch boundaries."""

from pyspark.sql import DataFrame, SparkSession

from halocline.functions.sql import aliased_columns
from halocline.functions.text import clean_text
from halocline.operators.columns import (
    with_expressions,
    union_by_name,
    add_missing_columns,
    replace_nans_with_null,
)
from halocline.operators.skew import salted_join
from halocline.plans.staged import (
    HAS_FLOAT_KEY,
    HAS_PROFILE_KEY,
    KEYLESS_PROFILES,
    merge_levels,
    with_clean_float,
)
from halocline.plans.upsert import read_matching, update
from halocline.runtime import scratch
from halocline.schema import METADATA_PREFIX, FLOAT_KEY, PROFILE_KEY, get_key_schema
from halocline.sources.warehouse import Append, Change, Replace, TableFiles, Warehouse
from halocline.streaming.runner import TableStream, get_new_unique_rows

KEYLESS_FLOATS = "keyless_floats"
MERGED_RECORDS = "merged_records"
PROFILE_STATS = "profile_figures"
FLOAT_ARRIVALS = "float_arrivals"
USABLE = "usable_profiles"
WAITING = "waiting_profiles"
REJECTED = "rejected_profiles"

_RAW_FLOAT_FIELDS = ["platform_type", "project_name", "pi_name"]
_FLOAT_FIELDS = [*_RAW_FLOAT_FIELDS, "date_update"]

_LAST_RECORD_ID = f"{METADATA_PREFIX}record_id"

# Flags floats inserted by the stream: a late-arriving record can still move their last_updated earlier.
_INSERTED_BY_STREAM = f"{METADATA_PREFIX}inserted_by_stream"


def stream_upsert_floats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Upsert streamed metadata into ``float_meta``, using the highest ``record_id`` for each float."""
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    stream = TableStream(
        "upsert_floats", ["staged_meta"], data_dir, warehouse, files_per_batch, follow
    )
    floats = stream.apply(with_clean_float, _merge_floats).read("float_meta")
    return floats.selectExpr(
        *FLOAT_KEY,
        *_FLOAT_FIELDS,
        f"{_LAST_RECORD_ID} AS last_record_id",
        "last_updated",
    )


def stream_upsert_levels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Upsert streamed profiles into ``measurements`` and return statistics for each streamed profile."""
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    stream = TableStream(
        "upsert_levels",
        ["staged_profiles"],
        data_dir,
        warehouse,
        files_per_batch,
        follow,
    )
    return stream.apply(with_clean_float, _merge_levels).read(PROFILE_STATS)


def stream_profiles_awaiting_float(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Buffer incoming profiles for unknown floats and release them when the float's metadata arrives.

    Usable, waiting and rejected records are stored in full in three tables. Waiting records are buffered
    in a table rather than in per-float streaming state, so there is no limit on their number or retention.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)

    def union_streams(profiles: DataFrame, metadata: DataFrame) -> DataFrame:
        metadata_events = with_expressions(
            metadata.select(*FLOAT_KEY, "received_at"), is_profile="false"
        )
        return with_clean_float(
            union_by_name(
                [with_expressions(profiles, is_profile="true"), metadata_events]
            )
        )

    tables = ["staged_profiles", "staged_meta"]
    stream = TableStream(
        "awaiting_float", tables, data_dir, warehouse, files_per_batch, follow
    )
    updated_warehouse = stream.apply(union_streams, _route_profiles)
    output_columns = "record_id", *PROFILE_KEY, "status", "ready_at"
    return union_by_name(
        updated_warehouse.read(table).select(*output_columns)
        for table in (USABLE, WAITING, REJECTED)
    )


def _merge_floats(warehouse: Warehouse, records: DataFrame) -> dict[str, TableFiles]:
    latest = f"max_by(struct(record_id, {', '.join(_FLOAT_FIELDS)}), record_id)"
    per_float = (
        records.filter(HAS_FLOAT_KEY)
        .groupBy(FLOAT_KEY)
        .agg(*aliased_columns(latest=latest, earliest="min(received_at)"))
    )
    required_columns = dict.fromkeys(_FLOAT_FIELDS, "string")
    required_columns |= {
        "last_updated": "timestamp",
        _LAST_RECORD_ID: "bigint",
        _INSERTED_BY_STREAM: "boolean",
    }
    stored = add_missing_columns(
        warehouse.read("float_meta", get_key_schema("float_meta")), required_columns
    )

    is_newer = f"(latest.record_id <= {_LAST_RECORD_ID}) IS NOT TRUE"
    is_inserted = f"(was_stored IS NULL OR {_INSERTED_BY_STREAM})"
    update_exprs = {
        name: clean_text(f"latest.{name}") for name in _RAW_FLOAT_FIELDS
    } | {"date_update": "latest.date_update"}
    merged = with_expressions(
        per_float.join(with_expressions(stored, was_stored="true"), FLOAT_KEY, "left"),
        **{
            name: f"if({is_newer}, {value}, {name})"
            for name, value in update_exprs.items()
        },
        **{
            _LAST_RECORD_ID: f"greatest(latest.record_id, {_LAST_RECORD_ID})",
            _INSERTED_BY_STREAM: is_inserted,
        },
        last_updated=f"if({is_inserted}, least(earliest, last_updated), last_updated)",
    ).drop("latest", "earliest", "was_stored")
    return warehouse.stage(
        update(warehouse, "float_meta", merged, per_float.select(FLOAT_KEY)),
        _append_new_records(
            warehouse, KEYLESS_FLOATS, records.filter(f"NOT ({HAS_FLOAT_KEY})")
        ),
    )


def _merge_levels(warehouse: Warehouse, records: DataFrame) -> dict[str, TableFiles]:
    keyed_records = records.filter(HAS_PROFILE_KEY)
    staged = warehouse.stage(
        merge_levels(warehouse, keyed_records, remember_order=True),
        _append_new_records(
            warehouse, MERGED_RECORDS, keyed_records.select("record_id", *PROFILE_KEY)
        ),
        _append_new_records(
            warehouse, KEYLESS_PROFILES, records.filter(f"NOT {HAS_PROFILE_KEY}")
        ),
    )
    merged_warehouse = warehouse.including(staged)
    affected_keys = keyed_records.select(PROFILE_KEY).distinct()

    def aggregate_by_profile(table: str, **aggregations: str) -> DataFrame:
        return (
            replace_nans_with_null(
                read_matching(merged_warehouse, table, affected_keys)
            )
            .groupBy(PROFILE_KEY)
            .agg(*aliased_columns(**aggregations))
        )

    means = {f"mean_{name}": f"avg({name})" for name in ("temp", "psal", "nitrate")}
    stats = aggregate_by_profile(MERGED_RECORDS, record_count="count(*)").join(
        aggregate_by_profile(
            "measurements", level_count="count(*)", max_pres="max(pres)", **means
        ),
        PROFILE_KEY,
        "left",
    )
    return staged | warehouse.stage(
        update(
            warehouse, PROFILE_STATS, stats.fillna(0, ["level_count"]), affected_keys
        )
    )


def _route_profiles(warehouse: Warehouse, rows: DataFrame) -> dict[str, TableFiles]:
    """Route new and waiting profiles by status, and recheck released ones whose float may have an earlier arrival time."""
    metadata = rows.filter(f"NOT is_profile AND {HAS_FLOAT_KEY}")
    batch_arrivals = metadata.groupBy(FLOAT_KEY).agg(
        *aliased_columns(earliest="min(received_at)")
    )
    stored_arrivals = warehouse.read(
        FLOAT_ARRIVALS, if_absent="platform_number string, described_at timestamp"
    )
    arrival_updates = (
        batch_arrivals.join(stored_arrivals, FLOAT_KEY, "left")
        .filter("described_at IS NULL OR earliest < described_at")
        .selectExpr(*FLOAT_KEY, "earliest AS described_at")
    )
    staged = warehouse.stage(
        update(
            warehouse,
            FLOAT_ARRIVALS,
            arrival_updates,
            arrival_updates.select(FLOAT_KEY),
        )
    )

    candidate_dfs = [rows.filter("is_profile").drop("is_profile")]
    if warehouse.has(WAITING):
        released = warehouse.read(USABLE).filter("status = 'released'")
        released = salted_join(
            released, batch_arrivals, FLOAT_KEY, "record_id", "left_semi"
        )
        candidate_dfs += [
            df.drop("status", "ready_at") for df in (warehouse.read(WAITING), released)
        ]
    known_floats = warehouse.read(
        "float_meta", get_key_schema("float_meta")
    ).selectExpr(*FLOAT_KEY, "true AS is_known")
    status = f"""CASE
        WHEN NOT {HAS_PROFILE_KEY} THEN 'rejected'
        WHEN is_known THEN 'accepted'
        WHEN described_at IS NOT NULL THEN 'released'
        ELSE 'waiting' END"""
    ready_at = """CASE status
        WHEN 'accepted' THEN received_at
        WHEN 'released' THEN greatest(received_at, described_at) END"""
    candidates = union_by_name(candidate_dfs).dropDuplicates(["record_id"])
    for floats in (known_floats, warehouse.including(staged).read(FLOAT_ARRIVALS)):
        candidates = salted_join(candidates, floats, FLOAT_KEY, "record_id", "left")
    with scratch(warehouse.spark) as materialize:
        classified = materialize(
            with_expressions(
                with_expressions(candidates, status=status), ready_at=ready_at
            ).drop("is_known", "described_at")
        )
        usable = classified.filter("ready_at IS NOT NULL")
        return staged | warehouse.stage(
            update(warehouse, USABLE, usable, usable.select("record_id")),
            Replace(WAITING, classified.filter("status = 'waiting'")),
            _append_new_records(
                warehouse, REJECTED, classified.filter("status = 'rejected'")
            ),
        )


def _append_new_records(warehouse: Warehouse, table: str, records: DataFrame) -> Change:
    return Append(table, get_new_unique_rows(warehouse, table, records, "record_id"))

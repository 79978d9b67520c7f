"""Jobs for staged records: float metadata and profiles that have been decoded but not yet cleaned.

A record may be delivered more than once; rows with the same ``record_id`` are duplicates.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from halocline.functions.missing import nan_to_null
from halocline.functions.sensors import coefficients, equation_type, sampling_summary
from halocline.functions.sql import literal
from halocline.functions.text import clean_text, has_bad_bytes
from halocline.operators.columns import (
    with_expressions,
    union_by_name,
    replace_nans_with_null,
)
from halocline.operators.encoding import widen
from halocline.operators.merge import find_new_keys
from halocline.plans import views
from halocline.plans.ingest import DEFAULT_RUN_TIME
from halocline.plans.upsert import upsert
from halocline.schema import FLOAT_KEY, LEVEL_KEY, PROFILE_KEY
from halocline.sources.warehouse import Append, Change, Replace, Warehouse

# Variables that a staged profile stores as arrays, with one element per level.
LEVEL_ARRAY_COLUMNS = ["pres", "temp", "psal", "doxy", "nitrate"]
PROFILE_FIELDS = ["direction", "juld", "latitude", "longitude", "date_update"]

HAS_FLOAT_KEY = "(platform_number != '') IS TRUE"
HAS_PROFILE_KEY = f"({HAS_FLOAT_KEY} AND cycle_number IS NOT NULL)"

KEYLESS_PROFILES = "keyless_profiles"


def clean_staged_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw, padded bytes of float metadata to clean text and flag records with invalid UTF-8."""
    fields = ["platform_number", "platform_type", "project_name", "pi_name"]
    return _read_unique_records(
        Warehouse(spark, data_dir), "staged_meta", *fields
    ).selectExpr(
        "record_id",
        *(f"{clean_text(field)} AS {field}" for field in fields),
        f"{' OR '.join(map(has_bad_bytes, fields))} AS had_bad_bytes",
    )


def calibration_coefficients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    full_exponents: bool = False,
) -> DataFrame:
    """Parse each sensor's KEY=number pairs and write them in long format and pivoted to one column per key.

    By default ``1.5E-03`` is parsed as 1.5 to match the stored tables; with ``full_exponents`` it is 0.0015.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    pairs_expr = coefficients("text", full_exponents)
    parsed = (
        _read_unique_records(
            warehouse, "staged_meta", "predeployment_calib_coefficient"
        )
        .selectExpr(
            "record_id",
            "posexplode(predeployment_calib_coefficient) AS (sensor_index, text)",
        )
        .selectExpr(
            "record_id",
            "sensor_index",
            f"explode({pairs_expr}) AS (column_name, coefficient)",
        )
    )
    staged = warehouse.stage(Replace("sensor_coefficients", parsed))
    long_df = warehouse.including(staged).read("sensor_coefficients")
    wide_df = widen(
        long_df, ["record_id", "sensor_index"], "column_name", "coefficient"
    )
    warehouse.publish(
        staged | warehouse.stage(Replace("sensor_coefficients_wide", wide_df))
    )
    return long_df


def calibration_equation_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sensor's calibration equation. A record without any gives one 'not specified' row."""
    return (
        _read_unique_records(
            Warehouse(spark, data_dir),
            "staged_meta",
            "sensors",
            "predeployment_calib_equation",
        )
        .selectExpr(
            "record_id",
            "sensors",
            "posexplode_outer(predeployment_calib_equation) AS (place, text)",
        )
        .selectExpr(
            "record_id",
            "coalesce(place, 0) AS sensor_index",
            "get(sensors, coalesce(place, 0)) AS sensor",
            f"{equation_type('text')} AS calibration_equation_type",
        )
    )


def sampling_scheme_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each staged profile's free-text sampling scheme to a short category."""
    return (
        _read_unique_records(
            Warehouse(spark, data_dir), "staged_profiles", "vertical_sampling_scheme"
        )
        .selectExpr("record_id", f"{clean_text('vertical_sampling_scheme')} AS scheme")
        .selectExpr(
            "record_id", f"{sampling_summary('scheme')} AS sampling_scheme_summary"
        )
    )


def explode_staged_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each staged profile's arrays into one row per depth level."""
    records = _read_unique_records(
        Warehouse(spark, data_dir),
        "staged_profiles",
        *PROFILE_KEY,
        *LEVEL_ARRAY_COLUMNS,
    )
    return explode_levels(with_clean_float(records)).select(
        "record_id", *LEVEL_KEY, *LEVEL_ARRAY_COLUMNS
    )


def upsert_staged_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest staged record per float cycle into ``core_profiles`` and report the action for each key."""
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    records = with_clean_float(warehouse.read("staged_profiles"))
    valid_records = with_expressions(
        replace_nans_with_null(records.filter(HAS_PROFILE_KEY)),
        direction=clean_text("direction"),
    )
    affected_keys = valid_records.select(PROFILE_KEY).distinct()
    change = upsert(
        warehouse,
        "core_profiles",
        valid_records,
        affected_keys,
        PROFILE_FIELDS,
        order="record_id",
    )
    updated_warehouse = warehouse.commit(change, _reject_keyless_profiles(records))

    existing_keys = warehouse.read("core_profiles").select(PROFILE_KEY).distinct()
    actions = affected_keys.join(
        with_expressions(existing_keys, was_stored="true"), PROFILE_KEY, "left"
    )
    actions = actions.selectExpr(
        *PROFILE_KEY, "if(was_stored, 'updated', 'inserted') AS action"
    )
    merged = views.read_latest(updated_warehouse).join(actions, PROFILE_KEY, "left")
    return merged.selectExpr(
        *PROFILE_KEY, "coalesce(action, 'kept') AS action", *PROFILE_FIELDS, "data_mode"
    )


def upsert_staged_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert staged levels into ``measurements``, overwriting only the variables present in each record."""
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    records = with_clean_float(warehouse.read("staged_profiles"))
    updated_warehouse = warehouse.commit(
        merge_levels(warehouse, records.filter(HAS_PROFILE_KEY)),
        _reject_keyless_profiles(records),
    )
    return views.values(updated_warehouse, "measurements").select(
        *LEVEL_KEY, "pres", "temp", "psal", "doxy", "chla", "nitrate"
    )


def register_new_floats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append a placeholder row to ``float_meta`` for each float in the staged records that is not yet in the table."""
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    raw_keys = union_by_name(
        warehouse.read(table).select(FLOAT_KEY)
        for table in ("staged_meta", "staged_profiles")
    )
    staged_keys = with_clean_float(raw_keys.distinct()).filter(HAS_FLOAT_KEY)
    existing_keys = warehouse.read(
        "float_meta", if_absent="platform_number string"
    ).select(FLOAT_KEY)
    new_floats = with_expressions(
        find_new_keys(existing_keys, staged_keys, FLOAT_KEY),
        last_updated=literal(run_time),
    )
    floats = views.values(
        warehouse.commit(Append("float_meta", new_floats)), "float_meta"
    )
    return floats.join(
        with_expressions(existing_keys, was_known="true"), FLOAT_KEY, "left"
    ).selectExpr(
        "platform_number",
        "platform_type",
        "last_updated",
        "was_known IS NULL AS is_new",
    )


def with_clean_float(records: DataFrame) -> DataFrame:
    return with_expressions(records, platform_number=clean_text("platform_number"))


def explode_levels(records: DataFrame) -> DataFrame:
    """Explode each record into one row per index of its longest array. ``has_<variable>`` flags non-null arrays."""
    flags = [f"has_{name}" for name in LEVEL_ARRAY_COLUMNS]
    return (
        records.selectExpr(
            *("record_id", *PROFILE_KEY),
            *(f"{name} IS NOT NULL AS has_{name}" for name in LEVEL_ARRAY_COLUMNS),
            *(f"coalesce({name}, array()) AS {name}" for name in LEVEL_ARRAY_COLUMNS),
        )
        .selectExpr(
            "record_id",
            *PROFILE_KEY,
            *flags,
            f"posexplode(arrays_zip({', '.join(LEVEL_ARRAY_COLUMNS)}))",
        )
        .selectExpr(
            *("record_id", *PROFILE_KEY, *flags),
            "bigint(pos) AS n_levels",
            *(
                f"{nan_to_null(f'col.{name}')} AS {name}"
                for name in LEVEL_ARRAY_COLUMNS
            ),
        )
    )


def merge_levels(
    warehouse: Warehouse, records: DataFrame, remember_order: bool = False
) -> Change:
    """Build an upsert that sets each variable at each level from the highest ``record_id`` that provides it."""
    return upsert(
        warehouse,
        "measurements",
        explode_levels(records),
        touched=records.select(PROFILE_KEY).distinct(),
        columns=LEVEL_ARRAY_COLUMNS,
        order="record_id",
        carried={name: f"has_{name}" for name in LEVEL_ARRAY_COLUMNS},
        remember_order=remember_order,
    )


def _read_unique_records(warehouse: Warehouse, table: str, *fields: str) -> DataFrame:
    return (
        warehouse.read(table).select("record_id", *fields).dropDuplicates(["record_id"])
    )


def _reject_keyless_profiles(records: DataFrame) -> Change:
    return Replace(
        KEYLESS_PROFILES,
        records.filter(f"NOT {HAS_PROFILE_KEY}").dropDuplicates(["record_id"]),
    )

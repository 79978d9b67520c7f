"""Update the map's last known float positions from a stream of trajectory events."""

from pyspark.sql import DataFrame, SparkSession

from halocline.functions.sql import aliased_columns
from halocline.functions.time import juld_to_timestamp
from halocline.operators.columns import (
    with_expressions,
    union_by_name,
    add_missing_columns,
)
from halocline.plans.maps import IS_TRACK_POINT
from halocline.plans.upsert import read_matching, update
from halocline.schema import FLOAT_KEY, STANDARD_COLUMNS
from halocline.sources.warehouse import TableFiles, Warehouse
from halocline.streaming.runner import TableStream

POSITIONS = "last_known_positions"


def stream_float_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain each float's latest position and fix count. Late fixes are counted but do not change the position.

    The output table is the stream's only state. Each micro-batch is aggregated per float and upserted into it.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    stream = TableStream(
        "float_positions",
        ["trajectories"],
        data_dir,
        warehouse,
        files_per_batch,
        follow,
    )
    positions_df = stream.apply(_aggregate_events, _upsert_positions).read(POSITIONS)
    return positions_df.select(
        *FLOAT_KEY, "first_time", "last_time", "latitude", "longitude", "fix_count"
    )


def _aggregate_events(events: DataFrame) -> DataFrame:
    fixes_df = add_missing_columns(events, STANDARD_COLUMNS["trajectories"]).filter(
        IS_TRACK_POINT
    )
    return _merge_position_summaries(
        with_expressions(fixes_df, first_day="juld", last_day="juld", fix_count="1L")
    )


def _merge_position_summaries(summaries_df: DataFrame) -> DataFrame:
    latest_fix_expr = "max(struct(last_day, latitude, longitude))"
    agg_exprs = aliased_columns(
        first_day="min(first_day)", newest=latest_fix_expr, fix_count="sum(fix_count)"
    )
    merged_df = (
        summaries_df.groupBy(FLOAT_KEY)
        .agg(*agg_exprs)
        .select(*FLOAT_KEY, "first_day", "newest.*", "fix_count")
    )
    return with_expressions(
        merged_df,
        first_time=juld_to_timestamp("first_day"),
        last_time=juld_to_timestamp("last_day"),
    )


def _upsert_positions(
    warehouse: Warehouse, arrived: DataFrame
) -> dict[str, TableFiles]:
    float_keys_df = arrived.select(FLOAT_KEY)
    if warehouse.has(POSITIONS):
        arrived = _merge_position_summaries(
            union_by_name([read_matching(warehouse, POSITIONS, float_keys_df), arrived])
        )
    return warehouse.stage(update(warehouse, POSITIONS, arrived, float_keys_df))

"""Point numbers and cumulative distances for float drift tracks, scaling to any number of points per float."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from halocline.functions.geo import distance_m
from halocline.functions.sql import aliased_columns
from halocline.operators.columns import with_expressions
from halocline.operators.numbering import SEGMENT, with_segments

_POINT_COLUMNS = ["juld", "latitude", "longitude"]


def compute_track_distances(positions_df: DataFrame, track_column: str) -> DataFrame:
    """Return each track's distinct points with their ``point_number``, ``leg_km`` and cumulative ``track_km``.

    Points are ordered by ``juld``, ``latitude`` and ``longitude``. Long tracks are split into segments that are
    processed in parallel, then adjusted using the point count, distance and last point of the preceding segments.
    """
    points_df = with_segments(
        positions_df.select(track_column, *_POINT_COLUMNS),
        [track_column, *_POINT_COLUMNS],
    ).distinct()
    segment_window = (
        f"PARTITION BY {SEGMENT}, {track_column} ORDER BY {', '.join(_POINT_COLUMNS)}"
    )
    lagged_df = with_expressions(
        points_df,
        number=f"row_number() OVER ({segment_window})",
        previous=f"lag(struct(latitude, longitude)) OVER ({segment_window})",
    )
    legs_df = with_expressions(
        lagged_df,
        leg=distance_m(
            "previous.latitude", "previous.longitude", "latitude", "longitude"
        ),
    )
    cumulative_df = with_expressions(
        legs_df,
        length=f"sum(coalesce(leg, 0)) OVER ({segment_window} ROWS UNBOUNDED PRECEDING)",
    )
    # Safe to broadcast: each segment continues at most one track, so there are fewer offsets than segments.
    return cumulative_df.join(
        broadcast(_compute_segment_offsets(legs_df, track_column)),
        [SEGMENT, track_column],
        "left",
    ).selectExpr(
        track_column,
        *_POINT_COLUMNS,
        "number + coalesce(points_before, 0) AS point_number",
        "coalesce(leg, bridge) / 1000D AS leg_km",
        "(length + coalesce(length_before, 0)) / 1000D AS track_km",
    )


def _compute_segment_offsets(legs_df: DataFrame, track_column: str) -> DataFrame:
    """Return the incoming leg, point offset and distance offset (metres) for each segment after a track's first."""
    point_expr = f"struct({', '.join(_POINT_COLUMNS)})"
    segments_df = legs_df.groupBy(SEGMENT, track_column).agg(
        *aliased_columns(
            points="count(*)",
            metres="coalesce(sum(leg), 0)",
            head=f"min({point_expr})",
            tail=f"max({point_expr})",
        )
    )
    track_window = f"OVER (PARTITION BY {track_column} ORDER BY {SEGMENT})"
    boundary_legs_df = with_expressions(
        with_expressions(segments_df, previous=f"lag(tail) {track_window}"),
        bridge=distance_m(
            "previous.latitude", "previous.longitude", "head.latitude", "head.longitude"
        ),
    )
    return boundary_legs_df.selectExpr(
        *(SEGMENT, track_column, "bridge"),
        f"sum(points) {track_window} - points AS points_before",
        f"sum(metres + coalesce(bridge, 0)) {track_window} - metres AS length_before",
    ).filter("points_before > 0")

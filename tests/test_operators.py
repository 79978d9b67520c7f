"""Compare reusable operators against brute-force results on data with skewed keys and ties."""

import math
import random
import re
from collections import Counter
from itertools import accumulate

import pytest

from halocline.functions.geo import EARTH_RADIUS_KM
from halocline.operators.columns import union_by_name, deduplicate_names
from halocline.operators.merge import upsert_rows
from halocline.operators.numbering import (
    SEGMENT,
    add_row_numbers,
    add_running_total,
    with_segments,
)
from halocline.operators.skew import TILE_COLUMNS, salted_join, tile_skewed_keys
from halocline.operators.tracks import compute_track_distances
from halocline.runtime import create_local_dataframe
from tests.support.compare import assert_same_rows, collect_rows

PLACE_SCHEMA = "place_id int, place_latitude double, place_longitude double"
POINT_SCHEMA = "point_id int, latitude double, longitude double"


def reference_distance_km(start: tuple, end: tuple) -> float:
    def to_unit_vector(latitude: float, longitude: float) -> tuple:
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    a = to_unit_vector(*start)
    b = to_unit_vector(*end)
    return round(
        2
        * EARTH_RADIUS_KM
        * math.atan2(math.dist(a, b), math.dist(a, [-component for component in b])),
        3,
    )


def generate_positions(count: int, seed: int) -> list[tuple]:
    """Generate (id, lat, lon) tuples with repeated points and clusters at the origin, antimeridian and North Pole."""
    rng = random.Random(seed)
    samplers = [
        lambda: (0.0, 0.0),
        lambda: (rng.gauss(0, 0.001), rng.gauss(0, 0.001)),
        lambda: (rng.gauss(20, 0.5), rng.choice([-1, 1]) * rng.uniform(179, 180)),
        lambda: (rng.uniform(89, 90), rng.uniform(-180, 180)),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    return [(point_id, *rng.choice(samplers)()) for point_id in range(count)]


def test_deduplicate_names_ignores_case_and_avoids_suffix_collisions():
    assert deduplicate_names(["x", "y", "x", "X", "y_1", "y"]) == [
        "x",
        "y",
        "x_1",
        "X_2",
        "y_1",
        "y_2",
    ]


def test_upsert_distinguishes_missing_column_from_null(spark):
    target_df = create_local_dataframe(
        spark, [(1, 1, 2), (2, 5, 6)], "k int, a int, b int"
    )
    rows = [(1, None, 3, 10, True), (1, 8, 4, 11, False), (3, 7, None, 12, True)]
    updates_df = create_local_dataframe(
        spark, rows, "k int, a int, c int, turn bigint, has_a boolean"
    )
    merged_df = upsert_rows(
        target_df, updates_df, ["k"], ["a", "c"], "turn", carried={"a": "has_a"}
    )
    assert sorted(map(tuple, merged_df.collect())) == [
        (1, None, 2, 4),
        (2, 5, 6, None),
        (3, 7, None, None),
    ]
    replayed_df = upsert_rows(
        merged_df, updates_df, ["k"], ["a", "c"], "turn", carried={"a": "has_a"}
    )
    assert_same_rows(replayed_df, collect_rows(merged_df))


def test_upsert_with_remember_order_ignores_stale_batch(spark):
    target_df = create_local_dataframe(spark, [(1, "stored")], "k int, a string")
    for value, sequence_number in [("newer", 9), ("older", 4)]:
        updates_df = create_local_dataframe(
            spark, [(1, value, sequence_number)], "k int, a string, turn bigint"
        )
        target_df = upsert_rows(
            target_df, updates_df, ["k"], ["a"], "turn", remember_order=True
        )
    assert target_df.first().a == "newer"


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_row_numbers_and_running_totals(spark, count):
    rng = random.Random(count)
    rows = [
        (rng.choice(["hot", "hot", "é", "it's", "${x}"]), number, rng.randrange(4))
        for number in range(count)
    ]
    df = create_local_dataframe(
        spark, rows, "name string, number int, amount int"
    ).repartition(5)
    result_df = add_row_numbers(
        add_running_total(df, ["name", "number"], "amount", "total"), ["name", "number"]
    )
    totals = accumulate(row[2] for row in sorted(rows))
    assert sorted(map(tuple, result_df.collect())) == [
        (*row, total, n) for n, (row, total) in enumerate(zip(sorted(rows), totals), 1)
    ]


def test_segments_split_hot_key(spark):
    df = spark.range(60_000).selectExpr(
        "if(id < 40000, 'hot', string(id)) AS name", "id"
    )
    segment_sizes_df = with_segments(df, ["name", "id"]).groupBy(SEGMENT).count()
    assert segment_sizes_df.selectExpr("max(count)").first()[0] < 6000


def test_track_distances_match_reference_for_long_track(spark):
    points = sorted(
        {
            (float(point_id // 3), *position)
            for point_id, *position in generate_positions(3000, 1)
        }
    )
    fixes_df = create_local_dataframe(
        spark,
        [("a", *point) for point in points * 2],
        "track string, juld double, latitude double, longitude double",
    )
    legs_km = [
        None,
        *(
            reference_distance_km(start[1:], end[1:])
            for start, end in zip(points, points[1:])
        ),
    ]
    cumulative_km = accumulate(leg or 0.0 for leg in legs_km)
    expected = [
        {"point_number": n, "leg_km": leg, "track_km": km}
        for n, (leg, km) in enumerate(zip(legs_km, cumulative_km), 1)
    ]
    assert_same_rows(
        compute_track_distances(fixes_df.repartition(3), "track"),
        expected,
        list(expected[0]),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(
    spark, as_if_large, how
):
    skewed_df = spark.range(60_000).selectExpr(
        "CASE WHEN id < 30000 THEN 7 WHEN id < 35000 THEN NULL ELSE id END AS k", "id"
    )
    lookup_df = spark.range(0, 60_000, 7).selectExpr(
        "id AS k", "explode(array('a', 'b')) AS v"
    )
    joined_df = salted_join(skewed_df, lookup_df, ["k"], "id", how)
    assert_same_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "k", how)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partition_sizes = Counter(
        row["task"]
        for row in collect_rows(joined_df.selectExpr("spark_partition_id() AS task"))
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


def test_tiled_join_emits_each_pair_once_and_distributes_hot_key(spark):
    left_df, right_df = (
        spark.range(3000).selectExpr("if(id < 2000, -1, id) AS k", f"id AS {name}")
        for name in "ab"
    )
    tiled_left_df, tiled_right_df = tile_skewed_keys(left_df, right_df, ["k"], "a", "b")
    tile_sizes_df = (
        tiled_left_df.join(tiled_right_df, ["k", *TILE_COLUMNS])
        .groupBy("k", *TILE_COLUMNS)
        .count()
    )
    total_pairs, max_tile_size = tile_sizes_df.selectExpr(
        "sum(count)", "max(count)"
    ).first()
    assert total_pairs == 2000 * 2000 + 1000
    assert max_tile_size < total_pairs / 10


def test_aggregation_shuffles_after_union(spark, capsys):
    grouped_df = spark.range(9).selectExpr("id % 3 AS k").groupBy("k").count()
    union_by_name([grouped_df, grouped_df]).groupBy("k").sum("count").explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.index("Union")

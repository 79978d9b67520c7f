"""Test that readings near a request are found with a spatial join at profile granularity."""

from halocline.plans import model
from halocline.runtime import create_local_dataframe


def test_profile_joins_query_point_once_for_all_levels(spark, monkeypatch):
    join_calls = []
    original_within_radius = model.within_radius
    monkeypatch.setattr(
        model,
        "within_radius",
        lambda *args, on: join_calls.append(args) or original_within_radius(*args, on),
    )
    readings_df = spark.range(900).selectExpr(
        *(
            "'1' AS platform_number",
            "id DIV 300 AS cycle_number",
            "id % 300 AS n_levels",
            "3 AS month",
        ),
        *(
            "id DIV 300 * 0.6D AS latitude",
            "0D AS longitude",
            "double(id % 300) AS pressure",
        ),
        "double(id) AS target_temperature",
    )
    query_points = [(0.0, 0.0, 250.0, 3), (0.0, 0.0, 250.0, 4), (0.0, 0.0, 325.0, 3)]
    schema = "latitude double, longitude double, pressure double, month int"
    result_df = model.aggregate_nearby_readings(
        create_local_dataframe(spark, query_points, schema), readings_df
    )
    assert list(map(tuple, result_df.collect())) == [(*query_points[0], 102, 400.0)]
    ((_, points_df, _),) = join_calls
    assert points_df.count() == 6

"""Tests that packing series is lossless and that boosting builds the same trees on packed and unpacked rows."""

import math
import random
from collections import Counter

import pytest

from halocline.operators import boosting
from halocline.operators.binning import quantile_bin_edges
from halocline.operators.boosting import Boosting, boost
from halocline.operators.series import explode_series, pack_series
from halocline.plans import model
from halocline.runtime import create_local_dataframe
from halocline.sources.warehouse import Replace, Warehouse

FEATURES = ["a", "step", "b"]
SCHEMA = "a double, b double, step double, y double"


def make_series_rows(num_series: int, seed: int) -> list[tuple]:
    """Generate rows for variable-length series with some missing values. Every fifth series has the same (a, b) key."""
    rng, rows = random.Random(seed), []
    for series_index in range(num_series):
        a, b = (
            (rng.uniform(0, 6), rng.choice([None, *[rng.random()] * 20]))
            if series_index % 5
            else (1.0, 0.5)
        )
        for step in [
            rng.choice([None, math.nan, *[rng.uniform(0, 3)] * 20])
            for _ in range(rng.randint(1, 6))
        ]:
            step_factor = (
                math.cos(step) if step is not None and math.isfinite(step) else 2
            )
            rows.append(
                (a, b, step, math.sin(a) * step_factor + (b or 0) + rng.gauss(0, 0.1))
            )
    return rows


def test_pack_series_preserves_interleaved_duplicate_and_null_rows(spark):
    rows = [
        ("a", 1, 0.5),
        (None, 2, None),
        ("a", 1, 0.5),
        ("b", None, 1.5),
        (None, 3, 2.5),
        ("a", 4, math.inf),
    ]
    packed_df = pack_series(
        create_local_dataframe(spark, rows, "k string, n int, x double"),
        ["k"],
        ["n", "x"],
    )
    assert packed_df.count() == 3
    assert Counter(map(tuple, explode_series(packed_df).collect())) == Counter(rows)


def test_pack_series_splits_long_series_into_chunks(spark):
    packed_df = pack_series(
        spark.range(25_000, numPartitions=1).selectExpr("1 AS k", "id"), ["k"], ["id"]
    )
    assert packed_df.count() > 1
    assert sorted(row.id for row in explode_series(packed_df).collect()) == list(
        range(25_000)
    )


def test_packed_and_unpacked_rows_yield_same_bin_edges_trees_and_errors(
    spark, monkeypatch
):
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 12_000)
    monkeypatch.setattr(boosting, "MAX_SERIES_PER_COLUMN", 3)
    unpacked_dfs = [
        create_local_dataframe(spark, make_series_rows(count, seed), SCHEMA)
        for seed, count in enumerate((6000, 500))
    ]
    packed_dfs = [pack_series(df, ["a", "b"], ["step", "y"]) for df in unpacked_dfs]
    settings = Boosting(rounds=3, depth=3)
    assert quantile_bin_edges(packed_dfs[0], FEATURES, "step") == quantile_bin_edges(
        unpacked_dfs[0], FEATURES
    )

    actual = boost(*packed_dfs, FEATURES, "y", settings, "step")
    expected = boost(*unpacked_dfs, FEATURES, "y", settings)
    assert [tree.levels for tree in actual.ensemble.trees] == [
        tree.levels for tree in expected.ensemble.trees
    ]
    assert actual.training_errors == pytest.approx(expected.training_errors, rel=1e-10)
    assert actual.validation_errors == pytest.approx(
        expected.validation_errors, rel=1e-10
    )


def test_missing_model_is_trained_on_one_row_per_profile(spark, tmp_path, monkeypatch):
    key_exprs = "'1' AS platform_number", "id DIV 50 AS cycle_number"
    profile_exprs = (
        "2e4D AS juld",
        "1D AS latitude",
        "2D AS longitude",
        "'A' AS direction",
    )
    measurement_exprs = (
        "id % 50 AS n_levels",
        "double(id % 50) AS pres",
        "if(id = 7, double('inf'), id / 10) AS temp",
    )
    warehouse = Warehouse(spark, str(tmp_path)).commit(
        Replace("float_meta", spark.range(1).selectExpr(key_exprs[0])),
        Replace(
            "core_profiles",
            spark.range(0, 500, 50).selectExpr(*key_exprs, *profile_exprs),
        ),
        Replace(
            "measurements",
            spark.range(500, numPartitions=1).selectExpr(
                *key_exprs, *measurement_exprs
            ),
        ),
    )
    captured_rows = []

    def boost_spy(training, validation, features, target, _, along):
        captured_rows.extend(training.union(validation).collect())
        return boost(
            training, validation, features, target, Boosting(rounds=1, depth=1), along
        )

    monkeypatch.setattr(model, "boost", boost_spy)
    assert model.MODEL in model.ensure_model(warehouse).notes
    assert len(captured_rows) == 10
    assert sum(len(row.target_temperature) for row in captured_rows) == 499

"""Test that histogram-based boosting builds the same trees as a brute-force search over all rows and thresholds."""

import math
import random
from statistics import fmean

import pytest

from halocline.operators import boosting
from halocline.operators.binning import MAX_BINS, quantile_bin_edges, aggregate_by_bins
from halocline.operators.boosting import Boosting, Ensemble, NoExamplesError, boost
from halocline.runtime import create_local_dataframe

FEATURES = ["a", "b", "c"]
SCHEMA = "a double, b double, c double, y double"


def make_training_rows(count: int, seed: int) -> list[tuple]:
    """Generate rows with low-cardinality features, so each value gets its own bin and many rows share the same bins."""
    rng = random.Random(seed)
    points = [
        (float(rng.randrange(8)), rng.randrange(5) / 4, float(rng.randrange(2)))
        for _ in range(count)
    ]
    return [
        (a, b, c, 20 + math.sin(a) * (1 + 2 * b) + c * b + rng.gauss(0, 0.3))
        for a, b, c in points
    ]


def squared_error(values: list[float]) -> float:
    mean = fmean(values)
    return sum((value - mean) ** 2 for value in values)


def find_best_split(
    rows: list[tuple], residuals: list[float], leaf: list[int]
) -> list[list[int]]:
    splits = [
        [
            [n for n in leaf if rows[n][feature] <= threshold],
            [n for n in leaf if rows[n][feature] > threshold],
        ]
        for feature in range(len(FEATURES))
        for threshold in sorted({rows[n][feature] for n in leaf})[:-1]
    ]

    def compute_split_error(children: list[list[int]]) -> float:
        return sum(squared_error([residuals[n] for n in child]) for child in children)

    return min(splits, key=compute_split_error, default=[leaf])


def reference_predictions(rows: list[tuple], params: Boosting) -> list[list[float]]:
    """Return the predictions after each boosting round. Tree n grows one level per pass, starting at pass n."""
    mean = fmean(row[-1] for row in rows)
    row_indexes = list(range(len(rows)))
    leaves = [[row_indexes]] * params.rounds
    tree_outputs = [dict.fromkeys(row_indexes, 0.0)] * params.rounds
    for pass_index in range(params.rounds + params.depth - 1):
        for tree in reversed(
            range(
                max(0, pass_index - params.depth + 1),
                min(pass_index + 1, params.rounds),
            )
        ):
            residuals = [
                rows[n][-1] - mean - sum(outputs[n] for outputs in tree_outputs[:tree])
                for n in row_indexes
            ]
            leaves[tree] = [
                child
                for leaf in leaves[tree]
                for child in find_best_split(rows, residuals, leaf)
            ]
            leaf_means = [fmean(residuals[n] for n in leaf) for leaf in leaves[tree]]
            tree_outputs[tree] = {
                n: params.step * value
                for leaf, value in zip(leaves[tree], leaf_means)
                for n in leaf
            }
    return [
        [
            mean + sum(outputs[n] for outputs in tree_outputs[: round_index + 1])
            for n in row_indexes
        ]
        for round_index in range(params.rounds)
    ]


def collect_predictions(spark, ensemble: Ensemble, rows: list[tuple]) -> list[float]:
    return [
        value
        for (value,) in create_local_dataframe(spark, rows, SCHEMA)
        .select(ensemble.prediction(FEATURES))
        .collect()
    ]


def rmse(predictions: list[float], rows: list[tuple]) -> float:
    return math.sqrt(
        fmean(
            (prediction - row[-1]) ** 2
            for prediction, row in zip(predictions, rows, strict=True)
        )
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"ROWS_PER_TASK": 100, "MAX_COLLECTED_SUMS": 2, "ROUNDS_PER_CHECKPOINT": 2}],
)
def test_trees_and_errors_match_brute_force_search(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(boosting, name, limit)
    pass_calls = []
    original_one_pass = boosting._one_pass
    monkeypatch.setattr(
        boosting,
        "_one_pass",
        lambda *args: pass_calls.append(args) or original_one_pass(*args),
    )
    training_rows = make_training_rows(400, seed=1)
    validation_rows = make_training_rows(100, seed=2)
    params = Boosting(rounds=5, depth=3)
    result = boost(
        *(
            create_local_dataframe(spark, rows, SCHEMA)
            for rows in (training_rows, validation_rows)
        ),
        FEATURES,
        "y",
        params,
    )

    expected = reference_predictions(training_rows, params)
    assert result.training_errors == pytest.approx(
        [rmse(predictions, training_rows) for predictions in expected]
    )
    restored = Ensemble.from_json(result.ensemble.to_json())
    assert collect_predictions(spark, restored, training_rows) == pytest.approx(
        expected[result.best_round - 1]
    )
    assert rmse(
        collect_predictions(spark, restored, validation_rows), validation_rows
    ) == pytest.approx(min(result.validation_errors))
    assert len(pass_calls) == params.rounds + params.depth + 1


@pytest.mark.parametrize("along", ["a", "c"])
def test_grid_layout_for_series_matches_brute_force_search(spark, monkeypatch, along):
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 300)
    pass_calls = []
    original_one_pass = boosting._one_pass
    monkeypatch.setattr(
        boosting,
        "_one_pass",
        lambda *args: pass_calls.append(args) or original_one_pass(*args),
    )
    training_rows = make_training_rows(400, seed=1)
    validation_rows = make_training_rows(100, seed=2)
    params = Boosting(rounds=3, depth=3)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    dfs = (
        create_local_dataframe(spark, rows, SCHEMA)
        for rows in (training_rows, validation_rows)
    )
    result = boost(*dfs, FEATURES, "y", params, along)

    expected = reference_predictions(training_rows, params)
    assert result.training_errors == pytest.approx(
        [rmse(predictions, training_rows) for predictions in expected]
    )
    assert collect_predictions(spark, result.ensemble, training_rows) == pytest.approx(
        expected[result.best_round - 1]
    )
    predictions = collect_predictions(spark, result.ensemble, validation_rows)
    assert rmse(predictions, validation_rows) == pytest.approx(
        min(result.validation_errors)
    )
    assert {block.is_grid for block in pass_calls[-1][0].collect()} == {True}


def test_handles_missing_infinite_and_constant_features(spark):
    targets = {
        -math.inf: 1.0,
        -1e300: 2.0,
        0.0: 3.0,
        math.inf: 4.0,
        math.nan: 5.0,
        None: 5.0,
    }
    rows = [(a, 7.0, None, y) for a, y in targets.items()] * 2
    training_df = create_local_dataframe(spark, rows, SCHEMA)
    result = boost(
        training_df,
        training_df.limit(0),
        FEATURES,
        "y",
        Boosting(rounds=1, depth=4, step=1.0),
    )
    restored = Ensemble.from_json(result.ensemble.to_json())
    assert collect_predictions(
        spark, restored, [*rows, (-5.0, 9.0, 1.0, 0.0)]
    ) == pytest.approx([*targets.values()] * 2 + [3.0])
    assert (result.training_errors, result.validation_errors) == (
        pytest.approx([0.0]),
        [],
    )
    with pytest.raises(ValueError, match="3 features"):
        restored.prediction(FEATURES[:2])
    with pytest.raises(NoExamplesError):
        boost(training_df.limit(0), training_df, FEATURES, "y", Boosting())


def test_tasks_per_pass_are_capped_at_core_count(spark, monkeypatch):
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 1)
    pass_calls = []
    original_one_pass = boosting._one_pass
    monkeypatch.setattr(
        boosting,
        "_one_pass",
        lambda *args: pass_calls.append(args) or original_one_pass(*args),
    )
    cores = spark.sparkContext.defaultParallelism
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    training_df = create_local_dataframe(spark, make_training_rows(400, seed=1), SCHEMA)
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 5))
    try:
        boost(
            training_df,
            training_df.limit(0),
            FEATURES,
            "y",
            Boosting(rounds=1, depth=1),
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert {blocks.rdd.getNumPartitions() for blocks, *_ in pass_calls} == {cores}


def test_quantile_bins_are_balanced_regardless_of_outliers_and_partitioning(spark):
    df = spark.range(64_000, numPartitions=3).selectExpr(
        "if(id = 0, 1e200D, id / 32) AS x", "id > 0 AS usual"
    )
    (x_edges, flag_edges), count = quantile_bin_edges(df, ["x", "usual"])
    assert ([x_edges, flag_edges], count) == quantile_bin_edges(
        df.repartition(5), ["x", "usual"]
    )
    assert (len(x_edges), flag_edges, count) == (MAX_BINS - 1, [0.0], 64_000)
    binned_rows = aggregate_by_bins(
        df.selectExpr("x", "1 AS one"), ["x"], [x_edges], "one", by="one"
    ).collect()
    assert sorted(row.bins for row in binned_rows) == [
        [bin_index] for bin_index in range(MAX_BINS)
    ]
    assert all(950 <= row["count"] <= 1050 for row in binned_rows)

"""Train, evaluate and score gradient-boosted trees that predict water temperature from location, depth and season."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession

from halocline.functions.sql import literal, aliased_columns
from halocline.operators.boosting import (
    BoostingResult,
    Boosting,
    Ensemble,
    NoExamplesError,
    boost,
)
from halocline.operators.columns import with_expressions
from halocline.operators.proximity import within_radius
from halocline.operators.series import explode_series
from halocline.operators.skew import salted_join
from halocline.plans import views
from halocline.plans.dataset import (
    IS_TRAINABLE,
    IS_VALID_REQUEST,
    REQUEST_FIELDS,
    ModelColumns,
    build_example_series,
    profile_hash_fraction,
    with_calendar_features,
)
from halocline.plans.ingest import DEFAULT_RUN_TIME
from halocline.plans.loading import load
from halocline.plans.search import NEARBY_KM, as_places
from halocline.runtime import materialize, create_local_dataframe
from halocline.schema import LEVEL_KEY, PROFILE_KEY
from halocline.sources.deliveries import read_deliveries
from halocline.sources.storage import StoragePath
from halocline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL = "temperature_model"
VALIDATION_FRACTION = 0.15
CONTEXT_DBAR = 25
LEVELS_PER_ROW = 256

# Every fourth cycle of a float is held out when the model is evaluated.
IS_HELD_OUT = "pmod(cycle_number, 4) = 0"

DEPTH_LAYER = "CASE WHEN pressure < 200 THEN 'surface' WHEN pressure < 1000 THEN 'middle' ELSE 'deep' END"


@dataclass(frozen=True)
class TemperatureModel:
    """A fitted tree ensemble and its ordered feature columns."""

    ensemble: Ensemble
    columns: ModelColumns

    @classmethod
    def train(
        cls, training: DataFrame, boosting: Boosting = Boosting()
    ) -> "TemperatureModel":
        """Fit on examples or example series, holding out a fraction of the profiles for early stopping."""
        is_validation = (
            f"{profile_hash_fraction('validation')} < {VALIDATION_FRACTION}D"
        )
        try:
            result, columns = fit(
                training.filter(f"NOT {is_validation}"),
                training.filter(is_validation),
                boosting,
            )
        except NoExamplesError:
            result, columns = fit(training, training.limit(0), boosting)
        return cls(result.ensemble, columns)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "TemperatureModel":
        metadata = warehouse.notes[MODEL]
        ensemble = Ensemble.from_json(
            StoragePath(warehouse.spark, metadata["path"]).read_text()
        )
        return cls(ensemble, ModelColumns.from_note(metadata["columns"]))

    def save(self, warehouse: Warehouse) -> Warehouse:
        """Save this as the warehouse's current model, publishing the trees and feature columns in one commit."""
        path = f"{warehouse.new_path(MODEL)}/trees.json"
        StoragePath(warehouse.spark, path).create_text(self.ensemble.to_json())
        return warehouse.commit(
            notes={MODEL: {"path": path, "columns": self.columns.as_note()}}
        )

    def predict(self, inputs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. ``inputs`` must contain the numeric features and ``direction``."""
        return inputs.withColumn(
            "prediction", self.ensemble.prediction(self.columns.expressions)
        )


def fit(
    training: DataFrame, validation: DataFrame, boosting: Boosting
) -> tuple[BoostingResult, ModelColumns]:
    """Fit boosted trees on ``training``, keeping the rounds up to the one with the lowest ``validation`` error."""
    training = training.filter(IS_TRAINABLE)
    validation = validation.filter(IS_TRAINABLE)
    columns = ModelColumns.of(training)
    result = boost(
        training,
        validation,
        columns.expressions,
        "target_temperature",
        boosting,
        "pressure",
    )
    log.info(
        "Boosting stopped after round %d, and round %d is the best",
        result.last_round,
        result.best_round,
    )
    return result, columns


def temperature_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the training split, save the model, and write the saved model's predictions for every example."""
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    examples = materialize(build_example_series(warehouse, "n_levels"))
    return _save_predictions(
        TemperatureModel.train(examples.filter("split = 'train'")).save(warehouse),
        examples,
    )


def ingest_and_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    max_rounds: int = Boosting.rounds,
    patience: int = Boosting.patience,
) -> DataFrame:
    """Ingest all pending files, retrain, save the model at its best round, and score every example with it.

    Every fourth cycle is reserved for testing. Of the rest, cycle numbers divisible by five form the
    validation set for early stopping, and the others form the training set.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    warehouse = load(warehouse, read_deliveries(warehouse, drop_dir), run_time=run_time)
    split = f"CASE WHEN {IS_HELD_OUT} THEN 'test' WHEN pmod(cycle_number, 5) = 0 THEN 'validation' ELSE 'train' END"
    examples = materialize(
        with_expressions(build_example_series(warehouse, "n_levels"), split=split)
    )
    splits = (examples.filter(f"split = '{name}'") for name in ("train", "validation"))
    try:
        result, columns = fit(*splits, Boosting(max_rounds, patience))
    except NoExamplesError as error:
        log.warning("%s The files are loaded, and any earlier model stays.", error)
        empty_df = (
            explode_series(examples)
            .limit(0)
            .select(*LEVEL_KEY, "split", "target_temperature")
        )
        return with_expressions(
            empty_df, prediction="0D", best_round="0", last_round="0"
        )
    predictions = _save_predictions(
        TemperatureModel(result.ensemble, columns).save(warehouse), examples
    )
    return with_expressions(
        predictions,
        best_round=str(result.best_round),
        last_round=str(result.last_round),
    )


def temperature_model_rounds(
    spark: SparkSession,
    data_dir: str,
    max_rounds: int = Boosting.rounds,
    patience: int = Boosting.patience,
) -> DataFrame:
    """Report training and validation RMSE per round, stopping after ``patience`` rounds without improvement."""
    examples = materialize(
        build_example_series(Warehouse(spark, data_dir)).filter(IS_TRAINABLE)
    )
    training = examples.filter(f"NOT {IS_HELD_OUT}")
    validation = examples.filter(IS_HELD_OUT)
    rows = []
    train_rows, mean = (
        explode_series(training)
        .selectExpr("count(*)", "avg(target_temperature)")
        .first()
    )
    validation_rows, baseline_rmse = (
        explode_series(validation).selectExpr("count(*)", _rmse(literal(mean))).first()
    )
    if train_rows and validation_rows:
        result, _ = fit(training, validation, Boosting(max_rounds, patience))
        rows = [
            (
                round_number,
                train_rows,
                validation_rows,
                baseline_rmse,
                *errors,
                round_number == result.best_round,
            )
            for round_number, errors in enumerate(
                zip(result.training_errors, result.validation_errors), 1
            )
        ]
    schema = """round_number int, train_rows bigint, validation_rows bigint, baseline_rmse double,
        train_rmse double, validation_rmse double, is_best boolean"""
    return create_local_dataframe(spark, rows, schema)


def temperature_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on held-out profiles against a training-mean baseline, overall and by depth layer."""
    examples = materialize(build_example_series(Warehouse(spark, data_dir)))
    training = examples.filter(f"NOT {IS_HELD_OUT}")
    (mean,) = (
        explode_series(training, ["target_temperature"])
        .selectExpr("avg(target_temperature)")
        .first()
    )
    if mean is None:
        return create_local_dataframe(
            spark,
            [],
            "layer string, test_rows bigint, baseline_rmse double, model_rmse double",
        )
    predictions = TemperatureModel.train(training).predict(
        explode_series(examples.filter(IS_HELD_OUT))
    )
    return (
        predictions.selectExpr("*", f"explode(array({DEPTH_LAYER}, 'all')) AS layer")
        .groupBy("layer")
        .agg(
            *aliased_columns(
                test_rows="count(*)",
                baseline_rmse=_rmse(literal(mean)),
                model_rmse=_rmse("prediction"),
            )
        )
    )


def predict_with_context(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the temperature for each valid request, with a summary of nearby readings from that month of any year.

    Uses the warehouse's saved model. If there is none, a model is first trained on all examples and saved.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    examples = materialize(build_example_series(warehouse, "n_levels"))
    model = TemperatureModel.load(ensure_model(warehouse, examples))
    requests = with_calendar_features(
        views.read_requests(warehouse, *REQUEST_FIELDS).filter(IS_VALID_REQUEST)
    )
    join_keys = ["latitude", "longitude", "pressure", "month"]
    nearby_stats = aggregate_nearby_readings(
        requests.select(join_keys).distinct(), explode_series(examples)
    )
    predictions = model.predict(
        salted_join(requests, nearby_stats, join_keys, "request_id", "left")
    )
    return predictions.selectExpr(
        "request_id",
        "prediction",
        "coalesce(context_rows, 0) AS context_rows",
        "context_temp",
    )


def ensure_model(warehouse: Warehouse, known: DataFrame | None = None) -> Warehouse:
    """Return the warehouse with a saved model, training one on all examples if none exists."""
    if MODEL in warehouse.notes:
        return warehouse
    return TemperatureModel.train(
        materialize(build_example_series(warehouse)) if known is None else known
    ).save(warehouse)


def aggregate_nearby_readings(query_points: DataFrame, known: DataFrame) -> DataFrame:
    """Return the count and mean temperature of same-month examples near each query point in distance and pressure.

    Query points without a match are omitted. Levels are grouped by profile so that the distance to a
    query point is computed once per group rather than once per level.
    """
    places = as_places(query_points).selectExpr(
        "place_latitude", "place_longitude", "month", "pressure AS place_pressure"
    )
    by_profile = known.groupBy(
        "latitude",
        "longitude",
        "month",
        *PROFILE_KEY,
        *aliased_columns(part=f"n_levels DIV {LEVELS_PER_ROW}"),
    )
    points = by_profile.agg(
        *aliased_columns(levels="collect_list(struct(pressure, target_temperature))")
    ).drop(*PROFILE_KEY, "part")
    return (
        within_radius(places, materialize(points), NEARBY_KM, on=["month"])
        .selectExpr(*places.columns, "inline(levels)")
        .filter(f"abs(pressure - place_pressure) <= {CONTEXT_DBAR}")
        .groupBy(
            *aliased_columns(
                latitude="place_latitude",
                longitude="place_longitude",
                pressure="place_pressure",
            ),
            "month",
        )
        .agg(
            *aliased_columns(
                context_rows="count(*)", context_temp="avg(target_temperature)"
            )
        )
    )


def _save_predictions(warehouse: Warehouse, known: DataFrame) -> DataFrame:
    """Score the example series with the saved model, write the predictions, and log the test RMSE."""
    predictions = TemperatureModel.load(warehouse).predict(explode_series(known))
    test_metrics = Observation()
    rmse_expr = _rmse("if(split = 'test', prediction, NULL)")
    output_df = predictions.select(
        *LEVEL_KEY, "split", "target_temperature", "prediction"
    )
    saved_df = warehouse.save(
        "temperature_predictions",
        output_df.observe(test_metrics, *aliased_columns(rmse=rmse_expr)),
    )
    log.info("Root mean squared error on the test set: %s", test_metrics.get["rmse"])
    return saved_df


def _rmse(prediction_expr: str) -> str:
    return f"sqrt(avg(pow({prediction_expr} - target_temperature, 2)))"

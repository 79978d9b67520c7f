"""Score a stream of user requests with the saved temperature model."""

from pyspark.sql import DataFrame, SparkSession

from halocline.operators.columns import with_expressions, union_by_name
from halocline.plans.dataset import (
    IS_VALID_REQUEST,
    REQUEST_FIELDS,
    with_calendar_features,
)
from halocline.plans.model import TemperatureModel, ensure_model
from halocline.sources.warehouse import Append, TableFiles, Warehouse
from halocline.streaming.runner import TableStream, get_new_unique_rows

REQUEST_PREDICTIONS = "request_predictions"


def stream_request_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Write exactly one prediction or rejection per request, even for late or duplicate requests.

    Uses the warehouse's saved model. If there is none, a model is first trained on all examples and saved.
    """
    warehouse = ensure_model(Warehouse.branch(spark, data_dir, output_dir))
    model = TemperatureModel.load(warehouse)

    def stage_predictions(
        snapshot: Warehouse, batch_df: DataFrame
    ) -> dict[str, TableFiles]:
        requests_df = get_new_unique_rows(
            snapshot, REQUEST_PREDICTIONS, batch_df, "request_id"
        )
        scored_df = with_expressions(
            model.predict(with_calendar_features(requests_df.filter(IS_VALID_REQUEST))),
            status="'scored'",
        )
        rejected_df = with_expressions(
            requests_df.filter(f"{IS_VALID_REQUEST} IS NOT TRUE"), status="'rejected'"
        )
        results_df = union_by_name([scored_df, rejected_df]).select(
            "request_id", "asked_at", "status", "prediction"
        )
        return snapshot.stage(Append(REQUEST_PREDICTIONS, results_df))

    stream = TableStream(
        "request_predictions",
        ["user_requests"],
        data_dir,
        warehouse,
        files_per_batch,
        follow,
    )
    return stream.apply(
        lambda df: df.select("request_id", "asked_at", *REQUEST_FIELDS),
        stage_predictions,
    ).read(REQUEST_PREDICTIONS)

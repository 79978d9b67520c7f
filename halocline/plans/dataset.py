"""Training examples and the input feature schema for the temperature model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halocline.functions.geo import is_valid_position
from halocline.functions.missing import is_finite, nan_to_null
from halocline.functions.sql import literal, literal_list
from halocline.functions.time import juld_to_date, juld_to_timestamp
from halocline.operators.columns import with_expressions, with_repaired_text
from halocline.operators.encoding import Indicator, count_indicators
from halocline.operators.series import pack_series
from halocline.operators.skew import salted_join
from halocline.plans import views
from halocline.runtime import materialize
from halocline.schema import FLOAT_KEY, LEVEL_KEY, PROFILE_KEY
from halocline.sources.warehouse import Replace, Warehouse

TEST_FRACTION = 0.25

NUMERIC_FEATURES = ("latitude", "longitude", "pressure", "month", "day_of_year")
REQUEST_FIELDS = ("latitude", "longitude", "pressure", "wanted_month", "direction")
IS_VALID_REQUEST = f"({is_valid_position()} AND {nan_to_null('pressure')} IS NOT NULL AND wanted_month BETWEEN 1 AND 12)"

# Boolean column that flags examples with a finite target temperature.
IS_TRAINABLE = "can_be_learned"

DATASET = "model_dataset"
MODEL_COLUMNS = "model_columns"

_HAS_READINGS = "temp IS NOT NULL AND pres IS NOT NULL"
_NON_LEAP_YEAR = 2023


@dataclass(frozen=True)
class ModelColumns:
    """A model's ordered inputs: the numeric features, then a one-hot column per direction seen in training."""

    directions: list[str | None]

    @classmethod
    def of(cls, examples: DataFrame) -> "ModelColumns":
        return cls(
            [
                indicator.category
                for indicator in count_indicators(examples, ["direction"])
            ]
        )

    @property
    def names(self) -> list[str]:
        return [
            *NUMERIC_FEATURES,
            *(Indicator("direction", value).label for value in self.directions),
        ]

    @property
    def expressions(self) -> list[str]:
        return [
            *NUMERIC_FEATURES,
            *(Indicator("direction", value).expression for value in self.directions),
        ]

    def as_note(self) -> dict:
        return {"names": self.names, "directions": self.directions}

    @classmethod
    def from_note(cls, metadata: dict) -> "ModelColumns":
        return cls(metadata["directions"])


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each profile's Julian day to a UTC timestamp, month and day of year."""
    profiles = with_expressions(
        views.values(Warehouse(spark, data_dir), "core_profiles"), day=juld_to_date()
    )
    return profiles.selectExpr(
        *("row_id", *PROFILE_KEY),
        f"{juld_to_timestamp()} AS profile_time",
        "month(day) AS month_number",
        "dayofyear(day) AS day_of_year",
    )


def model_dataset_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train/test split, imputing missing salinity with the training mean.

    The output is one table partitioned by ``split``. The imputed value is saved in the same commit.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    examples = build_examples(warehouse)
    (mean_salinity,) = (
        examples.filter("split = 'train'").selectExpr("avg(salinity)").first()
    )
    imputed = examples.selectExpr(
        *(
            *LEVEL_KEY,
            "split",
            "latitude",
            "longitude",
            "pressure",
            "month AS month_number",
            "day_of_year",
        ),
        f"coalesce(salinity, {literal(mean_salinity)}) AS salinity",
        "salinity IS NULL AS salinity_filled",
        "target_temperature",
    )
    committed = warehouse.commit(
        Replace(DATASET, imputed, folders_by="split"),
        notes={DATASET: {"salinity_fill": mean_salinity}},
    )
    return committed.read(DATASET)


def align_request_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the model's feature columns and align valid requests to them, returning one row per request and feature."""
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    warehouse.commit(
        notes={
            MODEL_COLUMNS: ModelColumns.of(
                get_profiles_with_examples(warehouse)
            ).as_note()
        }
    )
    columns = ModelColumns.from_note(
        Warehouse(spark, str(warehouse.root)).notes[MODEL_COLUMNS]
    )
    valid_requests = views.read_requests(warehouse, *REQUEST_FIELDS).filter(
        IS_VALID_REQUEST
    )
    features = f"CAST(array({', '.join(columns.expressions)}) AS ARRAY<DOUBLE>)"
    names = f"array({literal_list(columns.names)})"
    return (
        with_calendar_features(valid_requests)
        .selectExpr("request_id", f"posexplode({features}) AS (place, feature_value)")
        .selectExpr(
            "request_id",
            "place + 1 AS ordinal",
            f"{names}[place] AS column_name",
            "feature_value",
        )
    )


def build_examples(warehouse: Warehouse) -> DataFrame:
    """Return one example, with features and ``split``, per level that has a temperature and a pressure.

    Only profiles that have a position and belong to a float in ``float_meta`` are included.
    """
    return _get_example_readings(warehouse).join(
        materialize(_get_example_profiles(warehouse)), PROFILE_KEY
    )


def build_example_series(warehouse: Warehouse, *extra_columns: str) -> DataFrame:
    """Like `build_examples`, but with each profile's pressures, temperatures and ``extra_columns`` packed into arrays.

    This lets the profile key and features be joined, stored and binned once per profile instead of once per level.
    """
    levels = pack_series(
        _get_example_readings(warehouse),
        [*PROFILE_KEY, IS_TRAINABLE],
        ["pressure", "target_temperature", *extra_columns],
    )
    return levels.join(materialize(_get_example_profiles(warehouse)), PROFILE_KEY)


def get_profiles_with_examples(warehouse: Warehouse) -> DataFrame:
    """Return the profile columns of `build_examples`, with one row per profile."""
    keys_with_readings = (
        views.values(warehouse, "measurements")
        .filter(_HAS_READINGS)
        .select(PROFILE_KEY)
        .distinct()
    )
    return _get_example_profiles(warehouse).join(keys_with_readings, PROFILE_KEY)


def profile_hash_fraction(salt: str) -> str:
    """Return SQL that hashes the salted profile key to [0, 1], so all levels of a profile fall in the same split."""
    return f"(xxhash64({literal(salt)}, {', '.join(PROFILE_KEY)}) / {2.0**64}D + 0.5D)"


def with_calendar_features(requests: DataFrame) -> DataFrame:
    """Add calendar features for the 15th of each request's ``wanted_month``, or nulls if the month is invalid."""
    mid_month = f"make_date({_NON_LEAP_YEAR}, if(wanted_month BETWEEN 1 AND 12, wanted_month, NULL), 15)"
    return with_expressions(
        requests, month=f"month({mid_month})", day_of_year=f"dayofyear({mid_month})"
    )


def _get_example_readings(warehouse: Warehouse) -> DataFrame:
    levels = views.values(warehouse, "measurements").filter(_HAS_READINGS)
    return levels.selectExpr(
        *(
            *LEVEL_KEY,
            "pres AS pressure",
            "psal AS salinity",
            "temp AS target_temperature",
        ),
        f"{is_finite('temp')} AS {IS_TRAINABLE}",
    )


def _get_example_profiles(warehouse: Warehouse) -> DataFrame:
    floats = warehouse.read("float_meta").select(FLOAT_KEY)
    matched_profiles = salted_join(
        views.read_located_profiles(warehouse),
        floats,
        FLOAT_KEY,
        "cycle_number",
        "left_semi",
    )
    profiles = with_expressions(matched_profiles, day=juld_to_date()).selectExpr(
        *(
            *PROFILE_KEY,
            "latitude",
            "longitude",
            "month(day) AS month",
            "dayofyear(day) AS day_of_year",
        ),
        "string(direction) AS direction",
        f"if({profile_hash_fraction('test')} < {TEST_FRACTION}D, 'test', 'train') AS split",
    )
    return with_repaired_text(profiles, leave=[*PROFILE_KEY, "split"])

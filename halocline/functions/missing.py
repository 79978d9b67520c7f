"""Missing-value checks for nulls, NaNs and placeholder strings."""

from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from halocline.functions.sql import literal_list
from halocline.functions.text import strip

# Placeholders for table maintenance, matched case-sensitively after stripping whitespace.
MAINTENANCE_PLACEHOLDERS = (
    "",
    "0",
    "0.0",
    "n/a",
    "N/A",
    "none",
    "None",
    "NONE",
    "nan",
    "NaN",
    "NAN",
)

# Placeholders for model training, matched after stripping whitespace and lowercasing.
TRAINING_PLACEHOLDERS = ("", "0", "0.0", "n/a", "none", "nan", "not specified")


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, DoubleType | FloatType)


def nan_to_null(value: str) -> str:
    return f"if(isnan({value}), NULL, {value})"


def is_finite(value: str) -> str:
    return f"(abs({value}) < double('inf'))"


def is_present(value: str, data_type: DataType) -> str:
    """Check that a value is neither null nor NaN."""
    return f"({nan_to_null(value) if is_floating(data_type) else value} IS NOT NULL)"


def is_meaningful(value: str, data_type: DataType) -> str:
    """Check that a value is not null, NaN, zero or a placeholder. Used for table maintenance."""
    present = is_present(value, data_type)
    if isinstance(data_type, StringType):
        return f"({present} AND {strip(value)} NOT IN ({literal_list(MAINTENANCE_PLACEHOLDERS)}))"
    if isinstance(data_type, NumericType):
        return f"({present} AND {value} != 0)"
    return present


def is_informative(value: str, data_type: DataType) -> str:
    """Check that a value is not null, NaN or a training placeholder (case-insensitive). Numeric zero is valid."""
    present = is_present(value, data_type)
    if isinstance(data_type, StringType):
        return f"({present} AND lower({strip(value)}) NOT IN ({literal_list(TRAINING_PLACEHOLDERS)}))"
    return present

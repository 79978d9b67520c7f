"""Top-k selection and deduplication by key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number

from halocline.schema import PROFILE_KEY

# The latest version has the highest date_update, with ties broken by the last row loaded. Nulls count as oldest.
VERSION_ORDER = ("date_update", "row_id")


def top_per_key(
    frame: DataFrame,
    key: list[str],
    order: list[Column | str],
    k: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows per key, with their 1-based rank in the ``place`` column.

    Spark limits each input partition to ``k`` rows per key before the shuffle, so hot keys add no extra cost.
    """
    ranked_df = frame.withColumn(
        place, row_number().over(Window.partitionBy(key).orderBy(order))
    )
    return ranked_df.filter(f"{place} <= {k:d}")


def deduplicate_by_key(frame: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Keep the first row per key, sorting by the ``order`` columns descending with nulls last."""
    return top_per_key(frame, key, [desc(name) for name in order], 1, "__place").drop(
        "__place"
    )


def get_latest_versions(df: DataFrame, key: list[str] = PROFILE_KEY) -> DataFrame:
    """Return the latest version of each key. A table without version columns is returned unchanged."""
    order = [name for name in VERSION_ORDER if name in df.columns]
    return deduplicate_by_key(df, key, order) if order else df

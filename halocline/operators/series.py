"""Pack and explode series. A series stores rows that share a key as one row of equal-length arrays."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from halocline.functions.sql import quoted


def pack_series(
    df: DataFrame, key: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Collect ``value_columns`` into arrays by ``key`` within each Arrow batch, without a sort or a shuffle.

    Array length is bounded by the batch size. A key whose rows span several batches produces several series.
    """
    key, value_columns = list(key), list(value_columns)
    schema = StructType([df.schema[name] for name in key])
    for name in value_columns:
        schema.add(name, ArrayType(df.schema[name].dataType))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(key, use_threads=False)
            packed = groups.aggregate([(name, "list") for name in value_columns])
            yield from packed.select(
                key + [f"{name}_list" for name in value_columns]
            ).rename_columns(key + value_columns).to_batches()

    return df.select(*map(quoted, key + value_columns)).mapInArrow(pack_batches, schema)


def get_array_columns(series_df: DataFrame) -> list[str]:
    return [
        field.name
        for field in series_df.schema
        if isinstance(field.dataType, ArrayType)
    ]


def explode_series(
    series_df: DataFrame, value_columns: Sequence[str] | None = None
) -> DataFrame:
    """Zip and explode ``value_columns`` (all array columns by default) into one row per element."""
    columns_sql = ", ".join(map(quoted, value_columns or get_array_columns(series_df)))
    return series_df.selectExpr(
        f"* EXCEPT ({columns_sql})",
        f"inline(arrays_zip({columns_sql})) AS ({columns_sql})",
    )

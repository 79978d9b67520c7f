"""Small synthetic corpora and shared test helpers."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halocline.operators.columns import with_expressions

# Names that operators use internally for temporary columns and lambda variables.
INTERNAL_COLUMN_NAMES = [
    "box",
    "place",
    "count",
    "found",
    "cell",
    "number",
    "tokens",
    "span",
    "key",
    "__salt",
    "__segment",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe da"
) -> str:
    """Generate synthetic words from random syllables, determined by the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Two  WORDS",
    "Éa éa ÉA\u00a0x\x1cy 😀 İstanbul ΟΔΟΣ e\u0301 \u0301",
    "12 34 <|endoftext|> it's \x00 ### $$$",
    "\n".join(["the very same line of nine words comes again"] * 5),
    generate_text(1, 60),
    generate_text(1, 60),
    generate_text(2, 40_000),
]


def create_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct).repartition(3)


def make_edge_case_rows(*extra_texts: str) -> list[tuple]:
    """Return ``(id, text)`` rows for the edge-case and extra texts, plus a duplicate row and a row with a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *extra_texts]))
    return [*rows, rows[8], (None, generate_text(3, 30))]


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal and output columns, plus one whose name needs quoting."""
    return with_expressions(
        df,
        **dict.fromkeys([*INTERNAL_COLUMN_NAMES, "a.b c", *output_columns], "'mine'"),
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in [*INTERNAL_COLUMN_NAMES, "a.b c"]
    )


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Pandas", "InArrow", "NestedLoop", "Cartesian")
    )

"""Shared operator helpers for passing input columns through and building near-linear-time array expressions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from halocline.functions.sql import literal, aliased_columns

# Normalized document text used by all operators: null becomes an empty string and invalid bytes become U+FFFD.
TEXT = "make_valid_utf8(coalesce(text, ''))"

# A word is a run of characters other than ASCII whitespace, matching `bytes.split`.
WORD = r"[^\x20\x09-\x0D]+"


def pack_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Pack all input columns into the ``box`` struct to avoid name collisions with intermediate columns."""
    return df.select(struct("*").alias("box"), *aliased_columns(**expressions))


def unpack_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Restore the columns packed by `pack_columns` and append ``expressions``, replacing columns of the same name."""
    names = [
        name
        for name in df.schema["box"].dataType.names
        if name.lower() not in expressions
    ]
    return df.select(
        *(col("box").getField(name).alias(name) for name in names),
        *aliased_columns(**expressions),
    )


def words(text: str) -> str:
    return f"regexp_extract_all({text}, {literal(WORD)}, 0)"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``. Inside a lambda, Spark would otherwise re-evaluate it on every use."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_sums(numbers: str) -> str:
    """Compute the inclusive prefix sums of an integer array by recursive doubling, in O(n log n)."""
    steps = "sequence(0, int(log2(size(addends) + 1)))"
    scan_step = "transform(sums, (total, place) -> total + coalesce(get(sums, place - shiftleft(1, step)), 0))"
    return let(
        "addends", numbers, f"aggregate({steps}, addends, (sums, step) -> {scan_step})"
    )

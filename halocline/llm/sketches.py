"""Scaled document sketches (FracMinHash) in pure Spark SQL.

A sketch keeps every shingle hash in a fixed fraction of the hash space. Unlike a fixed-size sketch,
it samples all documents at the same rate. This supports containment queries between texts of very
different lengths, and the union of two sketches equals the sketch of their combined shingles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from halocline.functions.sql import aliased_columns, quoted
from halocline.llm.frames import TEXT, pack_columns, let, unpack_columns, words
from halocline.operators.columns import with_expressions
from halocline.operators.skew import salted_join

SHINGLE_WORDS = 5
FRACTION = 1 / 8


def sketch_documents(
    documents: DataFrame, fraction: float = FRACTION, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace the ``sketch`` column with the `sketch` of the full ``text``.

    A sketch grows with the text, counts repeated shingles once, and is empty for null or blank text.
    All rows, including duplicates, and all other columns are preserved. Empty input gives empty output.
    """
    return with_expressions(documents, sketch=sketch(TEXT, fraction, shingle_words))


def sketch(
    text: str, fraction: float = FRACTION, shingle_words: int = SHINGLE_WORDS
) -> str:
    """Return SQL for the sorted, distinct 63-bit word shingle hashes in the lowest ``fraction`` of the hash space.

    The text is lowercased first. A text shorter than one shingle is treated as a single shingle, and
    a text with no words gives an empty sketch.
    """
    next_words = ", ".join(
        f"get(all_words, place + {offset})" for offset in range(1, shingle_words)
    )
    start_words = (
        f"slice(all_words, 1, greatest(size(all_words) - {shingle_words - 1}, 1))"
    )
    hashes = f"transform({start_words}, (word, place) -> shiftrightunsigned(xxhash64(word, {next_words or 'NULL'}), 1))"
    sampled_hashes = f"filter({hashes}, value -> value <= {int(fraction * 2**63) - 1}L)"
    return let(
        "all_words",
        words(f"lower({text})"),
        f"sort_array(array_distinct({sampled_hashes}))",
    )


def fingerprint(text: str, hashes: str) -> str:
    """Return SQL that encodes a sketch as a string, with 16 hex digits per hash.

    Short texts often have empty sketches. These fall back to ``=`` plus a hash of the full text to avoid false matches.
    """
    hex_string = (
        f"array_join(transform({hashes}, value -> lpad(hex(value), 16, '0')), '')"
    )
    return f"if(size({hashes}) > 0, {hex_string}, '=' || hex(xxhash64({text})))"


def merge(left: str, right: str) -> str:
    return f"sort_array(array_union({left}, {right}))"


def containment(query: str, reference: str) -> str:
    """Return SQL estimating the fraction of ``query`` shingles found in ``reference``; null if ``query`` is empty."""
    return f"try_divide(size(array_intersect({query}, {reference})), size({query}))"


def jaccard_similarity(left: str, right: str) -> str:
    """Return SQL estimating the Jaccard similarity of two shingle sets; null if both sketches are empty."""
    return f"try_divide(size(array_intersect({left}, {right})), size(array_union({left}, {right})))"


def merge_sketches_by_group(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge the sketches in each group, returning one row per ``hash`` to support groups of any size.

    Null keys form their own group, duplicate rows have no effect, and groups without hashes are omitted.
    """
    exploded = pack_columns(
        sketches.selectExpr(*map(quoted, by), "sketch"), hash="explode(sketch)"
    )
    return unpack_columns(exploded, hash="hash").drop("sketch").distinct()


def containment_in_collection(sketches: DataFrame, collection: DataFrame) -> DataFrame:
    """Compute the ``containment`` of each ``doc_id`` in the collection's merged sketch; null if its own is empty.

    Rows with the same id, including null, are treated as one document.
    """
    hashes = sketches.selectExpr("doc_id", "explode_outer(sketch) AS hash")
    joined = salted_join(
        hashes,
        with_expressions(merge_sketches_by_group(collection), known="true"),
        ["hash"],
        "doc_id",
        "left",
    )
    return joined.groupBy("doc_id").agg(
        *aliased_columns(containment="try_divide(count(known), count(hash))")
    )

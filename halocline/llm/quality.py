"""Quality filtering: two fixed base rules, then a decision list learned from labelled documents."""

import string
from collections import Counter
from operator import eq

import numpy as np
from pyspark.sql import DataFrame

from halocline.functions.sql import aliased_columns
from halocline.llm.decision_list import Rule, first_match, learn_rules
from halocline.llm.frames import TEXT, pack_columns, unpack_columns
from halocline.llm.workers import apply_elementwise

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
MAX_EXAMPLES = 50_000

# A document fails the base rules if it is too short or over 30% of its words are in repeated n-grams.
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_top_word",
    "n_doubled_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
]

# Ratio features available to the rules, as (numerator, denominator) count columns.
FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}
_RATIOS = {
    name: f"{numerator} / greatest({denominator}, 1)"
    for name, (numerator, denominator) in FEATURES.items()
}


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add the `COUNTS` columns, computed over the full ``text``. All are 0 for null or empty text.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, ``n_dup_lines`` duplicates
    of an earlier line, and ``n_repeat_words`` words in an 8-gram that occurs more than once.
    All rows are preserved, including duplicates, as are all columns that are not overwritten.
    Empty input produces empty output.
    """
    counts = apply_elementwise(
        "text", _count, ", ".join(f"{name} long" for name in COUNTS)
    )
    with_counts = pack_columns(documents, text=f"binary({TEXT})").select(
        "box", counts.alias("counts")
    )
    return unpack_columns(with_counts, **{name: f"counts.{name}" for name in COUNTS})


def fit_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules that detect ``quality`` 0, from at most ``max_examples`` documents that pass the base rules.

    Examples are sampled by a hash of ``doc_id``. Null labels and ids are ignored, and a document with
    several labels counts as good if any label is good. Returns no rules unless both classes are present.
    """
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(*aliased_columns(is_bad="max(quality) = 0"))
    )
    candidates = statistics.filter(f"NOT ({BASE_FAILED})").select(
        "doc_id", *aliased_columns(**_RATIOS)
    )
    examples = candidates.join(doc_labels, "doc_id").selectExpr(
        "xxhash64(doc_id) AS draw", "is_bad", *FEATURES
    )
    # Pre-filter on the hash; otherwise every task would return a full sample of its own for the global limit.
    sample_rate = min(1.0, (1.2 * max_examples + 20) / max(1, examples.count()))
    sample = (
        examples.filter(f"draw <= {int(sample_rate * 2**64) - 2**63 - 1}L")
        .orderBy("draw", *FEATURES)
        .limit(max_examples)
    )
    table = sample.toArrow()
    return learn_rules(
        {name: table[name].to_numpy() for name in FEATURES}, table["is_bad"].to_numpy()
    )


def apply_quality_rules(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add the ``base_failed`` and ``kept`` flags, and the first learned ``rule`` that rejects the document, if any.

    Null, empty or very short text fails the base rules. A value equal to a threshold counts as below it.
    """
    evaluated = pack_columns(statistics, base_failed=BASE_FAILED, **_RATIOS).selectExpr(
        "*", f"{first_match(rules)} AS rule"
    )
    return unpack_columns(
        evaluated,
        base_failed="base_failed",
        kept="NOT base_failed AND rule IS NULL",
        rule="rule",
    )


def _count(text: bytes) -> dict[str, int]:
    def count_occurrences(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text.decode())
        - count_occurrences(string.whitespace.encode()),
        "n_symbols": count_occurrences(SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_doubled_words": sum(map(eq, words, words[1:])),
        "n_capitals": count_occurrences(string.ascii_uppercase.encode()),
        "n_digits": count_occurrences(string.digits.encode()),
        "n_punctuation": count_occurrences(string.punctuation.encode()),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(WINDOW_WORDS))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    repeat_counts = np.fromiter(map(Counter(ngrams).__getitem__, ngrams), np.int64) - 1
    return np.count_nonzero(np.convolve(repeat_counts, np.ones(WINDOW_WORDS, np.int64)))

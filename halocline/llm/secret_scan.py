"""Detect and redact credentials using three known patterns and token randomness tests. Spark SQL only.

No text is shuffled. The first pass builds a score histogram of all long tokens, and the second applies the thresholds.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from halocline.functions.sql import literal, aliased_columns
from halocline.llm.frames import TEXT, let, prefix_sums
from halocline.llm.randomness import randomness_statistics, normal_cdf, text_score
from halocline.operators.columns import with_expressions

# Known secret formats as (regex, minimum secret length). The only capture group is the secret and must end the match.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = [*SECRET_PATTERNS, RANDOM_KIND]

# Shorter tokens cannot be distinguished from words.
MIN_TOKEN_CHARS = 20
CANDIDATE_PATTERN = (
    rf"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{{{MIN_TOKEN_CHARS},}}={{0,2}})"
)
# A key may follow a prefix or be embedded in a path, so the long parts of a candidate are also scored as tokens.
PART_SEPARATOR = "[/_-]"

FALSE_DISCOVERY_RATE = 0.01
REDACTION_MARKER = "[REDACTED]"

# Scores are clamped and rounded up to discrete steps, so the histogram of a whole corpus stays small.
STEPS_PER_UNIT, MAX_SCORE = 20, 10


def find_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add ``secrets``: the spans detected in ``text``, sorted by start and then by kind in `SECRET_KINDS` order.

    A span covers a full match, with its ``kind`` and zero-based ``start`` and exclusive ``end`` in code points.
    ``byte_start`` and ``byte_end`` are the UTF-8 offsets of the secret itself, excluding any name it is assigned
    to. Spans of the same kind never overlap, and a known-pattern match is not reported again as random. A
    candidate that is not random as a whole is split on ``_``, ``-`` and ``/``, and its parts are tested too.

    Null or empty text has no spans, and text of any length is scanned in full. All rows are preserved, including
    duplicates, as are all columns except an existing ``secrets``. Empty input produces empty output.
    """
    thresholds = random_thresholds(documents, false_discovery_rate)
    full_match_offsets = "array(struct(length(found[place]) AS start, length(secret) AS secret_start, 0 AS end))"
    span_exprs = [
        _match_spans(
            kind,
            pattern,
            f"if(length(secret) >= {min_length}, {full_match_offsets}, array())",
        )
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
    ]
    if thresholds:
        threshold_map = f"map({', '.join(f'{literal(stratum)}, {step}' for stratum, step in thresholds.items())})"
        is_random = f"grade.step <= try_element_at({threshold_map}, grade.stratum)"
        part_offsets = _matching_part_offsets(
            "secret",
            f"if(length(part) < {MIN_TOKEN_CHARS}, false, {let('grade', _score_token('part'), is_random)})",
        )
        span_exprs.append(
            _match_spans(
                RANDOM_KIND,
                CANDIDATE_PATTERN,
                f"if({let('grade', _score_token('secret'), is_random)}, {full_match_offsets}, {part_offsets})",
            )
        )
    kind_rank = (
        f"array_position(array({', '.join(map(literal, SECRET_KINDS))}), span.kind)"
    )
    sorted_spans = f"sort_array(transform(concat({', '.join(span_exprs)}), span -> struct(span.start, {kind_rank}, span))).span"
    # Any known-pattern span that covers a token is among the last few to start before it, so only those are checked.
    is_known = f"span.kind != '{RANDOM_KIND}'"
    is_covered = f"exists(sequence(1, {len(SECRET_PATTERNS)}), back -> (get(known, passed[place] - back).end >= span.end) IS TRUE)"
    running_known_counts = prefix_sums(f"transform(spans, span -> int({is_known}))")
    filtered_spans = let(
        "passed",
        running_known_counts,
        f"filter(spans, (span, place) -> {is_known} OR NOT {is_covered})",
    )
    deduplicated_spans = let(
        "spans",
        sorted_spans,
        let("known", f"filter(spans, span -> {is_known})", filtered_spans),
    )
    return with_expressions(documents, secrets=let("whole", TEXT, deduplicated_spans))


def random_thresholds(
    documents: DataFrame, false_discovery_rate: float
) -> Mapping[str, int]:
    """Return each stratum's highest score step that counts as random, using Benjamini-Hochberg over all documents.

    Tokens are stratified by encoding and approximate length. Thousands of long words therefore tighten
    the threshold for similar tokens without affecting the one for long base64 keys.
    There is at most one entry per encoding and power-of-two length bucket.
    """
    candidates = documents.selectExpr(
        f"explode(regexp_extract_all({TEXT}, {literal(CANDIDATE_PATTERN)}, 1)) AS run"
    )
    parts = f"filter(split(run, '{PART_SEPARATOR}'), part -> length(part) >= {MIN_TOKEN_CHARS} AND part != run)"
    tokens = candidates.selectExpr(f"explode(array_append({parts}, run)) AS token")
    histogram = (
        tokens.selectExpr(f"inline(array({_score_token('token')}))")
        .groupBy("stratum", "step")
        .count()
    )
    cumulative_share = "sum(count) OVER (PARTITION BY stratum ORDER BY step) / sum(count) OVER (PARTITION BY stratum)"
    p_value = normal_cdf(f"(step / {STEPS_PER_UNIT})")
    significant = with_expressions(histogram, share=cumulative_share).filter(
        f"{p_value} <= {literal(false_discovery_rate)} * share"
    )
    return dict(
        sorted(
            significant.groupBy("stratum")
            .agg(*aliased_columns(step="max(step)"))
            .collect()
        )
    )


def redact(scanned: DataFrame, marker: str = REDACTION_MARKER) -> DataFrame:
    """Replace the ``secrets`` in ``text`` with ``marker``, merging overlapping spans. Null text stays null."""
    # Slice by bytes, because slicing by code points would rescan the text from the start for each piece.
    starts = "concat(secrets.byte_start, array(length(bytes)))"
    ends = "concat(array(0), sort_array(secrets.byte_end))"
    # With starts and ends each sorted, the gap between an end and the next start lies outside every span.
    gaps = f"filter(zip_with({ends}, {starts}, (low, high) -> struct(low, high)), gap -> gap.low <= gap.high)"
    pieces = f"transform({gaps}, gap -> string(substring(bytes, gap.low + 1, gap.high - gap.low)))"
    redacted = let(
        "bytes", f"binary({TEXT})", f"array_join({pieces}, {literal(marker)})"
    )
    return with_expressions(scanned, text=f"if(size(secrets) > 0, {redacted}, text)")


def _score_token(token: str) -> str:
    """Return SQL for a struct of the token's ``stratum`` and its quantized score (``step``)."""
    score = (
        f"least(greatest({text_score('battery', token)}, -{MAX_SCORE}), {MAX_SCORE})"
    )
    stratum = f"concat(battery.encoding, ':', int(log2(length({token}) + 0.5D)))"
    score_struct = f"named_struct('stratum', {stratum}, 'step', int(ceil({score} * {STEPS_PER_UNIT})))"
    return let("battery", randomness_statistics(token), score_struct)


def _matching_part_offsets(candidate: str, condition: str) -> str:
    """Return SQL for the offsets, from the end of ``candidate``, of each ``part`` that satisfies ``condition``."""
    start = f"length({candidate}) + 1 - reached[number] + length(part)"
    offset_struct = f"struct({start} AS start, {start} AS secret_start, {start} - length(part) AS end)"
    matching_offsets = f"array_compact(transform(parts, (part, number) -> if({condition}, {offset_struct}, NULL)))"
    offsets_expr = let(
        "reached",
        prefix_sums("transform(parts, part -> length(part) + 1)"),
        matching_offsets,
    )
    return let(
        "parts",
        f"split({candidate}, '{PART_SEPARATOR}')",
        f"if(size(parts) = 1, array(), {offsets_expr})",
    )


def _match_spans(kind: str, pattern: str, offsets: str) -> str:
    """Return SQL for the spans within the matches of ``pattern`` in ``whole``. Matches must be ASCII.

    The ``offsets`` expression locates spans from the end of a match. It can reference the match as
    ``found[place]`` and its capture group as ``secret``. Spark does not expose match positions, so they
    are computed as prefix sums of the lengths of the matches and the gaps between them.
    """
    regex = literal(pattern)
    span = f"""named_struct('kind', '{kind}', 'start', ends[place] - cut.start, 'end', ends[place] - cut.end,
        'byte_start', byte_ends[place] - cut.secret_start, 'byte_end', byte_ends[place] - cut.end)"""
    spans_per_match = f"transform({offsets}, cut -> {span})"
    spans = f"flatten(transform(regexp_extract_all(whole, {regex}, 1), (secret, place) -> {spans_per_match}))"
    for name, length_function in (("ends", "length"), ("byte_ends", "octet_length")):
        spans = let(
            name,
            prefix_sums(f"transform(stretches, stretch -> {length_function}(stretch))"),
            spans,
        )
    spans_expr = let(
        "stretches",
        f"zip_with(split(whole, {regex}), found, (gap, hit) -> gap || hit)",
        spans,
    )
    return let(
        "found",
        f"regexp_extract_all(whole, {regex}, 0)",
        f"if(size(found) = 0, array(), {spans_expr})",
    )

"""Parse the free-text sensor and sampling metadata in source files."""

from halocline.functions.sql import literal
from halocline.functions.text import SPACE_CLASS, collapse_spaces

NOT_SPECIFIED = "not specified"

# Matches a KEY=number pair. An exponent is captured only if it is lowercase and has no plus sign.
COEFFICIENT_PATTERN = r"([A-Z0-9]+)\s*=\s*(-?\d+\.?\d*(?:e-?\d+)?)"
# Variant with full scientific notation support, so 1.5E-03 parses as 0.0015 rather than 1.5.
FULL_EXPONENT_PATTERN = r"([A-Z0-9]+)\s*=\s*(-?\d+\.?\d*(?:[eE][-+]?\d+)?)"
COEFFICIENT_PREFIX = "calib_"

# Phrases that must all appear in a standard calibration equation, followed by the category labels.
STANDARD_EQUATION_PHRASES = ("y=thermistor output", "pressure (psia)")
STANDARD_EQUATION = "Standard Pressure/Temperature Formula"
CUSTOM_EQUATION = "Custom or Unknown Formula"

# Marker that identifies a profile's primary sampling scheme.
PRIMARY_SAMPLING = "Primary sampling:"


def coefficients(text: str, full_exponents: bool = False) -> str:
    """Parse KEY=number pairs into a map from ``calib_<key>`` to the key's last value. Null gives an empty map."""
    pattern = FULL_EXPONENT_PATTERN if full_exponents else COEFFICIENT_PATTERN
    extract_prefix = f"regexp_extract_all(coalesce({text}, ''), {literal(pattern.replace(r'\s', SPACE_CLASS))}"
    return f"""aggregate(
        zip_with({extract_prefix}, 1), {extract_prefix}, 2),
            (label, digits) -> struct('{COEFFICIENT_PREFIX}' || lower(label) AS name, double(digits) AS number)),
        CAST(map() AS MAP<STRING, DOUBLE>),
        (found, pair) -> map_concat(
            map_filter(found, (earlier, _) -> earlier != pair.name), map(pair.name, pair.number)))"""


def equation_type(text: str) -> str:
    """Classify a calibration equation as standard, custom or not specified."""
    is_standard = " AND ".join(
        f"contains({text}, {literal(phrase)})" for phrase in STANDARD_EQUATION_PHRASES
    )
    return f"""CASE
        WHEN {text} IS NULL THEN {literal(NOT_SPECIFIED)}
        WHEN {is_standard} THEN {literal(STANDARD_EQUATION)}
        ELSE {literal(CUSTOM_EQUATION)} END"""


def sampling_summary(text: str) -> str:
    """Return the primary sampling scheme with its marker removed and whitespace collapsed."""
    marker = literal(PRIMARY_SAMPLING)
    summary = collapse_spaces(f"replace({text}, {marker}, '')")
    return f"if(contains({text}, {marker}), {summary}, {literal(NOT_SPECIFIED)})"

"""Clean raw text and repair text corrupted by legacy loads."""

from halocline.functions.sql import literal

# Unicode whitespace, plus the four ASCII separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_CLASS = f"[{WHITE_SPACE}]"

HEX_PREFIX = "\\x"
_WHOLE_HEX_PAIRS = r"\A(?:\s*+[0-9a-fA-F]{2})*+\s*+\z"

_REPLACEMENT = "\ufffd"
_ESCAPE = "\x01"


def strip(text: str) -> str:
    """Strip leading and trailing whitespace. Spark's ``trim`` only removes plain spaces."""
    return f"if({_has_ascii_nonspace_ends(text)}, {text}, {_trim(text, WHITE_SPACE)})"


def collapse_spaces(text: str) -> str:
    """Strip the text and collapse each run of whitespace to a single space."""
    return (
        f"regexp_replace({_trim(text, WHITE_SPACE)}, {literal(SPACE_CLASS + '+')}, ' ')"
    )


def has_bad_bytes(raw: str) -> str:
    """Check whether the input contains invalid UTF-8; false for null."""
    return f"(is_valid_utf8(CAST({raw} AS STRING)) IS FALSE)"


def decode_utf8(raw: str) -> str:
    """Decode bytes as UTF-8, dropping invalid bytes.

    Spark can only replace invalid bytes with U+FFFD, so any U+FFFD already in the text is escaped
    before the replacement characters are removed, and restored afterwards.
    """
    text = f"CAST({raw} AS STRING)"
    escaped = _replace(text, {_ESCAPE: _ESCAPE + "0", _REPLACEMENT: _ESCAPE + "1"})
    replacements = {
        _REPLACEMENT: "",
        _ESCAPE + "1": _REPLACEMENT,
        _ESCAPE + "0": _ESCAPE,
    }
    return f"coalesce(try_validate_utf8({text}), {_replace(f'make_valid_utf8({escaped})', replacements)})"


def clean_text(raw: str) -> str:
    """Decode bytes or text, then trim whitespace followed by NULs from both ends, once each. Nulls are preserved."""
    return _trim(_trim(decode_utf8(raw), WHITE_SPACE), "\0")


def repair_text(text: str) -> str:
    r"""Decode hex escapes such as ``\x41\x42`` or ``\x4142`` and apply `clean_text`. Malformed hex is only cleaned."""
    return f"{repair_text_array(f'array({text})')}[0]"


def repair_text_array(texts: str) -> str:
    """Apply `repair_text` to each array element, so one expression can handle all columns of a wide table."""
    hex_digits = _replace("stored", {HEX_PREFIX: ""})
    is_escaped = f"startswith(stored, {literal(HEX_PREFIX)}) AND {hex_digits} RLIKE {literal(_WHOLE_HEX_PAIRS)}"
    unescaped = f"unhex(regexp_replace({hex_digits}, {literal(r'\s')}, ''))"
    binary_values = (
        f"transform({texts}, stored -> if({is_escaped}, {unescaped}, binary(stored)))"
    )
    return f"transform({binary_values}, raw -> {clean_text('raw')})"


def fast_repair_text(text: str) -> str:
    """Apply a fast path for `repair_text` that only handles well-formed hex and plain spaces.

    The result is correct whenever it passes `is_clean`. Unsupported hex produces a NUL, which fails that check.
    """
    decoded = f"if(octet_length({text}) & 1 = 0, string(unhex({_replace(text, {HEX_PREFIX: ''})})), NULL)"
    return f"trim(if(startswith({text}, {literal(HEX_PREFIX)}), coalesce({decoded}, chr(0)), {text}))"


def is_clean(text: str) -> str:
    """Conservatively check that `clean_text` would leave the text unchanged."""
    return f"(({text} = '' OR is_valid_utf8({text}) AND {_has_ascii_nonspace_ends(text)}) IS NOT FALSE)"


def _has_ascii_nonspace_ends(text: str) -> str:
    """Check that the first and last characters have codes from 33 to 127. This is much cheaper than trimming."""
    return " AND ".join(
        f"abs(ascii({expr}) - 80) <= 47" for expr in (text, f"substring({text}, -1)")
    )


def _trim(text: str, characters: str) -> str:
    return f"btrim({text}, {literal(characters)})"


def _replace(text: str, replacements: dict[str, str]) -> str:
    for old, new in replacements.items():
        text = f"replace({text}, {literal(old)}, {literal(new)})"
    return text

"""Statistical randomness tests for a single token, as Spark SQL expressions.

The characters of a generated key are drawn uniformly and independently from its encoding's alphabet.
Those of words, identifiers and paths are not, and the difference is easier to detect in longer tokens.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from halocline.functions.sql import literal, literal_list
from halocline.llm.frames import let

# Alphabets used to encode keys. A token's encoding is the first one that contains all its characters.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "letters": ascii_uppercase + ascii_lowercase,
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
}

# The ten letters that make up about three quarters of prose in Latin script.
COMMON_LETTERS = "aehilnorst"
# Relative frequencies of common, medium-frequency and rare letters in prose.
LETTER_SHARES = {COMMON_LETTERS: 0.72, "bcdfgmpuwy": 0.24, "jkqvxz": 0.04}

# Minimum deviation of ordinary text from a uniform distribution, in chi-squared per character.
TEXT_DEPARTURE = 1.0


def randomness_statistics(token: str) -> str:
    """Return SQL for a struct of the token's ``encoding`` and four test statistics. URL-safe base64 counts as base64.

    ``classes`` is chi-squared over character classes, which suits short tokens, with ``freedom``
    degrees of freedom. ``symbols`` (chi-squared over individual characters), ``runs`` and ``serial`` are
    z-scores.
    """
    cases = " ".join(
        f"WHEN translate(plain, {literal(alphabet)}, '') = '' THEN {_encoding_struct(name, alphabet)}"
        for name, alphabet in ENCODINGS.items()
    )
    codes = "transform(split(plain, ''), symbol -> instr(scheme.alphabet, symbol) - 1)"
    statistics = f"""named_struct(
        'encoding', scheme.name, 'classes', {_class_uniformity()}, 'freedom', size(scheme.classes) - 1,
        'symbols', {_symbol_uniformity()}, 'runs', {_runs()}, 'serial', {_serial_correlation()})"""
    with_sizes = let(
        "n",
        "double(length(plain))",
        let("k", "length(scheme.alphabet)", let("codes", codes, statistics)),
    )
    return let(
        "plain",
        f"translate({token}, '-_=', '+/')",
        let("scheme", f"CASE {cases} END", with_sizes),
    )


def text_score(statistics: str, token: str) -> str:
    """Return SQL for the combined z-score under the null hypothesis that the token is ordinary text.

    A score far below 0 means the token is too random to be text. For text, the sum of the statistics is
    non-central chi-squared, with a non-centrality that grows with length, and its square root is approximately
    normal. A short token therefore cannot score low, however uniform it is. Words are much closer to uniform
    over letter-only alphabets, so those tokens must also skew towards rare letters to score low.
    """
    sum_of_squares = f"pow(greatest({statistics}.symbols, 0), 2) + pow({statistics}.runs, 2) + pow({statistics}.serial, 2)"
    expected = f"sqrt({TEXT_DEPARTURE}D * length({token}) + {statistics}.freedom + 2)"
    is_alphabetic = f"{statistics}.encoding IN ({literal_list(name for name in ENCODINGS if ENCODINGS[name].isalpha())})"
    return f"greatest(sqrt({statistics}.classes + {sum_of_squares}) - {expected}, if({is_alphabetic}, {_letter_likelihood_score(token)}, NULL))"


def normal_cdf(score: str) -> str:
    """Return SQL for the standard normal CDF at ``score``, accurate to 0.3% (Borjesson and Sundberg, 1979)."""
    density = f"exp(-pow({score}, 2) / 2) / sqrt(2 * pi())"
    tail = (
        f"{density} / (0.661D * abs({score}) + 0.339D * sqrt(pow({score}, 2) + 5.51D))"
    )
    return f"if({score} < 0, {tail}, 1 - {tail})"


def _letter_likelihood_score(token: str) -> str:
    """Return SQL for the log-likelihood ratio of the token's letters (prose vs. uniform), as a z-score under prose."""
    log_ratios = {
        letters: math.log(frequency * 26 / len(letters))
        for letters, frequency in LETTER_SHARES.items()
    }
    mean = sum(
        frequency * log_ratios[letters] for letters, frequency in LETTER_SHARES.items()
    )
    variance = sum(
        frequency * (log_ratios[letters] - mean) ** 2
        for letters, frequency in LETTER_SHARES.items()
    )
    terms = (
        f"{literal(log_ratios[letters] - mean)} * regexp_count({token}, '(?i)[{letters}]')"
        for letters in log_ratios
    )
    return f"({' + '.join(terms)}) / sqrt({literal(variance)} * length({token}))"


def _encoding_struct(name: str, alphabet: str) -> str:
    common_letters = COMMON_LETTERS if "a" in alphabet else COMMON_LETTERS.upper()
    classes: dict[tuple, str] = {}
    for symbol in alphabet:
        class_key = (symbol.islower(), symbol.isupper(), symbol in common_letters)
        classes[class_key] = classes.get(class_key, "") + symbol
    class_literals = ", ".join(map(literal, classes.values()))
    return f"named_struct('name', '{name}', 'alphabet', {literal(alphabet)}, 'classes', array({class_literals}))"


def _chi_squared(cells: str) -> str:
    observed = "(n - length(translate(plain, cell, '')))"
    expected = "(n * length(cell) / k)"
    return f"aggregate({cells}, 0D, (total, cell) -> total + pow({observed} - {expected}, 2) / {expected})"


def _class_uniformity() -> str:
    return _chi_squared("scheme.classes")


def _symbol_uniformity() -> str:
    """Return SQL for the per-character chi-squared z-score. Its mean and variance are exact even if most cells are empty."""
    return f"({_chi_squared("split(scheme.alphabet, '')")} - (k - 1)) / sqrt(2 * (k - 1) * (n - 1) / n)"


def _sum_adjacent_pairs(term: str) -> str:
    """Return SQL that sums ``term`` over each pair of adjacent codes, bound as ``one`` and ``next``."""
    terms = f"zip_with(slice(codes, 1, size(codes) - 1), slice(codes, 2, size(codes)), (one, next) -> {term})"
    return f"aggregate({terms}, 0D, (total, term) -> total + term)"


def _runs() -> str:
    """Return SQL for a runs test on the two halves of the alphabet. A random character starts a run with probability 1/2."""
    transitions = _sum_adjacent_pairs("if((2 * one < k) = (2 * next < k), 0, 1)")
    return f"(2 * {transitions} - (n - 1)) / sqrt(n - 1)"


def _serial_correlation() -> str:
    products = _sum_adjacent_pairs("(one - (k - 1) / 2) * (next - (k - 1) / 2)")
    return f"{products} / ((k * k - 1) / 12) / sqrt(n - 1)"

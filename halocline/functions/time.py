"""Convert ``juld`` (days since 1950-01-01 UTC) to timestamps and dates, independently of the session time zone."""

from halocline.functions.sql import literal_list

DAYS_FROM_1950_TO_1970 = 7305
MICROS_PER_DAY = 86_400_000_000

# A juld at or above this threshold is a fill value.
JULD_FILL_THRESHOLD = 99999

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def is_valid_juld(juld: str = "juld") -> str:
    return f"({juld} >= 0 AND {juld} < {JULD_FILL_THRESHOLD})"


def juld_to_timestamp(juld: str = "juld") -> str:
    """Convert ``juld`` to a timestamp, rounded to the nearest microsecond; null if missing or invalid."""
    return f"if({is_valid_juld(juld)}, timestamp_micros({_unix_day(juld)} * {MICROS_PER_DAY} + {_micros_of_day(juld)}), NULL)"


def juld_to_date(juld: str = "juld") -> str:
    """Return the UTC date of `juld_to_timestamp`; null if ``juld`` is missing or invalid."""
    unix_day = f"{_unix_day(juld)} + {_micros_of_day(juld)} DIV {MICROS_PER_DAY}"
    return f"if({is_valid_juld(juld)}, date_from_unix_date(int({unix_day})), NULL)"


def month_start(juld: str = "juld") -> str:
    return f"trunc({juld_to_date(juld)}, 'month')"


def format_month_year(date: str) -> str:
    """Format a date as an English month name and year, such as "March 2023"."""
    return f"concat(elt(month({date}), {literal_list(MONTH_NAMES)}), ' ', year({date}))"


def _unix_day(juld: str) -> str:
    return f"(floor({juld}) - {DAYS_FROM_1950_TO_1970})"


def _micros_of_day(juld: str) -> str:
    """Return microseconds since midnight. Only the fractional day is scaled, to avoid losing precision."""
    return f"floor(({juld} - floor({juld})) * {MICROS_PER_DAY} + 0.5D)"

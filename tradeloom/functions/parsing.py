"""Strict parsers for string cells. Input that does not exactly match the expected format becomes null.

Each parser takes and returns a SQL expression string, so DataFrames and published views can share it.
Spark's casts alone are too lenient: they accept `NaN`, `1d`, `0x1p3` and partial dates.
"""

from collections.abc import Callable

Parser = Callable[[str], str]

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Date and number formats used in the extracts and exports.
_INTEGER_PATTERN = " *[+-]?[0-9]+ *"
_NUMBER_PATTERN = " *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *"
_TRADE_DATE_PATTERN = "[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}"
_REGISTRY_TIME_PATTERN = _DATE_PATTERN + "T" + _TIME_PATTERN + "([.][0-9]{3})?Z"
_EXPORT_TIME_PATTERN = _DATE_PATTERN + " " + _TIME_PATTERN + "([.][0-9]{1,6})?"


def _when_matches(cell: str, pattern: str, value_sql: str) -> str:
    return rf"CASE WHEN {cell} RLIKE r'^{pattern}\z' THEN {value_sql} END"


def whole_number(cell: str) -> str:
    """Parse a 32-bit integer with an optional sign. Leading and trailing spaces are allowed."""
    return _when_matches(cell, _INTEGER_PATTERN, f"try_cast({cell} AS INT)")


def number(cell: str) -> str:
    """Parse a finite double with optional sign, decimal point and exponent. Leading and trailing spaces are allowed."""
    value_sql = f"try_cast({cell} AS DOUBLE)"
    return _when_matches(
        cell,
        _NUMBER_PATTERN,
        f"if(abs({value_sql}) < double('Infinity'), {value_sql}, NULL)",
    )


def trade_date(cell: str) -> str:
    """Parse `MM-DD-YY`. Years 70 to 99 map to 19xx, and 00 to 69 map to 20xx."""
    year = f"if(right({cell}, 2) >= '70', '19', '20') || right({cell}, 2)"
    return _when_matches(
        cell,
        _TRADE_DATE_PATTERN,
        f"try_cast({year} || '-' || substring_index({cell}, '-', 2) AS DATE)",
    )


def registry_time(cell: str) -> str:
    """Parse `yyyy-MM-ddTHH:mm:ss[.SSS]Z` as wall-clock time. The `Z` is dropped without time zone conversion."""
    return _when_matches(
        cell, _REGISTRY_TIME_PATTERN, f"try_cast(replace({cell}, 'Z') AS TIMESTAMP_NTZ)"
    )


def export_time(cell: str) -> str:
    """Parse `yyyy-MM-dd HH:mm:ss` with optional fractional seconds of up to six digits."""
    return _when_matches(
        cell, _EXPORT_TIME_PATTERN, f"try_cast({cell} AS TIMESTAMP_NTZ)"
    )

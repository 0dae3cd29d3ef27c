"""Normalization and numeric parsing of free-form text."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a run of characters other than ASCII letters and digits, unless it is a single space before a word. On a
# busy executor, Java matches the named character class many times faster than the equivalent explicit ranges.
_IRREGULAR_SEPARATOR_PATTERN = r"(?! \p{Alnum})\P{Alnum}+"
# Listing the characters individually lets Java compile them to a lookup table and scan the string in a tight loop.
_PLAIN_TEXT_PATTERN = rf"\A[{string.ascii_letters}{string.digits} ]*\z"
_WORD_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def clean_text(text: Column) -> Column:
    """Normalize text to single-spaced, lowercase ASCII alphanumeric words; null if the result is empty or ``na``."""
    is_clean = text.rlike(_PLAIN_TEXT_PATTERN) & ~text.contains("  ")
    normalized = F.lower(
        F.trim(
            F.when(is_clean, text).otherwise(
                F.regexp_replace(text, _IRREGULAR_SEPARATOR_PATTERN, " ")
            )
        )
    )
    return F.nullif(F.nullif(normalized, F.lit("")), F.lit("na"))


def whole_number(text: Column) -> Column:
    """Parse an optional minus sign and up to 18 digits as a bigint, ignoring surrounding spaces; null if invalid."""
    return F.when(text.rlike(r"\A *-?[0-9]{1,18} *\z"), text.try_cast("bigint"))


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and decimal point as a double; null if invalid."""
    return F.when(
        text.rlike(r"\A-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), text.try_cast("double")
    )


def snake_case(name: str) -> str:
    """Convert a column name to snake case, e.g. ``LedgerDate`` and ``Ledger Date`` both become ``ledger_date``."""
    return re.sub(r"[\W_]+", "_", _WORD_BOUNDARY.sub("_", name)).strip("_").lower()

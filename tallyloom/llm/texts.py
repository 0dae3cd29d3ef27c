"""Column expressions for null handling, lowercasing and word splitting, shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII whitespace characters that separate words; ``bytes.split`` uses the same set.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase the letters A to Z and leave all other characters unchanged."""
    # On pure ASCII text, ``lower`` is equivalent to ``translate`` and much faster.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Count the whitespace-separated words."""
    return F.regexp_count(text, F.lit(f"[^{WHITESPACE_CHARS}]+")).cast("long")


def first_words(text: Column, n_words: Column) -> Column:
    """Truncate the text to its first ``n_words`` words, preserving the original whitespace."""
    return F.array_join(
        F.slice(
            F.split(text, f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])"),
            1,
            n_words.cast("int"),
        ),
        "",
    )

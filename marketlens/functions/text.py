"""Case conversion, tokenization and mention extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAME_PATTERN = "[A-Za-z0-9_]+"


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules.

    Plain `lower` uses the JVM locale, so an executor with a Turkish locale would map "I" to a
    dotless i. The root collation gives the same result on every executor.
    """
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def upper_case(text: Column | str) -> Column:
    """Uppercase text using Unicode rules, regardless of the JVM locale."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def letter_tokens(text: Column | str, min_length: int = 1) -> Column:
    """Extract lowercased tokens of at least `min_length` letters. Null yields an empty array."""
    pattern = rf"\p{{L}}{{{min_length},}}"
    return F.transform(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0), lower_case
    )


def sentences(text: Column | str) -> Column:
    """Split text on line breaks and sentence boundaries, dropping parts with no letters."""
    parts = F.split(text, r"(?<=[.!?…])\s+|[\r\n]+")
    return F.filter(parts, lambda part: part.rlike(r"\p{L}"))


def mask_control_chars(text: Column | str) -> Column:
    """Replace each control, format, private-use or unassigned character with "?"."""
    return F.regexp_replace(text, r"\p{C}", "?")


def spaced_words(text: Column | str, min_length: int = 1) -> Column:
    """Split on spaces, strip outer punctuation and keep words of at least `min_length` characters.

    A single regex is about twice as fast as splitting, trimming and filtering separately.
    """
    boundary_char = r"[^ \p{P}]"
    tail_pattern = (
        f"[^ ]{{{min_length - 2},}}{boundary_char}"
        if min_length > 1
        else f"(?:[^ ]*{boundary_char})?"
    )
    return F.regexp_extract_all(text, F.lit(boundary_char + tail_pattern), 0)


def is_cashtag(text: Column) -> Column:
    """Check whether the entire string is a valid cashtag."""
    return text.rlike(rf"\A\${_NAME_PATTERN}\z")


def mentioned_cashtags(text: Column | str) -> Column:
    """Extract distinct, uppercased cashtags. "$ABCX" does not count as a mention of "$ABC"."""
    tags = F.regexp_extract_all(text, F.lit(rf"\${_NAME_PATTERN}"), 0)
    return F.array_distinct(F.transform(tags, upper_case))


def mentioned_accounts(text: Column | str) -> Column:
    """Extract lowercased account names from @mentions."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(f"@({_NAME_PATTERN})"), 1), lower_case
    )


def to_cashtag(symbol: Column | str) -> Column:
    """Prefix a symbol with "$" to form its cashtag."""
    return F.concat(F.lit("$"), symbol)

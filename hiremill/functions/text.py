"""Text cleaning: trimming, lenient cell parsing and normalised matching keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    transform,
    trim,
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"
_WORD_PATTERN = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}+#]*"

# Legal suffixes of company names; the last one is Cyrillic.
LEGAL_FORMS = ("llc", "gmbh", "bv", "ltd", "ооо")


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only Unicode whitespace."""
    return ~rlike(text, lit(_NON_WHITESPACE_PATTERN))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def try_parse_integer(text: Column | str) -> Column:
    """Parse an optionally signed integer of 1 to 18 digits, returning null for any other text."""
    integer_pattern = (
        rf"\A{_WHITESPACE_PATTERN}*+([+-]?[0-9]{{1,18}}){_WHITESPACE_PATTERN}*+\z"
    )
    return regexp_extract(text, integer_pattern, 1).try_cast("bigint")


def is_true_string(text: Column | str) -> Column:
    """Check whether the text equals TRUE, ignoring case. Null input returns false."""
    return coalesce(rlike(text, lit(r"(?i)\Atrue\z")), lit(False))


def split_comma_separated(text: Column | str) -> Column:
    """Split on commas into trimmed, non-empty items, in order. Null returns an empty array."""
    items = split(coalesce(text, lit("")), ",")
    return array_remove(transform(items, strip), "")


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase words, in order, keeping ``c++`` and ``c#`` intact."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)


def title_key(title: Column | str) -> Column:
    """Normalise a title by lowercasing it and trimming spaces."""
    return trim(lower(title))


def skill_key(name: Column | str) -> Column:
    """Normalise a skill name's case and word separators (spaces, hyphens and underscores)."""
    return trim(regexp_replace(lower(name), "[ _-]+", " "))


def company_key(name: Column | str) -> Column:
    """Normalise a company name's case and spacing, removing double quotes and any legal suffix."""
    normalised = trim(regexp_replace(replace(lower(name), lit('"')), " +", " "))
    return regexp_replace(normalised, rf" (?:{'|'.join(LEGAL_FORMS)})\z", "")

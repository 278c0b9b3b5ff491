"""String expressions: decoding, line and field splitting, tokenisation, validation and recoding."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    create_map,
    element_at,
    format_number,
    is_valid_utf8,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
)

# Word characters are Unicode letters, Unicode numbers and the underscore. Emails must match name@domain.tld.
WORD_CHARS = r"\p{L}\p{N}_"
EMAIL = rf"\A[{WORD_CHARS}.-]+@[{WORD_CHARS}.-]+\.[{WORD_CHARS}]+\z"

# Common function words that carry no topical information.
STOP_WORDS = (
    "an",
    "and",
    "for",
    "in",
    "is",
    "it",
    "of",
    "on",
    "that",
    "the",
    "to",
    "with",
)

# Line terminators for report files and for free text, respectively.
LINE_END = r"\r?\n"
ANY_LINE_BREAK = r"\r\n|[\n\x0B\f\r\x1C-\x1E\x85\u2028\u2029]"

# Matches a leading comma and one field, either double-quoted (with inner quotes doubled) or unquoted.
CSV_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'


def decode_utf8(data: Column) -> Column:
    """Decode UTF-8, dropping invalid bytes. Validly encoded U+FFFD characters are preserved."""
    text = data.cast("string")
    # make_valid_utf8 replaces invalid bytes with U+FFFD, so escape existing ones before stripping the replacements.
    escaped = _replace(_replace(text, "~", "~t"), "\ufffd", "~r")
    repaired = _replace(make_valid_utf8(escaped), "\ufffd", "")
    restored = _replace(_replace(repaired, "~r", "\ufffd"), "~t", "~")
    return when(is_valid_utf8(text), text).otherwise(restored)


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def split_lines(text: Column, line_break: str = LINE_END) -> Column:
    """Split text into lines without terminators. A trailing line break does not add an empty line."""

    def drop_trailing_empty(lines: Column) -> Column:
        return F.slice(
            lines, 1, array_size(lines) - (element_at(lines, -1) == "").cast("int")
        )

    # Wrap the split in a single-element array so it is evaluated once rather than once per reference.
    return transform(array(split(text, line_break)), drop_trailing_empty)[0]


def csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields, preserving quotes. See :func:`unquote`."""
    return regexp_extract_all(concat(lit(","), line), lit(CSV_FIELD), 1)


def unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unescaped = _replace(substr(field, lit(2), length(field) - 2), '""', '"')
    return when(
        ~field.isin("", '""'), when(field.like('"%"'), unescaped).otherwise(field)
    )


def words(text: Column, min_length: int = 1) -> Column:
    """Tokenise lower-cased text into runs of Unicode letters, numbers and underscores. Null gives an empty array."""
    pattern = lit(f"[{WORD_CHARS}]{{{min_length},}}")
    return regexp_extract_all(lower(coalesce(text, lit(""))), pattern, 0)


def terms(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Extract tokens of two or more characters, excluding stop words and preserving order and duplicates."""
    return F.filter(words(text, min_length=2), lambda word: ~word.isin(*stop_words))


def email_or_null(text: Column) -> Column:
    """Return the value if it fully matches the ``name@domain.tld`` format, otherwise null."""
    return when(text.rlike(EMAIL), text)


def normalise_category(text: Column, allowed: Collection[str], default: str) -> Column:
    """Return the lower-cased text if it is in ``allowed``, otherwise ``default``. Whitespace is not trimmed."""
    return coalesce(
        _look_up(lower(text), {value: value for value in allowed}), lit(default)
    )


def strip_footnotes(name: Column) -> Column:
    """Remove footnote digits from a name and truncate it at the first `` (``."""
    return substring_index(translate(name, "0123456789", ""), " (", 1)


def recode(value: Column, mapping: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``mapping``, leaving the rest unchanged."""
    return coalesce(_look_up(value, mapping), value) if mapping else value


def _look_up(key: Column, mapping: Mapping[str, str]) -> Column:
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a number to ``decimals`` decimal places with half-even rounding and no thousands separators."""
    return _replace(format_number(value, decimals), ",", "")

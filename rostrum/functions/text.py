"""Column expressions for text, numbers and dates.  All run JVM-side inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of Unicode white space (Java's (?U) makes \s the Unicode White_Space property).
UNICODE_WS_RUN = r"(?U)\s+"
# Leading or trailing Unicode white space.
UNICODE_EDGE_WS = r"(?U)^\s+|\s+$"
# A post date after white-space collapsing: three-letter English month, 1-2 digit day, 4-digit year.
POST_DATE_SHAPE = r"^[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}$"
POST_DATE_PATTERN = "MMM d, yyyy"
DISPLAY_DATE_PATTERN = "dd-MM-yyyy"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and newlines stay."""
    return F.trim(c)


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, UNICODE_EDGE_WS, "")


def collapse_whitespace(c: Column) -> Column:
    """Each run of Unicode white space becomes one space, then the ends are trimmed."""
    return F.trim(F.regexp_replace(c, UNICODE_WS_RUN, " "))


def normalize_text(c: Column) -> Column:
    """Collapse white space, trim and lower-case: the form used to compare motion texts."""
    return F.lower(collapse_whitespace(c))


def parse_post_date(c: Column) -> Column:
    """Parse a post date such as ``Mar 4, 2021`` or ``\\n Mar  04,\\n2021 ``.

    White space is collapsed first; anything that is not month-abbreviation, 1-2 digit day, comma,
    4-digit year, or is not a real calendar date, gives null.
    """
    s = collapse_whitespace(c)
    return F.when(s.rlike(POST_DATE_SHAPE), F.try_to_date(s, POST_DATE_PATTERN))


def format_display_date(c: Column) -> Column:
    """Render a date as ``dd-MM-yyyy``."""
    return F.date_format(c, DISPLAY_DATE_PATTERN)


def first_integer(c: Column) -> Column:
    """The first run of ASCII digits as a long, or null when there is none."""
    digits = F.regexp_extract(c, r"[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("long"))


def all_digits_integer(c: Column) -> Column:
    """Every ASCII digit of the text concatenated and read as a long; null without digits."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("long"))


def scaled_amount(c: Column, factor: int = 1_000_000) -> Column:
    """First digit run times ``factor`` (so ``3,5 Triệu`` is 3,000,000); null without digits."""
    return F.try_multiply(first_integer(c), F.lit(factor).cast("long"))


def capitalize_words(c: Column) -> Column:
    """Split at white space, upper-case each word's first character and lower-case the rest,
    join with single spaces.  Null and '' pass through unchanged."""
    return F.initcap(collapse_whitespace(c))


def remove_words(c: Column, words: list[str]) -> Column:
    """Delete every case-sensitive occurrence of each word, with no trimming."""
    out = c
    for w in words:
        out = F.replace(out, F.lit(w), F.lit(""))
    return out


def flatten_text(c: Column) -> Column:
    """Join an array of text lines with single spaces, skipping null elements; null gives ''."""
    return F.coalesce(F.array_join(c, " "), F.lit(""))


def parse_int_text(c: Column) -> Column:
    """A decimal integer with optional sign and edge white space, else null."""
    s = strip_whitespace(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def split_sentences(c: Column) -> Column:
    """Split at every full stop, strip each piece of edge white space and drop empty pieces.

    Null gives null; callers treat it like an empty list.
    """
    pieces = F.transform(F.split(c, r"\."), lambda p: F.regexp_replace(p, UNICODE_EDGE_WS, ""))
    return F.filter(pieces, lambda p: p != "")


def join_sentences(c: Column) -> Column:
    """Join sentence pieces with '. ' and no final stop."""
    return F.array_join(c, ". ")


def lower_contains(c: Column, keyword: str) -> Column:
    """Null-safe, case-insensitive substring test: both sides lower-cased, no other folding."""
    return F.coalesce(F.contains(F.lower(c), F.lower(F.lit(keyword))), F.lit(False))

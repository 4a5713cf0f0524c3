"""Text cleaning expressions. Whitespace always means Unicode whitespace, including the no-break space."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split_part,
    translate,
    trim,
)

# The code points with the Unicode property White_Space.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def unwrap(text: Column) -> Column:
    """Undo line wrapping in a table cell by stripping surrounding whitespace and removing CRLF pairs."""
    return replace(strip(text), lit("\r\n"))


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first regex match, or null if it is missing or empty."""
    return empty_to_null(regexp_extract(text, pattern, group))


def token_after(text: Column, delimiter: str) -> Column:
    """Extract the first token between the first and second delimiters: ``'1 USD = 3,7 PEN'`` gives ``'3,7'``."""
    return first_match(split_part(text, lit(delimiter), lit(2)), r"(?U)(\S+)")


def digits_after(text: Column, prefix: str) -> Column:
    """Extract the first run of digits directly after ``prefix``, as a string to preserve leading zeros."""
    return first_match(text, rf"\Q{prefix}\E([0-9]+)")


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def words(text: Column) -> Column:
    """Tokenize the text into runs of letters and digits."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)

"""Text rules for titles, genres and tags.

All of them are Java regular expressions evaluated inside the JVM, so they stay
in whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genre lists are joined by a literal pipe; this is its regular expression.
PIPE = r"\|"

# The catalog's marker for a movie without genres.
NO_GENRES = "(no genres listed)"

# White space in the Unicode sense, plus the four information separators
# U+001C..U+001F that Python's str.strip also removes.
_SPACE = r"[\s\x{1c}-\x{1f}]"

# A final "(dddd)" that ends the title, and the white space right before it.
YEAR_SUFFIX = r"(?U)" + _SPACE + r"*\(([0-9]{4})\)\z"

# Every Unicode white-space character (the set Python's str.isspace accepts),
# in code-point order: tab to carriage return, the information separators
# U+001C to U+001F, space, U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_genres(genres: Column | str) -> Column:
    """Split a pipe-joined genre list at every pipe.

    Empty tokens, the no-genres marker, case and spaces are kept; an empty
    string gives ``[""]`` and null stays null.
    """
    return F.split(_col(genres), PIPE, -1)


def valid_genres(genres: Column | str) -> Column:
    """Genre tokens without empty ones and without the no-genres marker."""
    return F.filter(split_genres(genres), lambda g: ~g.isin("", NO_GENRES))


def clean_title(title: Column | str) -> Column:
    """The title without a final ``(dddd)`` and the white space before it."""
    return F.regexp_replace(_col(title), YEAR_SUFFIX, "")


def extract_year(title: Column | str) -> Column:
    """The four digits of a final ``(dddd)`` as text, else null."""
    return F.nullif(F.regexp_extract(_col(title), YEAR_SUFFIX, 1), F.lit(""))


def normalize_tag(tag: Column | str) -> Column:
    """Lower case with all leading and trailing white space removed.

    A plain trim over the white-space set, no regular expression.
    """
    return F.trim(F.lower(_col(tag)), F.lit(WHITE_SPACE))

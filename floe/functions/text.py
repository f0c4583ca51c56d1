"""Tokenizers with the splitting rule of ``java.lang.String.split``.

That rule keeps leading and inner empty tokens, drops trailing empty ones, turns the
empty string into one empty token and an all-delimiter string into no token.  Spark's
``split`` keeps trailing empties, so trailing delimiters are stripped first; the strip
is anchored with ``\\z`` because ``$`` also matches before a final line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One space character.
SPACE = " "
# The six characters of the regex class \s without Unicode classes:
# space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(text, delimiter: str) -> Column:
    """Split ``text`` on a regex ``delimiter`` with the trailing-empty rule above.

    Null text gives null.  ``delimiter`` must match exactly one character or one
    fixed sequence; it is used as a regular expression.
    """
    t = _col(text)
    stripped = F.regexp_replace(t, f"(?:{delimiter})+\\z", "")
    return (F.when(t.isNull(), F.lit(None))
            .when(t == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, delimiter, -1)))


def split_space(text) -> Column:
    """Tokens of ``text`` split on the single space character."""
    return java_split(text, SPACE)


def split_whitespace(text) -> Column:
    """Tokens of ``text`` split on each single ASCII whitespace character."""
    return java_split(text, WHITESPACE)


def upper_full(text) -> Column:
    """Locale-independent full Unicode upper case (``ß`` becomes ``SS``)."""
    return F.upper(_col(text))

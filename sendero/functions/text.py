"""String helpers with Python's whitespace semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts (and str.strip() removes):
# ASCII tab to carriage return, the four information separators, space,
# NEL, no-break space and the Unicode space separators and line breaks.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def py_strip(s: Column) -> Column:
    """``s.strip()``: remove leading and trailing whitespace, newlines included."""
    return F.trim(s, F.lit(PY_WHITESPACE))


def is_blank(s: Column) -> Column:
    """Null, empty or whitespace only."""
    return s.isNull() | (py_strip(s) == "")


def is_empty(s: Column) -> Column:
    """Null or without any character."""
    return s.isNull() | (s == "")


def nonempty(s: Column) -> Column:
    """``s`` unless it is null or ''; Python's truthiness for strings."""
    return F.when(s != "", s)

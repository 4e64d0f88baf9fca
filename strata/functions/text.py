"""Text normalisation shared by the name, owner and domain functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# to hair space, line separator, paragraph separator, narrow no-break space,
# medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_SPACE_RUN = r"(?U)\s+"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim removes only spaces)."""
    return F.btrim(col, F.lit(UNICODE_WHITE_SPACE))


def name_key(col: Column) -> Column:
    """Trimmed, lower-cased key: case and padding do not matter."""
    return F.lower(strip_ws(col))


def spaced_key(col: Column) -> Column:
    """Like :func:`name_key`, with inner white-space runs collapsed to one space."""
    return F.lower(strip_ws(F.regexp_replace(col, _SPACE_RUN, " ")))


def blank_to_null(col: Column) -> Column:
    return F.when(col != "", col)

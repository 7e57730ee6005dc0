"""Text helpers: whitespace stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, LF, VT, FF, CR, space, NEL, no-break
# space, Ogham space mark, U+2000..U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text and case unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))

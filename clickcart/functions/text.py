"""Text cleaning for marketing tags, URLs and product names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of cleaned text: the space, the no-break
# space, the Ogham space mark, the en quad to hair space block (U+2000..U+200A),
# the narrow no-break space, the medium mathematical space and the ideographic
# space.  Tabs and newlines are kept on purpose.
BLANK_CHARS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Spark lower-cases with full, context-sensitive case mapping; these two
# letters are the ones where that differs from the simple one-to-one mapping
# (capital I with dot above, capital sigma).  Mapping them first makes the
# result the simple per-character lower case.
_FULL_MAPPING_FROM = "\u0130\u03a3"
_SIMPLE_MAPPING_TO = "i\u03c3"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: Column | str) -> Column:
    """Strip the blank characters above from both ends; keep case."""
    return F.btrim(_col(c), F.lit(BLANK_CHARS))


def clean_tag(c: Column | str) -> Column:
    """Trim blanks, then lower-case each character by its simple mapping.

    NULL stays NULL and a value of blanks only becomes ''.  Cleaning twice
    equals cleaning once.
    """
    return F.lower(F.translate(trim_blanks(c), _FULL_MAPPING_FROM, _SIMPLE_MAPPING_TO))

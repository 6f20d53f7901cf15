"""Skill-name expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


# Unicode white space trimmed from skill names: ASCII controls, next line, no-break
# space, ogham space, the spaces U+2000 to U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    " \t\n\r\f\v\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def canonical_skill(raw: Column) -> Column:
    """Canonical spelling of a skill: surrounding white space removed, lower case.

    Returns NULL for NULL elements and for elements that are empty after trimming.
    Trimming removes every Unicode white-space character, not only ASCII spaces,
    with a character-set trim rather than a regular expression.
    """
    trimmed = F.btrim(raw, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.lower(trimmed))

"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_SPACE = "".join(chr(c) for c in [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000])

# Closure label texts read as true (compared after trimming and lower-casing).
TRUE_LABELS = ("true", "1", "yes")
# Every closure label text that is understood at all.
KNOWN_LABELS = ("true", "false", "1", "0", "yes", "no")


def ustrip(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (nulls stay null).

    A character-set trim: no regular expression per value.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(UNICODE_SPACE))


def clean_text(col: Column | str, lower: bool = False) -> Column:
    out = ustrip(col)
    return F.lower(out) if lower else out


def closure_flag(col: Column | str) -> Column:
    """Closure label text to boolean: only true / 1 / yes (any case) are true."""
    return F.coalesce(F.lower(ustrip(col)).isin(*TRUE_LABELS), F.lit(False))


def closure_label_known(col: Column | str) -> Column:
    """True when the label text is one of the understood spellings."""
    return F.coalesce(F.lower(ustrip(col)).isin(*KNOWN_LABELS), F.lit(False))

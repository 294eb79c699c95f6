"""Text cleaning expressions, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space characters Python's str.strip removes (no-break space included).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# A control character that never occurs in landed text, used as a temporary marker.
_MARK = "\u0001"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space (like Python's str.strip)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def title_case(c) -> Column:
    """Strip, then give every run of letters an upper first letter and lower rest.

    Unlike ``initcap`` this capitalises after any non-letter, so
    ``o'neil-rao NCC`` becomes ``O'Neil-Rao Ncc``. Null stays null.
    """
    # initcap starts a word only after a plain space, so a marker and a space
    # are put after every other non-letter that precedes a letter, the text is
    # title-cased, and the markers removed.
    spaced = F.regexp_replace(strip(c), r"([^\p{L} ])(?=\p{L})", "$1" + _MARK + " ")
    return F.replace(F.initcap(spaced), F.lit(_MARK + " "), F.lit(""))


def builder_key(c) -> Column:
    """Join key of a builder: space-trimmed, lower-cased name."""
    return F.lower(F.trim(_col(c)))


# Status rules, tested in order on the lower-cased text; the first matching
# substring decides. Anything else keeps its lower-cased text.
STATUS_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("complet",), "completed"),
    (("ongoing", "progress", "active", "under"), "ongoing"),
    (("lapse", "cancel", "revoke"), "lapsed"),
    (("new", "launch", "register"), "new_launch"),
)


def normalize_status(c, rules=STATUS_RULES) -> Column:
    low = F.lower(_col(c))
    out = None
    for needles, target in rules:
        cond = None
        for n in needles:
            m = F.instr(low, n) > 0
            cond = m if cond is None else (cond | m)
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return out.otherwise(low) if out is not None else low

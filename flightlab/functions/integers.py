"""Lenient text-to-integer conversion, as a native Spark expression.

Extract fields are text.  A value is an integer when, after surrounding blanks,
it is an optional sign, then digits, optionally a '.' and more digits; the
fraction is dropped toward zero and an empty integer part reads as 0.  Anything
else (NA, empty, exponents, hex, underscores, letters) and values outside the
32-bit range become null.  This is the legacy non-ANSI cast behaviour, written
so that it does not depend on the session's ANSI setting and runs without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole text: surrounding blanks, optional sign, digits, optional '.' and
# fraction digits.  The lookahead demands a digit or a '.' so '' and '-' fail.
INTEGER_TEXT = r"^ *[+-]?(?=[0-9.])[0-9]*(?:\.[0-9]*)? *$"
# Rewrites a matching text to its canonical integer text: sign, then a zero
# (so an empty integer part reads as 0), then the integer digits.  In Java's
# replacement syntax "$10" with two groups is group 1 followed by a literal 0.
INTEGER_PARTS = r"^ *([+-]?)([0-9]*)(?:\.[0-9]*)? *$"
CANONICAL = "$10$2"


def parse_int(col: Column | str) -> Column:
    """Integer value of a text column by the lenient rule, null when not an integer.

    For a text without a '.' that starts and ends with a visible ASCII character the rule is
    that of ``try_cast``, which also returns null for values outside the 32-bit range.  Only
    other texts need the patterns, which take many times as long.  The test itself compares
    texts, since every field of every line goes through it.

    The patterns are applied by ``transform``, for which Spark compiles a projection in small
    methods.  As one method, a dozen parsed columns are too much code for the JVM to optimize,
    and every row is interpreted.
    """
    text = F.col(col) if isinstance(col, str) else col
    visible = [end.between("!", "~") for end in (text, F.substring(text, -1, 1))]
    by_pattern = F.transform(F.array(text), _by_pattern)[0]
    return F.when(visible[0] & visible[1] & ~text.contains("."), text.try_cast("int")).otherwise(by_pattern)


def _by_pattern(text: Column) -> Column:
    """One pattern test, one rewrite to canonical digits, one ``try_cast``."""
    return F.when(text.rlike(INTEGER_TEXT), F.regexp_replace(text, INTEGER_PARTS, CANONICAL).try_cast("int"))


def is_bad_integer(col: Column | str) -> Column:
    """True for a non-null text value that the lenient rule turns into null.

    One such test is little code, so the patterns stand in it directly and it can be counted in generated code.
    """
    text = F.col(col) if isinstance(col, str) else col
    return text.isNotNull() & _by_pattern(text).isNull()

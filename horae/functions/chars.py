"""Character classes for label checks, shared by Spark (Java regex) and SQL (RE2).

Both regex engines accept ``\\x{HHHH}`` escapes inside a bracket expression, so
one class string works in ``Column.rlike`` and in DuckDB's ``regexp_matches``.
"""

from __future__ import annotations

from functools import lru_cache

# Unicode White_Space code points, plus the four information separators
# U+001C..U+001F that Python's str.isspace also treats as space.
WHITE_SPACE_CODE_POINTS = (
    0x0009, 0x000A, 0x000B, 0x000C, 0x000D,
    0x001C, 0x001D, 0x001E, 0x001F,
    0x0020, 0x0085, 0x00A0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005,
    0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)


def _ranges(code_points):
    """Collapse sorted code points into inclusive (first, last) runs."""
    runs = []
    for cp in sorted(code_points):
        if runs and cp == runs[-1][1] + 1:
            runs[-1][1] = cp
        else:
            runs.append([cp, cp])
    return runs


def _bracket(code_points, negate=False):
    parts = []
    for first, last in _ranges(code_points):
        if first == last:
            parts.append(f"\\x{{{first:X}}}")
        else:
            parts.append(f"\\x{{{first:X}}}-\\x{{{last:X}}}")
    return "[" + ("^" if negate else "") + "".join(parts) + "]"


@lru_cache(maxsize=None)
def digit_code_points():
    """Characters of Unicode Numeric_Type Decimal or Digit.

    Derived from the rule ``str.isdigit`` over every code point rather than
    listed: it covers ASCII, Arabic-Indic, Devanagari, superscript, fullwidth
    and mathematical digits, but not fractions such as U+00BD.
    """
    return tuple(cp for cp in range(0x110000) if chr(cp).isdigit())


@lru_cache(maxsize=None)
def digit_class() -> str:
    """Regex bracket expression matching one Unicode digit."""
    return _bracket(digit_code_points())


ASCII_DIGIT_CLASS = "[0-9]"


@lru_cache(maxsize=None)
def non_space_class() -> str:
    """Regex bracket expression matching one character that is not white space."""
    return _bracket(WHITE_SPACE_CODE_POINTS, negate=True)


@lru_cache(maxsize=None)
def space_class() -> str:
    """Regex bracket expression matching one white-space character."""
    return _bracket(WHITE_SPACE_CODE_POINTS)

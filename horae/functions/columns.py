"""Scalar column expressions over readings.

Every function returns a native ``Column`` so it stays inside whole-stage
code generation; none needs a Python UDF. Time helpers work on
``timestamp_ntz`` with interval arithmetic only, so the session time zone and
daylight-saving rules never shift a reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from horae.functions.chars import ASCII_DIGIT_CLASS, digit_class, non_space_class

ColumnOrName = Column | str

NON_ASCII_CLASS = "[^\\x{0}-\\x{7F}]"

# Tokens that the CSV export uses for a missing value; a field equal to one
# of them, after unquoting, reads as NULL.
MISSING_TOKENS = (
    "", "NA", "nan", "NaN", "-nan", "-NaN", "NULL", "null", "N/A", "n/a",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "None",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# year-month-day hour:minute:second:fraction, a colon before the fraction.
COLON_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) "
    r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,9})$"
)

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; other doubles pass through."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_blank(c: ColumnOrName) -> Column:
    """True when the label is NULL or holds only white space (or nothing)."""
    c = _col(c)
    return F.coalesce(~c.rlike(non_space_class()), F.lit(True))


def has_digit(c: ColumnOrName) -> Column:
    """True when the text holds a Unicode digit (Numeric_Type Decimal or Digit).

    Most labels settle on the cheap tests: an ASCII digit answers true and
    pure-ASCII text answers false; only the rest is matched against the full
    class of about 800 characters, which is several times slower.
    """
    c = _col(c)
    return (
        F.when(c.rlike(ASCII_DIGIT_CLASS), F.lit(True))
        .when(~c.rlike(NON_ASCII_CLASS), F.lit(False))
        .otherwise(c.rlike(digit_class()))
    )


def has_ascii_digit(c: ColumnOrName) -> Column:
    """True when the text holds one of 0-9."""
    return _col(c).rlike(ASCII_DIGIT_CLASS)


def blank_unless_digit(c: ColumnOrName, ascii_only: bool = False) -> Column:
    """Keep a label that holds a digit; anything else (NULL included) becomes ''."""
    test = has_ascii_digit(c) if ascii_only else has_digit(c)
    return F.when(test, _col(c)).otherwise(F.lit(""))


def hour_of_day(c: ColumnOrName) -> Column:
    return F.hour(_col(c))


def minute_of_hour(c: ColumnOrName) -> Column:
    return F.minute(_col(c))


def floor_hour(c: ColumnOrName) -> Column:
    """Start of the hour holding the time; zone-free for ``timestamp_ntz``."""
    c = _col(c)
    return c - F.make_dt_interval(
        F.lit(0), F.lit(0), F.minute(c), F.date_part(F.lit("SECOND"), c)
    )


def epoch_micros(c: ColumnOrName) -> Column:
    """Microseconds since the start of 1970; zone-free for ``timestamp_ntz``."""
    c = _col(c)
    minutes = F.unix_date(F.to_date(c)).cast("bigint") * 1440 + F.hour(c) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def next_hour(c: ColumnOrName) -> Column:
    """The time plus exactly one hour."""
    return _col(c) + F.make_dt_interval(F.lit(0), F.lit(1))


def round_hour(c: ColumnOrName) -> Column:
    """Nearest whole hour, half past going up: floor of (time + 30 minutes)."""
    return floor_hour(_col(c) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(30)))


def parse_colon_timestamp(c: ColumnOrName) -> Column:
    """Parse ``yyyy-M-d H:m:s:fraction`` text into ``timestamp_ntz``.

    The fraction has 1 to 9 digits read as decimal seconds and truncated to
    microseconds. Any other shape, an impossible date or second 60 gives NULL.
    """
    s = _col(c)
    # Once the shape is checked, only the colon before the fraction keeps the text from being a timestamp's.
    fraction = F.substring(F.substring_index(s, ":", -1), 1, 6)
    stamp = F.concat(F.substring_index(s, ":", 3), F.lit("."), fraction).try_cast("timestamp_ntz")
    return F.when(s.rlike(COLON_TIME_PATTERN), stamp)


def format_colon_timestamp(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH:mm:ss:SSS``; sub-millisecond digits are cut, not rounded."""
    # As text, a zone-free time stays clear of the session's zone.
    text = _col(c).cast("timestamp_ntz").cast("string")
    fraction = F.when(F.contains(text, F.lit(".")), F.substring_index(text, ".", -1)).otherwise(F.lit(""))
    return F.concat(F.substring_index(text, ".", 1), F.lit(":"), F.rpad(F.substring(fraction, 1, 3), 3, "0"))


def parse_number(c: ColumnOrName) -> Column:
    """Decimal or exponent text to double; anything else is NULL."""
    s = _col(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def missing_to_null(c: ColumnOrName) -> Column:
    """A field equal to a missing-value token becomes NULL."""
    s = _col(c)
    return F.when(~s.isin(*MISSING_TOKENS), s)


def fill_missing(*cols: ColumnOrName) -> Column:
    """The first value that is neither NULL nor NaN."""
    return F.coalesce(*[nan_to_null(c) for c in cols])


def clamp(c: ColumnOrName, lo: float, hi: float) -> Column:
    """Limit a measure to [lo, hi]; NULL and NaN give NULL."""
    x = nan_to_null(c)
    return F.when(x < F.lit(lo), F.lit(float(lo))).when(x > F.lit(hi), F.lit(float(hi))).otherwise(x)

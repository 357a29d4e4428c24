"""Column expressions shared by the jobs (all JVM-side, codegen friendly)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from pmqc.catalog import MISSING_SENTINEL


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Text without white space of any kind at both ends."""
    return F.btrim(col(c), F.lit(" \t\n\r\x0b\x0c\u00a0\u3000"))


def station_code(c="stationcode") -> Column:
    """Station code text to a number: surrounding white space removed, digits only,
    anything else NULL (never an error).

    The integer cast alone accepts a sign or a zero fraction ("+7", "7.0"),
    so the text must also start with a digit and hold no point; this is
    cheaper per row than a regular expression."""
    trimmed = strip(c)
    value = trimmed.try_cast("bigint")
    first = F.substring(trimmed, 1, 1)
    digits_only = (first >= F.lit("0")) & (first <= F.lit("9")) & (F.instr(trimmed, ".") == 0)
    return F.when(value.isNotNull() & digits_only, value)


def on_the_hour(c="lst") -> Column:
    """True when a wall-clock timestamp has zero minutes, seconds and fraction.

    Reads the fields of the wall-clock value, so no time zone is involved
    (``extract(SECOND ...)`` keeps the fraction of the second)."""
    t = col(c)
    return (F.minute(t) == 0) & (F.extract(F.lit("SECOND"), t) == 0)


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal (TIMESTAMP_NTZ) from a datetime or
    text, independent of any time zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def positive(c) -> Column:
    """The value when it is > 0, else NULL (a non-positive maximum is invalid)."""
    c = col(c)
    return F.when(c > 0, c)


def ratio(a, b) -> Column:
    """a / b; NULL for a NULL input or a zero divisor instead of an error."""
    return F.try_divide(col(a), col(b))


def round_half_even(c, digits: int = 3) -> Column:
    """Round to ``digits`` decimals, ties to even, on the scaled value.

    ``rint(x * 10^d) / 10^d`` matches rounding of a binary float the way
    NumPy does it (``bround`` works on the exact decimal and can differ).
    """
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def decode_missing(c) -> Column:
    """The files' missing-value sentinel (-999.0 or -999) to NULL."""
    c = col(c)
    return F.when(c != F.lit(MISSING_SENTINEL), c)


def encode_missing(c) -> Column:
    """NULL to the files' missing-value sentinel -999.0."""
    return F.coalesce(col(c), F.lit(MISSING_SENTINEL))


def null_sum(cols) -> Column:
    """Sum that counts NULL as 0 (an all-NULL row sums to 0)."""
    return reduce(lambda a, b: a + b, [F.coalesce(col(c), F.lit(0.0)) for c in cols])


def count_present(cols) -> Column:
    """Number of non-NULL values among ``cols``."""
    return reduce(lambda a, b: a + b, [col(c).isNotNull().cast("int") for c in cols])


def any_true(flags) -> Column:
    """OR of nullable flags, with NULL treated as not fired."""
    return reduce(lambda a, b: a | b, [F.coalesce(col(f), F.lit(False)) for f in flags])


def count_true(flags) -> Column:
    """Number of flags that are true (NULL does not count)."""
    return reduce(lambda a, b: a + b, [F.coalesce(col(f), F.lit(False)).cast("int") for f in flags])


def outside(c, lo, hi) -> Column:
    """True when outside the closed band [lo, hi]; NULL when the value is NULL."""
    c = col(c)
    return (c < F.lit(lo)) | (c > F.lit(hi))


def parse_series_hour(c) -> Column:
    """Parse the station-series time text ``YYYY-MM-DD:HH``; NULL if it is no real hour."""
    c = col(c)
    text = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 2), F.lit(":00:00"))
    return F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}:[0-9]{2}$"), text.try_cast("timestamp_ntz"))


def format_series_hour(c) -> Column:
    return F.date_format(col(c), "yyyy-MM-dd:HH")


def parse_file_hour(c) -> Column:
    """Parse a ``YYYYMMDDHH`` hour stamp (as used in snapshot file names); NULL if it is no real hour."""
    c = col(c)
    text = F.format_string("%s-%s-%s:%s", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2), F.substring(c, 9, 2))
    return F.when(F.length(c) == 10, parse_series_hour(text))


def format_file_hour(c) -> Column:
    return F.date_format(col(c), "yyyyMMddHH")

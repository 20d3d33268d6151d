"""Column expressions shared by the operators.

Everything here returns a ``Column`` so that callers can put many of them in
one ``select`` or ``agg`` and keep the work inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text the sensor-file reader treats as a missing value, matched exactly
# (case-sensitive, untrimmed): the empty string, the project's own "na",
# and the usual spreadsheet and dataframe null spellings.
READER_MISSING_TOKENS = (
    "", "na", "NA", "nan", "NaN", "-nan", "-NaN", "NULL", "null", "None",
    "N/A", "n/a", "<NA>", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN",
    "1.#IND", "1.#QNAN",
)

# Text the profiler alone treats as missing, matched exactly.
PROFILER_MISSING_TOKENS = ("", "na", "NA")

# A decimal number with optional sign, fraction and exponent, after trimming.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same before trimming.
SPACED_NUMBER_PATTERN = rf"^\s*{NUMBER_PATTERN[1:-1]}\s*$"

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text with leading and trailing white space removed."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def parses_as_number(c: str | Column) -> Column:
    """True when the text, trimmed, is a decimal number; null for null input."""
    return trimmed(c).rlike(NUMBER_PATTERN)


def parse_number(c: str | Column) -> Column:
    """The double a number-like text denotes, or null when it does not parse."""
    # One match instead of trimming first: the cast ignores white space at the ends.
    return F.when(col(c).rlike(SPACED_NUMBER_PATTERN), col(c).try_cast("double"))


def as_number(df, name: str) -> Column:
    """A column of ``df`` as a double: text parsed as a number where it parses, numbers cast."""
    if isinstance(df.schema[name].dataType, T.StringType):
        return parse_number(name)
    return F.col(name).cast("double")


def null_tokens(c: str | Column, tokens=READER_MISSING_TOKENS) -> Column:
    """Null when the text equals one of ``tokens``; other text unchanged."""
    c = col(c)
    return F.when(~c.isin(*tokens), c)


def null_nan(c: str | Column) -> Column:
    """Null in place of NaN; other values unchanged."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_missing_text(c: str | Column, tokens=READER_MISSING_TOKENS) -> Column:
    c = col(c)
    return c.isNull() | c.isin(*tokens)


def is_missing_number(c: str | Column) -> Column:
    c = col(c)
    return c.isNull() | F.isnan(c)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(ts: str | Column) -> Column:
    return F.year(utc_date(ts))


def utc_instant(year: int, month: int = 1, day: int = 1) -> Column:
    """A timestamp literal for midnight UTC of the given day."""
    moment = _dt.datetime(year, month, day, tzinfo=_dt.timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))


def safe_ratio(num: Column, den: Column, zero_as: float | None = 0.0) -> Column:
    """num / den, with ``zero_as`` when the denominator is 0 or null."""
    r = F.try_divide(num.cast("double"), den.cast("double"))
    return r if zero_as is None else F.coalesce(r, F.lit(float(zero_as)))

"""Column expressions for the raw text the feeds deliver.

All of them are built-in Spark expressions, so they run inside whole-stage codegen
and never fail on malformed input: anything that does not parse becomes null.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Time text accepted by the line feeds: date, one space, time, optional 1-6 digit fraction.
FEED_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Time text accepted in CSV event files: as above, but a 'T' may separate date and time.
ISO_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

DAY_MICROS = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_time(text, allow_t: bool = False) -> Column:
    """Parse strict time text as a UTC instant; null when the text or the calendar date is invalid.

    The text must match the whole pattern; a valid shape with an impossible date or time
    (February 30, hour 25) also gives null. The 'Z' suffix pins the zone to UTC whatever
    the session time zone is.
    """
    text = _col(text)
    pattern = ISO_TIME_PATTERN if allow_t else FEED_TIME_PATTERN
    normal = F.translate(text, "T", " ") if allow_t else text
    return F.when(text.rlike(pattern), F.try_to_timestamp(F.concat(normal, F.lit("Z"))))


def utc_day(timestamp) -> Column:
    """The UTC calendar day of a time, whatever the session's time zone is."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(_col(timestamp)) / F.lit(DAY_MICROS)).cast("int"))


def feed_time(timestamp) -> Column:
    """A time as the text that :func:`utc_time` reads, in UTC and to the microsecond."""
    micros = F.pmod(F.unix_micros(_col(timestamp)), F.lit(DAY_MICROS))
    seconds = F.floor(micros / 1_000_000)
    parts = (F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60, micros % 1_000_000)
    return F.format_string("%s %02d:%02d:%02d.%06d", utc_day(timestamp).cast("string"), *parts)


def before_first_comma(value) -> Column:
    """Text before the first comma, or the whole value when there is none."""
    return F.substring_index(_col(value), ",", 1)


def after_first_comma(value) -> Column:
    """Text after the first comma; null when the value holds no comma."""
    value = _col(value)
    pos = F.instr(value, ",")
    return F.when(pos > 0, value.substr(pos + 1, F.length(value)))


def strip_trailing_cr(text) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(_col(text), "\r\\z", "")


def unquote(field) -> Column:
    """Remove one pair of double quotes that wraps the whole field."""
    field = _col(field)
    wrapped = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(wrapped, field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)


def micros_between(later, earlier) -> Column:
    """Difference of two timestamps in seconds, computed from whole microseconds."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def _nfc_fold(values: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return None
        text = " ".join(unicodedata.normalize("NFC", v).split()).lower()
        return text or None

    return values.map(one)


normalize_name = F.pandas_udf(_nfc_fold, T.StringType())
normalize_name.__doc__ = """Unicode NFC, trim, collapse white-space runs to one space, lower-case; empty gives null.

Spark has no Unicode normalisation built-in, so this small helper runs on Arrow batches.
"""


# Characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
ZERO_WIDTH_SPACE = "\u200b"


def _code_form(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v).replace(ZERO_WIDTH_SPACE, "").strip(WHITE_SPACE))


_compatible = F.pandas_udf(_code_form, T.StringType())


def normalize_code(text) -> Column:
    """One spelling per short code: compatibility characters replaced, zero-width spaces and outer white space removed, a-z as A-Z."""
    return F.translate(_compatible(_col(text)), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

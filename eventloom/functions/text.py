"""Column functions that read untrusted export text: billing times, money and object ids.

All of them are built-in expressions, so they stay inside whole-stage codegen and
return null instead of failing on text they cannot read (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, in calendar order; matched case-insensitively.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

# Any run of Unicode white space (covers U+00A0 and U+202F, which exports put before AM/PM).
_WS = r"[\p{IsWhite_Space}]+"

# 'Month d, yyyy, h:mm AM': month name, day, year, hour, minute, AM/PM.
BILLING_TIME_PATTERN = (
    r"^(?i)([a-z]+)" + _WS + r"([0-9]{1,2})," + _WS + r"([0-9]{4})," + _WS
    + r"([0-9]{1,2}):([0-9]{1,2})" + _WS + r"(am|pm)\z"
)

# Plain decimal text: optional sign, digits, optional point followed by up to 9 digits.
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,9})?\z"


def billing_time_to_timestamp(text: Column) -> Column:
    """Read 'Month d, yyyy, h:mm AM' billing time text as a UTC timestamp, else null.

    The month is a full English name in any case; day, hour (1-12) and minute
    (0-59) have one or two digits; white space runs stand where the pattern has a
    space and nowhere else. Impossible dates and hours above 12 give null.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, BILLING_TIME_PATTERN, i)

    matched = text.rlike(BILLING_TIME_PATTERN)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.lower(part(1)))
    day = part(2).try_cast("int")
    year = part(3).try_cast("int")
    hour12 = part(4).try_cast("int")
    minute = part(5).try_cast("int")
    hour24 = (hour12 % 12) + F.when(F.lower(part(6)) == "pm", 12).otherwise(0)
    ts = F.try_make_timestamp(year, month.cast("int"), day, hour24, minute, F.lit(0), F.lit("UTC"))
    ok = matched & (month > 0) & hour12.between(1, 12) & minute.between(0, 59)
    return F.when(ok, ts)


def billing_time_to_epoch_seconds(text: Column) -> Column:
    """Epoch seconds of billing time text, or null when it cannot be read."""
    return F.unix_seconds(billing_time_to_timestamp(text))


def parse_amount(text: Column) -> Column:
    """Exact decimal(38,9) of plain decimal amount text, else null; never via floating point."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(38,9)"))


def amount_is_readable(text: Column) -> Column:
    """True when an amount is absent (null) or reads as an exact decimal."""
    return text.isNull() | parse_amount(text).isNotNull()


def split_object_id(object_id: Column) -> Column:
    """Split 'bucket/name' at the first slash into struct(bucket, name, is_valid).

    The name keeps further slashes and may be empty; an id without a slash has a
    null name and is not valid.
    """
    has_slash = F.instr(object_id, "/") > 0
    parts = F.split(object_id, "/", 2)
    return F.struct(
        F.when(has_slash, F.element_at(parts, 1)).otherwise(object_id).alias("bucket"),
        F.when(has_slash, F.element_at(parts, 2)).alias("name"),
        has_slash.alias("is_valid"),
    )

"""Column expressions shared by every job.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage codegen, and all of them give the same answer with ANSI mode on
or off and in any session time zone: text is validated with a pattern before
``try_cast``, and days and hours are computed from epoch seconds rather than
through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leniently readable integer text: optional sign, digits, optionally a point
# and more digits, surrounded by optional white space.
INTEGER_TEXT = r"^\s*([+-]?\d+)(\.\d*)?\s*$"

# Increment file stamp, 12-hour clock: yyyy_MM_dd-hh_mm_ss_AM or _PM.
STAMP_TEXT = r"(\d{4})_(\d{2})_(\d{2})-(\d{2})_(\d{2})_(\d{2})_(AM|PM)"

# Largest and smallest epoch second that still has a four-digit year.
MAX_EPOCH_SECOND = 253402300799
MIN_EPOCH_SECOND = -62135596800

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_long(c: Column | str) -> Column:
    """Integer text to bigint: '12', ' 12.0 ', '-1.9' give 12, 12, -1.

    A fraction is truncated toward zero; anything else ('1e3', 'True',
    'junk') and values out of the bigint range give NULL.
    """
    # A failed match extracts '', which casts to NULL.
    return F.regexp_extract(_col(c), INTEGER_TEXT, 1).try_cast("bigint")


def lenient_int(c: Column | str) -> Column:
    """As :func:`lenient_long`, but NULL outside the int range."""
    return F.regexp_extract(_col(c), INTEGER_TEXT, 1).try_cast("int")


def is_word_flag(c: Column | str) -> Column:
    """True when the text is 'true' or 'false' in any letter case."""
    return F.lower(_col(c)).isin("true", "false")


def flag_to_int(c: Column | str) -> Column:
    """Flag text to an integer: integer text as :func:`lenient_int`,
    'true'/'false' in any case as 1/0, anything else NULL."""
    word = F.when(F.lower(_col(c)) == "true", F.lit(1)).when(F.lower(_col(c)) == "false", F.lit(0))
    return F.coalesce(lenient_int(c), word)


def plain_flag_to_int(c: Column | str) -> Column:
    """Integer-only flag reading: words such as 'True' give NULL."""
    return lenient_int(c)


def epoch_seconds(c: Column | str) -> Column:
    """Epoch-second text to bigint seconds, NULL if unreadable or outside
    the years 1 to 9999."""
    s = lenient_long(c)
    return F.when(s.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), s)


def seconds_to_date(s: Column) -> Column:
    """Epoch seconds to the UTC calendar day, independent of the session zone."""
    return F.date_from_unix_date(F.floor(s / SECONDS_PER_DAY).cast("int"))


def seconds_to_timestamp(s: Column) -> Column:
    """Epoch seconds to an instant."""
    return F.timestamp_seconds(s)


def epoch_to_date(c: Column | str) -> Column:
    """Epoch-second text to its UTC day; NULL when unreadable."""
    return seconds_to_date(epoch_seconds(c))


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch-second text (fraction truncated) to an instant; NULL when unreadable."""
    return seconds_to_timestamp(epoch_seconds(c))


def timestamp_to_date(ts: Column | str) -> Column:
    """UTC day of an instant, whatever the session zone."""
    return seconds_to_date(F.unix_seconds(_col(ts)))


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of an instant in UTC."""
    return (F.pmod(F.unix_seconds(_col(ts)), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def truncate_to_utc_hour(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    s = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))


def strip_name_prefix(c: Column | str) -> Column:
    """Drop the first two characters, whatever they are: 'u_bob' gives
    'bob', 'bob' gives 'b' and 'u' the empty string."""
    return F.substring(_col(c), 3, 1 << 30)


def stamp_from_file_name(c: Column | str) -> Column:
    """UTC instant encoded in an increment file name, NULL if it does not parse.

    The stamp is ``yyyy_MM_dd-hh_mm_ss_AM|PM`` on a 12-hour clock: 12 AM is
    hour 0 and 12 PM is hour 12. The zone is written into the parsed text,
    so the session time zone plays no part.
    """
    stamp = F.regexp_extract(_col(c), f"({STAMP_TEXT})", 1)
    return F.try_to_timestamp(F.concat(stamp, F.lit(" +0000")), F.lit("yyyy_MM_dd-hh_mm_ss_a Z"))


def increment_stamp_text(ts: Column | str) -> Column:
    """Instant to the 12-hour stamp used in increment names, in UTC and
    truncated to the second, e.g. 2021-10-10 13:05:09 -> 2021_10_10-01_05_09_PM."""
    s = F.unix_seconds(_col(ts))
    day = seconds_to_date(s)
    sec_of_day = F.pmod(s, F.lit(SECONDS_PER_DAY))
    hour = (sec_of_day / 3600).cast("int")
    minute = (F.pmod(sec_of_day, F.lit(3600)) / 60).cast("int")
    second = F.pmod(sec_of_day, F.lit(60)).cast("int")
    hour12 = F.when(F.pmod(hour, F.lit(12)) == 0, 12).otherwise(F.pmod(hour, F.lit(12)))
    return F.format_string(
        "%04d_%02d_%02d-%02d_%02d_%02d_%s",
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        hour12,
        minute,
        second,
        F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM")),
    )


def feed_of_file(c: Column | str) -> Column:
    """Feed prefix of an increment file name: the text before the first '_'."""
    return F.substring_index(_col(c), "_", 1)

"""Scalar column expressions: lenient number and flag reading, epoch and
stamp handling, and increment naming."""

from feedhouse.functions.scalars import (
    epoch_seconds,
    epoch_to_date,
    epoch_to_timestamp,
    feed_of_file,
    flag_to_int,
    increment_stamp_text,
    is_word_flag,
    lenient_int,
    lenient_long,
    plain_flag_to_int,
    seconds_to_date,
    stamp_from_file_name,
    strip_name_prefix,
    timestamp_to_date,
    truncate_to_utc_hour,
    utc_hour_of_day,
)

__all__ = [
    "epoch_seconds",
    "epoch_to_date",
    "epoch_to_timestamp",
    "feed_of_file",
    "flag_to_int",
    "increment_stamp_text",
    "is_word_flag",
    "lenient_int",
    "lenient_long",
    "plain_flag_to_int",
    "seconds_to_date",
    "stamp_from_file_name",
    "strip_name_prefix",
    "timestamp_to_date",
    "truncate_to_utc_hour",
    "utc_hour_of_day",
]

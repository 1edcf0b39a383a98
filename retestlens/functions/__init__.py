"""Scalar column expressions."""

from retestlens.functions.columns import (
    epoch_seconds,
    fixture_id,
    is_blank,
    parse_duration,
    parse_time,
    ratio_2dp,
    utc_date,
    utc_date_int,
    utc_hour,
)

__all__ = [
    "epoch_seconds",
    "fixture_id",
    "is_blank",
    "parse_duration",
    "parse_time",
    "ratio_2dp",
    "utc_date",
    "utc_date_int",
    "utc_hour",
]

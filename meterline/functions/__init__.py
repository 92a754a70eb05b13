"""Column functions: code reading, keys, time arithmetic and SQL macros."""

from meterline.functions.codes import safe_cast, vendor_name, whole_number
from meterline.functions.keys import double_text, row_fingerprint, surrogate_key
from meterline.functions.timeparts import (
    day_range,
    duration_minutes,
    file_month,
    file_service,
    in_window,
    month_start,
)

__all__ = [
    "safe_cast",
    "vendor_name",
    "whole_number",
    "double_text",
    "row_fingerprint",
    "surrogate_key",
    "day_range",
    "duration_minutes",
    "file_month",
    "file_service",
    "in_window",
    "month_start",
]

"""Column expressions shared by the operators (all JVM-side built-ins)."""

from roadpulse.functions.text import clean_text, closure_flag, closure_label_known, ustrip
from roadpulse.functions.timeparse import (
    hours_between,
    parse_utc,
    utc_date,
    utc_hour,
    utc_month,
    utc_weekday,
)
from roadpulse.functions.numeric import round_half_even

__all__ = [
    "clean_text", "closure_flag", "closure_label_known", "ustrip", "hours_between",
    "parse_utc", "utc_date", "utc_hour", "utc_month", "utc_weekday", "round_half_even",
]

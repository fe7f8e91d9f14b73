"""Column expressions shared by the jobs; all built-in Spark expressions."""

from packline.functions.columns import (
    contains_any,
    contains_ci,
    doc_label,
    floor_hour,
    hours_between,
    minute_part,
    minutes_between,
    parse_form_date,
    parse_harvest_date,
    plant_of,
    process_day,
    ratio,
    round_to,
    text_after,
    text_in_parens,
    whole,
)

__all__ = [
    "contains_any",
    "contains_ci",
    "doc_label",
    "floor_hour",
    "hours_between",
    "minute_part",
    "minutes_between",
    "parse_form_date",
    "parse_harvest_date",
    "plant_of",
    "process_day",
    "ratio",
    "round_to",
    "text_after",
    "text_in_parens",
    "whole",
]

"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from retail_marts.functions.columns import (
    NUMBER_PATTERN,
    WHOLE_NUMBER_PATTERN,
    composite_key,
    date_key,
    date_from_key,
    greatest_or_null,
    is_number,
    latest_order,
    lower_case_columns,
    ntz_micros,
    numeric_id,
    parse_number,
    parse_whole_number,
    ts,
)
from retail_marts.functions.labels import scaled_label

__all__ = [
    "NUMBER_PATTERN",
    "WHOLE_NUMBER_PATTERN",
    "composite_key",
    "date_key",
    "date_from_key",
    "greatest_or_null",
    "is_number",
    "latest_order",
    "lower_case_columns",
    "ntz_micros",
    "numeric_id",
    "parse_number",
    "parse_whole_number",
    "scaled_label",
    "ts",
]

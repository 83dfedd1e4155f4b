"""Column-level helpers built only from Spark's built-in expressions."""

from itinera.functions.json import (
    json_field,
    json_field_type,
    json_scalar_text,
    json_string,
    parse_payload,
)
from itinera.functions.time import (
    epoch_micros,
    hours_between,
    iso_week_start,
    minutes_between,
    month_start,
    seconds_between,
    utc_date,
)

__all__ = [
    "epoch_micros",
    "hours_between",
    "iso_week_start",
    "json_field",
    "json_field_type",
    "json_scalar_text",
    "json_string",
    "minutes_between",
    "month_start",
    "parse_payload",
    "seconds_between",
    "utc_date",
]

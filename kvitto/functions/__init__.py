"""Column expressions: dates, JSON field access and strict conversions."""

from kvitto.functions.dates import epoch_ms_to_date, month_start, months_before, utc_instant
from kvitto.functions.json import (
    is_json_object,
    json_text,
    list_is_empty,
    list_length,
    wrapped_date,
    wrapped_oid,
)
from kvitto.functions.numeric import round_money, strict_cast

__all__ = [
    "epoch_ms_to_date", "month_start", "months_before", "utc_instant",
    "is_json_object", "json_text", "list_is_empty", "list_length", "wrapped_date",
    "wrapped_oid", "round_money", "strict_cast",
]

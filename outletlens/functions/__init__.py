"""Column functions: parsing, durations, buckets and text rules of the export feeds."""

from outletlens.functions.text import (
    amount_or_zero, banner_outlet, blank_to_null, classify_channel, contains_marker,
    file_name, filename_outlet_id, quantity_or_null, replace_alias, to_decimal, to_int,
    trim_outlet,
)
from outletlens.functions.timeparts import (
    DURATION_BUCKET_LABELS, clock_hours, delivery_status, dispatch_to_delivery,
    dispatch_to_ready, duration_bucket, gap_seconds, iso_weekday, month_label, month_start,
    normalize_month, packing_duration, parse_date, parse_timestamp, signed_clock_hours,
    slot_to_delivery, slot_to_dispatch, truncate_to_minute, wrapped_gap, format_timestamp,
    snapshot_minute, date_from_parts,
)

__all__ = [
    "amount_or_zero", "banner_outlet", "blank_to_null", "classify_channel", "contains_marker",
    "file_name", "filename_outlet_id", "quantity_or_null", "replace_alias", "to_decimal",
    "to_int", "trim_outlet", "DURATION_BUCKET_LABELS", "clock_hours", "delivery_status",
    "dispatch_to_delivery", "dispatch_to_ready", "duration_bucket", "gap_seconds",
    "iso_weekday", "month_label", "month_start", "normalize_month", "packing_duration",
    "parse_date", "parse_timestamp", "signed_clock_hours", "slot_to_delivery",
    "slot_to_dispatch", "truncate_to_minute", "wrapped_gap", "format_timestamp",
    "snapshot_minute", "date_from_parts",
]

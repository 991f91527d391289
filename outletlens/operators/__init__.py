"""Reusable DataFrame operators: deduplication, dimension joins, latest rows, summaries."""

from outletlens.operators.dedup import keep_first, keep_last, set_aside_by_first
from outletlens.operators.lookup import (
    UNKNOWN_OUTLET, broadcast_if_small, join_category, left_join_spreading_nulls, outlet_lookup,
    semi_join_latest, small_side,
)
from outletlens.operators.summary import load_summary, number_distinct

__all__ = [
    "keep_first", "keep_last", "set_aside_by_first", "UNKNOWN_OUTLET", "broadcast_if_small",
    "join_category", "left_join_spreading_nulls", "outlet_lookup", "semi_join_latest", "small_side",
    "load_summary", "number_distinct",
]

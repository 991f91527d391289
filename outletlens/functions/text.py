"""Text cleaning rules of the export feeds, as native Spark column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"

# Sales-channel rules: the first label whose marker the order type contains wins
# (case-sensitive); anything else, null included, is the restaurant's own channel.
CHANNEL_RULES = (("Zomato", "Zomato"), ("Swiggy", "Swiggy"))
DEFAULT_CHANNEL = "Autiler"

# Outlet aliases that the consumption workbooks print in their banner.
CONSUMPTION_OUTLET_ALIASES = {"Harbour-E": "Harbour East"}

CANCELLED_MARKER = "Cancelled"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """An empty-string cell is a missing value."""
    return F.nullif(_as_col(c), F.lit(""))


def to_decimal(c, type_name: str = MONEY) -> Column:
    """Decimal text to a fixed-scale decimal; text that is not a number gives null."""
    return _as_col(c).try_cast(type_name)


def to_int(c) -> Column:
    """Integer text to int; anything else (``4.0`` included) gives null."""
    return _as_col(c).try_cast("int")


def banner_outlet(banner) -> Column:
    """Outlet named in a report banner such as ``Brand (Powai)``.

    The text inside the first pair of parentheses, with leading spaces removed and trailing
    spaces kept; ``''`` when the banner has no parentheses or is missing.
    """
    inside = F.regexp_extract(_as_col(banner), r"\(([^)]*)\)", 1)
    return F.coalesce(F.ltrim(inside), F.lit(""))


def replace_alias(c, aliases: dict[str, str]) -> Column:
    """Replace whole values by their full name; a value with extra spaces is left alone."""
    c = _as_col(c)
    out = c
    for old, new in aliases.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def classify_channel(order_type, rules: Sequence[tuple[str, str]] = CHANNEL_RULES,
                     default: str = DEFAULT_CHANNEL) -> Column:
    """Sales channel from free-text order type by ordered, case-sensitive containment."""
    c = _as_col(order_type)
    out = F.lit(default)
    for marker, label in reversed(list(rules)):
        out = F.when(c.contains(marker), F.lit(label)).otherwise(out)
    return out


def amount_or_zero(c, type_name: str = MONEY) -> Column:
    """Price cell: ``-`` or missing means zero, otherwise the decimal value."""
    c = _as_col(c)
    return F.when(c.isNull() | (c == F.lit("-")), F.lit(0).cast(type_name)) \
        .otherwise(c.try_cast(type_name))


def quantity_or_null(c, type_name: str = MONEY) -> Column:
    """Stock cell: ``-``, missing, non-numeric text and zero are all missing; negatives stay."""
    value = _as_col(c).try_cast(type_name)
    return F.when(value != 0, value)


def contains_marker(c, marker: str = CANCELLED_MARKER) -> Column:
    """True when the text contains the marker (case-sensitive); false for null."""
    return F.coalesce(_as_col(c).contains(marker), F.lit(False))


def file_name(path) -> Column:
    """Last segment of a ``/``-separated path."""
    return F.regexp_extract(_as_col(path), r"([^/]*)$", 1)


def filename_outlet_id(path) -> Column:
    """Outlet id in an upload named ``<prefix>_<id>-<rest>.csv``.

    Only the file name is read, so an underscore in a folder name does no harm.  The second
    ``_`` token, up to its first ``-``, as an integer; null when absent or not a number.
    """
    token = F.split_part(file_name(path), F.lit("_"), F.lit(2))
    return F.split_part(token, F.lit("-"), F.lit(1)).try_cast("int")


def trim_outlet(c) -> Column:
    """Outlet name without surrounding spaces."""
    return F.trim(_as_col(c))

"""Timestamp parsing and duration arithmetic as native Spark column expressions.

Every function here returns a ``Column`` and runs inside whole-stage codegen; none of them
calls Python per row.  Timestamps are ``TIMESTAMP_NTZ`` (wall-clock time with no zone), and
they are built from their parts so that the session time zone can never shift a value, not
even inside a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# English month abbreviations, January first, as export files write them.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Packing-time buckets: ten minutes wide and closed on the right, then one bucket for
# everything above three hours.
DURATION_BUCKET_LABELS = [
    "10 min", "20 min", "30 min", "40 min", "50 min", "60 min",
    "1 hr 10 min", "1 hr 20 min", "1 hr 30 min", "1 hr 40 min", "1 hr 50 min", "2 hr",
    "2 hr 10 min", "2 hr 20 min", "2 hr 30 min", "2 hr 40 min", "2 hr 50 min", "3 hr",
    "3 hr 10 min",
]

ISO_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"
DAY_MONTH_NAME_TIMESTAMP = "d MMM yyyy HH:mm:ss"
ISO_DATE = "yyyy-MM-dd"

_CLOCK_REGEX = r"\d{2}:\d{2}:([0-5]\d|60)$"
_ISO_TIMESTAMP_REGEX = r"^\d{4}-\d{2}-\d{2} " + _CLOCK_REGEX
_DAY_MONTH_NAME_REGEX = r"^\d{1,2} [A-Za-z]{3} \d{4} " + _CLOCK_REGEX


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text, pattern: str = ISO_TIMESTAMP) -> Column:
    """Parse text with one declared layout into ``TIMESTAMP_NTZ``; anything else gives null.

    Supported layouts are ``yyyy-MM-dd HH:mm:ss`` and ``d MMM yyyy HH:mm:ss`` (English month,
    any case).  Impossible dates such as 30 February are null as well; second 60 is the next
    minute.  One anchored regular expression checks the layout and a cast reads the fields.
    The expression is kept short because the JVM leaves methods of more than 8,000 bytes
    uncompiled, and Spark puts all columns of a table into one method.
    """
    text = _as_col(text)
    if pattern == ISO_TIMESTAMP:
        regex, minute = _ISO_TIMESTAMP_REGEX, F.substring(text, 1, 16)
    elif pattern == DAY_MONTH_NAME_TIMESTAMP:
        regex = _DAY_MONTH_NAME_REGEX
        # With a capital first letter a month is found only where its own name starts.
        words = F.split(F.initcap(text), " ")
        month = F.floor((F.instr(F.lit("".join(MONTH_ABBREVIATIONS)), words[1]) + 2) / 3)
        minute = F.concat(words[2], F.lit("-"), month, F.lit("-"), words[0], F.lit(" "), F.substring(words[3], 1, 5))
    else:
        raise ValueError(f"unsupported timestamp layout: {pattern}")
    second = F.substring_index(text, ":", -1).try_cast("int")
    return F.when(text.rlike(regex), F.timestamp_add("SECOND", second, minute.try_cast("timestamp_ntz")))


def parse_date(text) -> Column:
    """Parse ``yyyy-MM-dd`` text, or the date of ``yyyy-MM-dd HH:mm:ss``; all else gives null.

    Workbooks with real date cells hold the second form.
    """
    text = _as_col(text)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"),
                  F.substring(text, 1, 10).try_cast("date"))


def truncate_to_minute(ts) -> Column:
    """Drop seconds and fractions from a ``TIMESTAMP_NTZ`` without any zone conversion."""
    ts = _as_col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts), F.lit(0))


def gap_seconds(start, end) -> Column:
    """Signed whole seconds from ``start`` to ``end``; null when either is null.

    Subtracting zoneless timestamps keeps the session's clock changes out of the gap.
    """
    return (_as_col(end) - _as_col(start)).cast("interval second").cast("bigint")


def _clock_units(x: Column) -> Column:
    """For x >= 0: hours of (x mod one day) * 100 + its whole minutes, as an integer."""
    minutes = F.floor(F.pmod(x, F.lit(SECONDS_PER_DAY)) / 60)
    return minutes + F.floor(minutes / 60) * 40


def clock_hours(x) -> Column:
    """``HH.MM`` clock value of a non-negative gap: 3900 s gives 1.05, 90000 s gives 1.00.

    Seconds and whole days are dropped.  It is a label-like number: never sum or average it.
    """
    return _clock_units(_as_col(x)) / F.lit(100.0)


def signed_clock_hours(d) -> Column:
    """``sign(d) * clock_hours(|d|)``, never ``-0.0``."""
    d = _as_col(d)
    return F.when(d < 0, F.lit(-1)).otherwise(F.lit(1)) * _clock_units(F.abs(d)) / F.lit(100.0)


def slot_to_delivery(slot_end, delivered) -> Column:
    """Lateness against the promised slot end, signed and wrapping at 24 hours both ways."""
    return signed_clock_hours(gap_seconds(slot_end, delivered))


def ride_clock(d) -> Column:
    """Clock value of a gap in seconds; null when negative, missing or a day or more."""
    d = _as_col(d)
    return clock_hours(F.when((d >= 0) & (d < SECONDS_PER_DAY), d))


def dispatch_clock(d) -> Column:
    """Signed clock value of a gap in seconds; negatives wrap, null when missing or a day or more."""
    d = _as_col(d)
    return signed_clock_hours(F.when(d < SECONDS_PER_DAY, d))


def dispatch_to_delivery(dispatched, delivered) -> Column:
    """Ride time; null when negative, missing or a day or more."""
    return ride_clock(gap_seconds(dispatched, delivered))


def slot_to_dispatch(slot_end, dispatched) -> Column:
    """Dispatch against the slot end; negatives wrap, null when missing or a day or more late."""
    return dispatch_clock(gap_seconds(slot_end, dispatched))


def dispatch_to_ready(dispatched, ready) -> Column:
    """Ready-for-pickup minus dispatch (waiting shows as negative); same rule as slot_to_dispatch."""
    return dispatch_clock(gap_seconds(dispatched, ready))


def delivery_status(lateness_clock) -> Column:
    """'Delay' from a full minute late, 'Deliver on time' at or before the slot end, else null."""
    c = _as_col(lateness_clock)
    return F.when(c >= 0.01, F.lit("Delay")).when(c <= 0, F.lit("Deliver on time"))


def wrapped_gap(start, end) -> Column:
    """``end - start`` in seconds modulo one day, so -300 s becomes 86100 s."""
    return F.pmod(gap_seconds(start, end), F.lit(SECONDS_PER_DAY))


def packing_duration(accepted, ready) -> Column:
    """Clock-style packing time, wrapped at 24 h: ready 5 minutes before acceptance gives 23.55."""
    return clock_hours(wrapped_gap(accepted, ready))


def duration_bucket(wrapped_seconds) -> Column:
    """Ten-minute bucket label of a wrapped gap, with '3 hr 10 min' for all above three hours."""
    s = _as_col(wrapped_seconds)
    minutes = F.floor(s / 60)
    index = F.least(F.greatest(F.ceil(minutes / 10), F.lit(1)), F.lit(len(DURATION_BUCKET_LABELS)))
    labels = F.array(*[F.lit(x) for x in DURATION_BUCKET_LABELS])
    return F.when(s.isNotNull(), F.element_at(labels, index.cast("int")))


def month_label(ts) -> Column:
    """Three-letter English month of a timestamp or date (``Aug`` for August)."""
    ts = _as_col(ts)
    labels = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.when(ts.isNotNull(), F.element_at(labels, F.month(ts)))


def normalize_month(name: str) -> str:
    """A month name typed by a person, reduced to the stored three-letter label.

    Any case is accepted and only the first three letters count; the misspelling ``Agu``
    is read as August.
    """
    label = name.strip().title()[:3]
    return "Aug" if label == "Agu" else label


def iso_weekday(ts) -> Column:
    """Weekday number, 1 = Monday ... 7 = Sunday."""
    return (F.weekday(_as_col(ts)) + 1).cast("int")


def month_start(ts) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_as_col(ts)), "month")


def format_timestamp(ts, pattern: str) -> Column:
    """Render a timestamp or date as text, e.g. ``MM/dd/yyyy HH:mm`` or ``ddMMyy``."""
    return F.date_format(_as_col(ts), pattern)


def snapshot_minute(as_of) -> Column:
    """One load time for a whole batch: the caller's ``as_of`` cut to the minute.

    ``as_of`` is a ``datetime`` (wall-clock time) or a column; pass the same value when a
    batch is replayed so that the replay stamps the same minute.
    """
    c = as_of if isinstance(as_of, Column) else F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    return truncate_to_minute(c)


def date_from_parts(year, month, day) -> Column:
    """A date from its parts; an impossible combination gives null."""
    def lit_or_col(v):
        return F.lit(v) if isinstance(v, int) else _as_col(v)
    text = F.format_string("%04d-%02d-%02d", lit_or_col(year), lit_or_col(month), lit_or_col(day))
    return F.try_to_date(text, ISO_DATE)

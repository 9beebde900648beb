"""Duration helpers and epoch-aligned windows that are independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
ROLLUP_WIDTHS = (MINUTE, FIVE_MINUTES, QUARTER_HOUR)

_DURATION_PATTERN = re.compile(
    r"(\d+(?:\.\d+)?) +(microsecond|millisecond|second|minute|hour|day|week)s?"
)


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as ``"40 seconds"`` or ``"1 hour"``."""
    match = _DURATION_PATTERN.fullmatch(text.strip())
    if not match:
        raise ValueError(f"{text!r} is not a duration such as '40 seconds'")
    return timedelta(**{f"{match[2]}s": float(match[1])})


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for ``withWatermark`` and ``window``."""
    return f"{to_micros(duration)} microseconds"


def check_widths(widths: Sequence[timedelta]) -> None:
    """Reject widths whose windows do not nest, since they cannot be rolled up."""
    if not widths or min(widths) <= timedelta(0):
        raise ValueError(
            "window widths must be positive, and there must be at least one"
        )
    for shorter, longer in pairwise(widths):
        if longer <= shorter or longer % shorter:
            raise ValueError(
                f"window width {longer} is not a larger multiple of {shorter}"
            )


def window_start(ts: Column | str, width: timedelta) -> Column:
    """Return the start of the tumbling window containing the timestamp."""
    check_widths([width])
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, to_micros(width))).alias(
        "window_start"
    )


def window_end(ts: Column | str, width: timedelta) -> Column:
    """Return the exclusive end of the tumbling window containing the timestamp."""
    return shift_timestamp(window_start(ts, width), width).alias("window_end")


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def enclosing_windows(ts: Column | str, widths: Sequence[timedelta]) -> Column:
    """Explode a timestamp into one (``window_start``, ``window_end``) row per window width."""
    check_widths(widths)
    windows = (
        F.struct(window_start(ts, width), window_end(ts, width)) for width in widths
    )
    return F.inline(F.array(*windows))


def sliding_windows(ts: Column | str, width: timedelta, slide: timedelta) -> Column:
    """Explode a timestamp into one (``window_start``, ``window_end``) row per sliding window."""
    check_widths([slide, width])
    last_start = F.unix_micros(window_start(ts, slide))
    starts = F.sequence(
        last_start - to_micros(width - slide), last_start, F.lit(to_micros(slide))
    )

    def build_window(start: Column) -> Column:
        return F.struct(
            F.timestamp_micros(start).alias("window_start"),
            F.timestamp_micros(start + to_micros(width)).alias("window_end"),
        )

    return F.inline(F.transform(starts, build_window))


def width_minutes() -> Column:
    """Return the whole minutes between the ``window_start`` and ``window_end`` columns."""
    minutes = micros_between("window_start", "window_end") / to_micros(MINUTE)
    return minutes.cast("int").alias("width_minutes")

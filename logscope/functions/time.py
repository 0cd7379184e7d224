"""Timestamp parsing and tumbling time buckets."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .text import WHITE_SPACE_CLASS, strip_white_space

# Accepted request-time layouts: ISO 8601 with an optional 1-6 digit fraction
# and a 'Z' or +HH:MM offset, and the common log format with a +HHMM offset.
_ISO_SHAPE = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
              r"(?:Z|[+-][0-9]{2}:[0-9]{2})")
_CLF_SHAPE = r"[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"
_CLF_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"


def _is(text: Column, shape: str) -> Column:
    """Whether ``text`` has this shape, white space around it aside."""
    return text.rlike(rf"\A[{WHITE_SPACE_CLASS}]*+{shape}[{WHITE_SPACE_CLASS}]*+\z")


def parse_timestamp(text: Column) -> Column:
    """The logged time text as an instant (TIMESTAMP), or null.

    The offset is applied, so equal instants compare equal whatever their
    offset. Anything that is not one of the accepted layouts, or names an
    impossible date, gives null rather than failing the row.
    """
    trimmed = strip_white_space(text)
    return (F.when(_is(text, _ISO_SHAPE), trimmed.try_cast("timestamp"))
             .when(_is(text, _CLF_SHAPE), F.try_to_timestamp(trimmed, F.lit(_CLF_PATTERN))))


def bucket_start(ts: Column, width_seconds: int) -> Column:
    """Start of the tumbling bucket [start, start + width) holding ``ts``,
    aligned to the UTC epoch; null when ``ts`` is null.

    Integer arithmetic on microseconds keeps fractional seconds and dates far
    from 1970 exact.
    """
    width = width_seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))

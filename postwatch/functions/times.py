"""Timestamp parsing for raw provider time values.

Providers send ISO-8601 strings (with ``Z``, with an offset, naive, or a bare
date), epoch numbers in seconds or milliseconds, prose labels, or nothing.
These expressions turn such text into a UTC instant plus a parse status
(``ok``, ``missing`` or ``invalid``) without ever raising.

All functions assume a UTC session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# ISO-8601 shapes accepted: a date, optionally a time with optional fraction,
# optionally an offset (Z, +HH:MM, +HHMM or +HH).
_ISO_RE = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    "(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.,][0-9]{1,9})?)?)?"
    "(?:Z|z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)
_DATE_ONLY_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_HAS_OFFSET_RE = "(?:Z|z|[+-][0-9]{2}(?::?[0-9]{2})?)$"
_EPOCH_RE = "^[0-9]+$"


def _iso_instant(s: Column) -> Column:
    """Parse ISO text to an instant; naive text is UTC, a bare date midnight UTC."""
    t = F.regexp_replace(s, ",", ".")
    t = F.when(t.rlike(_DATE_ONLY_RE), F.concat(t, F.lit("T00:00:00"))).otherwise(t)
    # Expand +HH and +HHMM offsets to +HH:MM, and give naive text an explicit Z.
    t = F.regexp_replace(t, "([+-][0-9]{2})([0-9]{2})$", "$1:$2")
    t = F.regexp_replace(t, "(T[0-9:.]+|\\s[0-9:.]+)([+-][0-9]{2})$", "$1$2:00")
    t = F.when(t.rlike(_HAS_OFFSET_RE), t).otherwise(F.concat(t, F.lit("Z")))
    return F.try_to_timestamp(t)


def epoch_instant(x: Column) -> Column:
    """Epoch number (or its text) to an instant: above 1e11 is milliseconds, else seconds."""
    v = x.try_cast("double")
    micros = F.when(v > 1e11, v * 1000.0).otherwise(v * 1_000_000.0)
    return F.timestamp_micros(F.round(micros).try_cast("long"))


def parse_instant(raw: Column) -> Column:
    """``struct<ts: timestamp, status: string>`` for a raw time value.

    ``missing`` for null or empty text; ``ok`` for ISO-8601 or digit-only epoch
    text; ``invalid`` (with a null instant) for anything else.
    """
    s = F.trim(raw)
    iso = F.when(s.rlike(_ISO_RE), _iso_instant(s))
    epoch = F.when(s.rlike(_EPOCH_RE), epoch_instant(s))
    ts = F.coalesce(epoch, iso)
    status = (
        F.when(raw.isNull() | (raw == ""), F.lit("missing"))
        .when(ts.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )
    return F.struct(F.when(status == "ok", ts).alias("ts"), status.alias("status"))


def month_day_year(text: Column) -> Column:
    """Midnight UTC of a ``Month D, YYYY`` date, else null."""
    spaced = F.trim(F.regexp_replace(text, "[\\s,]+", " "))
    return F.try_to_timestamp(spaced, F.lit("MMMM d yyyy"))


def hours_between(later: Column, earlier: Column) -> Column:
    """Exact hours from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def relative_age_hours(updated_text: Column, posted_date: Column, as_of: Column) -> Column:
    """Estimated age in hours from a relative-age text and a posting date.

    The first of: ``N hour(s)`` gives N; ``N day(s)`` gives 24N; any text
    containing ``hour`` gives 1; otherwise the hours from midnight UTC of the
    ``Month D, YYYY`` posting date to ``as_of``, floored at 0; else null.
    ``1 day 3 hours`` is 3 (hours are looked for first); ``30 minutes``
    falls through to the date.
    """
    text = F.coalesce(updated_text, F.lit(""))
    hours = F.regexp_extract(text, "(?i)([0-9]+)\\s+hour", 1)
    days = F.regexp_extract(text, "(?i)([0-9]+)\\s+day", 1)
    posted = month_day_year(posted_date)
    from_date = F.greatest(hours_between(as_of, posted), F.lit(0.0))
    return F.floor(
        F.when(hours != "", hours.try_cast("double"))
        .when(days != "", days.try_cast("double") * 24.0)
        .when(F.lower(text).contains("hour"), F.lit(1.0))
        .when(posted.isNotNull(), from_date)
    ).cast("double")


def minus_hours(ts: Column, hours: Column) -> Column:
    """``ts - hours`` at microsecond precision; null beyond a thousand years."""
    near = F.when(F.abs(hours) < 24 * 366 * 1000, hours)
    return F.timestamp_micros(F.unix_micros(ts) - F.round(near * 3_600_000_000).cast("long"))

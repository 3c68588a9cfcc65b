"""Time parsing and zone handling as Spark column expressions.

Conventions: an *instant* is a UTC ``timestamp``; a *local time* is a
``timestamp_ntz`` wall-clock value in ``tz``. The session runs in UTC (see
:func:`gaugeflow.session.use_utc`), so ``timestamp`` <-> ``timestamp_ntz``
casts keep the wall clock unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BERLIN = "Europe/Berlin"

# ISO date-time with optional seconds, fraction and offset ("Z" or +hh:mm).
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"
ISO_OFFSET = r"(Z|[+-]\d{2}:?\d{2})$"
# Gauge tables write local times as day.month.year hour:minute.
GAUGE_TIME = r"^\d{2}\.\d{2}\.\d{4}\s+\d{2}:\d{2}$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c) -> Column:
    """Seconds since the epoch of an instant or of a local time read as UTC."""
    c = col_of(c)
    return F.unix_micros(c.cast("timestamp")) / F.lit(1_000_000)


def epoch_micros(c) -> Column:
    return F.unix_micros(col_of(c).cast("timestamp"))


def local_to_instant(local, tz: str = BERLIN) -> Column:
    """Local wall clock to instant.

    A repeated autumn time takes the earlier (summer) offset; a time in the
    skipped spring hour keeps the winter offset, so 02:30 becomes 01:30 UTC.
    """
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), col_of(local).cast("timestamp_ntz")).cast("timestamp")


def local_to_instant_first_valid(local, tz: str = BERLIN) -> Column:
    """Like :func:`local_to_instant`, but a skipped local time moves to the first
    valid instant after the gap (02:30 on the spring day becomes 01:00 UTC).

    Zone transitions of the supported zones start on the full hour, so the gap's
    first valid instant is the conversion of the hour the skipped time lies in.
    """
    local = col_of(local).cast("timestamp_ntz")
    direct = local_to_instant(local, tz)
    round_trip = instant_to_local(direct, tz)
    return F.when(round_trip == local, direct).otherwise(local_to_instant(F.date_trunc("hour", local), tz))


def instant_to_local(instant, tz: str = BERLIN) -> Column:
    """Instant to the local wall clock as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), col_of(instant).cast("timestamp_ntz"))


def local_offset(instant, tz: str = BERLIN) -> Column:
    """The zone offset at an instant as ``+hh:mm``."""
    secs = (epoch_seconds(instant_to_local(instant, tz)) - epoch_seconds(instant)).cast("long")
    sign = F.when(secs < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(secs)
    return F.concat(sign, F.lpad((a / 3600).cast("int").cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(((a % 3600) / 60).cast("int").cast("string"), 2, "0"))


def format_local_with_offset(instant, tz: str = BERLIN) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+hh:mm`` in local time, the offset computed per row."""
    local = instant_to_local(instant, tz)
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), local_offset(instant, tz))


def parse_iso_instant(text, tz: str = BERLIN) -> Column:
    """Mixed ISO strings to an instant: an offset or ``Z`` is honoured, a naive
    string is local time in ``tz``. Anything that is not an ISO date-time is NULL."""
    s = F.trim(col_of(text))
    aware = s.try_cast("timestamp")
    naive = local_to_instant(s.try_cast("timestamp_ntz"), tz)
    return F.when(s.rlike(ISO_DATETIME), F.when(s.rlike(ISO_OFFSET), aware).otherwise(naive))


def round_half_up_minute(instant) -> Column:
    """Round to the minute, exact halves up: add 30 seconds and truncate."""
    return F.date_trunc("minute", col_of(instant) + F.expr("INTERVAL 30 SECONDS"))


def canonical_minute(text, tz: str = BERLIN) -> Column:
    """The canonical minute instant of a mixed ISO time string."""
    return round_half_up_minute(parse_iso_instant(text, tz))


def parse_local(text, fmt: str) -> Column:
    """Strict local time parse to ``timestamp_ntz``; invalid dates give NULL."""
    return F.try_to_timestamp(col_of(text), F.lit(fmt)).cast("timestamp_ntz")


def parse_gauge_time(text) -> Column:
    """``dd.MM.yyyy HH:mm`` gauge-table cell to local time, NULL if invalid."""
    s = col_of(text)
    return F.when(s.rlike(GAUGE_TIME),
                  parse_local(F.regexp_replace(s, r"\s+", " "), "dd.MM.yyyy HH:mm"))


def floor_to(c, seconds: int) -> Column:
    """Floor to a multiple of ``seconds`` since the epoch; returns ``timestamp``.

    Cast the result to ``timestamp_ntz`` when flooring a local time."""
    c = col_of(c)
    micros = F.unix_micros(c.cast("timestamp"))
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def ceil_to(c, seconds: int) -> Column:
    c = col_of(c)
    micros = F.unix_micros(c.cast("timestamp"))
    step = seconds * 1_000_000
    rem = F.pmod(micros, F.lit(step))
    return F.timestamp_micros(F.when(rem == 0, micros).otherwise(micros - rem + step))


def add_seconds(c, seconds) -> Column:
    """Shift an instant by a (possibly fractional or column) number of seconds."""
    secs = seconds if isinstance(seconds, Column) else F.lit(float(seconds))
    return F.timestamp_micros(F.unix_micros(col_of(c).cast("timestamp")) + (secs.cast("double") * 1e6).cast("long"))


def instant_lit(iso: str) -> Column:
    """An instant literal from an ISO string with offset, e.g. ``2026-01-20T12:00Z``."""
    return F.lit(iso).try_cast("timestamp")

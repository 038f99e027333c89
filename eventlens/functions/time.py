"""Event-time columns: instants from epoch values, business days, rendering.

All of these are plain column expressions and do not depend on the session
time zone: instants come from ``timestamp_seconds``/``timestamp_millis`` and
calendar days from integer arithmetic on a fixed UTC offset.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_S = 86_400
# The shop's business day is the calendar day in UTC+8.
BUSINESS_ZONE = "+08:00"

_OFFSET = re.compile(r"^([+-])(\d{1,2}):?(\d{2})?$")


def zone_offset_seconds(zone: str) -> int:
    """Seconds east of UTC for a fixed-offset zone such as '+08:00' or 'UTC'."""
    z = zone.strip()
    if z.upper() in ("UTC", "Z", "GMT", "+00:00", "-00:00"):
        return 0
    m = _OFFSET.match(z.replace("UTC", "").replace("GMT", ""))
    if not m:
        raise ValueError(f"zone must be a fixed offset like '+08:00', got {zone!r}")
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3) or 0) * 60)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(epoch_s) -> Column:
    """UTC instant of an epoch-seconds column."""
    return F.timestamp_seconds(_col(epoch_s))


def event_time_ms(epoch_ms) -> Column:
    """UTC instant of an epoch-milliseconds column, keeping milliseconds."""
    return F.timestamp_millis(_col(epoch_ms))


def local_day_index(epoch_s, zone: str = BUSINESS_ZONE) -> Column:
    """Days since 1970-01-01 of the calendar day in ``zone``."""
    off = zone_offset_seconds(zone)
    return F.floor((_col(epoch_s) + F.lit(off)) / F.lit(DAY_S)).cast("int")


def local_day(epoch_s, zone: str = BUSINESS_ZONE) -> Column:
    """Calendar date in ``zone`` of an epoch-seconds column."""
    return F.date_from_unix_date(local_day_index(epoch_s, zone))


def local_day_ms(epoch_ms, zone: str = BUSINESS_ZONE) -> Column:
    """Calendar date in ``zone`` of an epoch-milliseconds column."""
    return local_day(F.floor(_col(epoch_ms) / F.lit(1000)), zone)


def day_reset_at(epoch_s, zone: str = BUSINESS_ZONE) -> Column:
    """Instant at which the next calendar day begins in ``zone``."""
    off = zone_offset_seconds(zone)
    nxt = (local_day_index(epoch_s, zone).cast("long") + 1) * DAY_S - off
    return F.timestamp_seconds(nxt)


def render_instant(ts, zone: str = "UTC",
                   pattern: str = "yyyy-MM-dd HH:mm:ss.S") -> Column:
    """Render an instant as wall-clock text in ``zone``.

    The instant is shifted by the zone offset into a TIMESTAMP_NTZ, whose
    formatting involves no session time zone.
    """
    off = zone_offset_seconds(zone)
    micros = F.unix_micros(_col(ts)) + F.lit(off * 1_000_000)
    ntz = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=(micros / F.lit(1_000_000)).cast("decimal(18,6)"))
    return F.date_format(ntz, pattern)

"""UTC calendar arithmetic that doesn't depend on the session's time zone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def period_start(timestamp: Column, hours: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period of ``hours`` hours."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(hours * MICROS_PER_HOUR)))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        (F.unix_seconds(period_start(timestamp, 24)) / 86_400).cast("int")
    )


def utc_month(micros: int) -> int:
    """Convert a timestamp in epoch microseconds to its UTC month as ``yyyyMM``."""
    years, month = divmod(
        int(np.datetime64(micros, "us").astype("datetime64[M]").astype(np.int64)), 12
    )
    return (1970 + years) * 100 + month + 1

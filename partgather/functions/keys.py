"""Request keys and routing.

A request's key is the UTC second it was made, written ``yyyyMMddHHmmss``.
The key is computed from epoch arithmetic so that it does not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def utc_second_key(ts: Column) -> Column:
    """``yyyyMMddHHmmss`` of the UTC second holding timestamp ``ts``; the
    fraction of the second is dropped (floor, also before 1970)."""
    micros = F.unix_micros(ts)
    seconds = F.floor(micros / F.lit(_MICROS_PER_SECOND)).cast("bigint")
    days = F.floor(seconds / F.lit(_SECONDS_PER_DAY)).cast("int")
    sod = F.pmod(seconds, F.lit(_SECONDS_PER_DAY))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(days), "yyyyMMdd"),
        two(F.floor(sod / 3600)),
        two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
        two(F.pmod(sod, F.lit(60))),
    )


def route(key: Column, message_index: Column, n_routes: int = 3) -> Column:
    """Input number in ``1..n_routes`` chosen by a hash of (key, part number).

    Repeatable (reruns and retries agree) and evenly spread, which is what the
    random choice of a sender achieves without being repeatable.
    """
    if n_routes < 1:
        raise ValueError("n_routes must be at least 1")
    return (F.pmod(F.xxhash64(key, message_index), F.lit(n_routes)) + 1).cast("int")


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp (time-zone independent)."""
    return F.unix_millis(ts)


def hour_start(ms: Column) -> Column:
    """Start of the UTC hour holding epoch-millisecond ``ms``, as a timestamp."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(3_600_000)))

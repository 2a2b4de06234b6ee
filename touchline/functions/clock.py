"""Match-clock expressions.

Event timestamps are period-relative text ``HH:MM:SS.mmm``. The clock is held
in integer milliseconds so that sums and comparisons never depend on the
order in which Spark combines partial results. Expressions are written as
Spark SQL text so a whole rule reaches the JVM in one call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60_000


def clock_ms_sql(col: str = "timestamp") -> str:
    """SQL for milliseconds since the period began; null for malformed text."""
    parts = f"split({col}, ':')"
    return (
        f"CASE WHEN size({parts}) = 3 THEN "
        f"try_cast(get({parts}, 0) AS BIGINT) * 3600000 + try_cast(get({parts}, 1) AS BIGINT) * 60000 "
        f"+ CAST(try_cast(get({parts}, 2) AS DECIMAL(12,3)) * 1000 AS BIGINT) END"
    )


def clock_ms(timestamp: str = "timestamp") -> Column:
    return F.expr(clock_ms_sql(timestamp))


def ms_to_seconds(ms: Column) -> Column:
    return ms / F.lit(float(MS_PER_SECOND))


def ms_to_minutes(ms: Column) -> Column:
    return ms / F.lit(float(MS_PER_MINUTE))


# Event order inside one match is (period, elapsed, index). Elapsed time is the
# clock in period 1 and first-half length + clock later, so inside one match it
# orders exactly like (period, clock, index) once the first half is known, and
# like (period, index) after period 1 when it is not. Both orders are packed
# into one decimal so that "first value in event order" is a plain min() with a
# fixed-width buffer, which keeps the event-grain aggregation hash-based.
# Digits from the left: period, 16 of the clock, 10 of the index, so that any
# period and index and clocks of 300,000 years fit; a missing part sorts last.
_LAST_INT = 2**31 - 1
_LAST_CLOCK = 10**16 - 1


def _pack_sql(period: str, clock: str, index: str) -> str:
    period_part = f"CAST(coalesce({period}, {_LAST_INT}) AS DECIMAL(10,0)) * CAST('1{'0' * 26}' AS DECIMAL(27,0))"
    clock_part = f"CAST(CASE WHEN {clock} BETWEEN 0 AND {_LAST_CLOCK} THEN {clock} ELSE {_LAST_CLOCK} END AS DECIMAL(16,0)) * 10000000000BD"
    return f"CAST({period_part} + {clock_part} + CAST(coalesce({index}, {_LAST_INT}) AS DECIMAL(10,0)) AS DECIMAL(38,0))"


def order_key_known_half(period: str = "period", clock: str = "clock_ms", index: str = "index") -> Column:
    """Sort key of an event when the match's first-half length is known."""
    return F.expr(_pack_sql(period, clock, index))


def order_key_unknown_half(period: str = "period", clock: str = "clock_ms", index: str = "index") -> Column:
    """Sort key of an event when the first-half length is missing: after
    period 1 every elapsed time is null, so only period and index order."""
    return F.expr(_pack_sql(period, f"(CASE WHEN {period} = 1 THEN {clock} ELSE 0 END)", index))

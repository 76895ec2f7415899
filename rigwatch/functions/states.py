"""State of a machine at one reading.

First match wins: a null hashrate is ``unknown``; zero or less is ``offline``
(listed by the pool but not hashing); below the coin's threshold is ``low``; and
anything else is ``ok``. A coin with no threshold (or a null one) is never low.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK, LOW, OFFLINE, UNKNOWN = "ok", "low", "offline", "unknown"
STATES = (OK, LOW, OFFLINE, UNKNOWN)


def is_offline(hashrate: Column) -> Column:
    return hashrate <= 0


def is_hashing(hashrate: Column) -> Column:
    return hashrate > 0


def is_low(hashrate: Column, min_hashrate: Column) -> Column:
    return (hashrate > 0) & min_hashrate.isNotNull() & (hashrate < min_hashrate)


def state_of(hashrate: Column, min_hashrate: Column) -> Column:
    return (
        F.when(hashrate.isNull(), F.lit(UNKNOWN))
        .when(hashrate <= 0, F.lit(OFFLINE))
        .when(min_hashrate.isNotNull() & (hashrate < min_hashrate), F.lit(LOW))
        .otherwise(F.lit(OK))
    )

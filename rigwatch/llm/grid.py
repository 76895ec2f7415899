"""Vectors as whole numbers, so that sums and distances are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: entries from here on would overflow squared distances in 64 bits
LARGEST = 1 << 27


def on_grid(vector: str, scale: int) -> Column:
    """floor(scale * entry) for every entry of a vector column, as BIGINTs.

    Null where the vector is null, or where an entry is null, not finite or so large
    that the result reaches LARGEST.
    """
    scaled = F.transform(vector, lambda c: c.cast("double") * F.lit(float(scale)))
    fits = F.forall(scaled, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float(LARGEST))))
    return F.when(fits, F.transform(scaled, lambda c: F.floor(c)))

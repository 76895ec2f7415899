"""Connected components of a link table, by alternating large and small stars.

Each round sends every node's larger neighbours to its smallest one, then the
same for smaller neighbours, which shrinks any component to a star around its
smallest node in a few rounds. Minima are aggregated before the shuffle and the
joins can be split where a node holds many links, so one component may hold most
of the table. Every round ends in a reliable checkpoint; nothing is collected
but a count and a checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.session import checkpoint_dir


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Each row (a, b) with ``low``: the smallest b of the same a, or a itself."""
    low = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(low, "a")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that has a link to another one.

    ``component`` is the smallest node reachable. Null ends and links of a node to
    itself are ignored; repeated links and either direction are fine.
    """
    checkpoint_dir(links.sparkSession)
    ends = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    ends = ends.where("a <> b").distinct().checkpoint()
    state = None
    while True:
        now = ends.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return ends.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                ends.select("b", "b").distinct()
            )
        state = now
        both = ends.union(ends.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _toward_smallest(large.distinct())
        ends = (
            small.select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
            .select("e.a", F.col("e.low").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )

"""Approximate percentiles with a bound on the *relative value* error.

Spark's ``percentile_approx`` bounds the error in rank, which says nothing
about the value in a sparse tail. Here every value falls into a log-spaced
bucket ``(g^(i-1), g^i]`` with ``g = (1 + a) / (1 - a)``, whose representative
``2 g^i / (g + 1)`` is within ``a`` (relative) of every value in the bucket.
Buckets are counted with a plain partial aggregate, then a window over each
group's buckets - a handful of thousands at most, whatever the data size -
finds the bucket holding the exact percentile (the smallest value whose
cumulative count reaches ``q * n``). Zero and negative values get a zero
bucket and mirrored buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _gamma(alpha: float) -> float:
    return (1 + alpha) / (1 - alpha)


def bucket_columns(value: Column, alpha: float) -> tuple[Column, Column]:
    """(sign, index) of the bucket holding ``value``; sign is -1, 0 or 1."""
    lg = math.log(_gamma(alpha))
    sign = F.signum(value).cast("int")
    idx = F.when(sign == 0, F.lit(0)).otherwise(F.ceil(F.log(F.abs(value)) / F.lit(lg)).cast("long"))
    return sign, idx


def representative(sign: Column, idx: Column, alpha: float) -> Column:
    g = _gamma(alpha)
    mag = F.lit(2.0) * F.pow(F.lit(g), idx.cast("double")) / F.lit(g + 1.0)
    return F.when(sign == 0, F.lit(0.0)).otherwise(sign.cast("double") * mag)


def relative_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    quantiles: dict[str, float],
    alpha: float,
    count_name: str,
) -> DataFrame:
    """group_cols, count_name (exact), one column per named quantile."""
    sign, idx = bucket_columns(F.col(value_col), alpha)
    buckets = (
        df.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))
        .select(*group_cols, sign.alias("_sign"), idx.alias("_idx"))
        .groupBy(*group_cols, "_sign", "_idx")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # order buckets by value: negatives (largest magnitude first), zero, positives
    order_key = F.when(F.col("_sign") < 0, -F.col("_idx")).otherwise(F.col("_idx"))
    buckets = buckets.withColumn("_ord", order_key)
    w_all = Window.partitionBy(*group_cols)
    w_cum = w_all.orderBy("_sign", "_ord").rowsBetween(Window.unboundedPreceding, 0)
    cum = buckets.withColumn("_cum", F.sum("_n").over(w_cum)).withColumn("_total", F.sum("_n").over(w_all))
    rep = representative(F.col("_sign"), F.col("_idx"), alpha)
    aggs = [F.first("_total").alias(count_name)]
    for name, q in quantiles.items():
        hit = F.col("_cum") >= F.lit(q) * F.col("_total")
        aggs.append(F.min(F.when(hit, F.struct(F.col("_sign"), F.col("_ord"), rep.alias("v")))).alias(name))
    out = cum.groupBy(*group_cols).agg(*aggs)
    return out.select(
        *group_cols, F.col(count_name).cast("long").alias(count_name), *[F.col(f"{n}.v").alias(n) for n in quantiles]
    )

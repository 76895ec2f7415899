"""Offline risk: how likely each machine is to go offline within the next six hours.

Features of a reading come from the machine's own recent past (the previous
6 and 24 hours: offline, low and unknown readings, listed cycles, hashrate
against its 24-hour mean, pool 1h / 24h ratio, current state). Each machine's
readings are brought together and summed as arrays. The label of a reading is whether the machine has an offline reading
in the following six hours; only readings whose six-hour future lies inside
the history are labelled. A logistic regression (Spark ML, trained
distributed) learns on the earlier part of the history and is checked on the
later part (held-out area under the ROC curve); it then scores every
machine's latest reading.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.functions.states import LOW, OFFLINE, UNKNOWN
from rigwatch.functions.timeparts import MICROS_PER_HOUR, micros
from rigwatch.operators.readings import with_state
from rigwatch.plans.context import Fleet
from rigwatch.session import checkpoint_dir
from rigwatch.sinks.tables import stored_for_now
from rigwatch.workers import ensure_importable

HORIZON_HOURS = 6
FEATURES = [
    "offline_6h",
    "low_6h",
    "unknown_6h",
    "listed_6h",
    "offline_24h",
    "rel_hashrate",
    "pool_ratio",
    "offline_now",
    "low_now",
]
# share of the labelled time span used for training; the rest is held out
TRAIN_SHARE = 0.7


RECENT_SCHEMA = """account string, worker string, poll_ts timestamp, hashrate double, pool_ratio double,
offline_now int, low_now int, unknown_now int,
offline_6h int, low_6h int, unknown_6h int, listed_6h int, offline_24h int, mean_24h double, future_off int, latest boolean"""


def window_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each position i the sum of ``values[first[i]]`` to ``values[i]``."""
    bounds = np.column_stack([first, np.arange(1, len(values) + 1)]).ravel()
    return np.add.reduceat(np.append(values, 0), bounds)[::2]


def with_recent_past(machine: pa.Table) -> pa.Table:
    """One machine's readings in order of time, with what it did in the hours around each."""
    machine = machine.sort_by("poll_ts")
    at = machine["poll_ts"].cast(pa.int64()).to_numpy()
    horizon = HORIZON_HOURS * MICROS_PER_HOUR
    first6, first24 = (np.searchsorted(at, at - span, side="right") for span in (horizon, 24 * MICROS_PER_HOUR))
    offline, low, unknown = (machine[name].to_numpy() for name in ("offline_now", "low_now", "unknown_now"))
    hashing = (offline == 0) & (unknown == 0)
    hashrate = np.where(hashing, machine["hashrate"].to_numpy(), 0.0)
    n_hashing = window_sums(hashing.astype(np.int32), first24)
    mean = window_sums(hashrate, first24) / np.maximum(n_hashing, 1)
    so_far = np.append(0, np.cumsum(offline))
    future = so_far[np.searchsorted(at, at + horizon, side="right")] - so_far[1:]
    place = np.arange(len(at))
    columns = {
        "offline_6h": window_sums(offline, first6),
        "low_6h": window_sums(low, first6),
        "unknown_6h": window_sums(unknown, first6),
        "listed_6h": place - first6 + 1,
        "offline_24h": window_sums(offline, first24),
        "mean_24h": pa.array(mean, mask=n_hashing == 0),
        "future_off": future > 0,
        "latest": place == len(at) - 1,
    }
    for name, values in columns.items():
        kind = {"mean_24h": pa.float64(), "latest": pa.bool_()}.get(name, pa.int32())
        machine = machine.append_column(name, pa.array(values).cast(kind))
    return machine


def features(s: DataFrame) -> DataFrame:
    """One row per reading (account, worker, poll_ts, hashrate, hashrate_1h,
    hashrate_24h, state): the features, whether the machine is offline at some
    reading of the next six hours, and whether the reading is its latest."""
    ensure_importable(s.sparkSession)
    pool_ratio = F.coalesce(F.try_divide(F.col("hashrate_1h"), F.col("hashrate_24h")), F.lit(0.0))
    now = [(F.col("state") == value).cast("int").alias(f"{value}_now") for value in (OFFLINE, LOW, UNKNOWN)]
    rows = s.select("account", "worker", "poll_ts", "hashrate", pool_ratio.alias("pool_ratio"), now[0], now[1], now[2])
    recent = rows.groupBy("account", "worker").applyInArrow(with_recent_past, RECENT_SCHEMA)
    return recent.select(
        "account",
        "worker",
        "poll_ts",
        "offline_6h",
        "low_6h",
        "unknown_6h",
        "listed_6h",
        "offline_24h",
        F.coalesce(F.try_divide(F.col("hashrate"), F.col("mean_24h")), F.lit(0.0)).alias("rel_hashrate"),
        "pool_ratio",
        "offline_now",
        "low_now",
        "future_off",
        "latest",
    )


def fit_and_score(feats: DataFrame, last_ts) -> tuple[DataFrame, float | None]:
    """Train on early labelled readings, measure held-out AUC, score latest readings.

    Without a labelled reading (a history under six hours) every risk is null;
    without a later one to hold out, the AUC is.
    """
    latest = feats.where("latest")
    horizon_end = micros(F.lit(last_ts)) - F.lit(HORIZON_HOURS * MICROS_PER_HOUR)
    labelled = feats.where(micros("poll_ts") <= horizon_end).withColumn("label", F.col("future_off").cast("double"))
    span = labelled.agg(F.min(micros("poll_ts")).alias("lo"), F.max(micros("poll_ts")).alias("hi")).first()
    if span["lo"] is None:
        return _risks(latest, F.lit(None).cast("double")), None
    split = span["lo"] + int((span["hi"] - span["lo"]) * TRAIN_SHARE)
    train = labelled.where(micros("poll_ts") <= F.lit(split))
    test = labelled.where(micros("poll_ts") > F.lit(split))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
            # features are standardized inside the regression
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=15, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    auc = None
    if split < span["hi"]:
        evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
        auc = float(evaluator.evaluate(model.transform(test)))
    return _risks(model.transform(latest), vector_to_array("probability")[1]), auc


def _risks(latest: DataFrame, risk: Column) -> DataFrame:
    return latest.select(
        "account",
        "worker",
        F.col("poll_ts").alias("scored_at"),
        risk.alias("risk"),
        F.col("offline_6h").cast("long").alias("recent_offline"),
        F.col("low_6h").cast("long").alias("recent_low"),
    )


def worker_fault_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's estimated risk of going offline within the next six hours,
    with the model's held-out AUC alongside."""
    f = Fleet(spark, data_dir)
    readings = f.readings(["account", "coin", "poll_ts", "worker", "hashrate", "hashrate_1h", "hashrate_24h"])
    feats = features(with_state(readings, f.thresholds, f.params))
    checkpoint_dir(spark)
    last_ts = f.polls.agg(F.max("poll_ts").alias("p")).first()["p"]
    with stored_for_now(feats) as feats:  # training makes several passes
        scored, auc = fit_and_score(feats, last_ts)
        scored = scored.checkpoint()  # one row per machine
    return scored.withColumn("holdout_auc", F.lit(auc).cast("double"))

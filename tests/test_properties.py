"""Property checks: Spark expressions against plain-Python definitions on
generated input, and laws that tie the jobs together on real folders."""

import math
import re

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rigwatch.functions.counts import count_to_int
from rigwatch.functions.sites import site_of
from rigwatch.plans import daily as dl
from rigwatch.plans import reconcile as rc
from rigwatch.plans import snapshots as sn

DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def python_site(name):
    if name is None:
        return None
    if name.startswith("tq"):
        return "M"
    if len(name) == 5:
        return "D"
    if len(name) == 6 or name.startswith("rig"):
        return "H"
    return None


def python_count(text):
    if text is None or not DECIMAL.match(text.strip()):
        return None
    v = float(text.strip())
    if not math.isfinite(v) or abs(v) >= 2**63:
        return None
    return int(v)


names = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("tqrigabTQ矿机0 -1")), max_size=8),
    st.sampled_from(["tq", "rig", "rig01", "TQ001", "矿机001", " hh0001", "node-0001"]),
)
count_texts = st.one_of(
    st.none(),
    st.from_regex(r"\A\s?[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?\s?\Z"),
    st.sampled_from(["nan", "inf", "数量", "", "~", "1e400", "0x10", "30d"]),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(names, min_size=1, max_size=40))
def test_site_expression_matches_definition(spark, batch):
    df = spark.createDataFrame([(n,) for n in batch], "w string")
    got = [r["s"] for r in df.select(site_of(F.col("w")).alias("s")).collect()]
    assert got == [python_site(n) for n in batch]


@settings(max_examples=30, deadline=None)
@given(st.lists(count_texts, min_size=1, max_size=40))
def test_count_expression_matches_definition(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r["n"] for r in df.select(count_to_int(F.col("t")).alias("n")).collect()]
    assert got == [python_count(t) for t in batch]


def test_live_counts_sum_to_readings(spark, sf_mid):
    live = rc.live_site_counts(spark, sf_mid).agg(F.sum("live_count")).first()[0]
    assert live == sn.snapshot_ingest(spark, sf_mid).count()


def test_every_reading_lies_in_exactly_one_run(spark, odd):
    runs = dl.worker_runs(spark, odd)
    readings = sn.worker_state(spark, odd)
    assert runs.agg(F.sum("readings")).first()[0] == readings.count()
    r = runs.toPandas()
    r = r.sort_values(["account", "worker", "start_ts"])
    nxt = r.groupby(["account", "worker"])["start_ts"].shift(-1)
    assert ((nxt.isna()) | (r["end_ts"] < nxt)).all()
    assert (r["minutes"] == 15 * r["readings"]).all()
    assert ((r["end_ts"] - r["start_ts"]) == pd.to_timedelta(15 * (r["readings"] - 1), unit="m")).all()

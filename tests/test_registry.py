"""Registry jobs against a brute-force Python builder, plus hand-written YAML edge cases."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rigwatch.operators import registry as reg
from rigwatch.plans import registry as rj
from rigwatch.sources.registry_yaml import parse_body, registry_entries
from rigwatch.sources.tables import REGISTRY_DOCS
from tests import registry_reference as ref
from tests.frames import assert_same


def docs_frame(data_dir):
    return pd.read_parquet(f"{data_dir}/registry_docs.parquet")


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "odd"])
def test_registry_load_matches_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = rj.registry_load(spark, d).toPandas()
    assert_same(got, ref.registry(docs_frame(d)), key=["account", "site"])


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_quarantine_matches_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = rj.registry_quarantine(spark, d).toPandas()
    assert_same(got, ref.quarantine(docs_frame(d)), key=["doc_id", "account", "site", "reason"])


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_wide_and_ingest_match_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(rj.registry_wide(spark, d).toPandas(), ref.wide(docs_frame(d)), key=["account"])
    assert_same(rj.registry_ingest(spark, d).toPandas(), ref.ingest(docs_frame(d)), key=["doc_id", "account"])


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_history_matches_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = rj.registry_history(spark, d).toPandas()
    want = ref.history(docs_frame(d))
    assert_same(got, want, key=["account", "site", "doc_id"])


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "odd"])
def test_changes_match_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = rj.registry_changes(spark, d).toPandas()
    assert_same(got, ref.changes(docs_frame(d)), key=["account", "site", "doc_id"])


def test_unpivot_present_and_counts_laws(spark, sf_mid):
    wide = rj.registry_wide(spark, sf_mid)
    long = rj.registry_unpivot(spark, sf_mid)
    assert long.count() == 3 * wide.count()
    present = rj.registry_present(spark, sf_mid).toPandas()
    assert present["registered_text"].notna().all() and (present["registered_text"] != "nan").all()
    # packing then splitting gives back the unpivoted texts, a null written as nan
    split = rj.counts_split_explode(spark, sf_mid).toPandas()
    if not split["registered_text"].str.startswith("-").any():
        merged = split.merge(long.toPandas(), on=["account", "site"], suffixes=("_split", "_long"))
        assert len(merged) == len(split) == long.count()
        assert (merged["registered_text_split"] == merged["registered_text_long"].fillna("nan")).all()
    groups = rj.registry_group_count(spark, sf_mid).first()["groups"]
    assert groups == wide.count()


# made-up registry files for the edge cases below
EDGE_DOCS = [
    (1, "2026-03-01 00:00:00", "# comment\naccount-record:\n  acc_a: {M: 30, H: '2.0', D: 2.75}\n  acc_b:\n    M: 3.0e1\n    X: 1\n"),
    (2, "2026-03-02 00:00:00", "account-record:\n\tacc_a: {M: 1}\n"),
    (3, "2026-03-03 00:00:00", "account-record:\n  acc_c: {M: 1.0, D"),
    (4, "2026-03-04 00:00:00", ""),
    (5, "2026-03-05 00:00:00", "account-record:\n  账户: {'矿场编号': 数量}\n"),
    (6, "2026-03-06 00:00:00", "account-record:\n  acc_b: {H: nan, D: -2, M: ~}\n  acc_d:\n"),
    (7, "2026-03-06 00:00:00", "account-record:\n  acc_b: {H: '  4 ', D: '1e2'}\n"),
    (8, "2026-03-07 00:00:00", "account-record:\n"),
]


@pytest.fixture(scope="module")
def edge_entries(spark):
    rows = [(i, f"registry/{i}.yml", dt.datetime.fromisoformat(ts), body) for i, ts, body in EDGE_DOCS]
    docs = spark.createDataFrame(rows, REGISTRY_DOCS)
    return registry_entries(docs)


def test_parse_rejects_broken_files():
    assert parse_body("account-record:\n\tacc: {M: 1}\n")[0] is not None
    assert parse_body("account-record:\n  acc: {M: 1, D")[0] is not None
    assert parse_body("")[0] is not None
    assert parse_body("account-record:\n")[0] is not None
    assert parse_body("other: 1\n")[0] is not None
    err, accounts = parse_body("account-record:\n  a: {M: '30.0', H: 2.75, D: ~}\n")
    assert err is None and accounts == [("a", True, [("M", "30.0"), ("H", "2.75"), ("D", None)])]


def test_load_takes_newest_file_per_account(spark, edge_entries):
    got = {(r["account"], r["site"]): (r["registered_count"], r["doc_id"]) for r in reg.load(edge_entries).collect()}
    # acc_b's newest file is doc 7 (same loaded_ts as doc 6, greater doc_id)
    assert got == {
        ("acc_a", "M"): (30, 1),
        ("acc_a", "H"): (2, 1),
        ("acc_a", "D"): (2, 1),
        ("acc_b", "H"): (4, 7),
        ("acc_b", "D"): (100, 7),
    }


def test_quarantine_reasons(spark, edge_entries):
    q = {(r["doc_id"], r["account"], r["site"]): (r["raw_value"], r["reason"]) for r in reg.quarantine(edge_entries).collect()}
    assert q[(2, None, None)] == (None, "unparseable")
    assert q[(3, None, None)] == (None, "unparseable")
    assert q[(4, None, None)] == (None, "unparseable")
    assert q[(8, None, None)] == (None, "unparseable")
    assert q[(1, "acc_b", "X")] == ("1", "bad_site")
    assert q[(5, "账户", "矿场编号")] == ("数量", "bad_site")
    assert q[(6, "acc_b", "H")] == ("nan", "bad_count")
    assert q[(6, "acc_b", "D")] == ("-2", "bad_count")
    assert q[(6, "acc_b", "M")] == (None, "bad_count")
    assert q[(6, "acc_d", None)] == (None, "bad_entry")


def test_ingest_keeps_text_as_written(spark, edge_entries):
    got = {(r["doc_id"], r["account"]): r["sites"] for r in reg.ingest(edge_entries).collect()}
    assert got[(1, "acc_a")] == {"M": "30", "H": "2.0", "D": "2.75"}
    assert got[(1, "acc_b")] == {"M": "3.0e1", "X": "1"}
    assert got[(6, "acc_d")] == {}
    assert got[(6, "acc_b")] == {"H": "nan", "D": "-2", "M": None}


def test_count_text_rules(spark):
    from rigwatch.functions.counts import count_to_int

    texts = ["30", "30.0", "2.75", "-2.75", "1e2", " 7 ", "nan", "数量", "inf", "0x10", "", "1e30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", count_to_int(F.col("t")).alias("n"))
    got = {r["t"]: r["n"] for r in df.collect()}
    assert got == {
        "30": 30, "30.0": 30, "2.75": 2, "-2.75": -2, "1e2": 100, " 7 ": 7,
        "nan": None, "数量": None, "inf": None, "0x10": None, "": None, "1e30": None,
    }


def test_concat_and_split_by_position(spark):
    wide = spark.createDataFrame([("a", "30.0", None, "2.75"), ("b", "-1", "2", "3")], "account string, M string, H string, D string")
    packed = {r["account"]: r["packed"] for r in reg.concat_counts(wide).collect()}
    assert packed == {"a": "30.0-nan-2.75", "b": "-1-2-3"}
    split = reg.split_explode(reg.concat_counts(wide)).where(F.col("account") == "b").orderBy("pos").collect()
    # a negative count adds an element and shifts the labels
    assert [(r["pos"], r["site"], r["registered_text"]) for r in split] == [
        (0, "M", ""), (1, "H", "1"), (2, "D", "2"), (3, None, "3")
    ]

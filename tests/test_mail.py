"""Mailed reports and charts; counts as text. Account names and count texts are made up for the test."""

import datetime as dt
import glob
import os
import xml.etree.ElementTree as ET
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rigwatch.functions.charts import status_chart
from rigwatch.functions.counts import count_to_int
from rigwatch.plans import daily, mail
from rigwatch.session import table_path
from tests.frames import assert_same, run_sql


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_mail_matches_reference_sql_and_carries_its_report(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = mail.daily_report_mail(spark, data).toPandas()
    texts = ["subject", "contents", "attachments"]
    assert_same(got.drop(columns=texts), run_sql(data, mail.DAILY_REPORT_MAIL_SQL), key=["day", "account", "address"])
    row = got.iloc[0]
    report, series, chart = row.attachments
    assert row.account in row.subject and str(row.day) in row.contents
    assert spark.read.parquet(report).count() == row.machines
    assert spark.read.parquet(series).agg(F.sum("readings")).first()[0] > 0
    assert len(files := glob.glob(f"{chart}/part-*")) == 1 and ET.parse(files[0]).getroot().tag.endswith("svg")


def test_mailing_a_day_again_replaces_only_its_messages(spark, sf_small):
    every = mail.daily_report_mail(spark, sf_small)
    day = dt.date(2026, 3, 4)
    before, of_day = every.count(), every.where(F.col("day") == F.lit(day)).count()
    again = mail.daily_report_mail(spark, sf_small, [day])
    assert again.count() == of_day > 0
    outbox = again.inputFiles()[0].split("/day=")[0]
    assert spark.read.parquet(outbox).count() == before


def test_many_small_files_are_spread_over_the_tasks(spark, sf_small):
    mail.daily_status_charts(spark, sf_small)
    for kind in ("series", "charts"):
        files = glob.glob(f"{table_path(spark, sf_small, f'mail/{kind}')}/day=*/account_key=*/part-*")
        folders = {os.path.dirname(f) for f in files}
        tasks = {os.path.basename(f).split("-")[1] for f in files}
        assert len(files) == len(folders) > 8 and len(tasks) > 4


def test_charts_hold_every_count_once(spark, sf_small):
    series = {(r.account, r.hour_start.replace(tzinfo=None), r.state): r.readings for r in daily.status_chart_series(spark, sf_small).collect()}
    seen = {}
    for row in mail.daily_status_charts(spark, sf_small).collect():
        root = ET.fromstring(row.chart)
        rects = [e for e in root.iter() if "data-hour" in e.attrib]
        assert row.readings == sum(int(r.get("data-readings")) for r in rects)
        assert len({round(float(r.get("height")) / int(r.get("data-readings")), 6) for r in rects}) == 1
        for r in rects:
            at = dt.datetime.combine(row.day, dt.time(int(r.get("data-hour"))))
            seen[row.account, at, r.get("data-state")] = int(r.get("data-readings"))
    assert seen == series


def test_chart_is_well_formed_whatever_the_account_is_called(spark):
    bars = F.array(F.struct(F.lit(3).alias("hour"), F.lit("ok").alias("state"), F.lit(5).cast("long").alias("readings")))
    names = ["a<b>&\"c\"'", "矿场 🙂", "\x00\x1b\x7f￾", "]]>", "%s"]
    rows = spark.createDataFrame([(n,) for n in names], "account string")
    for name, chart in rows.select("account", status_chart(F.col("account"), F.to_date(F.lit("2026-03-02")), bars)).collect():
        title = next(ET.fromstring(chart).iter("{http://www.w3.org/2000/svg}text")).text
        assert title == name.translate({0: "�", 0x1B: "�", 0xFFFE: "�"}) + " 2026-03-02"


def test_counts_are_read_exactly(spark):
    texts = [
        "2.99999999999999999999", "9007199254740993", "9223372036854775807", "-9223372036854775808", "9223372036854775808",
        "30.0", "2.75", "-2.75", "1e2", "3.0e1", "0.00123e5", "12345e-3", "1e-400", "-0.5", "1e400", "0e99999999999999999999",
        "000000000000000000000000012", ".5e1", "5.", "+7", " 8 ", "0", "1e18", "9.3e18", "1e-99999999999999999999999999999999999999999",
    ]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", count_to_int(F.col("t"))).collect()
    for text, value in got:
        mantissa, _, exponent = text.strip().partition("e")
        power = max(-500, min(500, int(exponent or 0)))
        want = int(Fraction(mantissa) * Fraction(10) ** power)
        assert value == (want if -(2**63) <= want < 2**63 else None), text
    odd = spark.createDataFrame([(t,) for t in ("nan", "", "1,5", "0x10", "e5", ".", "数量", None)], "t string")
    assert [r[0] for r in odd.select(count_to_int(F.col("t"))).collect()] == [None] * 8

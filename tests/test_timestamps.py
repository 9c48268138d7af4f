"""Observation-time parsing: accepted forms, unreadable values and time-zone independence."""

from __future__ import annotations

import datetime as dt

import pytest

from skyledger.functions.timestamps import with_parsed_time

CASES = [
    ("2016-01-01T00:30:00+01:00", "ok", dt.datetime(2016, 1, 1, 0, 30), "+01:00"),
    ("2016-01-01 23:30:00Z", "ok", dt.datetime(2016, 1, 1, 23, 30), "+00:00"),
    ("2016-01-01", "ok", dt.datetime(2016, 1, 1), None),
    ("  2011-07-02 14:00:00.000 +0200 ", "ok", dt.datetime(2011, 7, 2, 14), "+02:00"),
    ("2016-07-01 00:00:00.000 +0200", "ok", dt.datetime(2016, 7, 1), "+02:00"),
    ("2011-07-02 14:00:59.1234567 -0230", "ok", dt.datetime(2011, 7, 2, 14, 0, 59, 123456), "-02:30"),
    ("2011-07-02T14:00", "ok", dt.datetime(2011, 7, 2, 14), None),
    ("junk", "unparseable", None, None),
    ("not recorded", "unparseable", None, None),
    ("2016-02-30 00:00:00.000 +0100", "unparseable", None, None),
    ("2013-01-01 25:00:00.000 +0100", "unparseable", None, None),
    ("2011-07-02 14:00:60 +0200", "unparseable", None, None),
    ("31.12.2010 10:00", "unparseable", None, None),
    ("   ", "unparseable", None, None),
    (None, "missing", None, None),
    ("", "missing", None, None),
    ("N/A", "missing", None, None),
    ("#N/A", "missing", None, None),
    ("NULL", "missing", None, None),
    ("<NA>", "missing", None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_parse_forms_in_any_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in CASES], "observed_at string")
        got = {r["observed_at"]: r for r in with_parsed_time(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for text, status, ts, offset in CASES:
        row = got[text]
        assert row["status"] == status, text
        assert row["local_ts"] == ts, text
        assert row["utc_offset"] == offset, text
        if ts is not None:
            assert row["local_date"] == ts.date()
            assert row["month"] == ts.month


def test_parse_keeps_every_row(spark, odd):
    from skyledger.sources.tables import read_readings

    readings = read_readings(spark, odd)
    parsed = with_parsed_time(readings)
    assert parsed.count() == readings.count()
    statuses = {r["status"] for r in parsed.select("status").distinct().collect()}
    assert statuses <= {"ok", "missing", "unparseable"}

"""Free-text publication dates."""

import datetime as dt

from pyspark.sql import functions as F

from sahifa.functions.dates import parse_feed_date


def test_date_forms(spark):
    cases = {
        "24/1/2025": (None, dt.date(2025, 1, 24)),
        " 3/12/2026 ": (None, dt.date(2026, 12, 3)),
        "٣/٣/٢٠٢٦": (None, dt.date(2026, 3, 3)),
        "31/2/2026": (None, None),
        "Sun, 01 Mar 2026 23:09:45 +0300": (dt.datetime(2026, 3, 1, 20, 9, 45), dt.date(2026, 3, 1)),
        "2026-03-02T02:02:46+03:00": (dt.datetime(2026, 3, 1, 23, 2, 46), dt.date(2026, 3, 1)),
        "2026-03-02T02:02:46Z": (dt.datetime(2026, 3, 2, 2, 2, 46), dt.date(2026, 3, 2)),
        "": (None, None),
        "1741000000": (None, None),
        "yesterday": (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    at, day = parse_feed_date(F.col("d"))
    got = {r["d"]: (r["at"], r["day"]) for r in df.select("d", at.alias("at"), day.alias("day")).collect()}
    assert got == cases

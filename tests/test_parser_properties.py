"""Property checks of the date parsers over generated wall-clock times."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from clientela.functions import parse_dayfirst, parse_iso_instant

times = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31))


@settings(max_examples=1, deadline=None)
@given(st.lists(times, min_size=40, max_size=40))
def test_written_times_read_back(spark, values):
    values = [v.replace(microsecond=(v.microsecond // 1000) * 1000) for v in values]
    rows = []
    for v in values:
        rows.append((f"{v.day}/{v.month}/{v.year} {v.hour}:{v.minute:02d}:{v.second:02d}", v.replace(microsecond=0)))
        rows.append((f"{v.day:02d}/{v.month:02d}/{v.year} {v.hour:02d}:{v.minute:02d}", v.replace(second=0, microsecond=0)))
        rows.append((f"{v.day:02d}/{v.month:02d}/{v.year}", dt.datetime(v.year, v.month, v.day)))
        rows.append((v.strftime("%Y-%m-%dT%H:%M:%S.") + f"{v.microsecond // 1000:03d}Z", v))
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    got = [r[0] for r in df.select(parse_dayfirst("t")).collect()]
    assert got == [want for _, want in rows]


@settings(max_examples=1, deadline=None)
@given(st.lists(times, min_size=30, max_size=30), st.lists(st.integers(-12 * 60, 14 * 60), min_size=30, max_size=30))
def test_instants_with_offsets(spark, values, offsets):
    rows = []
    for v, off in zip(values, offsets):
        v = v.replace(microsecond=0)
        off = (off // 15) * 15
        sign = "+" if off >= 0 else "-"
        text = v.strftime("%Y-%m-%dT%H:%M:%S") + f"{sign}{abs(off) // 60:02d}:{abs(off) % 60:02d}"
        rows.append((text, v - dt.timedelta(minutes=off)))
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    got = [r[0] for r in df.select(parse_iso_instant(F.col("t"))).collect()]
    assert got == [want for _, want in rows]

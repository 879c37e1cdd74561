import datetime as dt
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from roadpulse.functions.numeric import fixed_text, round_half_even
from roadpulse.functions.text import closure_flag, ustrip
from roadpulse.functions.timeparse import parse_utc, utc_hour, utc_month, utc_weekday

UTC = dt.timezone.utc


def test_ustrip_removes_unicode_space(spark):
    rows = [(" a ",), ("\tb\n",), (" c ",), ("d e",), (None,)]
    out = [r[0] for r in spark.createDataFrame(rows, "s string").select(ustrip("s")).collect()]
    assert out == ["a", "b", "c", "d e", None]


def test_parse_utc_formats(spark):
    rows = [
        ("2024-01-05 10:00:00+00:00", dt.datetime(2024, 1, 5, 10, tzinfo=UTC)),
        ("2024-01-05T10:00:00.123Z", dt.datetime(2024, 1, 5, 10, 0, 0, 123000, tzinfo=UTC)),
        ("2024-01-05 10:00:00", dt.datetime(2024, 1, 5, 10, tzinfo=UTC)),
        ("2024-01-05T10:00:00+05:30", dt.datetime(2024, 1, 5, 4, 30, tzinfo=UTC)),
        (" 2024-01-05T10:00:00Z\n", dt.datetime(2024, 1, 5, 10, tzinfo=UTC)),
        ("2024-01-05 10:00:00.1234567890123-05:00", dt.datetime(2024, 1, 5, 15, 0, 0, 123456, tzinfo=UTC)),
        ("2024-01-05", None),
        ("2024-01-05 10:00", None),
        ("2024-01-05 10:00:00 Europe/Paris", None),
        ("2024-02-31 10:00:00", None),
        ("31-02-2024 25:61", None),
        ("0000-00-00 00:00:00", None),
        ("NaT", None),
        ("2024-01-05 24:00:00", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_utc("s").alias("t")).collect()]
    for (text, want), have in zip(rows, got):
        if want is None:
            assert have is None, text
        else:
            assert have == want.astimezone(UTC).replace(tzinfo=None), text


def test_utc_calendar_fields(spark):
    ts = dt.datetime(2024, 3, 17, 23, 30, tzinfo=UTC)  # a Sunday
    df = spark.createDataFrame([(ts,)], "t timestamp")
    r = df.select(utc_hour(F.col("t")), utc_weekday(F.col("t")), utc_month(F.col("t"))).first()
    assert tuple(r) == (23, 6, 3)


def test_closure_flag(spark):
    texts = ["True", "true", " 1 ", "yes", "YES", "False", "0", "no", "", None, "maybe"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(closure_flag("s")).collect()]
    assert got == [True, True, True, True, True, False, False, False, False, False, False]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=500, allow_nan=False), min_size=1, max_size=40))
def test_fixed_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(fixed_text(F.col("x"), 1), fixed_text(F.col("x"), 0)).collect()
    for v, (one, zero) in zip(values, got):
        assert one == f"{v:.1f}"
        assert zero == f"{v:.0f}"


def test_round_half_even_on_exact_ties(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 0)).collect()]
    assert got == [0.0, 2.0, 2.0, 0.0]


def test_parsers_agree_on_odd_exports(spark, odd):
    from roadpulse.functions.timeparse import parse_utc_by_parts
    from roadpulse.sources.tables import read_incident_export, table_path
    raw = read_incident_export(spark, table_path(odd, "incidents"))
    for c in ["start_datetime", "closed_datetime", "modified_datetime", "created_date"]:
        assert raw.filter(~parse_utc(c).eqNullSafe(parse_utc_by_parts(c))).count() == 0, c

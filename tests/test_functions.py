"""Column functions: title normalisation, lenient integer parsing and the metrics,
checked with ANSI mode both on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.functions.casts import parse_int_text
from feedmerge.functions.metrics import roi, total_cost, worldwide_gross
from feedmerge.functions.titles import entity_key, normalise_text, normalise_title


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


TITLES = [
    ("\tA  B\n", "a b"),
    ("   ", ""),
    (None, None),
    ("The Film", "the film"),      # a no-break space is not ASCII whitespace
    ("  The   Dark Knight  ", "the dark knight"),
    ("Inception", "inception"),
    ("x\x0b\x0cy\r\nz", "x y z"),
    ("Amélie", "amélie"),
]


def test_normalise_title(spark, ansi):
    df = spark.createDataFrame([(t,) for t, _ in TITLES], "t string")
    got = [r[0] for r in df.select(normalise_title("t")).collect()]
    assert got == [e for _, e in TITLES]
    assert [normalise_text(t) for t, _ in TITLES] == [e for _, e in TITLES]


def test_normalise_title_is_idempotent(spark):
    df = spark.createDataFrame([(t,) for t, _ in TITLES], "t string")
    once = df.select(normalise_title("t").alias("n"))
    twice = once.select(normalise_title("n").alias("n"))
    assert once.collect() == twice.collect()


YEARS = [
    (" 1999 ", 1999), ("1999.7", 1999), ("2010.0", 2010), ("+12", 12), ("-3.5", -3),
    ("1e3", None), ("", None), (".5", None), ("99999999999", None), ("n/a", None), ("TBD", None),
    (None, None), ("2010.", None), ("\t2010", None), ("20 10", None),
]


def test_parse_int_text(spark, ansi):
    df = spark.createDataFrame([(t,) for t, _ in YEARS], "t string")
    got = [r[0] for r in df.select(parse_int_text("t")).collect()]
    assert got == [e for _, e in YEARS]


METRICS = [
    # domestic, international, budget, marketing -> worldwide, roi
    (200, 100, 100, None, 300, 2.0),
    (0, 0, 100, 0, 0, -1.0),
    (None, 5, 100, 0, None, None),
    (10, 10, None, None, 20, None),
    (10, 10, 0, 0, 20, None),
    (10, 10, -5, 2, 20, None),
    (20003, 0, 20000, None, 20003, 0.0002),      # 1.5e-4 rounds away from zero
    (19997, 0, 20000, None, 19997, -0.0002),
    (1, 2, 3, None, 3, 0.0),
    (9223372036854775807, 1, 10, 0, None, None),  # worldwide overflows
    (9223372036854775806, 0, 9223372036854775807, 5, 9223372036854775806, None),  # cost overflows
    (5, 0, 3, 0, 5, 0.6667),
    (1, 0, 3, 0, 1, -0.6667),
]


def test_metrics(spark, ansi):
    rows = [m[:4] for m in METRICS]
    df = spark.createDataFrame(rows, "d long, i long, b long, m long")
    gross = worldwide_gross("d", "i")
    out = df.select(gross.alias("w"), roi(gross, total_cost("b", "m")).alias("roi")).collect()
    assert [(r["w"], r["roi"]) for r in out] == [(m[4], m[5]) for m in METRICS]


def test_roi_has_no_negative_zero(spark):
    import math

    df = spark.createDataFrame([(99999, 0, 100000, 0)], "d long, i long, b long, m long")
    value = df.select(roi(worldwide_gross("d", "i"), total_cost("b", "m"))).first()[0]
    assert value == 0.0 and math.copysign(1.0, value) == 1.0


def test_roi_ties_round_away_from_zero(spark):
    # Each ratio lies exactly halfway between two multiples of 1e-4.
    cases = [(20003, 20000, 0.0002), (40006, 40000, 0.0002), (200030, 200000, 0.0002),
             (19997, 20000, -0.0002), (60009, 60000, 0.0002), (39994, 40000, -0.0002),
             (100000 + 12345 * 10 + 5, 100000, 1.2346)]
    df = spark.createDataFrame([(g, c) for g, c, _ in cases], "g long, c long")
    got = [r[0] for r in df.select(roi(F.col("g"), F.col("c"))).collect()]
    assert got == [e for _, _, e in cases]


def test_entity_key_skips_null_parts(spark):
    df = spark.createDataFrame([("1917", None), (None, 1917), ("a b", 2001), (None, None)], "t string, y int")
    assert [r[0] for r in df.select(entity_key("t", "y")).collect()] == ["1917", "1917", "a b__2001", ""]


def test_utc_days_ignore_the_session_time_zone(spark):
    import datetime as dt

    from feedmerge.functions.dates import period_from_file_name, utc_date

    before = spark.conf.get("spark.sql.session.timeZone")
    moment = dt.datetime(2025, 3, 1, 2, 30, tzinfo=dt.timezone.utc)
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(moment, "critic/scores_2025-02-28.csv")], "t timestamp, f string")
            row = df.select(utc_date("t").alias("d"), period_from_file_name("f").alias("p")).first()
            assert row["d"] == dt.date(2025, 3, 1) and row["p"] == dt.date(2025, 2, 28)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_normalisation_agrees_between_spark_and_python(spark):
    """Random titles over letters, accents and every kind of space: the column
    function and the lookup-argument function give the same, idempotent result."""
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("aBcÉéøÖz1 -'") + [" ", "\t", "\n", "\r", "\x0b", "\x0c", " ", " "])
    titles = st.lists(st.text(alphabet=alphabet, max_size=12), min_size=1, max_size=40)

    @settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(titles)
    def check(batch):
        df = spark.createDataFrame([(t,) for t in batch], "t string")
        got = [r[0] for r in df.select(normalise_title("t").alias("n")).collect()]
        assert got == [normalise_text(t) for t in batch]
        assert [normalise_text(n) for n in got] == got

    check()


def test_year_text_must_end_after_its_digits(spark):
    from feedmerge.functions.casts import lenient_cast_sql

    texts = spark.createDataFrame([("2010\n",), ("2010\r\n",), (" 2010.5 ",), ("2010x",)], "t string")
    expected = [None, None, 2010, None]
    assert [r[0] for r in texts.select(parse_int_text("t")).collect()] == expected
    assert [r[0] for r in texts.selectExpr(lenient_cast_sql("t", T.StringType(), T.IntegerType())).collect()] == expected


def test_capitals_match_their_simple_lower_case(spark):
    titles = spark.createDataFrame([("\u039f\u0394\u039f\u03a3",), ("\u03bf\u03b4\u03bf\u03c3",), ("\u0130zmir",), ("izmir",)], "t string")
    found = [r[0] for r in titles.select(normalise_title("t")).collect()]
    assert found[0] == found[1] and found[2] == found[3] == "izmir"

"""Calendar, money and image-header expressions on small tables built here."""

from __future__ import annotations

import base64
import datetime as dt

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions import (
    hour_label,
    minus_months,
    month_name,
    parse_local_datetime,
    round_money,
    safe_ratio,
    scale_money,
    weekday_name,
)


def test_parse_accepts_only_local_iso_text(spark):
    texts = [
        "2018-03-11T02:30:00",
        "2018-03-11T02:30:00.123",
        "2017-02-30T10:00:00",  # impossible date
        "2017-01-08T24:14:09",  # hour 24
        "27/06/2017 12:05",  # day first
        "2018-03-11 02:30:00",  # space separator
        " 2018-03-11T02:30:00",  # padded
        "unknown",
        "",
        None,
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_local_datetime("t").alias("ts")
    ).collect()
    got = [r.ts for r in rows]
    assert got[0] == dt.datetime(2018, 3, 11, 2, 30)
    assert got[1] == dt.datetime(2018, 3, 11, 2, 30, 0, 123000)
    assert got[2:] == [None] * 8


def test_calendar_labels_ignore_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist in New York on this day; the label must still be "02".
        row = spark.createDataFrame([("2018-03-11T02:30:00",)], "t string").select(
            hour_label(parse_local_datetime("t")).alias("h"),
            weekday_name(parse_local_datetime("t")).alias("w"),
            month_name(parse_local_datetime("t")).alias("m"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (row.h, row.w, row.m) == ("02", "Sunday", "March")


def test_minus_months_keeps_time_and_clamps_day(spark):
    row = spark.createDataFrame([("2018-08-31T10:11:12",)], "t string").select(
        minus_months(parse_local_datetime("t"), 6).alias("c")
    ).first()
    assert row.c == dt.datetime(2018, 2, 28, 10, 11, 12)


def test_money_rounding_and_division(spark):
    row = spark.createDataFrame([(1.015, 89.45, 10.0, 0)], "a double, p double, r double, u bigint").select(
        round_money(F.col("a")).alias("a"),
        scale_money(F.col("p"), 0.9).alias("d"),
        safe_ratio(F.col("r"), F.col("u")).alias("q"),
    ).first()
    assert row.a == 1.02
    assert row.d == 80.50
    assert row.q is None


def _b64(raw: bytes) -> str:
    return base64.b64encode(raw).decode()


HEADER_CASES = [
    (b"P6\n3 2\n255\n\xff\x00\x80", ("P6", 3, 2, 255)),
    (b"P5\n# made by x\n640 480 # size\n65535\n\x90\x01", ("P5", 640, 480, 65535)),
    (b"P2\r\n2\t1\r\n15\r\n0 7", ("P2", 2, 1, 15)),
    (b"P1\n2 1\n0 1", ("P1", 2, 1, 0)),
    (b"P6\n#\n3 2\n255\n\xff", ("P6", 3, 2, 255)),
    ("P6\n# café\n3 2\n255\n\xff".encode(), None),
    (b"P4\n8 1\n\xff", None),
    (b"P6\nx 2\n255\n", None),
]


def _python_header(raw: bytes):
    """Brute-force reading of the same rules, byte by byte."""
    cut = bytearray()
    for b in raw:
        if b >= 128:
            break
        cut.append(b)
    lines = cut.decode("ascii").split("\n")
    tokens = " ".join(line.split("#", 1)[0] for line in lines).split()
    if len(tokens) < 4:
        return None
    try:
        return (tokens[0], int(tokens[1]), int(tokens[2]), int(tokens[3]))
    except ValueError:
        return None


_ws = st.sampled_from([" ", "\t", "\r\n", "\n", "  "])
_comment = st.sampled_from(["", "# note\n", "#\n", "# x y z\n"])


def _python_magic(raw: bytes):
    cut = bytearray()
    for b in raw:
        if b >= 128:
            break
        cut.append(b)
    lines = cut.decode("ascii").split("\n")
    tokens = " ".join(line.split("#", 1)[0] for line in lines).split()
    return tokens[0] if tokens else None


def _decode(data):
    import binascii

    if data is None:
        return None
    try:
        return base64.b64decode("".join(data.split("\n")).replace("\r", ""), validate=True)
    except (binascii.Error, ValueError):
        return None


def test_time_with_a_final_line_break_is_rejected(spark):
    from orderlens.functions.timeparts import parse_local_datetime

    df = spark.createDataFrame([("2018-03-05T07:08:09\n",), ("2018-03-05T07:08:09",)], "t string")
    assert [r[0] is None for r in df.select(parse_local_datetime("t")).collect()] == [True, False]

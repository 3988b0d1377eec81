"""Edge-case tests for the column expression helpers."""

from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fleetwarden.functions import http, paths, text, times

MANY_HOSTS = [f"host{n}.invalid" for n in range(40)]

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.ascii_lower, {"AÄ\u212aİz": "aÄ\u212aİz"}),
        (text.trim_blanks, {" \ta b\r\t": "a b\r"}),
        (text.lines, {"a\r\r\nb\rc\n\nd\r": ["a\r", "b\rc", "", "d", ""]}),
        (
            lambda c: text.contains_any_ignore_case(c, "ask", "a.k"),
            {"ASK": True, "aſk": False, "a.K": True},
        ),
        (
            lambda c: text.contains_any(c, MANY_HOSTS),
            {"<host39.invalid>": True, "host1xinvalid": False},
        ),
        (lambda c: text.contains_any(c, []), {"": False, None: None}),
        (
            lambda c: text.contains_any(c, MANY_HOSTS[:16]),
            {"host15.invalid": True, None: None},
        ),
        (
            lambda c: text.contains_any(c, MANY_HOSTS[:17]),
            {"host16.invalid": True, None: None},
        ),
        (
            lambda c: text.contains_any(c, [*MANY_HOSTS, "ho", "[é"]),
            {"ho": True, "[é": True, "h": False},
        ),
        (
            lambda c: http.header_lines(c, "a"),
            {"A: 1 \r\nba:\na:\r\n": "A: 1 \na:", "b:": None},
        ),
        (lambda c: text.first_match(c, "=(.*)"), {"a=": "", "a": None}),
        (
            lambda c: text.version_at_least(c, "2.6.9.1"),
            {
                "2.6.9": False,
                "2.6.9.1": True,
                "2.6.10": True,
                "3": True,
                "02.6.9.0.7": False,
            },
        ),
        (lambda c: text.version_at_least(c, "3.0"), {"3": True, "2.99": False}),
        (
            lambda c: F.array_size(text.shingles(text.tokens(c), 3)),
            {"a b": None, "a(b)é_c": 1, "a b a b a": 2},
        ),
        (paths.parent, {"/é/😀/ü": "/é/😀", "/a": "", "a": ""}),
        (
            lambda c: paths.is_within(c, F.lit("/a")),
            {"/a": True, "/a/b": True, "/ab": False},
        ),
        (
            http.final_status,
            {
                "HTTP/2 301\r\n\r\nhttp/1.1\t404 x\r\n": 404,
                "HTTP/2 200\nHTTP/2 20": None,
                "": None,
            },
        ),
        (
            lambda c: http.header_value(c, "a"),
            {"ba: 1\nA:\t2 \r\na: 3": "2", "b: 1\ra: 2": None},
        ),
        (
            http.url_host,
            {"HTTPS://A.example:8/x": "a.example", "a.example": None, "x://?": ""},
        ),
    ],
)
def test_text_functions(spark, function, expected):
    input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("value"))
    assert (
        dict(input_df.select("value", function(F.col("value"))).collect()) == expected
    )


def test_time_arithmetic_rounds_down_in_utc(spark):
    timestamp = times.timestamp_literal(
        datetime(1970, 1, 1, 0, 59, 59, 500_000, timezone(timedelta(hours=1)))
    )
    epoch = times.timestamp_literal(datetime(1970, 1, 1, tzinfo=UTC))
    result_df = spark.range(1).select(
        times.format_utc(timestamp),
        times.format_utc(times.time_bucket_start(timestamp, times.HOUR)),
        times.utc_date(timestamp).cast("string"),
        times.whole_units_between(epoch, timestamp, times.DAY),
    )
    assert result_df.first() == (
        "1969-12-31 23:59:59 UTC",
        "1969-12-31 23:00:00 UTC",
        "1969-12-31",
        -1,
    )

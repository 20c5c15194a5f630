import math
import re
from contextlib import suppress
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from marketmart.functions import aggregates, geo, numbers, text, times
from marketmart.rules import Calendar, BoundingBox
from tests.support import make_df, collect_sorted


def check(spark, function, schema, cases):
    """Assert that ``function`` matches ``cases``, which maps each argument or argument tuple to its expected result."""
    df = make_df(
        spark, schema, [case if isinstance(case, tuple) else (case,) for case in cases]
    )
    results = df.select(function(*map(col, df.columns))).collect()
    assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases


def test_parse_timestamp_accepts_exactly_two_formats(spark):
    valid_cases = {
        "2017-03-01 23:59:59": datetime(2017, 3, 1, 23, 59, 59),
        "2016-02-29": datetime(2016, 2, 29),
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
    }
    unsupported_formats = [
        "2017",
        "2017-3-1",
        "2017-03-01 10:00",
        "2017-03-01T10:00:00",
        "2017-03-01 10:00:00.5",
        "２０１７-03-01",
    ]
    padded = [" 2017-03-01", "2017-03-01 ", "2017-03-01\n"]
    out_of_range = [
        "2017-02-29",
        "2017-13-01",
        "2017-03-01 24:00:00",
        "2017-03-01 23:59:60",
        "0000-01-01",
    ]
    invalid_cases = dict.fromkeys(
        [None, "", "n/a", *unsupported_formats, *padded, *out_of_range]
    )
    check(spark, times.parse_timestamp, "text string", valid_cases | invalid_cases)


def test_parse_timestamp_matches_python_within_two_edits_of_valid_input(spark):
    def generate_edits(text):
        splits = [
            (text[:start], text[end:])
            for start in range(len(text) + 1)
            for end in (start, start + 1)
        ]
        return {
            head + char + tail for head, tail in splits for char in ["", *"01-+:. TZ\t"]
        }

    def parse_with_python(text):
        if re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text):
            with suppress(ValueError):
                return datetime.strptime(
                    text, "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
                )

    texts = {
        edit2
        for base in ("2017-03-01", "2017-03-01 02:04:05")
        for edit1 in generate_edits(base)
        for edit2 in generate_edits(edit1)
    }
    df = make_df(spark, "text string", [(text,) for text in texts])
    parsed_df = df.withColumn("time", times.parse_timestamp(df.text))
    assert dict(parsed_df.dropna().collect()) == {
        text: parse_with_python(text) for text in texts if parse_with_python(text)
    }


def test_strict_parsing_rejects_invalid_but_allows_missing_timestamps(spark):
    def parse_strict(column):
        return times.parse_timestamp(column, strict=True)

    check(
        spark,
        parse_strict,
        "text string",
        {None: None, "": None, "2017-03-01": datetime(2017, 3, 1)},
    )
    with pytest.raises(SparkRuntimeException, match="Unreadable time: n/a"):
        check(spark, parse_strict, "text string", {"n/a": None})


def test_days_between_uses_calendar_days_and_seconds_between_ignores_dst(spark):
    across_midnight = (datetime(2017, 3, 1, 23, 59), datetime(2017, 3, 2, 0, 1))
    across_dst_change = (datetime(2017, 10, 14, 23), datetime(2017, 10, 15, 2))
    schema = "start timestamp_ntz, end timestamp_ntz"
    check(
        spark,
        times.days_between,
        schema,
        {across_midnight: 1, across_midnight[::-1]: -1},
    )
    check(
        spark,
        times.seconds_between,
        schema,
        {across_midnight: 120, across_dst_change: 3 * 3600},
    )


def test_date_parts(spark):
    df = (
        make_df(spark, "day date", [(date(2017, 10, 15),)])
        .withColumns(times.date_parts("day"))
        .drop("day")
    )
    assert collect_sorted(df) == [(20171015, 2017, 10, "October", 4, "Sunday", 1, 15)]


def test_normalization_changes_only_accents_hyphens_case_and_outer_spaces(spark):
    cases = {
        " São-Tomé ": "sao tome",
        "IBIAÇÁ": "ibiaca",
        "-a-": "a",
        "a  b\t": "a  b\t",
        "a\u0303": "a\u0303",
    }
    check(spark, text.normalize_name, "name string", cases | {None: None})
    check(spark, text.normalize_code, "code string", {" sp ": "SP", "rj\t": "RJ\t"})


def test_label_formatting(spark):
    check(
        spark,
        text.sentence_case,
        "name string",
        {"vila BRANDA": "Vila branda", "édo": "Édo", " A": " a", "": ""},
    )
    check(
        spark,
        lambda name: text.truncate_string(name, 2),
        "name string",
        {"😀😀😀": "😀😀", "a": "a"},
    )
    check(
        spark,
        lambda code: text.map_lookup(code, {"A": "Ay"}),
        "code string",
        {"A": "Ay", "a": None, None: None},
    )
    check(spark, text.format_label, "name string, n int", {("late", 3): "late (3)"})


def test_percent_rounds_half_up(spark):
    cases = {
        (1, 800): Decimal("0.13"),
        (2, 3): Decimal("66.67"),
        (0, 5): 0,
        (0, 0): None,
        (2**62, 2**62): 100,
    }
    check(spark, numbers.percent, "part bigint, whole bigint", cases)


def test_flag_safe_divide_and_bucketize(spark):
    check(spark, numbers.flag, "condition boolean", {True: 1, False: 0, None: 0})
    check(
        spark,
        numbers.safe_divide,
        "a int, b int",
        {(1, 4): 0.25, (1, 0): None, (None, 1): None},
    )
    bucket_cases = {-1: None, 0: "small", 9: "small", 10: "large", None: None}
    check(
        spark,
        lambda value: numbers.bucketize(value, {0: "small", 10: "large"}),
        "value int",
        bucket_cases,
    )


def test_single_value_is_null_unless_all_rows_match(spark):
    df = make_df(
        spark,
        "key int, value string",
        [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "a"), (3, None)],
    )
    assert collect_sorted(df.groupBy("key").agg(aggregates.single_value("value"))) == [
        (1, "a"),
        (2, None),
        (3, None),
    ]


def test_great_circle_distance(spark):
    cases = {
        (-23.1, -46.7, -23.1, -46.7): 0.0,
        (0.0, 0.0, 0.0, 1.0): pytest.approx(111.195, abs=1e-3),
        (12.0, 30.0, -12.0, -150.0): pytest.approx(math.pi * 6371),
        (None, 0.0, 0.0, 0.0): None,
    }
    check(spark, geo.great_circle_km, "a double, b double, c double, d double", cases)


def test_null_coordinate_is_neither_inside_nor_outside_bounding_box(spark):
    points = [(-35.0, -30.0), (6.01, -50.0), (None, -50.0), (None, 50.0)]
    schema = "latitude double, longitude double"
    check(
        spark,
        BoundingBox().contains,
        schema,
        dict(zip(points, [True, False, False, False], strict=True)),
    )
    check(
        spark,
        BoundingBox().excludes,
        schema,
        dict(zip(points, [False, True, False, True], strict=True)),
    )


def test_calendar_bounds_are_inclusive(spark):
    assert Calendar().days(spark).count() == 1096
    cases = {
        datetime(2018, 12, 31, 23, 59): True,
        datetime(2019, 1, 1): False,
        None: None,
    }
    check(spark, Calendar().contains, "time timestamp_ntz", cases)
    with pytest.raises(ValueError, match="before it starts"):
        Calendar(date(2018, 1, 1), date(2017, 1, 1))

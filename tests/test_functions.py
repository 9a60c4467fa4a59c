"""Tests comparing column functions with Python equivalents on generated and malformed text."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, TimestampNTZType

from tests import brute_force
from tests.support import create_df
from tidyroster.functions import json_values, rules, times
from tidyroster.functions.strict import parse_csv_line, strict_cast
from tidyroster.functions.text import fold, is_blank, squeeze

SHORT_TEXT = st.text('sa."\\{}[],: \né😀', max_size=4) | st.sampled_from(
    ["end", "null", "true"]
)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e9, 1e9) | SHORT_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(SHORT_TEXT, children, max_size=3),
    max_leaves=8,
)


@st.composite
def json_texts(draw):
    value = draw(JSON_VALUES | st.dictionaries(SHORT_TEXT, JSON_VALUES, max_size=3))
    text = json.dumps(value, ensure_ascii=draw(st.booleans()))
    if draw(st.booleans()):
        offset = draw(st.integers(0, len(text)))
        text = (
            text[:offset] + draw(SHORT_TEXT) + text[offset + draw(st.integers(0, 1)) :]
        )
    # An unpaired surrogate cannot be encoded as UTF-8.
    return text.replace("\\ud", "\\u4")


def evaluate_expression(spark, data_type, inputs, expression):
    df = create_df(spark, f"place int, value {data_type}", enumerate(inputs))
    return [
        row[1]
        for row in sorted(df.select("place", expression(F.col("value"))).collect())
    ]


@given(st.lists(json_texts(), min_size=40, max_size=40))
def test_json_parsing_conforms_to_spec(spark, texts):
    # The long number exceeds the limit of Spark's built-in JSON parser.
    texts = [
        *texts,
        *(f'{{"a": {text}, "a": 1{"0" * 1000}, "b": {text}}}' for text in texts),
    ]

    def extract_type_and_paths(text):
        value = json_values.parse_value(text)
        return F.struct(json_values.kind(value), json_values.extract_typed_paths(value))

    for text, (json_type, paths) in zip(
        texts, evaluate_expression(spark, "string", texts, extract_type_and_paths)
    ):
        value = brute_force.parse_json(text)
        assert json_type == brute_force.JSON_TYPES.get(type(value)), text
        assert sorted(map(tuple, paths or [])) == sorted(
            set(brute_force.json_paths(value))
        ), text


def test_json_parser_rejects_injected_end_marker(spark):
    malformed_texts = [
        '1,"end"]',
        '1,"end"',
        '1,"\\u0065nd"]',
        "1,end]",
        '"',
        '"\\',
        "1]",
        "[1",
    ]
    assert evaluate_expression(
        spark, "string", malformed_texts, json_values.parse_value
    ) == [None] * len(malformed_texts)


def test_long_and_deeply_nested_json_is_fully_parsed(spark):
    texts = [json.dumps({"long": '"\\' * 200_000}), '{"a":' * 200 + "1" + "}" * 200]
    texts += [
        '{"a":' * 1010 + "{}" + "}" * 1010,
        '{"a":' * 1010 + "{}" + "}" * 1009 + "]",
    ]

    def count_paths(text):
        return F.size(json_values.extract_typed_paths(json_values.parse_value(text)))

    assert evaluate_expression(spark, "string", texts, count_paths) == [
        1,
        200,
        1010,
        None,
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            is_blank,
            {None: True, "": True, "  ": True, "\t": False, "\xa0": False, " a": False},
        ),
        (fold, {" ÀB ": "àb", "\tA\n": "\ta\n", "ΟΔΟΣ": "οδος", "I": "i", None: None}),
        (squeeze, {" a\t\n\v\f\rb ": "a b", "a\xa0\xa0b": "a\xa0\xa0b", "\t": ""}),
        (
            rules.is_bad_email,
            {"A@b.example": False, "a@b.example\n": True, "": True, None: None},
        ),
        (
            rules.is_bad_phone,
            {"+" + "1" * 15: False, "1" * 16: True, "١" * 10: True, None: None},
        ),
    ],
)
def test_text_rules(spark, function, cases):
    assert evaluate_expression(spark, "string", cases, function) == list(cases.values())


def test_csv_fields_follow_strict_quoting(spark):
    cases = {
        "a,b": ["a", "b"],
        ',""': [None, ""],
        ' a ,"b,""c"""': [" a ", 'b,"c"'],
        '"' + '""' * 100_000 + '",\n': ['"' * 100_000, "\n"],
        **dict.fromkeys([None, "", "a", "a,b,", 'a,"b', 'a,b"', 'a,"b"c', 'a, "b"']),
    }
    assert evaluate_expression(
        spark, "string", cases, lambda line: parse_csv_line(line, 2)
    ) == [*cases.values()]


@pytest.mark.parametrize(
    ("kind", "sound", "unsound"),
    [
        (
            LongType(),
            {"-007": -7, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "+1", "1 ", "1.0", "١"],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "0000-01-01"],
        ),
        (
            TimestampNTZType(),
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-03-10T02:30:00",
                "2024-03-10 24:00:00",
                "2024-03-10 02:30:00.1",
                "2024-03-10",
            ],
        ),
    ],
)
def test_strict_cast_accepts_only_expected_format(spread_spark, kind, sound, unsound):
    texts = [*sound, *unsound]
    actual = evaluate_expression(
        spread_spark, "string", texts, lambda text: strict_cast(text, kind)
    )
    assert actual == [*sound.values(), *[None] * len(unsound)]


@given(st.lists(st.datetimes(), min_size=20, max_size=20))
def test_timestamp_functions_are_independent_of_session_time_zone(
    spread_spark, timestamps
):
    timestamps = [datetime(2024, 3, 10, 2, 30), datetime.max, *timestamps]

    def convert(timestamp):
        micros = times.to_epoch_micros(timestamp)
        round_trips = times.from_epoch_micros(micros) == timestamp
        return F.struct(micros, round_trips, times.month_label(timestamp))

    for timestamp, row in zip(
        timestamps,
        evaluate_expression(spread_spark, "timestamp_ntz", timestamps, convert),
    ):
        micros = (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        assert tuple(row) == (micros, True, timestamp.isoformat()[:7])

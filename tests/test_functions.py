"""Test column expressions on synthetic edge cases."""

import pytest
from pyspark.sql.functions import concat, expr, lit

from starsift.functions.categories import distinct_tags, listed_tags
from starsift.functions.dates import parse_date, is_in_year, month_of, year_of
from starsift.functions.json_values import json_number, parse_json_object, json_string
from starsift.functions.scores import pearson
from starsift.functions.text import profile_tokens, simple_tokens, trimmed


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on a string column maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases):
        input_df = spark.createDataFrame([(value,) for value in cases], "value string")
        assert dict(input_df.select("value", expression("value")).collect()) == cases

    return assert_cases


def test_simple_tokens_strip_punctuation_and_split_on_unicode_whitespace(check):
    cases = {
        "Good.Great (food)! don't a1b x_y Été": [
            "goodgreat",
            "food",
            "don't",
            "a1b",
            "x_y",
            "été",
        ],
        " a b　c\r\nd​e ": ["a", "b", "c", "d​e"],
        "ΟΔΟΣ İ": ["οδος", "i̇"],
        "a\x1cb\x1dc\x1ed\x1fe\x1bf": ["a", "b", "c", "d", "e\x1bf"],
        "([,.!?:;]) ": [],
        None: [],
    }
    check(simple_tokens, cases)


def test_profile_tokens_strip_digits_and_split_on_non_word_characters(check):
    cases = {
        "Good.Great (food)! don't a1b x_y Été": [
            "good",
            "great",
            "food",
            "don",
            "t",
            "ab",
            "x_y",
            "été",
        ],
        "cafés a٣b m² \U0001f600": ["cafe", "s", "ab", "m²"],
        "word " * 50_000: ["word"] * 50_000,
        "2024": [],
        None: [],
    }
    check(profile_tokens, cases)


def test_trimming_and_tag_parsing(check):
    check(trimmed, {"\t a b　\n": "a b", " ": "", None: None})
    check(listed_tags, {"A, b,,A\t": ["A", "b", "", "A"], "": [""], None: None})
    check(distinct_tags, {"A, b,,A\t": ["A", "b"], "": [], None: None})


def test_date_parts(check):
    check(
        year_of,
        {
            "2021-01-01": 2021,
            "0042x": 42,
            "202": None,
            " 2021": None,
            "٢٠٢١": None,
            None: None,
        },
    )
    check(
        month_of,
        {"2021-12-99": "2021-12", "2021-13": None, "2021-00": None, "2021/01": None},
    )
    check(
        lambda date: is_in_year(date, 2021),
        {"2021-": True, "12021": False, None: False},
    )
    date_cases = {
        "2024-02-29 x": "2024-02-29",
        "2023-02-29": None,
        "2024-1-01": None,
        "0000-01-01": None,
    }
    check(lambda date: parse_date(date).cast("string"), date_cases)


def test_parse_json_object_requires_exactly_one_object(check):
    accepted = [
        "{}",
        '{"a": 1, "a": 2}',
        '{"other": {"x": 1, "x": ["]"]}}',
        '{"a": "]}"}',
    ]
    rejected = [
        "",
        "null",
        "1",
        "[]",
        "[{}]",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]",
        "{}}",
        "{}]}",
        "{}}]",
        '{"a": 1',
    ]
    rejected += [
        '{"a": NaN}',
        "{'a': 1}",
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "raw\ttab"}',
        '{}, "b": []',
    ]
    cases = dict.fromkeys(accepted, True) | dict.fromkeys(rejected, False)
    check(lambda line: parse_json_object(line, "struct<a: variant>").isNotNull(), cases)


def test_json_values_are_not_type_coerced(check):
    def parse_variant(text):
        return parse_json_object(
            concat(lit('{"a":'), text, lit("}")), "struct<a: variant>"
        )["a"]

    check(
        lambda text: json_string(parse_variant(text)),
        {'"\\u00e9 "': "é ", '"4"': "4", "4": None, "null": None, "[]": None},
    )
    check(
        lambda text: json_number(parse_variant(text)),
        {"4": 4.0, "3.10": 3.1, "5e-1": 0.5, '"4"': None, "true": None},
    )


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ([1, 2, 3], [2, 3, 4], 1.0),
        ([1, 2, 3], [3, 2, 1], -1.0),
        ([1, 2, 3], [1, 3, 2], 0.5),
        ([1, 2, 3], [2, 5, 2], 0.0),
        ([1, 2, 3], [4, 4, 4], None),
        ([1.1, 2.2, 3.3], [3.3, 3.3, 3.3], None),
    ],
)
def test_pearson(spark, first, second, expected):
    ratings_df = spark.createDataFrame(
        zip(map(float, first), map(float, second), strict=True), "x double, y double"
    )
    sums = (expr(f"sum({term})") for term in ("1", "x", "y", "x * x", "y * y", "x * y"))
    assert ratings_df.select(pearson(*sums)).first()[0] == expected

"""Test column expressions against expected values for individual inputs."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, size

from tickerloom.functions import json_values, numbers, text, times, topics
from tickerloom.runtime import create_local_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(function, values, data_type="string"):
        input_df = create_local_df(
            spark, enumerate(values), f"place int, value {data_type}"
        )
        result_df = input_df.select(
            "place", function(col("value")).alias("result")
        ).orderBy("place")
        return result_df.toArrow()["result"].to_pylist()

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(function, cases, data_type="string"):
        assert (
            dict(zip(cases, evaluate(function, list(cases), data_type), strict=True))
            == cases
        )

    return assert_cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_finite_decimal_numbers(check, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    invalid_cases = dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1d", "0x10", "1,5", "1\n", ".", "-", "", None]
    )
    check(
        numbers.parse_decimal,
        {" 1.5 ": 1.5, "-.5": -0.5, "7.": 7.0, "+1e3": 1000.0, **invalid_cases},
    )
    check(
        numbers.parse_whole,
        {"9007199254740993": 9007199254740993, "-1": -1, "1.0": None, "9" * 20: None},
    )
    check(numbers.parse_percent, {"1.5%": 1.5, " -2 % ": -2.0, "%": None, "n/a": None})
    check(numbers.truncate, {1.9: 1, -1.9: -1, 1e30: None}, "double")


def test_numeric_guards_preserve_null_and_reject_non_finite_values(evaluate):
    values = [2.0, -3.0, 0.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(numbers.finite, values, "double") == [
        2.0,
        -3.0,
        0.0,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(numbers.is_price, values, "double") == [
        True,
        False,
        False,
        False,
        False,
        False,
        None,
    ]
    assert evaluate(
        lambda x: numbers.clamp(x, -1.0, 1.0), [2.0, -3.0, 0.5, None], "double"
    ) == [1.0, -1.0, 0.5, None]
    assert evaluate(
        lambda x: numbers.percent_change(lit(3.0), x), [2.0, 0.0], "double"
    ) == [50.0, None]
    assert evaluate(
        lambda x: numbers.row_mean(x, lit(1.0), lit(None)), [3.0, None], "double"
    ) == [2.0, 1.0]


def test_iso_timestamps_without_offset_default_to_utc(check):
    expected_time = datetime(2024, 6, 1, 10, tzinfo=UTC)
    valid_inputs = [
        "2024-06-01T10:00:00",
        "2024-06-01 10:00",
        "2024-06-01T10:00Z",
        "2024-06-01T15:30:00+05:30",
    ]
    valid_inputs += ["2024-06-01T06:00:00.000-0400", "2024-06-01T12:00+02"]
    invalid_inputs = [
        "2024",
        "2024-06",
        "2024-6-1",
        "2024-02-30",
        "2024-06-01T25:00:00",
        "2024-06-01 noon",
        "now",
        "",
    ]
    cases = dict.fromkeys(valid_inputs, expected_time) | dict.fromkeys(invalid_inputs)
    check(times.parse_instant, cases | {"2024-06-01": expected_time.replace(hour=0)})
    check(
        times.parse_day,
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-02-29T00:00": None},
    )
    check(
        times.from_epoch_seconds,
        {
            expected_time.timestamp() + 0.25: expected_time + timedelta(seconds=0.25),
            1e18: None,
        },
        "double",
    )


def test_timestamps_are_floored_to_day_and_window_start(check):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    before_epoch = epoch - timedelta(microseconds=1)
    check(
        times.utc_day,
        {epoch: date(1970, 1, 1), before_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    check(
        lambda x: times.tumbling_window_start(x, 300),
        {epoch: epoch, before_epoch: epoch - timedelta(minutes=5)},
        "timestamp",
    )


@pytest.mark.parametrize("count", [1, 2, 5, 6, 23])
def test_add_weekdays_skips_weekends_from_any_start_date(check, count):
    start_dates = [date(2024, 6, 17) + timedelta(n) for n in range(7)]
    cases = {
        start: np.busday_offset(start, count, roll="backward").item()
        for start in start_dates
    }
    check(lambda start: times.add_weekdays(start, lit(count)), cases, "date")


def test_words_extracts_ascii_letter_sequences(check):
    check(
        text.words,
        {
            "isn't $ABC2go": ["isn", "t", "ABC", "go"],
            "oK café": ["o", "caf"],
            " ": [],
            None: None,
        },
    )


def test_extracts_ticker_from_first_matching_template(check):
    cases = {
        "a_x_b": {"priority": 1, "value": "x_b"},
        "x_b": {"priority": 2, "value": "x"},
        "a_": None,
        "A_x": None,
    }
    check(lambda name: text.match_template(name, ["a_{}", "{}_b"]), cases)


def test_routes_topics_by_exact_prefix(check):
    cases = {
        "stock_data_ab": "ab_stock_data",
        "financial_news_a.b": "a.b_news",
        "economic_indicators_general": "economic_indicators",
        "my-stock_data_ab": "my_stock_data_ab",
    }
    check(
        lambda topic: topics.resolve_collection(
            topic, topics.strip_topic_prefix(topic)
        ),
        cases,
    )


def test_json_validation_matches_strict_parser(spark):
    # Synthetic, deliberately corrupted input: random mutations of a few valid JSON values.
    originals = [
        '{"a": [1, {"b": null}], "c": "x\\n\\u00e9", "d": -1.5e3}',
        '[{"a": true}]',
        '"text"',
        "12",
        "{}",
    ]
    rng = random.Random(1)
    texts = ['{"a": NaN}', '{"a": 1}]', '{"a": 1},{"b": 2}', '{"a": 01}', "{'a': 1}"]
    for original in rng.choices(originals, k=3000):
        pos = rng.randrange(len(original) + 1)
        texts.append(
            original[:pos]
            + rng.choice([*'{}[]",:\\ 0x\t', ""])
            + original[pos + rng.choice([0, 1, 99]) :]
        )

    def classify_json(candidate):
        try:
            return isinstance(json.loads(candidate, parse_constant=int), dict), True
        except ValueError:
            return False, False

    input_df = create_local_df(spark, zip(set(texts)), "text string")
    parsed_df = json_values.with_json_fields(input_df, "text")
    results = parsed_df.select(
        "text", col("fields").isNotNull(), json_values.is_json(col("text"))
    ).collect()
    assert {row[0]: row[1:] for row in results} == {
        candidate: classify_json(candidate) for candidate in texts
    }


def test_json_fields_preserve_types_and_use_last_duplicate_key(spark):
    document = '{"twice": 1, "digits": "1.5", "twice": 2.5, "nothing": null, "flag": true, "big": 9007199254740993}'
    fields = col("fields")
    row = (
        json_values.with_json_fields(
            create_local_df(spark, [(document,)], "text string"), "text"
        )
        .select(
            size(fields),
            *(
                json_values.as_number(fields[name])
                for name in ("twice", "digits", "nothing", "flag")
            ),
            *(
                json_values.cast_number_lenient(fields[name])
                for name in ("digits", "flag")
            ),
            *(json_values.as_string(fields[name]) for name in ("digits", "twice")),
            json_values.as_number(fields["big"], "bigint"),
        )
        .first()
    )
    assert tuple(row) == (
        5,
        2.5,
        None,
        None,
        None,
        1.5,
        None,
        "1.5",
        None,
        9007199254740993,
    )

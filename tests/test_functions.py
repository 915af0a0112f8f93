"""Tests for text parsing and tokenization. The malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from marketlens.functions import parsing, text, times
from tests.comparing import records
from tests.samples import table


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input string to its expected value."""

    def assert_cases(column_fn, cases):
        input_df = table(spark, "text string", [(case,) for case in cases]).repartition(
            1
        )
        actual = records(input_df.withColumn("value", column_fn(F.col("text"))))
        assert {row["text"]: row["value"] for row in actual} == cases

    return assert_cases


def make_unparseable_cases(*texts):
    return dict.fromkeys([None, "", *texts])


def test_parse_amount_accepts_only_finite_decimals(check):
    valid = {" 12.5 ": 12.5, "-3": -3, "+.5": 0.5, "7.": 7, "812e+03": 812_000, "0": 0}
    invalid = make_unparseable_cases(
        "1,204.50", "(5)", "NaN", "Infinity", "inf", "null", "1e999", "1d", "0x1p3"
    )
    check(
        parsing.parse_amount,
        valid | invalid | make_unparseable_cases("\t5", "5\n", "1 2", "٣", ".", "1e"),
    )


def test_parse_price_accepts_only_positive_values(check):
    check(
        parsing.parse_price,
        {"0.01": 0.01} | make_unparseable_cases("0", "-0.0", "-4", "NaN", "1e-999"),
    )


def test_parse_volume_truncates_to_whole_shares(check):
    valid = {"1200.7": 1200, "12E2": 1200, "0": 0, "5000000000": 5_000_000_000}
    check(parsing.parse_volume, valid | make_unparseable_cases("3.1M", "-1", "1e15"))


def test_parse_day_accepts_only_valid_iso_dates(check):
    invalid = make_unparseable_cases(
        "2017-02-29", "05/01/2017", "2017-5-1", "2017", "2017-05-01T00:00"
    )
    check(parsing.parse_day, {" 2016-02-29 ": date(2016, 2, 29)} | invalid)


def test_parse_symbol_trims_spaces_and_uppercases(check):
    check(
        parsing.parse_symbol,
        {" abc ": "ABC", "\tx": "\tX"} | make_unparseable_cases("  "),
    )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu"])
def test_parse_post_time_is_strict_and_ignores_session_timezone(check, set_conf, zone):
    set_conf("spark.sql.session.timeZone", zone)
    raw_timestamp = "Mon May 01 19:45:10 -0400 2017"
    valid = {
        raw_timestamp: datetime(2017, 5, 1, 23, 45, 10),
        "Sun May 01 00:00:00 +1800 2017": datetime(2017, 4, 30, 6),
    }
    invalid = make_unparseable_cases(
        "2017-05-01 13:45:10",
        "Mon may 01 13:45:10 +0000 2017",
        "Mon Feb 30 13:45:10 +0000 2017",
        "Mon May 01 24:00:00 +0000 2017",
        "Mon May 01 13:45:10 +1801 2017",
        "Mon May 1 13:45:10 +0000 2017",
        f"{raw_timestamp}\n",
    )
    check(times.parse_post_time, valid | invalid)
    for column_fn, expected in [
        (times.utc_day, date(2017, 5, 1)),
        (times.time_bucket, datetime(2017, 5, 1, 23)),
        (times.format_post_time, "2017-05-01T23:45:10.000+0000"),
    ]:
        check(
            lambda raw, fn=column_fn: fn(times.parse_post_time(raw)),
            {raw_timestamp: expected, "": None},
        )


def test_letter_tokens_split_on_non_letters(check):
    cases = {
        "#Gain!! don't": ["gain", "don", "t"],
        "ÜBER2Рост": ["über", "рост"],
        None: [],
    }
    check(text.letter_tokens, cases)


def test_control_characters_are_masked(check):
    check(text.mask_control_chars, {"a\nb\u200bc 📈": "a?b?c 📈"})


def test_spaced_words_strip_only_surrounding_punctuation(check):
    cases = {
        "#gain!  «don't» $abc buy ...ab...": ["gain", "don't", "$abc"],
        "📈📈📈": [],
    }
    check(lambda raw: text.spaced_words(raw, 4), cases)
    check(text.spaced_words, {"a, b.c !": ["a", "b.c"]})


def test_mentions_match_whole_names(check):
    check(text.mentioned_cashtags, {"$ab and $AB, not $ABX $": ["$AB", "$ABX"]})
    check(text.mentioned_accounts, {"RT @Some_One: x@y @": ["some_one", "y"]})


def test_sentences_split_on_terminal_punctuation_and_line_breaks(check):
    cases = {
        "Up 1.5 today! Why?\nno idea ... 42": ["Up 1.5 today!", "Why?", "no idea ..."]
    }
    check(text.sentences, cases)

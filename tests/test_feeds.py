"""Tests for feed line parsing. The invalid lines here are synthetic test data."""

import random
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from itertools import product
from json import loads

import pytest
from pyspark.errors import SparkRuntimeException

from mainstreet.functions import json
from mainstreet.operators import feeds
from tests.support import at, row_multiset, lines, get_executed_plan


def loaded(spark, feed, table, *documents):
    parsed_df = feeds.parse_feed(lines(spark, feed.name, *documents), feed)
    table_df = feeds.table_rows(parsed_df, feed, table, keep=["line_id"])
    return table_df.orderBy("line_id").drop("line_id")


def verdicts(spark, feed, documents):
    parsed_df = feeds.parse_feed(lines(spark, feed.name, *documents), feed)
    return [
        (line.reason, line.bad_keys) for line in parsed_df.orderBy("line_id").collect()
    ]


def test_line_must_be_exactly_one_json_object(spark):
    malformed = [
        *("", " ", "null", "7", '"text"', "true", "[]", '[{"text": "a"}]', "timed out"),
        *(
            '{"text": "a"',
            '{"text": "a"} junk',
            '{"text": "a"}}',
            '{"text": "a"}]}',
            "{},",
        ),
        *(
            "{}{}",
            "{}, {}",
            "{'text': 'a'}",
            '{text: "a"}',
            '{"text": "a",}',
            "/* c */ {}",
        ),
        *('{"text": "\\x"}', '{"other": "\\x"}', '{"text": "a\tb"}', '{"other": NaN}'),
        *('{"compliment_count": 01}', '{"other": {"a": }}', '{}], "more": [{}'),
        *(
            '{"text":"a"},{"_end":0}]}',
            '{"text":"a"}],"_line":[{"text":"b"}',
            "\ufeff{}",
        ),
        *("{1: 2}", '{"a": 1.}', '{"a": -}', '{"a": 1e}', '{"a": 1 2}', '{"a": "1}'),
    ]
    assert verdicts(spark, feeds.TIP, malformed) == [("malformed", None)] * len(
        malformed
    )
    valid = [
        "{}",
        ' {"text": "a"}\r',
        '{"_end": 1, "_error": 2, "_line": 3}',
        '{"other": [{}]}',
    ]
    assert verdicts(spark, feeds.TIP, valid) == [(None, None)] * len(valid)
    profile_df = feeds.profile_json_keys(
        lines(spark, "tip", *malformed, '{"other": 1}')
    )
    assert row_multiset(profile_df) == row_multiset([("tip", "other", "number", 1)])


def test_invalid_values_are_reported_by_key(spark):
    invalid_values = {
        "review_count": [
            "n/a",
            "",
            "1,204",
            1.5,
            "1.5",
            2**31,
            -(2**31) - 1,
            True,
            [],
            {},
            "٣",
        ],
        "longitude": [{"k": 1}],
        "latitude": ["33.4N", "NaN", "Infinity", "1e999", "1f", "0x1p3", "", False],
        "stars": ["five", 10, "", "4,5", [4]],
        "name": [{}, ["a"]],
        "categories": [["Pizza"]],
    }
    documents = [
        {key: value} for key, values in invalid_values.items() for value in values
    ]
    expected = [("unfit_value", key) for document in documents for key in document]
    assert verdicts(spark, feeds.BUSINESS, documents) == expected


def test_bad_keys_are_the_json_keys_in_ascending_order(spark):
    document = {"useful": "x", "date": "x", "text": [], "cool": "x", "funny": 1}
    assert verdicts(spark, feeds.REVIEW, [document]) == [
        ("unfit_value", "cool|date|text|useful")
    ]


def test_one_invalid_timestamp_rejects_whole_line(spark):
    valid = "2019-02-28 10:00:00"
    timestamps = [
        "2019-02-29 10:00:00",
        "2019-02-28 24:00:00",
        "2019",
        "now",
        f"{valid}Z",
        "",
    ]
    documents = [{"date": f"{valid}, {timestamp}"} for timestamp in timestamps]
    assert verdicts(spark, feeds.CHECKIN, documents) == [("unfit_value", "date")] * len(
        timestamps
    )
    assert loaded(spark, feeds.CHECKIN, "checkin", *documents).isEmpty()


def test_casts_values_and_preserves_strings(spark):
    documents = [
        {
            "business_id": 7,
            "name": "{a}",
            "city": " Mesa\t",
            "state": True,
            "postal_code": "012",
        },
        {
            "name": "[a]",
            "city": "",
            "latitude": "33.5",
            "stars": "5",
            "review_count": " 7 ",
        },
        '{"NAME": "other key", "stars": 1, "stars": 4.5, "longitude": -1e2, "city": "\\u00e9"}',
    ]
    assert loaded(spark, feeds.BUSINESS, "business", *documents).collect() == [
        ("7", "{a}", " Mesa\t", "true", "012", None, None, None, None),
        (None, "[a]", "", None, None, 33.5, None, Decimal(5), 7),
        (None, None, "é", None, None, None, -100.0, Decimal("4.5"), None),
    ]


def test_integer_column_accepts_whole_numbers_in_any_notation(spark):
    literals = ["12", "12.0", "1.2e1", '"12.00"', '"+12"', '"012"']
    documents = [f'{{"compliment_count": {number}}}' for number in literals]
    tips = loaded(spark, feeds.TIP, "tip", *documents).collect()
    assert [tip.compliment_count for tip in tips] == [12] * len(literals)


def test_integer_column_rejects_tiny_fractional_parts(spark):
    fractions = [
        "1e-30",
        "1.00000000000000001",
        f'"1.{"0" * 40}1"',
        "2147483647.000000001",
    ]
    documents = [f'{{"compliment_count": {number}}}' for number in fractions]
    assert set(verdicts(spark, feeds.TIP, documents)) == {
        ("unfit_value", "compliment_count")
    }


def test_number_loaded_as_string_preserves_formatting(spark):
    numbers = ["1.10", "-0", "1E3"]
    documents = [f'{{"user_id": "\\" 2.50", "text": {number}}}' for number in numbers]
    tips_df = loaded(spark, feeds.TIP, "tip", *documents).select("user_id", "tip_text")
    assert tips_df.collect() == [('" 2.50', number) for number in numbers]


def test_other_iso_timestamp_formats_load_only_when_enabled(spark):
    timestamps = {
        "2019-03-10T02:30:00": "2019-03-10 02:30:00",
        "2019-03-10 02:30:00.1234567": "2019-03-10 02:30:00.123456",
        "2019-03-10T02:30:00.25+02:00": "2019-03-10 02:30:00.250",
        "2019-03-10T02:30:00Z": "2019-03-10 02:30:00",
        "2019-03-10": "2019-03-10 00:00:00",
    }
    invalid = ["2019-02-30T10:00:00", "2019", "2019-03-10+02:00", "2019-03-10T", ""]
    documents = [{"date": text} for text in (*timestamps, *invalid)]
    tips = loaded(
        spark, replace(feeds.TIP, iso_times=True), "tip", *documents
    ).collect()
    assert [tip.tip_date for tip in tips] == list(map(at, timestamps.values()))
    assert loaded(spark, feeds.TIP, "tip", *documents).isEmpty()


def test_lists_explode_to_one_row_per_token(spark):
    categories = {"a": " Pizza , Pizza,\tBars,", "b": "", "c": None, "d": " "}
    documents = [
        {"business_id": key, "categories": text} for key, text in categories.items()
    ]
    expected = [("a", "Pizza"), ("a", "Pizza"), ("a", "\tBars"), ("a", ""), ("d", "")]
    assert row_multiset(
        loaded(spark, feeds.BUSINESS, "business_category", *documents)
    ) == row_multiset(expected)


def test_megabyte_list_loads_without_truncation(spark):
    timestamps = [at("2018-03-11") + timedelta(minutes=n) for n in range(50_000)]
    checkins_df = loaded(
        spark, feeds.CHECKIN, "checkin", {"date": ", ".join(map(str, timestamps))}
    )
    assert (
        sorted(checkin.checkin_date for checkin in checkins_df.collect()) == timestamps
    )


def test_feed_supports_renamed_keys_and_untrimmed_tokens(spark):
    feed = replace(feeds.USER, renamed={"average_stars": "stars"}, trim_tokens=False)
    document = {"user_id": "u", "stars": 3.25, "friends": "a, b", "elite": "2012, 2013"}
    assert loaded(spark, feed, "user_table", document).first().average_stars == Decimal(
        "3.25"
    )
    assert row_multiset(loaded(spark, feed, "user_friend", document)) == row_multiset(
        [("u", "a"), ("u", " b")]
    )
    assert row_multiset(loaded(spark, feed, "user_elite", document)) == row_multiset(
        [("u", 2012), ("u", 2013)]
    )


def test_key_profile_distinguishes_types_and_counts_duplicate_key_once(spark):
    values = ["1", 1, 1.5, 1e300, True, None, {"inner": 1}, []]
    profile_df = feeds.profile_json_keys(
        lines(spark, "tip", *({"k": v} for v in values), '{"k":1,"k":[]}')
    )
    counts = {row.json_type: row.line_count for row in profile_df.collect()}
    assert counts == {
        "string": 1,
        "number": 3,
        "boolean": 1,
        "null": 1,
        "object": 1,
        "array": 2,
    }


def test_key_profile_includes_lines_regardless_of_nested_content(spark):
    line = '{"text":"{","origin":{"k":1,"k":2},"far":1e999,"\\u0071":"null"}'
    profile_df = feeds.profile_json_keys(lines(spark, "tip", line)).select(
        "json_key", "json_type"
    )
    expected = {"text": "string", "origin": "object", "far": "number", "q": "string"}
    assert dict(profile_df.collect()) == expected


def test_loading_parses_once_and_does_not_shuffle(spark, sample_dir):
    parsed_df = feeds.parse_feed(
        spark.read.parquet(f"{sample_dir}/feed_lines.parquet"), feeds.REVIEW
    )
    plan = get_executed_plan(feeds.table_rows(parsed_df, feeds.REVIEW, "review"))
    # One parse for every line, plus one in the fallback branch used only for ambiguous lines.
    assert plan.count('{"_line_') == 2
    assert "Exchange" not in plan
    assert "EqualTo(feed,review)" in plan


@pytest.mark.parametrize("depth", [3, 1_200, 50_000])
def test_nesting_depth_does_not_affect_validation_or_profiling(spark, depth):
    nested = '[{"]\\"{":' * depth + "1.10" + "}]" * depth
    documents = [
        f'{{"origin": {nested}, "text": "[kept]", "user_id": 1.10}}',
        f'{{"text": {nested}, "origin": {{"in": {nested}}}}}',
        f'{{"origin": {nested[:-1]}}}',
        f'{{"text": {nested.replace("1.10", "oops")}}}',
    ]
    expected = [(None, None), ("unfit_value", "text"), *[("malformed", None)] * 2]
    assert verdicts(spark, feeds.TIP, documents) == expected
    tips_df = loaded(spark, feeds.TIP, "tip", *documents).select("tip_text", "user_id")
    assert tips_df.collect() == [("[kept]", "1.10")]
    profile_df = feeds.profile_json_keys(lines(spark, "tip", *documents)).select(
        "json_key", "json_type"
    )
    assert row_multiset(profile_df) == row_multiset(
        [("origin", "array"), ("origin", "object"), ("user_id", "number")]
        + [("text", "string"), ("text", "array")]
    )


@pytest.mark.parametrize(
    "keys",
    # Keys in the second list all collide in the parser's symbol table: Ab and BA share a hash.
    [["k" * 60_000], ["".join(parts) for parts in product(["Ab", "BA"], repeat=12)]],
    ids=["long", "colliding"],
)
def test_unmapped_keys_do_not_break_validation_or_profiling(spark, keys):
    members = ", ".join(f'"{key}" : 1' for key in keys)
    documents = [
        f'{{"text": 0, {members}, "te\\u0078t": "\\"a\\": b", "user_id": 1.10}}',
        f'{{"origin": [{{{members}}}], "text": true, "user_id": null}}',
        f'{{{members}, "bad\\x": 1}}',
        f'{{{members}, "text"}}',
    ]
    expected = [(None, None)] * 2 + [("malformed", None)] * 2
    assert verdicts(spark, feeds.TIP, documents) == expected
    tips_df = loaded(spark, feeds.TIP, "tip", *documents).select("tip_text", "user_id")
    assert row_multiset(tips_df) == row_multiset([('"a": b', "1.10"), ("true", None)])
    profile_df = feeds.profile_json_keys(lines(spark, "tip", *documents)).select(
        "json_key", "json_type"
    )
    assert row_multiset(profile_df) == row_multiset(
        [("text", "string"), ("user_id", "number"), *((key, "number") for key in keys)]
        + [("origin", "array"), ("text", "boolean"), ("user_id", "null")]
    )


def test_parsing_fuzzed_lines_matches_python_json_parser(spark):
    # Synthetic data: one valid line with a few characters inserted, deleted or replaced.
    valid_line = '{"text": "a\\":", "o": {"k": [1, {"": "b"}], "e": {}}, "user_id": 1.10, "text": "c"}'
    rng, documents = random.Random(0), []
    for _ in range(3_000):
        text = valid_line
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text))
            inserted = rng.choice(["", *'"":,{}[]\\ \f1'])
            text = text[:position] + inserted + text[position + rng.randrange(2) :]
        documents.append(text)

    def get_expected_result(text):
        try:
            document = loads(text, parse_float=str, parse_int=str)
        except ValueError:
            return "malformed"
        if not isinstance(document, dict):
            return "malformed"
        values = document.get("text"), document.get("user_id")
        return (
            "unfit_value"
            if any(isinstance(value, dict | list) for value in values)
            else values
        )

    parsed_rows = feeds.parse_feed(lines(spark, "tip", *documents), feeds.TIP).collect()
    result = {
        row.line_id: row.reason or (row.tip_text, row.user_id) for row in parsed_rows
    }
    assert result == dict(enumerate(map(get_expected_result, documents), 1))


def test_numbers_have_no_length_limit_and_ratings_round_from_exact_decimals(spark):
    long_number = "1" * 5_000
    documents = [
        f'{{"name": {long_number}, "other": 0.{long_number}}}',
        '{"name": 1e999}',
    ]
    documents += ['{"stars": 4.00499999999999999999}', '{"stars": 4.005}']
    assert loaded(spark, feeds.BUSINESS, "business", *documents)[
        "name", "stars"
    ].collect() == [
        (long_number, None),
        ("1e999", None),
        (None, Decimal("4.00")),
        (None, Decimal("4.01")),
    ]


def test_only_ambiguous_lines_are_reparsed(spark, monkeypatch):
    monkeypatch.setattr(
        json, "_numbers_quoted", lambda line: f"string(raise_error({line}))"
    )
    unambiguous = {
        "name": "1.5 Bar",
        "latitude": 33.4512,
        "stars": 4.5,
        "review_count": 0,
    }
    unambiguous |= {
        "postal_code": "85004",
        "hours": {"Monday": None},
        "categories": "Tea, Cake",
    }
    assert verdicts(spark, feeds.BUSINESS, [unambiguous, "{"]) == [
        (None, None),
        ("malformed", None),
    ]
    with pytest.raises(SparkRuntimeException, match="1.50"):
        verdicts(spark, feeds.BUSINESS, ['{"name": 1.50}'])

"""Tests for the text parsing functions. All malformed input is synthetic."""

import json
import random
from datetime import UTC, date, datetime

from pyspark.sql.functions import expr

from tests.odd_rows import SPECIAL_CHARS_TEXT, WIDE_SPACE
from tests.support import march_date, to_records
from tickerloom.functions.clock import market_date, utc_hour
from tickerloom.functions.json_text import (
    decode_list,
    encode_list,
    json_object_sql,
    parse_list,
)
from tickerloom.functions.parsing import (
    day_as_written,
    number,
    read_date,
    read_number,
    utc_day,
)
from tickerloom.functions.text import WHITE_SPACE, ticker_key, trim
from tickerloom.schemas import INPUT_SCHEMAS
from tickerloom.sources.tables import create_local_dataframe
from tickerloom.sources.vendors import extract_news_articles, parse_news_pulls


def check(spark, column_fn, expected: dict, data_type="string"):
    values = list(expected)
    df = create_local_dataframe(
        spark, enumerate(values), f"place int, value {data_type}"
    )
    results = to_records(df.select("place", column_fn("value").alias("result")))
    assert {values[row["place"]]: row["result"] for row in results} == expected


def random_lists(count: int) -> list[list[str]]:
    rng = random.Random(3)
    alphabet = [
        "a",
        "x41",
        "u",
        "'",
        '"',
        "\\",
        ",",
        "]",
        "[",
        " ",
        "\n",
        "\x00",
        "\x7f",
        "\xa0",
        "é",
        "\N{ROCKET}",
    ]
    alphabet += [chr(0xE0001), chr(0xFEFF), chr(0x2028)]
    return [
        [
            "".join(rng.choices(alphabet, k=rng.randrange(7)))
            for _ in range(rng.randrange(4))
        ]
        for _ in range(count)
    ]


def test_trim_removes_only_unicode_whitespace(spark):
    padded = f"{WHITE_SPACE}a \tb{WHITE_SPACE}"
    zero_width = "\N{ZERO WIDTH SPACE}"
    check(
        spark,
        trim,
        {padded: "a \tb", WHITE_SPACE: "", zero_width: zero_width, None: None},
    )


def test_ticker_key_ignores_case_and_padding(spark):
    check(spark, ticker_key, {f" brk.b{WIDE_SPACE}": "BRK.B", "\t": None, None: None})


def test_number_parses_only_finite_ascii_decimals(spark):
    valid_cases = {
        "1": 1.0,
        " -2.50\n": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        f"{WIDE_SPACE}3e-2": 0.03,
    }
    invalid_inputs = [
        "",
        ".",
        "-",
        "e5",
        "1e",
        "12d",
        "7f",
        "0x1F",
        "1,250.50",
        "1 2",
        "nan",
        "inf",
        "1e999",
        "True",
        "١٢",
        None,
    ]
    check(spark, number, {**valid_cases, **dict.fromkeys(invalid_inputs)})


INVALID_DATES = dict.fromkeys(
    [
        None,
        "",
        "2026",
        "2026-3-1",
        "2026-02-29",
        "0000-01-01",
        "2026-03-01 bad",
        "2026-03-01T10:00",
        "2026-03-01T24:00:00",
        "2026-03-01T10:00:60",
        "2026-03-01T10:00:00+0500",
        "2026-03-01T10:00:00.Z",
    ]
)


def test_day_as_written_ignores_time_and_offset(spark):
    valid_cases = {
        " 2024-02-29\n": date(2024, 2, 29),
        "2026-03-01T23:59:59.123456789-05:00": march_date(1),
    }
    check(spark, day_as_written, {**valid_cases, **INVALID_DATES})


def test_utc_day_applies_offset(spark):
    valid_cases = {
        "2026-03-01": march_date(1),
        "2026-03-01".center(40, WIDE_SPACE): march_date(1),
        "2026-03-01 23:59:59": march_date(1),
        "2026-03-01T23:59:59.999999999Z": march_date(1),
        "2026-03-01T18:59:59-05:00": march_date(1),
        "2026-03-01T19:00:00-05:00": march_date(2),
        "2026-03-01T23:45:00-00:30": march_date(2),
        "2026-03-01T05:29:59+05:30": date(2026, 2, 28),
        "2026-03-01T22:00:00+23:00": date(2026, 2, 28),
    }
    check(spark, utc_day, {**valid_cases, **INVALID_DATES})


def test_typed_columns_are_read_without_parsing(spark):
    df = create_local_dataframe(
        spark,
        [(datetime(2026, 3, 1, 23, tzinfo=UTC), march_date(2), float("-inf"), 3)],
        "instant timestamp, day date, price double, count int",
    )
    columns = [
        read_date(df, "instant"),
        read_date(df, "day"),
        read_number(df, "price"),
        read_number(df, "count"),
    ]
    assert tuple(df.select(columns).first()) == (
        march_date(1),
        march_date(2),
        None,
        3.0,
    )


def test_market_date_follows_daylight_saving_time(spark):
    expected = {
        datetime(2026, 3, 8, 4, 30, tzinfo=UTC): march_date(7),
        datetime(2026, 3, 9, 4, 30, tzinfo=UTC): march_date(9),
    }
    check(spark, market_date, expected, "timestamp")


def test_utc_hour_includes_start_boundary(spark):
    expected = {
        datetime(2026, 3, 8, 5, tzinfo=UTC): datetime(2026, 3, 8, 5),
        datetime(2026, 3, 8, 4, 59, 59, 999999, tzinfo=UTC): datetime(2026, 3, 8, 4),
    }
    check(spark, utc_hour, expected, "timestamp")


def test_json_object_sql_accepts_only_single_complete_object(spark):
    invalid_inputs = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}]',
        '{"a": 1},{"a": 2}',
        '[{"a": 1}]',
        "{'a': 1}",
        "",
    ]
    injection_payloads = [
        '{"a": 1}],"closed":true}',
        '{"a": 1},{"_mark":"0"}]',
        '{"a": 1},{"a": 2}]',
    ]
    expected = {
        ' {"a": 1}\n': {"a": 1},
        "{}": {"a": None},
        None: None,
        **dict.fromkeys(invalid_inputs + injection_payloads),
    }
    check(
        spark,
        lambda column: expr(json_object_sql(column, "a: int")).dropFields("_mark"),
        expected,
    )


def test_parse_list_accepts_json_and_list_literals(spark):
    valid_cases = {
        '["a", "b", "a"]': ["a", "b", "a"],
        '[" a ", "", null, 2026, true]': ["a", "2026", "true"],
        "['a', \"it's\",]": ["a", "it's"],
        r"['\x41\101\q\\n']": [r"AA\q\n"],
        f"{WIDE_SPACE}['a']\n": ["a"],
    }
    invalid_or_empty = [
        None,
        "",
        "[",
        "nan",
        '"a"',
        '{"a": 1}',
        '["a", "b',
        '["a"] x',
        "['a' 'b']",
        "['a', b]",
        "[,]",
        "[]",
    ]
    check(spark, parse_list, {**valid_cases, **{text: [] for text in invalid_or_empty}})


def test_parse_list_preserves_json_formatting_and_rejects_injection(spark):
    long_decimal = "0.12345678901234567890123"
    valid_cases = {
        "[1.50, 1e3, -0]": ["1.50", "1e3", "-0"],
        f'["a,]\\"", {long_decimal} , null, false]': ['a,]"', long_decimal, "false"],
        '[[1.0, "]"], {"k": [2,3]}, "\\u0041"]': ['[1.0, "]"]', '{"k": [2,3]}', "A"],
    }
    injection_payloads = [
        '["a"]],"closed":true}',
        '["a"]],"x":[1',
        '["a"],["0"]]',
        '["a"],["x"',
        '["a"]]',
    ]
    check(
        spark, parse_list, {**valid_cases, **{text: [] for text in injection_payloads}}
    )


def test_extract_news_articles_keeps_only_json_objects(spark):
    article = json.dumps({"title": "real", "publishedAt": "2026-03-01"})
    entries = [json.dumps(article), "7", "null", f"[{article}]", article]
    payloads = [f"[{', '.join(entries)}]", json.dumps(f"[{article}]"), article]
    pulls = [
        (pull_id, "A", None, f'{{"status": "ok", "articles": {text}}}')
        for pull_id, text in enumerate(payloads)
    ]
    articles_df = extract_news_articles(
        parse_news_pulls(
            create_local_dataframe(spark, pulls, INPUT_SCHEMAS["news_pulls"])
        )
    )
    assert articles_df.select("pull_id", "pos", "headline").collect() == [
        (0, 4, "real")
    ]


def test_parse_list_matches_python_on_random_lists(spark):
    expected = {}
    for items in [*random_lists(300), [SPECIAL_CHARS_TEXT * 2000] * 20]:
        cleaned_items = [
            item.strip(WHITE_SPACE) for item in items if item.strip(WHITE_SPACE)
        ]
        expected |= {
            serialize(items): cleaned_items for serialize in (repr, ascii, json.dumps)
        }
    check(spark, parse_list, expected)


def test_list_encoding_round_trips(spark):
    lists = random_lists(300)
    df = create_local_dataframe(spark, zip([*lists, None]), "items array<string>")
    assert [
        row[0] for row in df.select(decode_list(encode_list(df, "items"))).collect()
    ] == [*lists, []]

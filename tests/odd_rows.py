"""Edge-case rows for every parsing rule. All data, including the corrupted text, is synthetic."""

import json
from datetime import UTC, date, datetime, timedelta

from tests.support import march_date

NAN, INF = float("nan"), float("inf")
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
SPECIAL_CHARS_TEXT = 'Says "very STRONG", but\\not\r\ngreat?? \N{ROCKET}'
NOON = datetime(2026, 3, 12, 12, tzinfo=UTC)

_FIRST_ID = 5_000_000_000


def _make_rows_with_ids(
    id_column: str, columns: str, rows: list[tuple], **common_fields
) -> list[dict]:
    """Build rows with increasing, non-consecutive IDs. Omitted trailing ``columns`` are treated as null."""
    return [
        {
            id_column: _FIRST_ID + 7 * index,
            **common_fields,
            **dict(zip(columns.split(), row, strict=False)),
        }
        for index, row in enumerate(rows)
    ]


def _payload(*articles, status="ok") -> str:
    return json.dumps({"status": status, "articles": list(articles)})


def _article(title, published_at="2026-03-12T10:00:00Z", **extra_fields) -> dict:
    return {"title": title, "publishedAt": published_at, **extra_fields}


_MARKET = [
    ("ZERO", "2026-03-04", "0", "0"),
    ("ZERO", "2026-03-05", "-0.0", "0"),
    ("ZERO", "2026-03-06", "5", "3e9"),
    ("ZERO", "2026-03-09", "-2", None),
    ("ZERO", "2026-03-10", "-1", "1e999"),
    ("ZERO", "2026-03-11", "0", ".5"),
    ("ZERO", "2026-03-13", "-3", "5."),
    ("ZERO", "2026-03-16", "4", "1"),
    ("LATE", "2026-03-07T23:30:00-05:00", None, None),
    ("LATE", "2026-03-09", "7", "1"),
    ("LATE", f"{WIDE_SPACE}2026-03-09\n", "12d", "1"),
    ("LATE", "2026-03-10 00:00:00.5+09:00", " +8.5\t", "0x1F"),
    ("NOCLOSE", "2026-03-09", "nan", ""),
    ("NOCLOSE", "2026-03-10", "1,250.50", None),
    (" PAD ", "2026-03-09", "3", "1"),
    ("", "2026-03-09", "3", "1"),
    (None, "2026-03-09", "3", "1"),
    (None, None),
    ("LATE", "2026-02-30", "1", "1"),
    ("LATE", "2026-03-11T24:00:00Z", "1", "1"),
    ("LATE", "2026-3-11", "1", "1"),
]

_NEWS = [
    ("ZERO", "2026-03-09", "second", None),
    ("ZERO", "2026-03-08T21:00:00-05:00", f" {SPECIAL_CHARS_TEXT}{WIDE_SPACE}", ""),
    ("ZERO", "2026-03-10T01:00:00+05:30", "second ", None),
    ("ZERO", "2026-03-09", "second", ""),
    ("ZERO", "2026-03-09", "second", None),
    ("ZERO", "2026-03-07", "second", None),
    ("ZERO", "2026-03-08", "a strong weekend", None),
    ("ZERO", "2026-03-17", "after the last bar", None),
    ("ZERO", "2026-03-09", "", None),
    ("zero", "2026-03-09", "\t", None),
    (" PAD ", "2026-03-09", "not very strong " * 400, None),
    ("", "2026-03-09", "great", None),
    ("NOCLOSE", "2026-03-09", "great", None),
    ("ZERO", "2026-03-09", None, None),
    (None, "2026-03-09", "great", None),
    ("ZERO", "2026-03-09 noon", "great", None),
]

_MARKET_PULLS = [
    (
        "ZERO",
        [["Date"], ["Close"]],
        [["2026-03-11", "9"], ["2026-03-12", None], ["2026-03-11", "8"]],
    ),
    (
        "ZERO",
        [[], None, [" ADJ Close "], ["close"], ["Close"]],
        [["2026-03-10", "x", "2", "3", "4"], None, []],
    ),
    (
        "NEW",
        [["Close"], ["Datetime"]],
        [["1", "2026-03-02"], ["junk", "2026-03-12"], ["2", "soon"]],
    ),
    ("DOWN", [["Close"], ["Note"]], [["2026-03-12", "1"]]),
    ("DOWN", [["Date"], ["Close"]], []),
    ("DOWN", [], [["2026-03-12", "1"]]),
    ("DOWN", None, None),
]

_NEWS_PULLS = [
    (
        "ZERO",
        _payload(
            _article(SPECIAL_CHARS_TEXT),
            None,
            3,
            _article(None),
            _article("", url=""),
            _article("x", "1970"),
        ),
    ),
    (
        "ZERO",
        _payload(
            _article("later"),
            _article(SPECIAL_CHARS_TEXT),
            _article("too late", "2026-03-13T21:00:00-04:00"),
        ),
    ),
    ("NEW", json.dumps({"articles": {"title": "no array"}, "status": "ok"})),
    ("DOWN", _payload(_article("wrong case"), status="OK")),
    ("DOWN", _payload(_article("cut off"))[:-1]),
    ("DOWN", _payload(_article("trailing text")) + " and more"),
    ("DOWN", f"[{_payload(_article('inside an array'))}]"),
    ("DOWN", "{'status': 'ok', 'articles': []}"),
]

_GOLD = [
    *(
        ("FLAT", date(2026, 2, 20) + timedelta(days=day), "[]", 5.0, 0.0)
        for day in range(16)
    ),
    (
        "ZERO",
        march_date(2),
        json.dumps([SPECIAL_CHARS_TEXT, None, " ", 7, True, SPECIAL_CHARS_TEXT]),
        0.0,
        1.0,
    ),
    (
        "ZERO",
        march_date(3),
        repr([SPECIAL_CHARS_TEXT + "'", "it's\xa0great\N{EM SPACE}"]),
        0.0,
        INF,
    ),
    ("ZERO", march_date(4), '["superseded"]', 2.0, 1.0),
    ("ZERO", march_date(4), '["cut off', NAN, 1.0),
    ("ZERO", march_date(5), '["great"] and more', -2.0, None),
    ("ZERO", march_date(6), f'{WIDE_SPACE}["great"]\n', 0.0, 1.0),
    ("ZERO", march_date(8), '"great"', 4.0, 1.0),
    ("ZERO", march_date(9), '["replaced by the append"]', 4.0, 1.0),
    ("ZERO", march_date(20), None, 6.0, 1.0),
    *(
        (ticker, march_date(day), "[]", 1.0 + day, 1.0)
        for ticker in ("tie", " TIE", "TIE", " ")
        for day in (5, 6)
    ),
    ("OLD", date(2026, 1, 20), "[]", 1.0, 1.0),
    ("OLD", date(2026, 1, 21), "[]", 2.0, 1.0),
    ("NOCLOSE", march_date(9), "[]", 1.0, 1.0),
    (None, march_date(9), "[]", 1.0, 1.0),
    ("ZERO", None, "[]", 1.0, 1.0),
]

_SENTIMENT = [
    (None, "2026-03-09", "0.5", None),
    (None, "never", "junk", "1"),
    ("LATE", None, "-1", "0"),
    ("ZERO", "2026-03-09T23:00:00-05:00", "0.25", "inf"),
    ("ZERO", "2026-03-09", "0.25", ""),
    ("ZERO", "2026-03-10", None, "1"),
    ("", "2026-03-09", "1", "1"),
]

_REQUESTS = [
    (f" zero{WIDE_SPACE}", f"\n{SPECIAL_CHARS_TEXT} ", NOON),
    ("Tie", "great", datetime(2026, 3, 6, 4, 59, tzinfo=UTC)),
    ("Tie", "great", datetime(2026, 3, 6, 5, tzinfo=UTC)),
    ("OLD", "great", datetime(2026, 2, 17, 12, tzinfo=UTC)),
    ("OLD", "great", datetime(2026, 2, 18, 12, tzinfo=UTC)),
    ("ZERO", WIDE_SPACE, NOON),
    (" ", None, NOON),
]

_CALLS = [
    ('{"append": 3.0}',),
    ('{"append": true}',),
    ('{"append": "007", "lookback_days": null}', "5"),
    ('{"append": null}', "5"),
    ('{"lookback_days": 100000}',),
    ('{"lookback_days": ""}',),
    ('{"tickers": ["ZERO", 7, null, " ZERO ", ["X"]]}',),
    ('{"tickers": null}', None, None, "NOWHERE"),
    ('{"tickers": 7}',),
    ('{"append": 2} and more', None, None, "ZERO,,NOWHERE"),
    ('[{"append": 2}]', None, " "),
]

# Covers a single-node tree, a cycle, a missing child and a NaN threshold.
_NODES = [
    (-1, -1, None, None, None, None, 0.75),
    (-2, -2, "close", 4.5, -3, -99, 0.25),
    (-3, -2, "ticker_ZERO", 0.5, -2, -4, 0.5),
    (-4, -2, "close", NAN, -1, -1, 1.0),
]

_REQUEST_ROWS = _make_rows_with_ids(
    "request_id", "ticker headline received_at", _REQUESTS
)

EDGE_CASE_ROWS = {
    "watchlist": [
        {"ticker": ticker, "company": company, "configured": False}
        for ticker, company in [
            ("ZERO", ' "Zero" 100% '),
            ("NEW", None),
            ("DOWN", ""),
            ("SILENT", None),
        ]
    ],
    "market_raw": _make_rows_with_ids("row_id", "ticker date close volume", _MARKET),
    "news_raw": _make_rows_with_ids("row_id", "ticker date headline url", _NEWS),
    "market_pulls": _make_rows_with_ids(
        "pull_id", "ticker headings cells", _MARKET_PULLS, fetched_at=NOON
    ),
    "news_pulls": _make_rows_with_ids(
        "pull_id", "ticker payload", _NEWS_PULLS, fetched_at=NOON
    ),
    "gold_history": _make_rows_with_ids(
        "row_id", "ticker date headlines_list close volume", _GOLD
    ),
    "tone_feed": _make_rows_with_ids(
        "row_id", "ticker date tone relevance", _SENTIMENT
    ),
    "scoring_requests": _REQUEST_ROWS + _REQUEST_ROWS[::2],
    "ingest_calls": _make_rows_with_ids(
        "call_id",
        "payload arg_lookback_days arg_append arg_tickers",
        _CALLS,
        received_at=NOON,
    ),
    "forest_nodes": _make_rows_with_ids(
        "node_id", "node_id root_id feature threshold left_id right_id share_up", _NODES
    ),
}

"""A small market dataset in which nearly every row is an edge case. All texts and payloads are synthetic."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta

from tests.support import (
    NOON,
    to_json_text,
    make_bar_rows,
    day,
    add_sequential_ids,
    random_walk,
)

LEXICON = [
    {"token": "good", "polarity": 0.7, "subjectivity": 0.6, "valence": 1.9},
    {"token": "bad", "polarity": -0.8, "subjectivity": math.nan, "valence": -2.5},
    {"token": "ok", "polarity": 0.2, "subjectivity": 0.1},
    {"token": "odd", "polarity": math.inf, "subjectivity": 0.9, "valence": math.nan},
    {"token": "not", "factor": -0.5},
    {"token": "very", "factor": 1.6},
    {"token": "rather", "factor": math.nan},
]
TEXTS = [
    "Very GOOD!",
    "not... bad",
    None,
    "",
    "rather good, odd",
    "oK é good🚀bad",
    "very very bad " * 400,
    "ok\nnot",
]


def at(day_number: int, hour: float = 12) -> datetime:
    return datetime.combine(day(day_number), datetime.min.time(), UTC) + timedelta(
        hours=hour
    )


def make_price_file(ticker: str, csv_text: str | None) -> dict:
    return {
        "file_name": f"{ticker}_stock_data.csv",
        "fetched_at": NOON,
        "csv_text": csv_text,
    }


def make_api_response(
    feed: str, subject: str, payload: object, status: int | None = 200
) -> dict:
    channel = "board" if feed == "reddit" else None
    row = {
        "feed": feed,
        "subject": subject,
        "channel": channel,
        "fetched_at": NOON,
        "http_status": status,
    }
    return row | {"payload": to_json_text(payload)}


def make_reddit_listing(*posts: dict) -> dict:
    return {"data": {"children": [{"data": post} for post in posts]}}


def message(
    topic: str,
    offset: int,
    value: object,
    key: str | None = None,
    partition_no: int = 0,
) -> dict:
    row = {
        "topic": topic,
        "partition_no": partition_no,
        "msg_offset": offset,
        "msg_key": key,
    }
    return row | {
        "msg_value": to_json_text(value),
        "sent_at": NOON - timedelta(hours=7 * offset % 50),
    }


def make_tick(
    tick_id: int,
    seconds: float,
    price: float | None,
    volume: int | None = 100,
    **overrides: object,
) -> dict:
    quoted_at = at(3) + timedelta(seconds=seconds)
    received_at = quoted_at + timedelta(seconds=overrides.pop("delay", 1))
    row = {
        "tick_id": tick_id,
        "symbol": "WALK",
        "quoted_at": quoted_at,
        "received_at": received_at,
    }
    return row | {"price": price, "volume": volume, **overrides}


def daily_bars() -> list[dict]:
    rows = make_bar_rows(
        "WALK", random_walk(75, 1), [1000 + 9000 * (i == 30) + i % 7 for i in range(75)]
    )
    rows += make_bar_rows("walk", random_walk(31, 2))
    rows += make_bar_rows("FLAT", [0.1] * 70, [500] * 70)
    rows += make_bar_rows(
        "UP.B", [10 + i + i * i / 100 for i in range(25)], [0, None, 0, *range(22)]
    )
    rows += make_bar_rows(
        "DOWN", [90 - i - i * i / 100 for i in range(25)], [None] * 25
    )
    rows += make_bar_rows('A "quoted", padded name ', random_walk(6, 3))
    rows += make_bar_rows("ONE", [5.0])
    rows += make_bar_rows("BROKEN", [math.nan, math.inf, 0.0, -1.0, None])
    rows += [
        {
            **rows[3],
            "close_price": 101.5,
            "high_price": math.inf,
            "open_price": math.nan,
        }
    ]
    rows += [
        {**rows[4], "close_price": 0.0},
        {**rows[0], "low_price": None, "volume": None},
    ]
    stale_rows = make_bar_rows("STALE", random_walk(95, 4))
    return add_sequential_ids(
        "bar_id",
        rows
        + [
            {**row, "trade_date": row["trade_date"] - timedelta(400)}
            for row in stale_rows
        ],
    )


def price_files() -> list[dict]:
    history = "".join(
        f"{day(i)},1,2,0.5,{close:.2f},{1000 + i}.9\r\n"
        for i, close in enumerate(random_walk(20, 5))
    )
    corrections = (
        f"{day(1)}, 7.5, N/A\n\n{day(1)}, 8.5, -\n{day(2)}, 0, 1\n{day(80)}, 9, 1"
    )
    files = [
        make_price_file(
            "WALK", f"date,1. open,2. high,3. low,4. close,5. volume\r\n{history}"
        ),
        make_price_file("walk", f"Date, Close, Open\n{corrections}"),
        make_price_file(
            "NEW",
            f"close,volume,date\n3,NaN,{day(0)}\n4,1,2024-02-30\n5,1\nclose,volume,date\n6,1,{day(1)},x",
        ),
        make_price_file("NEW", "Date,Open,High,Low,Close,Adj Close,Volume"),
        make_price_file("GONE", '{"Note": "Too many calls."}'),
        make_price_file("GONE", ""),
        make_price_file("GONE", None),
    ]
    return add_sequential_ids("file_id", files)


def api_responses() -> list[dict]:
    now = NOON.timestamp()
    tweet = {
        "id": "9007199254740993",
        "text": "good",
        "author_id": "7",
        "created_at": "2024-06-19T10:00:00.000Z",
    }
    article = {
        "url": "https://paper.example/1",
        "title": "not",
        "description": "bad",
        "source": {"name": None},
    }
    quote = {
        "05. price": "9.5",
        "06. volume": "12",
        "09. change": "-0.1",
        "10. change percent": "-1.5%",
    }
    responses = [
        make_api_response(
            "reddit",
            "WALK",
            make_reddit_listing(
                {"permalink": "/1", "created_utc": now - 60, "title": "bad", "score": 1}
            ),
        ),
        make_api_response(
            "reddit",
            "WALK",
            make_reddit_listing(
                {"permalink": "/1", "created_utc": now - 60, "title": "ok", "score": 2},
                {
                    "permalink": "/1",
                    "created_utc": now - 60,
                    "title": "very",
                    "selftext": "good",
                    "score": "n/a",
                },
                {
                    "permalink": "/edge",
                    "created_utc": now - 168 * 3600,
                    "selftext": None,
                },
                {"permalink": "/old", "created_utc": now - 168 * 3600 - 1},
                {"permalink": "/timeless"},
                {"created_utc": now},
            ),
        ),
        make_api_response(
            "reddit",
            "GONE",
            make_reddit_listing({"permalink": "/2", "created_utc": now}),
        ),
        make_api_response(
            "reddit",
            "NEW",
            make_reddit_listing({"permalink": "/3", "created_utc": now}),
            status=503,
        ),
        make_api_response(
            "reddit", "NEW", '{"data": {"children": [{"data": {"permalink": "/cut"'
        ),
        make_api_response(
            "twitter",
            "WALK",
            {
                "data": [
                    tweet,
                    5,
                    {**tweet, "id": None, "public_metrics": "n/a"},
                    {"text": "x"},
                ]
            },
        ),
        make_api_response("twitter", "NEW", {"meta": {"result_count": 0}}),
        make_api_response("twitter", "NEW", None, status=None),
        make_api_response(
            "news",
            "WALK",
            {
                "status": "ok",
                "articles": [{**article, "publishedAt": "2024-06-19T01:00:00+05:30"}],
            },
        ),
        make_api_response(
            "news",
            "NEW",
            {
                "status": "ok",
                "articles": [{**article, "publishedAt": "soon"}, {"url": ""}],
            },
        ),
        make_api_response("news", "ONE", {"status": "error", "articles": [article]}),
        make_api_response("news", "ONE", "<html>Try again</html>"),
        make_api_response(
            "macro",
            "GDP",
            {
                "observations": [
                    {"date": str(day(-9)), "value": "."},
                    {"date": "n/a", "value": "1"},
                ]
            },
        ),
        make_api_response(
            "macro",
            "M2",
            {
                "observations": [
                    {"date": str(day(0)), "value": str(n)} for n in (1, 2.5)
                ]
            },
        ),
        make_api_response("quote", "UP.B", {"Global Quote": quote}),
        make_api_response(
            "quote",
            "UP.B",
            {"Global Quote": {"01. symbol": "UP.B", "10. change percent": "n/a"}},
        ),
        make_api_response(
            "quote", "UP.B", {"Global Quote": {**quote, "06. volume": "1.5"}}
        ),
        make_api_response(
            "quote", "UP.B", {"Global Quote": {**quote, "05. price": "NaN"}}
        ),
        make_api_response("quote", "UP.B", {"Global Quote": {}}),
    ]
    return add_sequential_ids("response_id", responses)


def stream_messages() -> list[dict]:
    bar = {
        "date": str(day(1)),
        "open": 1,
        "high": 2.5,
        "low": 0.5,
        "close": 2,
        "volume": 10.9,
    }
    post = {
        "text": "good",
        "sentiment_score": 0.05,
        "created_at": "2024-06-18T23:30:00-04:00",
    }
    messages = [
        message(
            "stock_data_walk",
            9,
            {"date": f"{day(1)}T16:00:00", "close": 3, "high": "n/a", "low": None},
        ),
        message("stock_data_walk", 2, {**bar, "ticker": "walk"}),
        message(
            "stock_data_walk", 9, {"date": str(day(1)), "close": 4}, partition_no=1
        ),
        message(
            "stock_data_walk",
            3,
            {"date": str(day(200)), "ticker": "", "open": "1.5"},
            key="other",
        ),
        message("stock_data_walk", 4, {**bar, "date": "2024-02-30"}),
        message("stock_data_walk", 5, {**bar, "date": 20240102, "ticker": 7}),
        message(
            "indicators_up.b", 1, {"date": str(day(1)), "sma_20": 1.5, "macd": 0.1}
        ),
        message(
            "indicators_up.b",
            2,
            {"date": str(day(1)), "indicator": "RSI", "value": 55, "macd": True},
        ),
        message("twitter_sentiment_walk", 1, post),
        message("twitter_sentiment_walk", 2, post),
        message(
            "twitter_sentiment_walk", 3, {"date": str(day(1)), "sentiment_score": 0.9}
        ),
        message("twitter_sentiment_walk", 4, {}),
        message(
            "reddit_sentiment_walk",
            1,
            {**post, "created_utc": 1718000000.5, "processed_at": "2024-06-20"},
        ),
        message(
            "reddit_sentiment_walk",
            2,
            {**post, "created_utc": "1718000000", "sentiment_score": -0.3, "text": 1},
        ),
        message(
            "financial_news_walk", 1, {"title": "good", "source": {"name": "Paper"}}
        ),
        message(
            "economic_indicators_general", 1, {"indicator": "GDP", "date": str(day(-9))}
        ),
        message(
            "economic_indicators_general",
            2,
            {"date": str(day(5)), "value": 4.5},
            key="UNRATE",
        ),
        message("economic_indicators_general", 3, {"date": str(day(5)), "value": 1}),
        message("market-checks", 1, {"date": str(day(1))}),
    ]
    invalid_payloads = [
        None,
        "",
        " \t\r\n",
        "ping",
        '{"date": "2024',
        "[{}]",
        "12",
        "null",
        '"text"',
        "{} {}",
        "{'a': 1}",
    ]
    messages += [
        message("stock_data_walk", 20 + i, value)
        for i, value in enumerate(invalid_payloads)
    ]
    return messages + messages[::3]


def live_messages() -> list[dict]:
    """Return three copies of each stream message: unchanged, at a later offset, and in a new partition."""
    shifts = [{}, {"msg_offset": 100}, {"partition_no": 2}]
    return [
        row | {column: row[column] + delta for column, delta in shift.items()}
        for row in stream_messages()
        for shift in shifts
    ]


def quote_ticks() -> list[dict]:
    prices = random_walk(90, 6)
    ticks = [
        make_tick(
            100 - i, i // 2 * 140, prices[i], 90_000 if i % 29 == 25 else 100 + i % 5
        )
        for i in range(90)
    ]
    ticks += [
        make_tick(200 + i, i, 0.1, 7, symbol="FLAT", change_percent=" 1.5% ")
        for i in range(25)
    ]
    ticks += [
        make_tick(300, 1, None),
        make_tick(301, 2, 0.0),
        make_tick(302, 3, math.nan),
        make_tick(303, 4, 9.0, simulated=True),
    ]
    ticks += [
        make_tick(304, 300, 99.0, None, delay=600),
        make_tick(305, 86_400, 98.0, delay=600.001, change_percent="n/a"),
    ]
    return ticks + ticks[::7]


def store_documents() -> list[dict]:
    documents = [
        (
            "stock_data.walk",
            {
                "date": "2024-01-02T23:00:00-05:00",
                "close": "N/A",
                "Close": "2.5",
                "5. volume": 7.9,
            },
        ),
        (
            "stock_data.walk",
            {
                "date": None,
                "Date": 1704240000,
                "4. close": 3,
                "Adj Close": 2.9,
                "open": True,
            },
        ),
        ("stock_data.walk", {"date": "2024-01-09", "close": "NaN"}),
        ("stock_data.walk", '{"date": "2024-01-10", "close": 1'),
        ("stock_data.WALK", {"date": "2024-01-11", "close": 9}),
        ("walk_stock", {"date": "2024-01-12", "close": 9}),
        ("stock_data_up.b_stock", {"Date": "2024-01-12T00:30:00", "close": -1}),
        ("stock_data.", "[1]"),
        (
            "reddit_data",
            {
                "ticker": " ",
                "symbol": " walk ",
                "created_utc": "last week",
                "date": "2024-01-03",
                "body": "",
            },
        ),
        ("reddit_data", {"created_utc": 1704240000, "title": "no ticker"}),
        (
            "Walk_reddit",
            {
                "timestamp": "2024-01-03T10:00:00Z",
                "selftext": 5,
                "text": "not good",
                "title": None,
            },
        ),
        ("reddit_data.walk", {"title": "no time"}),
        ("connection_checks", {}),
    ]
    return add_sequential_ids(
        "doc_id",
        [
            {"collection_name": name, "doc_json": to_json_text(body)}
            for name, body in documents
        ],
    )


def posts(count: int) -> list[dict]:
    """Return rows with the combined columns of tweets, reddit_posts and news_articles."""
    rows = []
    for i in range(count):
        timestamp = None if i % 17 == 0 else at(i // 3, 23.9 if i % 2 else 0)
        polarity = {5: None, 6: math.nan}.get(i % 13, math.sin(i))
        url = None if i % 11 == 0 else f"https://forum.example/{i % 40}"
        rows.append(
            {
                "ticker": "walk" if i % 10 == 9 else "WALK",
                "created_at": timestamp,
                "published_at": timestamp,
            }
            | {
                "tweet_id": None if i % 4 == 0 else 9007199254740993 + i % 30,
                "author_id": None if i % 8 == 0 else "7",
            }
            | {
                "permalink": url,
                "url": url,
                "subreddit": None if i % 9 == 0 else "board",
            }
            | {"author": "", "score": i - 9}
            | {
                "tweet_text": TEXTS[i % 8],
                "selftext": TEXTS[i % 8],
                "title": TEXTS[i % 5],
                "description": TEXTS[i % 3],
            }
            | {
                "sentiment_polarity": polarity,
                "sentiment_subjectivity": None if i % 3 else 0.5,
            }
        )
    return add_sequential_ids("doc_id", rows)


def macro_observations() -> list[dict]:
    rows = [
        ("GDP", -9, 100.0),
        ("GDP", 20, None),
        ("GDP", 40, 101.0),
        ("gdp", 1, 5.0),
        ("M2", 3, math.nan),
    ]
    rows += [
        (code, n, n / 10)
        for code in ("UNRATE", "CPIAUCSL", "FEDFUNDS")
        for n in (5, 35, 500)
    ]
    return [
        {"indicator_code": code, "obs_date": day(n), "obs_value": value}
        for code, n, value in rows
    ]


def build_all_tables() -> dict[str, list[dict]]:
    return {
        "price_files": price_files(),
        "api_responses": api_responses(),
        "stream_messages": stream_messages(),
        "live_messages": live_messages(),
        "quote_ticks": quote_ticks(),
        "store_documents": store_documents(),
        "daily_bars": daily_bars(),
        "tweets": posts(150),
        "reddit_posts": posts(120),
        "news_articles": posts(100),
        "macro_observations": macro_observations(),
        "sentiment_lexicon": LEXICON,
    }

"""End-to-end job tests with hand-computed expected results. All texts and documents are synthetic."""

import math

import pytest

from tests.odd_market import LEXICON, at
from tests.support import (
    to_json_text,
    make_bar_rows,
    day,
    add_sequential_ids,
    to_sorted_tuples,
)
from tickerloom.jobs import get_all_jobs

JOBS = get_all_jobs()
# The z-score of a single outlier among 19 identical values.
SINGLE_OUTLIER_Z_SCORE = 19 / math.sqrt(20)


@pytest.fixture
def result(spark, tables):
    """Return a function that runs a job on the given input tables and collects its output as sorted tuples."""
    return lambda job, **rows: to_sorted_tuples(
        JOBS[job](spark, tables(sentiment_lexicon=LEXICON, **rows))
    )


def approx_rows(rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def documents(*rows):
    return add_sequential_ids(
        "doc_id",
        [
            {"collection_name": name, "doc_json": to_json_text(body)}
            for name, body in rows
        ],
    )


def bars(*histories):
    return add_sequential_ids("bar_id", sum(histories, []))


def posts(*rows):
    return add_sequential_ids(
        "doc_id",
        [
            {"ticker": "A", "created_at": ts, "published_at": ts, **row}
            for ts, row in rows
        ],
    )


def test_field_profile_groups_by_field_name(result):
    docs = documents(
        ("a", {"Close": 1, "n": None}),
        ("b", {"4. close": "2", "n": 3}),
        ("b", {"n": 4}),
        ("b", "[1]"),
    )
    assert result("document_field_profile", store_documents=docs) == [
        ("4. close", "close", 1, 1, 0, 0, False, True),
        ("Close", "close", 1, 1, 0, 1, True, True),
        ("n", "n", 3, 2, 1, 2, True, False),
    ]


def test_bar_collection_is_resolved_by_name_not_size(result):
    names = ["ab_stock"] * 3 + [
        "stock_data_AB",
        "stock_data_ab",
        "cd_stock_data",
        "cd_stock_data",
        "Stock_data.x",
    ]
    assert result(
        "resolve_bar_collections",
        store_documents=documents(*((name, "cut") for name in names)),
    ) == [
        ("AB", "stock_data_ab", 2, 1, 3),
        ("CD", "cd_stock_data", 3, 2, 1),
    ]


def test_shared_fallback_applies_only_to_tickers_without_dedicated_collection(
    spark, tables
):
    ticker_fields = [
        {"ticker": "AB"},
        {"ticker": "CD"},
        {"symbol": " cd"},
        {"ticker": "EF"},
        {},
    ]
    shared_docs = [
        ("stock_data", {"date": "2024-01-02", "close": close, **fields})
        for close, fields in enumerate(ticker_fields, 1)
    ]
    data_dir = tables(
        store_documents=documents(
            ("ab_stock", {"date": "2024-01-01", "Close": 9}), *shared_docs
        )
    )

    def get_close_prices(**options):
        return to_sorted_tuples(
            JOBS["legacy_bars_normalize"](spark, data_dir, **options),
            "ticker",
            "close_price",
        )

    assert get_close_prices() == [("AB", 9.0)]
    assert get_close_prices(shared_fallback=True) == [
        ("AB", 9.0),
        ("CD", 3.0),
        ("EF", 4.0),
    ]
    assert get_close_prices(shared_fallback=True, tickers=["cd"]) == [("CD", 3.0)]


LEGACY_POSTS = documents(
    (
        "ab_reddit",
        {
            "created_utc": "soon",
            "date": "2024-01-02",
            "title": "good",
            "selftext": 5,
            "body": "not good",
        },
    ),
    (
        "reddit_data",
        {
            "ticker": " ",
            "symbol": " cd ",
            "timestamp": "2024-01-01T07:00:00-05:00",
            "text": "bad",
        },
    ),
    ("reddit_data", {"date": "2024-01-02", "title": "no ticker"}),
    ("ab_reddit", {"title": "no time"}),
)


def test_normalizes_legacy_post_ticker_timestamp_and_text(result):
    assert result("legacy_posts_normalize", store_documents=LEGACY_POSTS) == [
        (1, "AB", at(1, 0), "date", "good", "not good"),
        (2, "CD", at(0), "timestamp", None, "bad"),
    ]


def test_legacy_post_sentiment_uses_title_and_text(result):
    assert result(
        "legacy_posts_sentiment", store_documents=LEGACY_POSTS
    ) == approx_rows(
        [
            (1, "AB", at(1, 0), 0.7, -0.35, 0.175, "positive"),
            (2, "CD", at(0), 0.0, -0.8, -0.4, "negative"),
        ]
    )


@pytest.mark.parametrize(
    ("job", "wanted"),
    [
        (
            "macro_wide_table",
            [
                (day(-5), 7.0, None),
                (day(1), None, 4.0),
                (day(2), None, 5.0),
                (day(9), None, None),
            ],
        ),
        (
            "macro_asof_join",
            [("A", day(0), 1.0, 7.0, None), ("A", day(1), 2.0, 7.0, 4.0)],
        ),
        (
            "macro_same_day_join",
            [("A", day(0), 1.0, None, None), ("A", day(1), 2.0, None, 4.0)],
        ),
    ],
)
def test_pivots_macro_series_to_columns(result, job, wanted):
    observations = [
        ("GDP", -5, 7.0),
        ("GDP", 1, math.nan),
        ("GDP", 9, None),
        ("UNRATE", 1, 4.0),
        ("UNRATE", 2, 5.0),
    ]
    rows = [
        {"indicator_code": code, "obs_date": day(n), "obs_value": x}
        for code, n, x in [*observations, ("gdp", 0, 1.0)]
    ]
    actual = result(
        job, macro_observations=rows, daily_bars=bars(make_bar_rows("A", [1.0, 2.0]))
    )
    assert actual == [(*row, *[None] * 7) for row in wanted]


def test_null_latest_macro_value_is_not_forward_filled(result):
    observations = [
        ("GDP", 1, 7.0),
        ("GDP", 2, None),
        ("gdp", 0, 1.0),
        ("gdp", 3, -2.0),
    ]
    rows = [
        {"indicator_code": code, "obs_date": day(n), "obs_value": value}
        for code, n, value in observations
    ]
    assert result("macro_latest_values", macro_observations=rows) == [
        ("GDP", day(2), None),
        ("gdp", day(3), -2.0),
    ]


SCORED_POSTS = posts(
    (
        at(0, 0),
        {
            "subreddit": "x",
            "title": "",
            "score": 5,
            "num_comments": 2,
            "sentiment_polarity": 0.5,
        },
    ),
    (
        at(0, 23.9),
        {
            "subreddit": "x",
            "score": -7,
            "sentiment_polarity": -0.1,
            "sentiment_subjectivity": 0.4,
        },
    ),
    (at(1, 0), {"subreddit": "y", "sentiment_polarity": math.nan}),
    (at(1, 1), {"title": "no channel"}),
    (None, {"subreddit": "x", "title": "no time", "sentiment_polarity": 1.0}),
)


def test_aggregates_reddit_posts_by_day_and_subreddit(result):
    assert result("reddit_daily_by_channel", reddit_posts=SCORED_POSTS) == approx_rows(
        [
            ("A", day(0), "x", 0.2, 0.4, -2, 2, 1),
            ("A", day(1), "y", None, None, 0, 0, 0),
        ]
    )


def test_article_count_includes_unscored_articles(result):
    assert result("news_daily_sentiment", news_articles=SCORED_POSTS) == approx_rows(
        [("A", day(0), 0.2, 0.4, 2), ("A", day(1), None, None, 2)]
    )


def test_indicator_snapshot_reports_price_jump_and_stale_ticker(result):
    # After a single price change of 2, the fast and slow EMAs move by 2/13 and 2/27 of it, and the signal line by
    # 2/10 of their difference.
    histogram = 2 * (2 / 13 - 2 / 27) * 0.8
    relative_strength = 2 / 14 / 0.001
    bar_rows = bars(make_bar_rows("A", [10.0] * 19 + [12.0]), make_bar_rows("B", [5.0]))
    assert result("latest_indicator_snapshot", daily_bars=bar_rows) == approx_rows(
        [
            (
                "A",
                day(19),
                12.0,
                20.0,
                10.1,
                100 - 100 / (1 + relative_strength),
                histogram,
                "overbought",
                True,
                0,
            ),
            ("B", day(0), 5.0, None, None, None, 0.0, None, False, 19),
        ]
    )


THREE_BARS = bars(make_bar_rows("A", [1.0, 2.0, 3.0], [None, 20, 10]))
TWO_DAYS_OF_POSTS = posts(
    (at(1), {"title": "good", "sentiment_polarity": 0.1}),
    (at(2), {"title": "plain", "sentiment_polarity": 0.2}),
    (at(2), {"selftext": "plain", "sentiment_polarity": 0.6}),
    (at(3), {"title": "bad"}),
)


def test_export_fills_nulls_from_nearest_bar(result):
    positive_score = 1.9 / math.sqrt(1.9**2 + 15) / 2
    assert result(
        "sentiment_price_export", daily_bars=THREE_BARS, reddit_posts=TWO_DAYS_OF_POSTS
    ) == approx_rows(
        [
            ("A", day(0), *[1.0] * 4, 20, positive_score, 1),
            ("A", day(1), *[2.0] * 4, 20, positive_score, 1),
            ("A", day(2), *[3.0] * 4, 10, 0.0, 2),
        ]
    )


def test_imputes_missing_values_with_per_ticker_mean(result):
    bar_rows = bars(
        make_bar_rows("A", [-1.0, math.inf, 4.0], [1, 2, None]),
        make_bar_rows("a", [math.nan], [7]),
    )
    assert result("impute_bar_means", daily_bars=bar_rows) == [
        (1, "A", day(0), *[-1.0] * 4, 1.0, 0),
        (2, "A", day(1), *[1.5] * 4, 2.0, 4),
        (3, "A", day(2), *[4.0] * 4, 1.5, 1),
        (4, "a", day(0), *[0.0] * 4, 7.0, 4),
    ]


def test_first_training_fold_includes_remainder_rows(result):
    assert result(
        "expanding_window_folds",
        daily_bars=bars(make_bar_rows("A", [1.0] * 15), make_bar_rows("B", [1.0] * 5)),
    ) == [
        ("A", 1, 5, 2, day(0), day(4), day(5), day(6)),
        ("A", 2, 7, 2, day(0), day(6), day(7), day(8)),
        ("A", 3, 9, 2, day(0), day(8), day(9), day(10)),
        ("A", 4, 11, 2, day(0), day(10), day(11), day(12)),
        ("A", 5, 13, 2, day(0), day(12), day(13), day(14)),
    ]

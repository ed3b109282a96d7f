"""Test anomaly detectors and approximations that have no SQL equivalent against brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import run_reference_sql, to_sorted_pandas, run_sql, to_sorted_tuples
from tickerloom.operators.neighbours import estimate_knn_distances
from tickerloom.plans.posts import approx_post_coverage
from tickerloom.plans.quotes import approx_anomaly_cutoffs
from tickerloom.runtime import create_local_df

KEY_COLUMNS = ["ticker", "trade_date"]


@pytest.fixture(params=["market_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def brute_force_knn_distances(points: np.ndarray, k: int) -> np.ndarray:
    return np.array(
        [np.partition(np.linalg.norm(points - point, axis=1), k)[k] for point in points]
    )


@pytest.mark.parametrize(
    ("places", "radii"), [([0], [None]), ([0, 1, 3], [3, 2, 3]), ([1] * 101, [0] * 101)]
)
def test_knn_distances_with_few_or_identical_points(spark, places, radii):
    points_df = create_local_df(
        spark,
        [(i, [x, 0]) for i, x in enumerate(places)],
        "id int, point array<double>",
    )
    assert to_sorted_tuples(
        estimate_knn_distances(points_df, ["id"], dimensions=2, block_rows=50)
    ) == list(enumerate(radii))


def test_approx_cutoffs_are_within_one_percent_rank_error(spark, data_dir):
    ticks = to_sorted_pandas(
        run_reference_sql(data_dir, "real_ticks"), "quoted_at", "tick_id"
    )
    abs_returns = ticks.groupby("symbol").price.pct_change().abs().dropna()
    expected = {
        ("symbol", symbol): group for symbol, group in abs_returns.groupby(ticks.symbol)
    } | {("market", "*"): abs_returns}
    result = approx_anomaly_cutoffs(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(expected)
    for row in result:
        sorted_returns = np.sort(expected[row.scope, row.symbol])
        assert (row.moves, row.max_move) == (len(sorted_returns), sorted_returns[-1])
        assert (
            sorted_returns[max(int(0.94 * row.moves), 1) - 1]
            <= row.cutoff
            <= sorted_returns[math.ceil(0.96 * row.moves) - 1]
        )


def test_coverage_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_counts_sql = """
        SELECT platform, if(grouping(ticker) = 1, 'market', 'ticker') AS scope, coalesce(ticker, '*') AS name,
            count(*) AS stored_rows, count(DISTINCT id) AS posts, count(DISTINCT voice) AS voices
        FROM (SELECT 'twitter' AS platform, ticker, tweet_id::VARCHAR AS id, author_id AS voice FROM tweets
            UNION ALL SELECT 'reddit', ticker, permalink, author FROM reddit_posts
            UNION ALL SELECT 'news', ticker, url, outlet FROM news_articles)
        GROUP BY platform, ROLLUP (ticker)"""
    estimates = to_sorted_tuples(approx_post_coverage(spark, data_dir))
    for estimate, expected in zip(
        estimates, to_sorted_tuples(run_sql(data_dir, exact_counts_sql)), strict=True
    ):
        assert estimate[:4] == expected[:4] and estimate[4:] == pytest.approx(
            expected[4:], rel=0.03
        )

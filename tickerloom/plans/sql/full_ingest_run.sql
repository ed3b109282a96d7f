-- uses: price_file_load, news_ingest, tweet_ingest, reddit_ingest, macro_ingest
WITH tickers AS (
    SELECT upper(regexp_replace(file_name, '_stock_data\.csv$', '')) AS ticker FROM price_files
    UNION SELECT subject FROM api_responses WHERE feed IN ('news', 'twitter', 'reddit')
), steps AS (
    SELECT ticker, ticker IN (SELECT ticker FROM price_file_load) AS is_loaded,
        unnest(['load', 'indicators', 'store', 'news', 'twitter', 'reddit']) AS step
    FROM tickers
), stored AS (
    SELECT ticker, unnest(['load', 'indicators', 'store']) AS step FROM price_file_load
    UNION ALL SELECT ticker, 'news' FROM news_ingest WHERE outcome <> 'untouched'
    UNION ALL SELECT ticker, 'twitter' FROM tweet_ingest WHERE outcome <> 'untouched'
    UNION ALL SELECT ticker, 'reddit' FROM reddit_ingest WHERE outcome <> 'untouched'
)
SELECT ticker, step,
    CASE WHEN NOT is_loaded THEN if(step = 'load', 'failed', 'skipped')
        WHEN step IN ('twitter', 'reddit') AND count(stored.step) = 0 THEN 'failed' ELSE 'ok' END AS status,
    if(is_loaded, count(stored.step), 0) AS row_count
FROM steps LEFT JOIN stored USING (ticker, step)
GROUP BY ticker, step, is_loaded
UNION ALL SELECT '*', 'economic', 'ok', count(*) FROM macro_ingest WHERE outcome <> 'untouched'

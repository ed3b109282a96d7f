"""Schemas of the input tables. In tables with an id column, a higher id means a later row."""

MESSAGE_SCHEMA = "topic string, partition_no int, msg_offset bigint, msg_key string, msg_value string, sent_at timestamp"

SCHEMAS = {
    # Fetched CSV files of daily prices, one row per fetch.
    "price_files": "file_id bigint, file_name string, fetched_at timestamp, csv_text string",
    # Raw vendor API responses.
    "api_responses": """
        response_id bigint, feed string, subject string, channel string, fetched_at timestamp, http_status int,
        payload string""",
    # Message log for all topics. Redelivered messages appear as exact duplicates.
    "stream_messages": MESSAGE_SCHEMA,
    # Messages delivered after stream_messages was closed, if it has been.
    "live_messages": MESSAGE_SCHEMA,
    # Polled intraday quotes. Redelivered quotes appear as exact duplicates.
    "quote_ticks": """
        tick_id bigint, symbol string, quoted_at timestamp, received_at timestamp, price double, price_change double,
        change_percent string, volume bigint, simulated boolean""",
    # Export of a schemaless document store.
    "store_documents": "doc_id bigint, collection_name string, doc_json string",
    # Stored daily prices, one row per write.
    "daily_bars": """
        bar_id bigint, ticker string, trade_date date, open_price double, high_price double, low_price double,
        close_price double, volume bigint, stored_at timestamp""",
    # Stored posts, including duplicates from reruns.
    "tweets": """
        doc_id bigint, ticker string, tweet_id bigint, author_id string, created_at timestamp, tweet_text string,
        likes bigint, retweets bigint, sentiment_polarity double, sentiment_subjectivity double""",
    "reddit_posts": """
        doc_id bigint, ticker string, permalink string, subreddit string, created_at timestamp, title string,
        selftext string, author string, score bigint, num_comments bigint, url string, sentiment_polarity double,
        sentiment_subjectivity double""",
    "news_articles": """
        doc_id bigint, ticker string, url string, outlet string, published_at timestamp, title string,
        description string, sentiment_polarity double, sentiment_subjectivity double""",
    # Economic series, unique by code and date.
    "macro_observations": "indicator_code string, obs_date date, obs_value double",
    # User-supplied sentiment lexicon, unique by token.
    "sentiment_lexicon": "token string, polarity double, subjectivity double, valence double, factor double",
}

# Message log files may be nested in subdirectories.
MESSAGE_LOG_TABLES = ("stream_messages", "live_messages")
POST_TABLES = {"twitter": "tweets", "reddit": "reddit_posts", "news": "news_articles"}
OPTIONAL_TABLES = (*POST_TABLES.values(), "macro_observations")

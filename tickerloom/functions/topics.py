"""Topic naming and topic-to-collection routing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    translate,
    when,
)

# Maps each per-ticker data type to its (topic prefix, collection suffix).
TICKER_ROUTES = {
    "stock_data": ("stock_data_", "_stock_data"),
    "indicators": ("indicators_", "_indicators"),
    "twitter": ("twitter_sentiment_", "_twitter"),
    "reddit": ("reddit_sentiment_", "_reddit"),
    "news": ("financial_news_", "_news"),
}
ECONOMIC_PREFIX = "economic_indicators_"
ECONOMIC_TOPIC = "economic_indicators_general"
ECONOMIC_COLLECTION = "economic_indicators"
PREDICTIONS_PREFIX = "stock_predictions_"

TOPIC_PREFIXES = {
    data_type: prefix for data_type, (prefix, _) in TICKER_ROUTES.items()
} | {"economic": ECONOMIC_PREFIX}


def build_ticker_topic(prefix: str, ticker: Column | str) -> Column:
    """Build a topic name from the prefix and the lowercased ticker."""
    return concat(lit(prefix), lower(ticker))


def resolve_topic(data_type: str, key: Column | str) -> Column:
    """Return the topic for a record. Economic series share one topic; other data types have one per ticker."""
    return (
        lit(ECONOMIC_TOPIC)
        if data_type == "economic"
        else build_ticker_topic(TOPIC_PREFIXES[data_type], key)
    )


def topic_has_data_type(topic: Column, *data_types: str) -> Column:
    """Check whether a topic's prefix matches any of the given data types."""
    condition = lit(False)
    for data_type in data_types:
        condition |= topic.startswith(TOPIC_PREFIXES[data_type])
    return condition


def get_topic_data_type(topic: Column) -> Column:
    """Return a topic's data type, or null if its prefix is unknown."""
    return coalesce(
        *(
            when(topic.startswith(prefix), data_type)
            for data_type, prefix in TOPIC_PREFIXES.items()
        )
    )


def strip_topic_prefix(topic: Column) -> Column:
    """Remove the data type prefix from a topic. Topics with an unknown prefix are unchanged."""
    return regexp_replace(topic, f"^({'|'.join(TOPIC_PREFIXES.values())})", "")


def resolve_collection(topic: Column, ticker: Column) -> Column:
    """Return the target collection for a message. Unknown topics are routed to a collection named after the topic."""
    collection = when(topic.startswith(ECONOMIC_PREFIX), ECONOMIC_COLLECTION)
    for prefix, suffix in TICKER_ROUTES.values():
        collection = collection.when(
            topic.startswith(prefix), concat(ticker, lit(suffix))
        )
    return collection.otherwise(translate(topic, "-", "_"))

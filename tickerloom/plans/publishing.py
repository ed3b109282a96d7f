"""Producer jobs for the message topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit, lower, upper

from tickerloom.functions.topics import (
    ECONOMIC_PREFIX,
    ECONOMIC_TOPIC,
    TICKER_ROUTES,
    resolve_topic,
)
from tickerloom.operators.indicators import with_daily_indicators
from tickerloom.operators.joins import union_all
from tickerloom.operators.selection import filter_by_tickers
from tickerloom.plans.prices import INDICATOR_COLUMNS, LOADED_COLUMNS
from tickerloom.runtime import reliable_checkpoint, create_local_df
from tickerloom.sinks.messages import as_messages, publish
from tickerloom.sinks.store import Store
from tickerloom.sources.market import MarketData
from tickerloom.sources.price_files import parse_price_files
from tickerloom.sources.schemas import POST_TABLES


def build_market_messages(data: MarketData, dated: bool = False) -> DataFrame:
    """Build one message per bar, indicator row, post, article and economic record.

    Each message is tagged with its `data_type` and `record_key`. If `dated` is set, daily records also include a
    `date` field, which consumers use as a merge key.
    """

    def build_messages(
        data_type: str, df: DataFrame, record_key_col: str, key_col: str = "ticker"
    ) -> DataFrame:
        metadata_cols = lit(data_type).alias("data_type"), col(record_key_col).cast(
            "string"
        ).alias("record_key")
        payload_df = (
            df.withColumn("date", col(record_key_col))
            if dated and data_type not in POST_TABLES
            else df
        )
        return as_messages(
            payload_df, resolve_topic(data_type, key_col), key_col, *metadata_cols
        )

    bars_df = reliable_checkpoint(
        with_daily_indicators(
            parse_price_files(data.price_files()).select(*LOADED_COLUMNS)
        )
    )
    post_dfs = {
        platform: filter_by_tickers(data.table(table), data.tickers)
        for platform, table in POST_TABLES.items()
    }
    message_dfs = [
        build_messages("stock_data", bars_df.select(*LOADED_COLUMNS), "trade_date"),
        build_messages("indicators", bars_df.select(*INDICATOR_COLUMNS), "trade_date"),
        *(build_messages(platform, df, "doc_id") for platform, df in post_dfs.items()),
        build_messages(
            "economic",
            data.table("macro_observations"),
            "obs_date",
            key_col="indicator_code",
        ),
    ]
    return union_all(message_dfs)


def publish_market_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    brokers: str | None = None,
) -> DataFrame:
    """Publish bars, indicators, posts, news and economic records to their topics as keyed JSON messages.

    Without `brokers`, messages are appended to the `outbox` log, which any consumer can use as its input directory.
    Delivered and failed message counts per topic are written to `delivery_reports/market`.
    """
    published_df = publish(
        Store(spark, out_dir),
        "market",
        build_market_messages(MarketData(spark, data_dir, tickers)),
        brokers,
    )
    return published_df.select(
        "data_type", "msg_key", "record_key", "topic", "msg_value"
    )


def missing_topics(
    spark: SparkSession, data_dir: str, *, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Return the expected topics (per-ticker and economic) that have never received a message."""
    data = MarketData(spark, data_dir, tickers)
    prefixes = lit([prefix for prefix, _ in TICKER_ROUTES.values()])
    ticker_topics_df = (
        data.bar_writes()
        .select(lower("ticker").alias("name"))
        .distinct()
        .withColumn("topic_prefix", explode(prefixes))
        .select(
            concat("topic_prefix", "name").alias("topic"),
            "topic_prefix",
            upper("name").alias("ticker"),
        )
    )
    economic_topic_df = create_local_df(
        spark, [(ECONOMIC_TOPIC, ECONOMIC_PREFIX)], "topic string, topic_prefix string"
    )
    used_topics_df = data.table("stream_messages").select("topic").distinct()
    return union_all([ticker_topics_df, economic_topic_df]).join(
        used_topics_df, "topic", "left_anti"
    )

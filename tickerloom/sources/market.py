"""Readers for the input tables in a data folder, and the cleaned views that all analyses build on."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickerloom import folders
from tickerloom.functions.numbers import is_price
from tickerloom.operators.columns import BAR_KEY
from tickerloom.operators.joins import Lookup, union_all
from tickerloom.operators.keyed import keep_latest
from tickerloom.operators.posts import PLATFORMS, normalize_posts
from tickerloom.operators.selection import filter_by_tickers, is_in_lookback
from tickerloom.runtime import create_local_df, repartition_for_compute
from tickerloom.sources.price_files import ticker_from_file_name
from tickerloom.sources.schemas import (
    MESSAGE_LOG_TABLES,
    OPTIONAL_TABLES,
    POST_TABLES,
    SCHEMAS,
)

log = logging.getLogger(__name__)

# Typical size of a Parquet row group, which cannot be split across tasks.
ROW_GROUP_BYTES = 128 * 1024 * 1024
# Up to this size, parsing a table is faster than shuffling it.
TRIVIAL_BYTES = 256 * 1024


def get_latest_valid_bars(
    raw_bars: DataFrame, value_columns: Sequence[str] = ("close_price", "volume")
) -> DataFrame:
    """Return the latest bar with a finite, positive close for each ticker and day, including its bar_id."""
    return keep_latest(
        raw_bars.filter(is_price("close_price")).select(
            *BAR_KEY, *value_columns, "bar_id"
        ),
        BAR_KEY,
        "bar_id",
    )


@dataclass(frozen=True)
class MarketData:
    """Reader for the tables at `<folder>/<name>.parquet`, each a single file or a directory.

    `tickers` filters the views to those tickers. `lookback_days` limits bars and posts to that many days before the
    latest date with a valid bar.
    """

    spark: SparkSession
    folder: str
    tickers: Sequence[str] | None = None
    lookback_days: int | None = None

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return folders.exists(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        """Read a raw, unfiltered table. Posts and economic series are optional and read as empty if missing."""
        if (
            name in OPTIONAL_TABLES
            and not self.has(name)
            and folders.exists(self.spark, self.folder)
        ):
            log.warning("there is no %s; going on without it", self.path(name))
            return create_local_df(self.spark, [], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            self.path(name), recursiveFileLookup=name in MESSAGE_LOG_TABLES
        )

    def stream(self, *names: str, files_per_batch: int | None = None) -> DataFrame:
        """Read tables that share a schema as a single stream of their existing and new files."""
        reader = self.spark.readStream.schema(SCHEMAS[names[0]]).option(
            "recursiveFileLookup", names[0] in MESSAGE_LOG_TABLES
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A streaming path must be a directory or a glob. The braces make it a glob, which can match a single file.
        return reader.parquet(f"{self.folder}/{{{','.join(names)}}}.parquet")

    def leaves_cores_idle(self, name: str) -> bool:
        """Return whether a table is large enough to justify a shuffle but has far fewer row groups than cores."""
        max_bytes = self.spark.sparkContext.defaultParallelism * ROW_GROUP_BYTES // 2
        return TRIVIAL_BYTES < folders.size(self.spark, self.path(name)) < max_bytes

    def texts(self, name: str) -> DataFrame:
        """Read a table that is expensive to parse, repartitioned by id to use all cores. Large tables skip the shuffle."""
        df = self.table(name)
        return (
            repartition_for_compute(df, df.columns[0])
            if self.leaves_cores_idle(name)
            else df
        )

    def price_files(self) -> DataFrame:
        """Read the fetched price files."""
        return filter_by_tickers(
            self.texts("price_files"), self.tickers, ticker_from_file_name()
        )

    def responses(self, feed: str) -> DataFrame:
        """Read the raw API responses for a feed. Economic series have no ticker, so they skip the ticker filter."""
        feed_responses = self.table("api_responses").filter(col("feed") == feed)
        return (
            feed_responses
            if feed == "macro"
            else filter_by_tickers(feed_responses, self.tickers, "subject")
        )

    def bar_writes(self) -> DataFrame:
        """Read every stored version of the daily bars, including invalid ones."""
        return filter_by_tickers(self.table("daily_bars"), self.tickers)

    def bars(
        self, value_columns: Sequence[str] = ("close_price", "volume")
    ) -> DataFrame:
        """Return the latest valid bar for each ticker and day."""
        return get_latest_valid_bars(
            self.recent(self.bar_writes()), value_columns
        ).drop("bar_id")

    def quotes(self) -> DataFrame:
        """Read all delivered quotes, including duplicates."""
        return filter_by_tickers(self.table("quote_ticks"), self.tickers, "symbol")

    def posts(self, *platforms: str, for_scoring: bool = False) -> DataFrame:
        """Read posts from the given platforms (default: all) in the common post schema, without deduplicating."""
        read_table = self.texts if for_scoring else self.table
        posts = union_all(
            normalize_posts(read_table(POST_TABLES[platform]), platform)
            for platform in platforms or PLATFORMS
        )
        if self.lookback_days is not None and self.last_day:
            lookback_start = datetime.combine(
                self.last_day - timedelta(self.lookback_days), time(), UTC
            )
            posts = posts.filter(col("posted_at") >= lookback_start)
        return filter_by_tickers(posts, self.tickers)

    def recent(self, rows: DataFrame) -> DataFrame:
        """Filter to rows whose trade_date is in the lookback window, or return all rows if there is no window."""
        if self.lookback_days is None or not self.last_day:
            return rows
        return rows.filter(
            is_in_lookback(col("trade_date"), self.lookback_days, self.last_day)
        )

    @cached_property
    def last_day(self) -> date | None:
        """The latest date on which any ticker has a valid bar."""
        return (
            self.table("daily_bars")
            .filter(is_price("close_price"))
            .agg(F.max("trade_date"))
            .first()[0]
        )

    @cached_property
    def lexicon(self) -> Lookup:
        """The sentiment lexicon used to score text."""
        return Lookup.of(self.table("sentiment_lexicon"))

"""Streaming upserts into typed daily record tables: bars, indicators and economic series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, upper, when
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.json_values import as_string
from tickerloom.functions.text import first_non_empty
from tickerloom.operators.columns import BAR_FIELDS, BAR_KEY
from tickerloom.operators.indicators import DAILY_INDICATORS
from tickerloom.operators.macro import MACRO_KEY
from tickerloom.operators.selection import matches_tickers
from tickerloom.runtime import reliable_checkpoint
from tickerloom.sinks.store import Store
from tickerloom.sinks.table import Table
from tickerloom.sources.market import MarketData
from tickerloom.sources.price_files import parse_price_files
from tickerloom.streaming.merge import (
    Payload,
    apply_updates,
    build_batch_updates,
    build_record_schema,
    streamed_update_columns,
)
from tickerloom.streaming.messages import (
    ENVELOPE_COLUMNS,
    inbox,
    read_messages,
    subject,
)
from tickerloom.streaming.runner import (
    AVAILABLE_NOW,
    StreamSchedule,
    with_deduplication,
    start,
    supervise,
)

BAR_PAYLOAD = {
    column: (field, "bigint" if field == "volume" else "double")
    for field, column in BAR_FIELDS.items()
}
# An indicator message contains either a subset of these standard fields or a single name/value pair.
INDICATOR_VALUE_FIELDS = (
    "sma_20",
    "ema_20",
    "rsi_14",
    "macd",
    "macd_signal",
    "macd_hist",
    "volatility",
)
INDICATOR_PAYLOAD = {
    **{name: (name, "double") for name in INDICATOR_VALUE_FIELDS},
    "named_indicator": ("indicator", "string"),
    "named_value": ("value", "double"),
}
MACRO_PAYLOAD = {"obs_value": ("value", "double")}


@dataclass(frozen=True)
class DailyRecordTable:
    """A table with one record per subject and day, updated by messages of a single data type."""

    name: str
    data_type: str
    keys: tuple[str, str]
    payload: Payload

    def table(self, store: Store) -> Table:
        """Return the underlying table in `store`. The table may not exist yet."""
        schema = f"{self.keys[0]} string, {self.keys[1]} date, {build_record_schema(self.payload)}"
        return store.table(self.name, self.keys, schema, clustered_by=self.keys[1])

    def load(self, store: Store, df: DataFrame, version: Column) -> None:
        """Upsert batch rows with unique keys. They overwrite values with a lower `version`, but never streamed values."""
        table = self.table(store)
        updates_df = build_batch_updates(df, self.keys, self.payload, version)
        if table.exists():
            apply_updates(table, reliable_checkpoint(updates_df))
        else:
            table.write(updates_df)

    def _subject(self, tickers: Sequence[str] | None) -> Column:
        if self.data_type == "economic":
            return first_non_empty(as_string(col("fields")["indicator"]), "msg_key")
        return when(matches_tickers(subject(), tickers), upper(subject()))

    def start(
        self,
        data: MarketData,
        store: Store,
        schedule: StreamSchedule,
        brokers: str | None,
    ) -> StreamingQuery:
        """Start a query that upserts messages into the table, dropping those without a subject or day."""
        key_cols = self._subject(data.tickers).alias(self.keys[0]), col("day").alias(
            self.keys[1]
        )
        messages_df = read_messages(data, [self.data_type], schedule, brokers)
        updates_df = messages_df.select(
            *ENVELOPE_COLUMNS, *key_cols, *streamed_update_columns(self.payload)
        ).dropna(subset=list(self.keys))
        inbox_table = inbox(store, f"inbox/{self.name}", updates_df.schema)
        return start(
            updates_df,
            with_deduplication(inbox_table, partial(apply_updates, self.table(store))),
            store,
            self.name,
            schedule,
        )

    def follow(
        self,
        data: MarketData,
        store: Store,
        schedule: StreamSchedule,
        brokers: str | None,
    ) -> DataFrame:
        """Run the upsert query according to `schedule`, then return the table's records."""
        supervise({self.name: self.start(data, store, schedule, brokers)}, schedule)
        return self.table(store).read()


BARS_TABLE = DailyRecordTable("live_bars", "stock_data", BAR_KEY, BAR_PAYLOAD)
INDICATORS_TABLE = DailyRecordTable(
    "received_indicators",
    "indicators",
    BAR_KEY,
    dict.fromkeys(("close_price", *DAILY_INDICATORS), (None, "double"))
    | INDICATOR_PAYLOAD,
)
ECONOMIC_SERIES_TABLE = DailyRecordTable(
    "live_macro", "economic", MACRO_KEY, MACRO_PAYLOAD
)


def stream_bar_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    schedule: StreamSchedule = AVAILABLE_NOW,
    brokers: str | None = None,
) -> DataFrame:
    """Upsert bar messages and partial corrections into `live_bars`."""
    bars_df = BARS_TABLE.follow(
        MarketData(spark, data_dir, tickers), Store(spark, out_dir), schedule, brokers
    )
    return bars_df.select(*BAR_KEY, *BAR_PAYLOAD, "messages")


def backfill_then_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    initial_load: bool = True,
    schedule: StreamSchedule = AVAILABLE_NOW,
    brokers: str | None = None,
) -> DataFrame:
    """Backfill `live_bars` from the price history, then upsert streamed updates into it.

    Streamed values take precedence over batch values, so reloading on restart never reverts an update. `schedule`
    sets the trigger interval and duration. `origin` indicates whether a bar came from the batch, the stream or both.
    """
    data = MarketData(spark, data_dir, tickers)
    store = Store(spark, out_dir)
    if initial_load:
        BARS_TABLE.load(store, parse_price_files(data.price_files()), col("file_id"))
    bars_df = BARS_TABLE.follow(data, store, schedule, brokers)
    origin = (
        when(col("messages") == 0, "batch")
        .when(col("loaded"), "both")
        .otherwise("stream")
    )
    return bars_df.select(*BAR_KEY, *BAR_PAYLOAD, origin.alias("origin"))


def stream_indicator_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    schedule: StreamSchedule = AVAILABLE_NOW,
    brokers: str | None = None,
) -> DataFrame:
    """Upsert wide and single-value indicator messages into `received_indicators`, one record per ticker and day."""
    records_df = INDICATORS_TABLE.follow(
        MarketData(spark, data_dir, tickers), Store(spark, out_dir), schedule, brokers
    )
    return records_df.select(*BAR_KEY, *INDICATOR_PAYLOAD)


def stream_macro_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    schedule: StreamSchedule = AVAILABLE_NOW,
    brokers: str | None = None,
) -> DataFrame:
    """Seed `live_macro` from the stored economic series, then upsert messages from the shared economic topic."""
    data = MarketData(spark, data_dir)
    store = Store(spark, out_dir)
    seed_df = build_batch_updates(
        data.table("macro_observations"), MACRO_KEY, MACRO_PAYLOAD, lit(0)
    )
    ECONOMIC_SERIES_TABLE.table(store).import_once(seed_df)
    return ECONOMIC_SERIES_TABLE.follow(data, store, schedule, brokers).select(
        *MACRO_KEY, *MACRO_PAYLOAD, "messages"
    )

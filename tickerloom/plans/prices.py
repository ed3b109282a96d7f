"""Jobs that load price files and keep the stored bars up to date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, timestamp_micros, unix_micros

from tickerloom.functions.times import seconds_between
from tickerloom.operators.columns import (
    BAR_KEY,
    BAR_PRICES,
    BAR_VALUES,
    nullify_non_finite,
)
from tickerloom.operators.indicators import DAILY_INDICATORS, with_daily_indicators
from tickerloom.operators.keyed import (
    count_upsert_outcomes,
    keep_latest,
    keep_latest_n,
    with_upsert_outcomes,
)
from tickerloom.operators.selection import select_recent_bars
from tickerloom.runtime import cached, reliable_checkpoint, run_concurrently
from tickerloom.sinks.store import Store
from tickerloom.sinks.table import Table
from tickerloom.sources.market import MarketData
from tickerloom.sources.price_files import (
    summarize_fetch_history,
    parse_price_files,
    get_latest_valid_lines,
    column_presence_flags,
    parse_lines,
    get_rejected_lines,
)

BAR_SCHEMA = """
    ticker string, trade_date date, open_price double, high_price double, low_price double, close_price double,
    volume bigint"""
LOADED_SCHEMA = f"{BAR_SCHEMA}, file_id bigint"
STOCK_SCHEMA = f"{BAR_SCHEMA}, sma_10 double, ema_10 double, daily_return double, volatility_10 double, rsi_14 double"
STOCK_TABLE = "stock_data"
LOADED_COLUMNS = (*BAR_KEY, *BAR_VALUES, "file_id")
INDICATOR_COLUMNS = (*BAR_KEY, "close_price", *DAILY_INDICATORS)


def get_stock_table(store: Store) -> Table:
    """Return the table of daily bars and their indicators."""
    return store.table(STOCK_TABLE, BAR_KEY, STOCK_SCHEMA, clustered_by="trade_date")


def _import_stored_bars(data: MarketData, store: Store) -> None:
    """Backfill the stock table with the latest `daily_bars` record per ticker and day, once per store."""
    if not data.has("daily_bars"):
        return
    latest_df = keep_latest(
        data.table("daily_bars").drop("stored_at"), BAR_KEY, "bar_id"
    )
    null_indicators = dict.fromkeys(DAILY_INDICATORS, lit(None).cast("double"))
    get_stock_table(store).import_once(
        nullify_non_finite(latest_df, BAR_PRICES).withColumns(null_indicators)
    )


def prepare_bar_upsert(data: MarketData, store: Store) -> DataFrame:
    """Parse the price files and return the checkpointed bars, backfilling the stock table concurrently."""
    actions = [
        lambda: reliable_checkpoint(parse_price_files(data.price_files())),
        lambda: _import_stored_bars(data, store),
    ]
    return run_concurrently(data.spark, actions)[0]


def export_indicators(store: Store, bars_df: DataFrame) -> DataFrame:
    """Export bars and their indicators to CSV, and return the rows read back from the export."""
    return store.export_csv("indicator_csv", with_daily_indicators(bars_df)).fillna(
        "", "ticker"
    )


def price_file_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Load fetched CSV files of daily prices into one validated bar table.

    If several files cover the same ticker and day, the latest takes precedence. Writes `loaded_bars`, and quarantines
    invalid lines and unreadable files in `rejected_price_lines` with a rejection reason.
    """
    lines_df = parse_lines(MarketData(spark, data_dir, tickers).price_files())
    store = Store(spark, out_dir)
    write_actions = [
        lambda: store.table("loaded_bars", schema=LOADED_SCHEMA).replace(
            get_latest_valid_lines(lines_df)
        ),
        lambda: store.save("rejected_price_lines", get_rejected_lines(lines_df)),
    ]
    with cached(lines_df):
        return run_concurrently(spark, write_actions)[0]


def price_fetches_due(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    max_age_hours: float = 24,
) -> DataFrame:
    """Flag tickers that are due for a refetch because they have no usable price file newer than `max_age_hours`.

    A file is usable if it has at least one valid line. Age is measured from the latest fetch across all tickers,
    not from wall-clock time.
    """
    data = MarketData(spark, data_dir, tickers)
    latest_fetch_micros = (
        data.table("price_files").agg(unix_micros(F.max("fetched_at"))).first()[0]
    )
    age_hours = (
        seconds_between("last_usable_at", timestamp_micros(lit(latest_fetch_micros)))
        / 3600
    )
    is_due = coalesce(age_hours >= max_age_hours, lit(True))
    return summarize_fetch_history(data.price_files()).withColumns(
        {"age_hours": age_hours, "is_due": is_due}
    )


def daily_indicator_etl(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Compute indicators from raw price files, export them to CSV and upsert the export into the stock table.

    Writes `indicator_csv` and `stock_data`. A failing step raises before the next one starts.
    """
    store = Store(spark, out_dir)
    table = get_stock_table(store)
    bars_df = parse_price_files(MarketData(spark, data_dir, tickers).price_files())
    table.upsert(export_indicators(store, bars_df), column_presence_flags())
    return table.read().select(*INDICATOR_COLUMNS)


def bar_store_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert fetched bars into the stock table, and return the stored bars with their upsert outcomes.

    A file updates only the columns present in its header. Writes `stock_data`, plus per-ticker outcome counts to
    `upsert_reports/bars`.
    """
    data = MarketData(spark, data_dir, tickers)
    store = Store(spark, out_dir)
    table = get_stock_table(store)
    outcomes_df = table.upsert(prepare_bar_upsert(data, store), column_presence_flags())
    store.save("upsert_reports/bars", count_upsert_outcomes(outcomes_df, "ticker"))
    return with_upsert_outcomes(table.read().select(*BAR_KEY, *BAR_VALUES), outcomes_df)


def lookback_or_latest_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    days: int = 90,
    as_of: date | None = None,
) -> DataFrame:
    """Return each ticker's recent bars, falling back to all bars for short histories or the latest for stale ones.

    `as_of` defaults to the latest trade date in the data, so the result does not depend on when the job runs.
    """
    data = MarketData(spark, data_dir, tickers)
    return select_recent_bars(data.bars(), days, as_of or data.last_day)


def latest_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    count: int = 30,
) -> DataFrame:
    """Return the latest `count` OHLCV bars per ticker, for display alongside a price chart."""
    bars_df = nullify_non_finite(
        MarketData(spark, data_dir, tickers).bars(BAR_VALUES), BAR_PRICES
    )
    return keep_latest_n(bars_df, ["ticker"], ["trade_date"], count)

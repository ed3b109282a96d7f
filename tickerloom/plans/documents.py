"""Jobs that process the export of the schemaless document store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.selection import filter_by_tickers
from tickerloom.operators.sentiment import score_fields
from tickerloom.sources import documents
from tickerloom.sources.market import MarketData


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketData(spark, data_dir).texts("store_documents")


def store_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every collection in the document store by folder, with its size, time range and fields."""
    return documents.summarize_collections(_read_documents(spark, data_dir))


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile document fields: which exist, which names collide after normalization, and which are numeric."""
    return documents.profile_fields(_read_documents(spark, data_dir))


def resolve_bar_collections(
    spark: SparkSession, data_dir: str, *, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Resolve which bar collection to read for each ticker when it has several under different names."""
    return filter_by_tickers(
        documents.bar_collections(MarketData(spark, data_dir).table("store_documents")),
        tickers,
    )


def legacy_bars_normalize(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    shared_fallback: bool = False,
) -> DataFrame:
    """Normalize bar documents with inconsistent field names, date formats and numeric types into one typed table.

    With `shared_fallback`, a ticker without a dedicated collection falls back to its documents in `stock_data`.
    """
    documents_df = _read_documents(spark, data_dir)
    collections = resolve_bar_collections(spark, data_dir, tickers=tickers)
    bars = documents.bars(documents_df, collections)
    return (
        bars.union(
            filter_by_tickers(
                documents.extract_shared_bars(documents_df, collections), tickers
            )
        )
        if shared_fallback
        else bars
    )


def legacy_posts_normalize(
    spark: SparkSession, data_dir: str, *, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Normalize forum posts from all collections into one typed table, extracting ticker, timestamp and text."""
    return filter_by_tickers(
        documents.extract_forum_posts(_read_documents(spark, data_dir)), tickers
    )


def legacy_posts_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    method: str = "polarity",
) -> DataFrame:
    """Score title and text sentiment for the forum posts in the document store, which were stored without scores."""
    posts = legacy_posts_normalize(spark, data_dir, tickers=tickers)
    fields = {"title_sentiment": "title", "text_sentiment": "post_text"}
    return score_fields(
        posts,
        ["doc_id", "ticker", "created_at"],
        fields,
        MarketData(spark, data_dir).lexicon,
        method,
    )

"""Profile a schemaless document store export and extract its bars and posts as typed rows.

Input documents have the columns doc_id, collection_name and doc_json.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    get,
    inline,
    is_variant_null,
    lit,
    map_keys,
    max_by,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from tickerloom.functions.json_values import (
    as_instant,
    cast_number_lenient,
    as_string,
    is_number,
    with_json_fields,
)
from tickerloom.functions.numbers import truncate
from tickerloom.functions.text import clean_name, match_template, normalize_ticker
from tickerloom.functions.times import utc_day
from tickerloom.operators.columns import BAR_KEY, alias_columns
from tickerloom.operators.joins import Lookup
from tickerloom.operators.keyed import keep_latest

FOLDERS = (
    "stock_data",
    "economic_indicators",
    "reddit_data",
    "twitter_data",
    "news_data",
)

# Current and legacy collection name templates for a ticker's bars and forum posts, in priority order.
BAR_COLLECTION_TEMPLATES = (
    "stock_data.{}",
    "stock_data_{}",
    "{}_stock_data",
    "{}_stock",
)
POST_COLLECTION_TEMPLATES = (
    "reddit_data.{}",
    "reddit_data_{}",
    "{}_reddit",
    "{}_reddit_data",
)
SHARED_BAR_COLLECTION = "stock_data"
SHARED_POST_COLLECTION = "reddit_data"

# Candidate source fields for each value, in priority order.
BAR_VALUE_FIELDS = {
    "open_price": ("open", "Open", "1. open"),
    "high_price": ("high", "High", "2. high"),
    "low_price": ("low", "Low", "3. low"),
    "close_price": ("close", "Close", "4. close"),
    "adj_close": ("Adj Close",),
    "volume": ("volume", "Volume", "5. volume"),
}
BAR_TIME_FIELDS = ("date", "Date")
POST_TIME_FIELDS = ("created_utc", "post_date", "created_at", "date", "timestamp")
POST_TEXT_FIELDS = ("selftext", "body", "text", "content")
ALL_TIME_FIELDS = (
    "date",
    "Date",
    "created_utc",
    "post_date",
    "created_at",
    "published_at",
    "timestamp",
)


def _decode_documents(documents: DataFrame) -> DataFrame:
    return with_json_fields(documents, "doc_json").drop("doc_json")


def first_valid_timestamp(fields: Column, field_names: Sequence[str]) -> Column:
    """Return a (`field`, `instant`) struct for the first of `field_names` that parses as a timestamp."""
    candidates = transform(
        lit(list(field_names)),
        lambda name: struct(
            name.alias("field"), as_instant(fields[name]).alias("instant")
        ),
    )
    return get(
        F.filter(candidates, lambda candidate: candidate["instant"].isNotNull()), 0
    )


def summarize_collections(documents: DataFrame) -> DataFrame:
    """Return one row per collection with its folder, document count, date range and field names.

    Documents are pre-aggregated by field list before exploding, since a collection has few distinct field lists.
    """
    doc_date = utc_day(first_valid_timestamp(col("fields"), ALL_TIME_FIELDS)["instant"])
    field_list_stats = (
        _decode_documents(documents)
        .select(
            "collection_name", map_keys("fields").alias("names"), doc_date.alias("day")
        )
        .groupBy("collection_name", "names")
        .agg(
            count("*").alias("size"),
            F.min("day").alias("oldest"),
            F.max("day").alias("newest"),
        )
    )
    first_field_doc_count = when(coalesce("place", lit(0)) == 0, col("size")).otherwise(
        0
    )
    collections = (
        field_list_stats.select("*", posexplode_outer("names").alias("place", "name"))
        .groupBy("collection_name")
        .agg(
            F.sum(first_field_doc_count).alias("documents"),
            F.sum(
                when(col("names").isNull(), first_field_doc_count).otherwise(0)
            ).alias("broken_documents"),
            F.min("oldest").alias("oldest_date"),
            F.max("newest").alias("newest_date"),
            datediff(F.max("newest"), F.min("oldest")).alias("span_days"),
            sort_array(collect_set("name")).alias("field_names"),
        )
    )
    name_parts = split("collection_name", r"\.", 2)
    has_known_folder = get(name_parts, 0).isin(*FOLDERS) & (size(name_parts) == 2)
    return collections.select(
        "collection_name",
        when(has_known_folder, get(name_parts, 0)).otherwise("other").alias("folder"),
        when(has_known_folder, upper(get(name_parts, 1))).alias("ticker"),
        *collections.columns[1:],
    )


def profile_fields(documents: DataFrame) -> DataFrame:
    """Return one row per top-level field with its occurrence counts and flags for its suitability as a feature."""
    value = col("value")
    profile = (
        _decode_documents(documents)
        .select("collection_name", explode("fields").alias("field_name", "value"))
        .groupBy("field_name")
        .agg(
            clean_name(col("field_name")).alias("clean_name"),
            count("*").alias("documents"),
            count_distinct("collection_name").alias("collections"),
            count_if(value.isNull() | is_variant_null(value)).alias("null_values"),
            count_if(is_number(value)).alias("number_values"),
        )
    )
    return profile.withColumns(
        {
            "is_numeric": expr(
                "number_values > 0 AND number_values + null_values = documents"
            ),
            "name_clash": count("*").over(Window.partitionBy("clean_name")) > 1,
        }
    )


def _filter_bar_collections(df: DataFrame) -> DataFrame:
    """Filter to bar collections, adding the `ticker` and `priority` derived from the collection name."""
    matched = df.withColumn(
        "_match", match_template(col("collection_name"), BAR_COLLECTION_TEMPLATES)
    ).dropna(subset="_match")
    return matched.select(
        *df.columns, upper("_match.value").alias("ticker"), "_match.priority"
    )


def bar_collections(documents: DataFrame) -> DataFrame:
    """Select each ticker's source collection for bars: the one matching the highest-priority name template."""
    doc_counts = documents.groupBy("collection_name").agg(count("*").alias("documents"))
    sort_key = struct(-col("priority"), "collection_name")
    preferred_collection = max_by(
        struct("collection_name", "priority", "documents"), sort_key
    )
    return (
        _filter_bar_collections(doc_counts)
        .groupBy("ticker")
        .agg(preferred_collection.alias("chosen"), count("*").alias("candidates"))
        .select("ticker", "chosen.*", "candidates")
    )


def _ticker_from_fields() -> Column:
    return normalize_ticker(
        *(as_string(col("fields")[name]) for name in ("ticker", "symbol"))
    )


def _parse_bars(documents: DataFrame, ticker: Column) -> DataFrame:
    fields = col("fields")
    value_columns = {
        column: coalesce(*(cast_number_lenient(fields[name]) for name in field_names))
        for column, field_names in BAR_VALUE_FIELDS.items()
    }
    value_columns["volume"] = truncate(value_columns["volume"])
    trade_date = utc_day(first_valid_timestamp(fields, BAR_TIME_FIELDS)["instant"])
    parsed = _decode_documents(documents).select(
        ticker.alias("ticker"),
        trade_date.alias("trade_date"),
        *alias_columns(value_columns),
        "doc_id",
    )
    return keep_latest(
        parsed.dropna(subset=[*BAR_KEY, "close_price"]), BAR_KEY, "doc_id"
    )


def bars(documents: DataFrame, collections: DataFrame) -> DataFrame:
    """Extract one bar per ticker and day from `collections`, keeping the latest document with a date and a close.

    Documents in other collections are not parsed.
    """
    ticker_lookup = Lookup.computed(collections.select("collection_name", "ticker"))
    bar_documents = ticker_lookup.attach_to(
        documents, "collection_name", spread_by=["doc_id"]
    ).filter(col("ticker").isNotNull())
    return _parse_bars(bar_documents, col("ticker"))


def extract_shared_bars(documents: DataFrame, collections: DataFrame) -> DataFrame:
    """Extract bars like `bars`, but from the shared collection and only for tickers missing from `collections`."""
    shared_documents = documents.filter(col("collection_name") == SHARED_BAR_COLLECTION)
    return _parse_bars(shared_documents, _ticker_from_fields()).join(
        collections, "ticker", "left_anti"
    )


def extract_forum_posts(documents: DataFrame) -> DataFrame:
    """Extract forum posts that have a ticker and a timestamp, across all known collection and field names."""
    collection_name = col("collection_name")
    fields = col("fields")
    with_ticker = documents.withColumn(
        "owner", match_template(collection_name, POST_COLLECTION_TEMPLATES)["value"]
    )
    is_shared = collection_name == SHARED_POST_COLLECTION
    return (
        _decode_documents(with_ticker.filter(is_shared | col("owner").isNotNull()))
        .select("*", inline(array(first_valid_timestamp(fields, POST_TIME_FIELDS))))
        .select(
            "doc_id",
            when(is_shared, _ticker_from_fields())
            .otherwise(normalize_ticker("owner"))
            .alias("ticker"),
            col("instant").alias("created_at"),
            col("field").alias("time_field"),
            as_string(fields["title"]).alias("title"),
            coalesce(*(as_string(fields[field]) for field in POST_TEXT_FIELDS)).alias(
                "post_text"
            ),
        )
        .dropna(subset=["ticker", "created_at"])
    )

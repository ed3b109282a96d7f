"""Parse and validate fetched CSV files of daily prices.

Column names, order and count vary by vendor, and some files contain an error message instead of prices, so each file
is parsed using its own header and every line is validated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    exists,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

from tickerloom.functions.numbers import parse_decimal, truncate
from tickerloom.functions.text import clean_name
from tickerloom.functions.times import parse_day
from tickerloom.operators.columns import BAR_FIELDS, BAR_KEY, BAR_VALUES, alias_columns
from tickerloom.operators.keyed import keep_latest

FILE_SUFFIX = "_stock_data.csv"


def read_price_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files `TICKER_stock_data.csv` anywhere under a folder, with their path, name, time and text."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{FILE_SUFFIX}", recursiveFileLookup=True
    )
    return reader.load(folder).select(
        "path",
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("fetched_at"),
        col("content").cast("string").alias("csv_text"),
    )


def ticker_from_file_name() -> Column:
    """Extract the ticker from a price file's name."""
    return upper(regexp_replace("file_name", rf"\Q{FILE_SUFFIX}\E\z", ""))


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each data line into a typed row. A file with no data lines yields a single placeholder row.

    `problem` and `line` are null for valid lines. `has_<column>` indicates whether the column is in the file's header.
    """
    column_indexes = {
        f"{field}_at": array_position("header", field).cast("int") - 1
        for field in ("date", *BAR_FIELDS)
    }
    has_valid_header = (col("date_at") >= 0) & (col("close_at") >= 0)
    # Split inside the generator so that filters Spark pushes down to it do not split each line again.
    data_rows = when(
        has_valid_header,
        transform(F.slice("lines", 2, size("lines")), lambda line: split(line, ",")),
    )
    file_columns = ("file_id", "fetched_at", "ticker")
    lines = (
        files.withColumns(
            {"ticker": ticker_from_file_name(), "lines": split("csv_text", "\r?\n")}
        )
        .withColumn(
            "header",
            transform(split(get("lines", 0), ","), lambda name: clean_name(trim(name))),
        )
        .select(
            *file_columns,
            "lines",
            size("header").alias("width"),
            *alias_columns(column_indexes),
        )
        .withColumn(
            "is_empty",
            col("lines").isNull() | ~exists("lines", lambda line: trim(line) != ""),
        )
        .select(
            *file_columns,
            "width",
            "is_empty",
            *column_indexes,
            posexplode_outer(data_rows).alias("index", "cells"),
        )
    )

    def get_cell(field: str) -> Column:
        return trim(get("cells", col(f"{field}_at")))

    parsed_columns = {
        column: parse_decimal(get_cell(field)) for field, column in BAR_FIELDS.items()
    }
    parsed_columns |= {
        "volume": truncate(parsed_columns["volume"]),
        "trade_date": parse_day(get_cell("date")),
    }
    error_reason = (
        when(col("is_empty"), "empty_file")
        .when(~has_valid_header, "unknown_header")
        .when(
            col("cells").isNull()
            | ((size("cells") == 1) & (trim(get("cells", 0)) == "")),
            "blank_line",
        )
        .when(size("cells") != col("width"), "wrong_cell_count")
        .when(col("trade_date").isNull(), "bad_date")
        .when(coalesce("close_price", lit(0.0)) <= 0, "bad_close")
    )
    return (
        lines.withColumns(parsed_columns)
        .withColumn("problem", error_reason)
        .select(
            *BAR_KEY,
            *BAR_VALUES,
            *(
                (col(f"{field}_at") >= 0).alias(f"has_{column}")
                for field, column in BAR_FIELDS.items()
            ),
            "file_id",
            "fetched_at",
            (col("index") + 2).alias("line_no"),
            when(col("problem").isNotNull(), array_join("cells", ",")).alias("line"),
            "problem",
        )
    )


def get_latest_valid_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate valid parsed lines to one bar per ticker and day, keeping the last line of the latest file."""
    valid_lines = lines.filter(col("problem").isNull()).drop(
        "fetched_at", "line", "problem"
    )
    return keep_latest(valid_lines, BAR_KEY, "file_id", "line_no").drop("line_no")


def parse_price_files(files: DataFrame) -> DataFrame:
    """Parse price files into one bar per ticker and day."""
    return get_latest_valid_lines(parse_lines(files))


def summarize_fetch_history(files: DataFrame) -> DataFrame:
    """Return each ticker's total and usable fetch counts, the latest time of each, and its last valid trade date.

    A fetch is usable if it has at least one valid line.
    """
    last_valid_date = F.max(when(col("problem").isNull(), col("trade_date"))).alias(
        "last_day"
    )
    is_usable = col("last_day").isNotNull()
    return (
        parse_lines(files)
        .groupBy("file_id", "fetched_at", "ticker")
        .agg(last_valid_date)
        .groupBy("ticker")
        .agg(
            count("*").alias("fetches"),
            count_if(is_usable).alias("usable_fetches"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max(when(is_usable, col("fetched_at"))).alias("last_usable_at"),
            F.max("last_day").alias("last_trade_date"),
        )
    )


def column_presence_flags() -> dict[str, Column]:
    """Map each bar value column to whether it was in the source file. Only present columns overwrite stored values."""
    return {column: col(f"has_{column}") for column in BAR_VALUES}


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines and unparseable files with their rejection `reason`. Blank lines are not reported."""
    rejected = lines.filter(col("problem") != "blank_line")
    return rejected.select(
        "file_id", "ticker", "line_no", "line", col("problem").alias("reason")
    )

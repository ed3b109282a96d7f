"""String helpers for tokens, field names and identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    translate,
    trim,
    unix_seconds,
    upper,
    when,
)

from tickerloom.functions.numbers import as_column

# The numeric prefix that some vendors add to field names, as in '4. close'.
LIST_NUMBER_PATTERN = r"^\d+\. "


def words(text: Column | str) -> Column:
    """Tokenize into runs of ASCII letters, preserving case: lowercasing first could map non-ASCII letters to ASCII."""
    return regexp_extract_all(text, lit("[A-Za-z]+"), 0)


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def concat_text_fields(separator: str, *cols: Column | str) -> Column:
    """Concatenate string columns with `separator`, treating nulls as empty strings."""
    return concat_ws(separator, *map(or_empty, cols))


def first_non_empty(*cols: Column | str) -> Column:
    """Return the first string that is neither null nor empty."""
    return coalesce(*(when(text != "", text) for text in map(as_column, cols)))


def clean_name(name: Column) -> Column:
    """Normalize a field name: strip the numeric prefix, trim, lowercase and replace spaces with underscores."""
    return translate(
        lower(trim(regexp_replace(name, LIST_NUMBER_PATTERN, ""))), " ", "_"
    )


def normalize_ticker(*candidates: Column | str) -> Column:
    """Return the first non-blank candidate, trimmed and uppercased."""
    return upper(first_non_empty(*map(trim, candidates)))


def match_template(name: Column, templates: Sequence[str]) -> Column:
    """Match a name against templates like 'stock_data_{}', in which '{}' stands for any non-empty text.

    Gives a struct of `priority`, the number of the first template that fits, and `value`, that text; else null.
    """
    matches = []
    for priority, template in enumerate(templates, start=1):
        prefix, suffix = template.split("{}")
        length = F.length(name) - (len(prefix) + len(suffix))
        match_struct = struct(lit(priority), substring(name, len(prefix) + 1, length))
        matches.append(
            when(
                name.startswith(prefix) & name.endswith(suffix) & (length > 0),
                match_struct,
            )
        )
    return coalesce(*matches).cast("struct<priority: int, value: string>")


def tweet_key(tweet_id: Column, author_id: Column, created_at: Column) -> Column:
    """Build a tweet's key from its ID, falling back to author ID and epoch second. Null if neither is available."""
    fallback_key = concat(author_id, lit("@"), unix_seconds(created_at).cast("string"))
    return coalesce(tweet_id.cast("string"), fallback_key)

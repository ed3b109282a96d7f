"""Format conversations as training windows within a token budget, using only built-in Spark functions.

A turn is serialized as `<|im_start|>`, its role, a newline, its text, `<|im_end|>` and a newline. Roles and texts are
escaped by inserting a backslash after every `<|`, so they cannot contain a special token and can still be restored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tickerloom.llm.corpus import encode_id
from tickerloom.operators.joins import union_all
from tickerloom.operators.long_series import split_by_series_length

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
OPENER = "<|"
ESCAPED_OPENER = "<|\\"
ESCAPED_BREAK = "<|n"
SYSTEM, ASSISTANT = "system", "assistant"

TOKEN_BUDGET = 1024
HISTORY_TURNS = 2
HISTORY_TOKENS = 256
# Two special tokens, the role and two newlines.
TURN_OVERHEAD_TOKENS = 5
# Conversations are processed in pages of this many turns to distribute long ones across tasks.
TURNS_PER_PAGE = 256


def escape(text: Column) -> Column:
    """Escape a text so that it contains no special tokens."""
    return replace(text, lit(OPENER), lit(ESCAPED_OPENER))


def unescape(text: Column) -> Column:
    """Reverse `escape` to restore the original text."""
    return replace(text, lit(ESCAPED_OPENER), lit(OPENER))


def estimate_tokens(text: Column | str = "text") -> Column:
    """Estimate the token count using the common heuristic of four bytes per token."""
    return ceil(octet_length(text) / 4)


def _index_turns(
    conversations: DataFrame, text_tokens: Column, turns_per_page: int
) -> Iterator[DataFrame]:
    """Yield turns with a zero-based `position` and their conversation's `n_turns`: short conversations, then any long ones.

    A single-page conversation is shuffled once for all steps. A longer one is ranked in blocks of turn numbers.
    """
    turns = conversations.select(
        col("conv_id").cast("long"),
        encode_id("conv_id").alias("conversation"),
        encode_id("turn"),
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
        (greatest(text_tokens.cast("long"), lit(0)) + TURN_OVERHEAD_TOKENS).alias(
            "tokens"
        ),
    )

    def rank_turns(*partition_cols: str) -> Column:
        window_spec = Window.partitionBy(*partition_cols).orderBy(
            "turn", "role", "text", "tokens"
        )
        return row_number().over(window_spec).cast("long") - 1

    short_df, long_df = split_by_series_length(turns, "conversation", turns_per_page)
    yield short_df.withColumns(
        {
            "position": rank_turns("conv_id"),
            "n_turns": count("*").over(Window.partitionBy("conv_id")),
        }
    )
    if long_df is not None:
        block_keys = ["conversation", "block"]
        conv_window = Window.partitionBy("conversation")
        long_df = long_df.withColumn("block", expr(f"turn div {turns_per_page}"))
        block_offset = F.sum("count").over(conv_window.orderBy("block")) - col("count")
        block_sizes = (
            long_df.groupBy(*block_keys)
            .count()
            .withColumns(
                {"earlier": block_offset, "n_turns": F.sum("count").over(conv_window)}
            )
        )
        yield long_df.join(block_sizes, block_keys).withColumn(
            "position", col("earlier") + rank_turns(*block_keys)
        )


def _paginate_turns(
    turns: DataFrame,
    budget: int,
    history_turns: int,
    history_tokens: int,
    turns_per_page: int,
) -> DataFrame:
    """Group turns into one row per page, whose `turns` also include the system turn and the preceding history.

    `room` is the token budget left after the system turn. Each turn covers token offsets `start` to `stop` within its
    page, and `reach` is the offset at which history begins if that turn starts a window.
    """
    position = col("position")
    tokens = col("tokens")
    is_system = (position == 0) & (col("role") == SYSTEM)
    last_use = least(when(~is_system, position + history_turns), col("n_turns") - 1)
    role = replace(escape(col("role")), lit("\n"), lit(ESCAPED_BREAK))
    paged_df = turns.select(
        "conv_id",
        explode(
            sequence(floor(position / turns_per_page), floor(last_use / turns_per_page))
        ).alias("page"),
        position,
        tokens,
        is_system.alias("is_system"),
        (col("role") == ASSISTANT).alias("is_target"),
        concat(lit(TURN_START), role, lit("\n")).alias("header"),
        escape(col("text")).alias("body"),
    )
    page_window = Window.partitionBy("conv_id", "page").orderBy("position")
    running_window = page_window.rowsBetween(Window.unboundedPreceding, 0)
    non_system_tokens = when(col("is_system"), 0).otherwise(tokens)
    offsets_df = paged_df.withColumns(
        {
            "stop": F.sum(non_system_tokens).over(running_window),
            "room": budget - F.sum(tokens - non_system_tokens).over(running_window),
        }
    )
    start = col("stop") - non_system_tokens
    stop = col("stop")
    min_start = greatest(start - history_tokens, stop - col("room"))
    offsets_df = offsets_df.withColumn(
        "starts", collect_list(start).over(page_window.rowsBetween(-history_turns, 0))
    )
    history_start = coalesce(
        array_min(F.filter("starts", lambda offset: offset >= min_start)), start
    )
    fields = [
        "position",
        "tokens",
        "is_system",
        "is_target",
        "header",
        "body",
        "start",
        "stop",
        "reach",
    ]
    by_page = offsets_df.withColumns({"start": start, "reach": history_start}).groupBy(
        "conv_id", "page"
    )
    return by_page.agg(
        F.min("room").alias("room"),
        sort_array(collect_list(struct(*fields))).alias("turns"),
    )


def _compute_window_bounds(turns_per_page: int) -> Column:
    """Greedily pack a page's turns into windows, returning each one's `first` and `last` new turn and its `reach`."""

    def add_turn(spans: Column, turn: Column) -> Column:
        current = try_element_at(spans, lit(-1))
        fits = current.isNotNull() & (
            (turn.stop - current.reach <= col("room")) | (turn.start == 0)
        )
        extended_spans = array_append(
            F.slice(spans, 1, size(spans) - 1), current.withField("last", turn.position)
        )
        new_span = struct(
            turn.position.alias("first"),
            turn.position.alias("last"),
            turn.reach.alias("reach"),
        )
        return when(fits, extended_spans).otherwise(array_append(spans, new_span))

    new_turns = F.filter(
        "turns", lambda turn: turn.position >= col("page") * turns_per_page
    )
    return aggregate(
        new_turns,
        array().cast("array<struct<first: long, last: long, reach: long>>"),
        add_turn,
    )


def _compute_loss_spans(turns: Column) -> Column:
    """Locate the new assistant texts in the window's text, as `start` and exclusive `stop` offsets in code points."""

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.offset + length(turn.header)
        stop = start + length(turn.body)
        appended_spans = array_append(
            acc.spans, struct(start.alias("start"), stop.alias("stop"))
        )
        spans = when(
            turn.is_target & (turn.position >= col("first")), appended_spans
        ).otherwise(acc.spans)
        return struct((stop + len(TURN_END)).alias("offset"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, stop: int>>")
    return aggregate(
        turns,
        struct(lit(0).alias("offset"), empty_spans.alias("spans")),
        add_turn,
        lambda acc: acc.spans,
    )


def _build_windows(pages: DataFrame, budget: int, turns_per_page: int) -> DataFrame:
    bounds_df = pages.select("*", inline(_compute_window_bounds(turns_per_page)))
    first = col("first")
    last = col("last")
    history_start = col("reach")
    window_turns = col("shown")
    selected_turns = F.filter(
        "turns",
        lambda turn: turn.is_system
        | (turn.start >= history_start) & (turn.position <= last),
    )
    n_tokens = aggregate(
        window_turns, lit(0).cast("long"), lambda acc, turn: acc + turn.tokens
    )
    serialized_turns = transform(
        window_turns, lambda turn: concat(turn.header, turn.body, lit(TURN_END))
    )
    return bounds_df.withColumn("shown", selected_turns).select(
        "conv_id",
        first.alias("first_turn"),
        size(window_turns).alias("n_turns"),
        size(F.filter(window_turns, lambda turn: turn.position < first)).alias(
            "n_repeated"
        ),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
        array_join(serialized_turns, "").alias("text"),
        _compute_loss_spans(window_turns).alias("loss_spans"),
    )


def build_window_parts(
    conversations: DataFrame,
    budget: int = TOKEN_BUDGET,
    history_turns: int = HISTORY_TURNS,
    history_tokens: int = HISTORY_TOKENS,
    text_tokens: Column | None = None,
    turns_per_page: int = TURNS_PER_PAGE,
) -> Iterator[DataFrame]:
    """Yield the output of `format_windows` in parts: single-page conversations first, then any longer ones.

    The first part is partitioned by `conv_id`, so grouping it by that key avoids the shuffle the union would need.
    """
    for turns in _index_turns(
        conversations,
        estimate_tokens() if text_tokens is None else text_tokens,
        turns_per_page,
    ):
        yield _build_windows(
            _paginate_turns(
                turns, budget, history_turns, history_tokens, turns_per_page
            ),
            budget,
            turns_per_page,
        )


def format_windows(
    conversations: DataFrame,
    budget: int = TOKEN_BUDGET,
    history_turns: int = HISTORY_TURNS,
    history_tokens: int = HISTORY_TOKENS,
    text_tokens: Column | None = None,
    turns_per_page: int = TURNS_PER_PAGE,
) -> DataFrame:
    """Split conversations (`conv_id`, `turn`, `role`, `text`) at turn boundaries into windows of at most `budget` tokens.

    Every turn is new in exactly one window. Later windows repeat the conversation's initial system turn and as many of
    the last `history_turns` as fit within `history_tokens` and the budget. The loss mask covers only new assistant
    texts. `text_tokens` is each row's token count and defaults to an estimate. Every page starts a new window.

    Returns `conv_id`, `first_turn` (the position of the first new turn), `n_turns`, `n_repeated` (leading turns that
    are not new), `n_tokens`, `over_budget`, `text` and `loss_spans`. Turns are never split: one that exceeds the budget
    gets its own window, flagged as `over_budget`.

    A null role or text is treated as empty, null turn numbers sort last, and rows with a null id form one conversation.
    Rows that share a turn number, including exact duplicates, are all kept and ordered by role and text. Empty input
    produces empty output.
    """
    return union_all(
        build_window_parts(
            conversations,
            budget,
            history_turns,
            history_tokens,
            text_tokens,
            turns_per_page,
        )
    )


def parse_turns(text: Column | str = "text") -> Column:
    """Parse a window's text into turns, each with its original `role` and `text`."""

    def parse_turn(serialized: Column) -> Column:
        header = substring_index(serialized, "\n", 1)
        role = replace(
            substr(header, lit(len(TURN_START) + 1)), lit(ESCAPED_BREAK), lit("\n")
        )
        return struct(
            unescape(role).alias("role"),
            unescape(substr(serialized, length(header) + 2)).alias("text"),
        )

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def extract_loss_text(
    text: Column | str = "text", loss_spans: Column | str = "loss_spans"
) -> Column:
    """Return the unescaped, concatenated text covered by a window's loss mask."""
    parts = transform(
        loss_spans,
        lambda span: unescape(substr(text, span.start + 1, span.stop - span.start)),
    )
    return array_join(parts, "")

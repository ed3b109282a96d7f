"""Detect benchmark passages in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each sliding window of words, the k-gram with the minimum hash is selected as a fingerprint. The selection depends
only on the window, so a document and a benchmark item that share a window also share its fingerprint. Fingerprints are
joined, and each hit is verified by extending it word by word, so hash collisions cannot cause false positives. Only
built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickerloom.llm.corpus import (
    decode_id,
    prepare_keyed_texts,
    extract_lowercase_words,
    deduplicate_by_id,
    exclude_ids,
)
from tickerloom.llm.workspace import Workspace, materialize
from tickerloom.operators.joins import salted_join

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BROADCAST_THRESHOLD_BYTES = 64 << 20
LOW_32_BITS_MASK = 0xFFFFFFFF


def _reduce_sliding_windows(
    df: DataFrame,
    array_col: str,
    size: int,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Reduce each sliding window of `size` elements in an array column, doubling the covered width on each pass."""
    width = 1
    while step := min(width, size - width):
        length = greatest(F.size(array_col) - step, lit(0))
        df = df.withColumn(
            array_col,
            zip_with(
                F.slice(array_col, 1, length),
                F.slice(array_col, 1 + step, length),
                combine,
            ),
        )
        width += step
    return df


def _winnow_fingerprints(texts: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Explode `words` into one row per fingerprint and window size, or a row with a null fingerprint if there are none.

    Adds `scale` (the window size), `nth` (zero-based), `start` (the one-based position of the k-gram's first word) and
    `fingerprint`. A k-gram spans half a window, which leaves the other half as candidate start positions.
    """
    df, selections = texts, []
    for window_size in window_sizes:
        gram_size = window_size // 2 + 1
        hash_col = f"ranks_{window_size}"
        df = df.withColumn(hash_col, transform("words", lambda word: xxhash64(word)))
        df = _reduce_sliding_windows(
            df, hash_col, gram_size, lambda left, right: xxhash64(left, right)
        )
        # Pack the position into the low 32 bits so that the minimum identifies the leftmost k-gram with the lowest hash.
        df = df.withColumn(
            hash_col,
            transform(
                hash_col,
                lambda gram_hash, index: gram_hash.bitwiseAND(~LOW_32_BITS_MASK)
                + index,
            ),
        )
        df = _reduce_sliding_windows(
            df,
            hash_col,
            window_size - gram_size + 1,
            lambda left, right: least(left, right),
        )
        selections.append(
            expr(
                f"named_struct('scale', {window_size}, 'gram', {gram_size}, 'least', array_distinct({hash_col}))"
            )
        )
    selected_df = df.select(*texts.columns, inline(array(*selections)))
    selected_df = selected_df.select(
        "*", posexplode_outer("least").alias("nth", "rank")
    )
    start = col("rank").bitwiseAND(LOW_32_BITS_MASK).cast("int") + 1
    fingerprint = when(
        start.isNotNull(), xxhash64(F.slice("words", start, col("gram")))
    )
    return selected_df.select(
        *texts.columns,
        "scale",
        "nth",
        start.alias("start"),
        fingerprint.alias("fingerprint"),
    )


def _with_context(fingerprints: DataFrame, window_words: int) -> DataFrame:
    """Replace `words` with `context`, the words in any window containing `start`. `before` counts those preceding it."""
    n_before = least(col("start") - 1, lit(window_words - 1))
    context = F.slice("words", col("start") - n_before, n_before + window_words)
    return fingerprints.withColumns(
        {"n_words": F.size("words"), "before": n_before, "context": context}
    ).drop("words")


def _fingerprint_benchmark(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Fingerprint the benchmark items. For a short item, the window size is halved until it fits."""
    window_sizes = [
        window_words >> halvings for halvings in range(window_words.bit_length())
    ]
    item_window_size = array_max(
        F.filter(lit(window_sizes), lambda size: size <= F.size("words"))
    )
    items = benchmark.select(
        "item_id", extract_lowercase_words("text", WORD_PATTERN).alias("words")
    ).withColumn("fitting", item_window_size)
    fingerprints = _with_context(
        _winnow_fingerprints(items, window_sizes).filter(
            col("scale") == col("fitting")
        ),
        window_words,
    )
    item_cols = [
        col(name).alias(f"item_{name}")
        for name in ("scale", "n_words", "before", "context")
    ]
    return fingerprints.select("fingerprint", "item_id", *item_cols).distinct()


def _tokenize_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn(
        "words", extract_lowercase_words("text", WORD_PATTERN)
    ).drop("text")


def _shuffle_join_fingerprints(
    texts: DataFrame, items: DataFrame, window_sizes: Sequence[int], window_words: int
) -> DataFrame:
    """Semi-join on the fingerprints alone first, so that contexts are shuffled only for those that match an item."""
    workspace = Workspace(texts.sparkSession)
    join_keys = ["fingerprint"]
    keys_df = workspace.write(
        "bare",
        _winnow_fingerprints(_tokenize_words(texts), window_sizes)
        .select("doc_id", "start", *join_keys)
        .dropna(),
    )
    matched_df = salted_join(
        keys_df,
        items.select(*join_keys).distinct(),
        join_keys,
        ["doc_id", "start"],
        "semi",
    )
    hits_by_doc = matched_df.groupBy("doc_id").agg(
        collect_list(struct("start", *join_keys)).alias("marks")
    )
    exploded_df = _tokenize_words(texts.join(hits_by_doc, "doc_id", "left")).select(
        "*", posexplode_outer("marks").alias("nth", "mark")
    )
    fingerprints = _with_context(
        exploded_df.select("doc_id", "words", "nth", "mark.*"), window_words
    )
    # Fill null join keys with a hash of the id to avoid skew: documents without hits would otherwise share one partition.
    fingerprints = workspace.write(
        "prints",
        fingerprints.withColumn(
            "fingerprint", coalesce(*join_keys, xxhash64("doc_id"))
        ),
    )
    workspace.release("bare")
    return salted_join(fingerprints, items, join_keys, ["doc_id", "start"])


def _extend_match(window_words: int) -> Column:
    """Extend a hit both ways to its `first` and `last` matching document word. Null unless it spans a whole window."""
    window_size = lit(window_words)
    start = col("start")

    def count_matching_words(offsets: Column) -> Column:
        """Count the offsets from the k-gram's first word at which both contexts match, up to the first mismatch."""

        def matches_at(offset: Column) -> Column:
            is_equal = get("context", col("before") + offset) == get(
                "item_context", col("item_before") + offset
            )
            return coalesce(is_equal, lit(False))

        return (array_position(transform(offsets, matches_at), False) - 1).cast("int")

    n_left = count_matching_words(sequence(lit(-1), -window_size))
    n_right = count_matching_words(sequence(lit(0), window_size))
    span = struct((start - n_left).alias("first"), (start + n_right - 1).alias("last"))
    return when(n_left + n_right >= least("item_n_words", window_size), span)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into ranges of zero-based word offsets, as `start` and exclusive `stop`."""
    covered = array_distinct(
        flatten(transform(spans, lambda span: sequence(span["first"], span["last"])))
    )
    shifted = transform(covered, lambda position: position - 1)
    starts = sort_array(array_except(shifted, covered))
    stops = sort_array(array_except(covered, shifted))
    return zip_with(
        starts,
        stops,
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Find every occurrence of `window_words` consecutive words from a benchmark item. Shorter items must match in full.

    `benchmark` has `item_id` and `text` columns. Words are runs of letters, digits and non-ASCII characters, with ASCII
    letters lowercased. Returns one row per document with `doc_id`, `n_words`, `n_hit` (the number of matched words),
    `spans` (their ranges), `item_ids` (sorted) and `contaminated` (at least one word, and at least `min_hit_percent`
    percent of all words, matched).

    A null text has no words, and an item without words matches nothing. Item ids need not be unique, and null is a
    valid id. Documents are deduplicated by id, keeping the lexicographically greatest text. An empty benchmark produces
    no hits, and empty `docs` produces no rows. The items' fingerprints are broadcast if their estimated size is at most
    `broadcast_bytes`; otherwise both sides are shuffled, with frequent fingerprints salted.
    """
    texts = prepare_keyed_texts(docs)
    items = materialize(_fingerprint_benchmark(benchmark, window_words))
    row_bytes = (
        octet_length(array_join("item_context", "")) + 16 * F.size("item_context") + 64
    )
    window_sizes, item_bytes = items.agg(
        collect_set("item_scale"), F.sum(row_bytes)
    ).first()
    window_sizes = sorted(window_sizes) or [window_words]
    if (item_bytes or 0) <= broadcast_bytes:
        fingerprints = _with_context(
            _winnow_fingerprints(_tokenize_words(texts), window_sizes), window_words
        )
        joined_df = fingerprints.join(broadcast(items), "fingerprint", "left")
    else:
        joined_df = _shuffle_join_fingerprints(texts, items, window_sizes, window_words)

    # Keep each document's first fingerprint row, so documents without hits are reported without rescanning the texts.
    is_hit = col("item_n_words").isNotNull()
    hits_df = joined_df.filter(is_hit | (coalesce("nth", lit(0)) == 0))
    hits_df = hits_df.select(
        "doc_id",
        "n_words",
        "item_id",
        when(is_hit, _extend_match(window_words)).alias("span"),
    )
    result_df = hits_df.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        collect_set("span").alias("hits"),
        sort_array(collect_set(when(col("span").isNotNull(), struct("item_id")))).alias(
            "items"
        ),
    )
    result_df = result_df.withColumn("spans", _merge_spans(col("hits")))
    result_df = result_df.withColumn(
        "n_hit",
        aggregate(
            "spans", lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
        ),
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_hit_percent * col("n_words")
    )
    item_ids = col("items.item_id").alias("item_ids")
    return result_df.select(
        decode_id("doc_id"),
        "n_words",
        "n_hit",
        "spans",
        item_ids,
        is_contaminated.alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Deduplicate documents by id and drop those flagged by `find_contamination`, preserving all columns."""
    contamination_df = find_contamination(
        docs, benchmark, window_words, min_hit_percent
    )
    return exclude_ids(deduplicate_by_id(docs), contamination_df.filter("contaminated"))

"""Encode full texts as token ids using a `tokenizers` file."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickerloom.llm.corpus import cache_per_worker
from tickerloom.llm.kernels.arrays import from_buffers, prefix_sums
from tickerloom.llm.kernels.chunks import ChunkCache, split_chunks

ID_BYTES = 4
# Matches words whose last letter stays a letter under any normalisation, so a trailing comma is a separate token.
PLAIN_WORD_PATTERN = "^ \\pL*[A-Za-zß-öø-ÿα-ωа-я]$"
# Covers every type of boundary that `split_chunks` splits on.
PROBE_TEXT = "It's one,  two.\nThree, etc...\n\n\tFour 5.6 \n x.com,y \u00a0\u00e9t\u00e9. \u4e2d\u6587\n"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


class Encoder:
    """Caching tokenizer wrapper that returns the same ids as `tokenizers` but encodes each distinct word only once.

    Caching requires that tokens never span words. This is checked on a probe text, and tokenizers that fail the check
    fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end_id = end_id
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache = ChunkCache(self._encode_chunks)
        chunked_ids = self._encode_chunks(split_chunks(pa.array([PROBE_TEXT]))[0])
        self.splits_words = chunked_ids.values.equals(self._encode([PROBE_TEXT]).values)

    def _encode(self, texts: list[str]) -> pa.ListArray:
        ids = [
            encoding.ids
            for start in range(0, len(texts), 64)
            for encoding in self.tokenizer.encode_batch_fast(
                texts[start : start + 64], add_special_tokens=False
            )
        ]
        offsets = prefix_sums(np.fromiter(map(len, ids), np.int64))
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.uint32)
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in comma-joined batches to amortize per-call overhead, then split the ids on the comma token."""
        lines = [
            ",".join(words[start : start + 64]) + ","
            for start in range(0, len(words), 64)
        ]
        ids = self._encode(lines).values.to_numpy()
        comma_indices = np.flatnonzero(ids == self._encode([","]).values[-1].as_py())
        if len(comma_indices) != len(words):
            return self._encode(words)
        return pa.ListArray.from_arrays(
            np.append(0, comma_indices - np.arange(len(comma_indices))),
            np.delete(ids, comma_indices),
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        is_word = pc.match_substring_regex(chunks, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        strings = chunks.to_numpy(zero_copy_only=False)
        non_word_ids = self._encode(strings[~is_word].tolist())
        word_ids = self._encode_words(strings[is_word].tolist())
        indices = (
            np.where(is_word, len(non_word_ids) + is_word.cumsum(), (~is_word).cumsum())
            - 1
        )
        return pa.concat_arrays([non_word_ids, word_ids]).take(indices)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the text boundary offsets."""
        if self.splits_words:
            chunks, chunk_offsets = split_chunks(texts)
            id_lists = self.cache(chunks)
            offsets = id_lists.offsets.to_numpy()[chunk_offsets]
        else:
            id_lists = self._encode(texts.to_pylist())
            offsets = id_lists.offsets.to_numpy()
        return np.insert(
            id_lists.values.to_numpy(), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a getter for a per-worker encoder. The file is read on the driver, so executors do not need it."""
    return cache_per_worker(
        spark, Encoder, Path(tokenizer_path).read_text(encoding="utf-8"), end_id
    )


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `ids` at `offsets` and pack each slice as a binary value of little-endian uint32 integers."""
    return from_buffers(ids.astype("<u4", copy=False), offsets * ID_BYTES, pa.binary())

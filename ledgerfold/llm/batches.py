"""Helpers for operators that process Arrow batches inside tasks."""

import os
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from ledgerfold.sources.filesystem import Location

Tool = TypeVar("Tool")

_SLICE_BYTES = 1 << 22


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with a few megabytes of ``column`` each, to bound memory use."""
    for batch in batches:
        if batch.num_rows:
            slice_ids = (
                np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
                // _SLICE_BYTES
            )
            bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
            yield from (
                batch.slice(start, end - start)
                for start, end in zip(bounds, bounds[1:])
            )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to Arrow offsets: the start of each list, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file from any file system, defaulting to ``default_name`` in the local ``TOKENIZER_DIR``."""
    path = path or "file://" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    )
    return Location(spark, path).read()


def cache_per_worker(
    spark: SparkSession, vocabulary: bytes, build: Callable[[bytes], Tool]
) -> Callable[[], Tool]:
    """Return a getter for use in tasks that evaluates ``build(vocabulary)`` once per Python worker.

    The vocabulary is broadcast, as its size is independent of the corpus. Workers reuse a broadcast
    value across tasks, so the resource stored in it and any memoised state are reused too.
    """
    broadcast = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_resource() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = build(cache["vocabulary"])
        return cache["tool"]

    return get_resource


class WordTokenCache:
    """Cache token ids for pre-tokenized text so that each distinct word is encoded only once.

    ``encode`` takes a list of words and returns each word's ids as the bytes of an int32 array. The cache
    is cleared when its estimated size exceeds ``max_bytes``.
    """

    _BYTES_PER_ENTRY = 140

    def __init__(
        self, encode: Callable[[list[str]], Iterable[bytes]], max_bytes: int = 160 << 20
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._known: dict[str, bytes] = {}
        self._bytes = 0

    def ids(self, words: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each list of words."""
        dict_array = words.flatten().dictionary_encode()
        encoded = self._look_up(
            dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        token_counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        lookup = pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts), np.frombuffer(b"".join(encoded), np.int32)
        )
        ids_by_word = lookup.take(dict_array.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(
                lengths_to_offsets(words.value_lengths().to_numpy())
            ),
            ids_by_word.values,
        )

    def _look_up(self, distinct_words: list[str]) -> list[bytes]:
        if self._bytes > self._max_bytes:
            self._known, self._bytes = {}, 0
        results = list(map(self._known.get, distinct_words))
        miss_indices = [index for index, ids in enumerate(results) if ids is None]
        new_words = [distinct_words[index] for index in miss_indices]
        encoded = list(self._encode(new_words))
        for index, ids in zip(miss_indices, encoded):
            results[index] = ids
        self._known.update(zip(new_words, encoded))
        self._bytes += (
            self._BYTES_PER_ENTRY * len(new_words)
            + sum(map(len, new_words))
            + sum(map(len, encoded))
        )
        return results

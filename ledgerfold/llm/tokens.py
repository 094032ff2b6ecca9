"""Tokenize documents and split their token IDs into pieces for sequence packing."""

import os
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerfold.llm.batches import (
    WordTokenCache,
    cache_per_worker,
    read_vocabulary,
    slice_batches,
)
from ledgerfold.llm.corpus import get_document_texts

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PIECE_TYPES = {
    "doc_id": "int64",
    "piece": "int32",
    "start": "int64",
    "length": "int64",
    "ids": "binary",
}
_WORDS_PER_CALL = 512
_END_OF_WORD = " \x01 "
_SPACING_PROBE = " It's  two\twords,\r\nor 12 3 . \x0b\x0c"


def _min_pretoken_count(word: str) -> int:
    """Return 1 for an alphabetic word, 2 if it has one trailing punctuation mark, and 0 (unknown) otherwise."""
    if word.isalpha():
        return 1
    return 2 if word[:-1].isalpha() and word[-1] in string.punctuation else 0


def _encode_in_batches(
    encode: Callable[[list[str]], list[bytes]], words: list[str]
) -> Iterator[bytes]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield from encode(words[start : start + _WORDS_PER_CALL])


class _Encoder:
    """Encodes with a per-word cache if the tokenizer ignores whitespace, and one full text at a time otherwise."""

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark = self._encode_text(_END_OF_WORD)
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_part = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends_part[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._encode_plain = self._cut_at_suffixes if suffix else self._cut_at_marks
        per_word_ids = [
            token_id
            for word in _SPACING_PROBE.split()
            for token_id in self._encode_text(word)
        ]
        self._memo = (
            WordTokenCache(self._encode_words)
            if per_word_ids == self._encode_text(_SPACING_PROBE)
            else None
        )

    def ids(self, texts: pa.Array) -> pa.ListArray:
        if self._memo:
            return self._memo.ids(pc.ascii_split_whitespace(texts))
        return pa.array(map(self._encode_text, texts.to_pylist()), pa.list_(pa.int32()))

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode many words per tokenizer call, then split the token IDs by word."""
        min_counts = list(map(_min_pretoken_count, words))
        plain_ids = _encode_in_batches(
            self._encode_plain,
            [word for word, count in zip(words, min_counts) if count],
        )
        other_ids = _encode_in_batches(
            self._cut_at_marks,
            [word for word, count in zip(words, min_counts) if not count],
        )
        return [next(plain_ids if count else other_ids) for count in min_counts]

    def _cut_at_suffixes(self, words: list[str]) -> list[bytes]:
        """Encode words together and split the IDs using the end-of-word suffixes that mark pre-token boundaries.

        If the total pre-token count equals the minimum, every word has exactly its own minimum, so the word
        boundaries are known. Otherwise, fall back to separator tokens.
        """
        ids = np.array(self._encode_text(" ".join(words)), np.int32)
        pretoken_ends = np.flatnonzero(self._ends_part[ids]) + 1
        cumulative_counts = np.cumsum(list(map(_min_pretoken_count, words)))
        if len(pretoken_ends) != cumulative_counts[-1]:
            return self._cut_at_marks(words)
        packed = ids.tobytes()
        ends = (4 * pretoken_ends[cumulative_counts - 1]).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]

    def _cut_at_marks(self, words: list[str]) -> list[bytes]:
        """Encode words with a separator token after each, which doubles the work, and split the IDs on it.

        Falls back to encoding one word at a time if the split is ambiguous, e.g. when a word contains the separator.
        """
        ids = np.array(self._encode_text(_END_OF_WORD.join([*words, ""])), np.int32)
        ends = (
            (4 * np.flatnonzero(ids == self._mark)).tolist()
            if len(self._mark) == 1
            else []
        )
        if len(ends) != len(words):
            return [
                np.array(self._encode_text(word), np.int32).tobytes() for word in words
            ]
        packed = ids.tobytes()
        return [packed[prev_end + 4 : end] for prev_end, end in zip([-4, *ends], ends)]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = 4096,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result into pieces of at most ``max_tokens``.

    Returns doc_id, piece (zero-based), start (token offset within the document), length and ids (little-endian
    unsigned 32-bit integers). Null or empty text produces one piece containing only ``eos_id``. Rows with the same
    ID are treated as one document, and rows with a null ID are dropped. ``tokenizer_path`` points to a file in the
    ``tokenizers`` library's format.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, read_vocabulary(spark, tokenizer_path, DEFAULT_TOKENIZER), _Encoder
    )
    eos_bytes = eos_id.to_bytes(4, "little")
    max_piece_bytes = 4 * max_tokens

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            encoded = get_encoder().ids(batch["text"])
            ids = encoded.values.to_numpy().astype("<u4")
            offsets = encoded.offsets.to_numpy().tolist()
            rows = []
            for doc_id, start, end in zip(
                batch["doc_id"].to_numpy().tolist(), offsets, offsets[1:]
            ):
                doc_bytes = ids[start:end].tobytes() + eos_bytes
                for piece_index, byte_offset in enumerate(
                    range(0, len(doc_bytes), max_piece_bytes)
                ):
                    piece = doc_bytes[byte_offset : byte_offset + max_piece_bytes]
                    rows.append(
                        (doc_id, piece_index, byte_offset // 4, len(piece) // 4, piece)
                    )
            yield pa.record_batch(list(zip(*rows)), schema=pa.schema(_PIECE_TYPES))

    return get_document_texts(docs).mapInArrow(tokenize_batches, _PIECE_SCHEMA)

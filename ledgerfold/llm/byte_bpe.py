"""Byte-level BPE encoding and decoding. The encoder uses backtracking instead of applying merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*, meaning
BPE would encode the pair's bytes as those same two tokens (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). The encoder therefore takes the longest matching token and falls back to shorter ones
until one is compatible with the previous token. Only one compatible sequence reaches any position, so no
position is visited twice and the running time is linear in the word length.
"""

import base64
import math
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, normalizers

from ledgerfold.llm.batches import (
    WordTokenCache,
    lengths_to_offsets,
    cache_per_worker,
    read_vocabulary,
    slice_batches,
)

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern used to train the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PAIR_CACHE_SIZE = 1 << 18

# A Unicode noncharacter, guaranteed never to be assigned.
_UNASSIGNED = "\ufdd0"


def _too_new() -> str:
    """Build a character class of the letters and digits recognised by ``regex`` but not by tokenizer libraries."""
    runs = regex.findall(
        r"[\p{L}\p{N}]+",
        array("I", range(sys.maxunicode + 1)).tobytes().decode("utf-32", "ignore"),
    )
    unsupported = (
        normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), " ")
        .normalize_str(" ".join(runs))
        .split()
    )
    return (
        "[" + "".join(f"{run[0]}-{run[-1]}" for run in unsupported) + _UNASSIGNED + "]"
    )


class ByteBpe:
    """Byte-level BPE codec built from a rank file: one base64 token and its id per line, in merge order.

    Tokens are stored as Latin-1 strings, one character per byte, because the automaton matches on strings.
    """

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        entries = map(bytes.split, rank_file.strip().splitlines())
        self._ids = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in entries
        }
        if any(chr(byte) not in self._ids for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._spelling = {token: piece for piece, token in self._ids.items()}
        pieces = map(self._spelling.get, range(max(self._spelling) + 1))
        self._bytes = pa.array(
            [piece and piece.encode("latin-1") for piece in pieces], pa.binary()
        )

        self._automaton = ahocorasick.Automaton()
        self._shorter: dict[int, int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        for token, piece in sorted(self._spelling.items()):
            self._automaton.add_word(piece, (len(piece) - 1, token))
            if len(piece) > 1:
                self._learn_merge(token, piece)
        self._automaton.make_automaton()

        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._pattern = regex.compile(pattern)
        self._too_new = _too_new()
        self._memo = WordTokenCache(
            lambda words: (
                array("i", self.encode_word(word.encode())).tobytes() for word in words
            )
        )

    def _learn_merge(self, token: int, piece: str) -> None:
        """Record the token's longest proper prefix in the vocabulary and the pair that was merged to form it."""
        prefix_lengths = [
            length
            for length in range(len(piece) - 1, 0, -1)
            if piece[:length] in self._ids
        ]
        self._shorter[token] = self._ids[piece[: prefix_lengths[0]]]
        for length in prefix_lengths:
            parts = piece[:length], piece[length:]
            if all(
                len(part) == 1 or self._ids.get(part) in self._halves for part in parts
            ):
                left, right = map(self._ids.get, parts)
                if self._stay_apart(left, right, token):
                    self._halves[token] = left, right
                    return
        raise ValueError(f"token {token} is no merge of two earlier tokens")

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge with a rank below ``rank_limit`` crosses the boundary between two tokens.

        Merges at the boundary are undone in reverse order. No adjacent pair exposed this way may have
        a merge of its own that would have applied earlier. Among equal ranks, the leftmost merge applies first.
        """
        while (
            self._ids.get(self._spelling[left] + self._spelling[right], math.inf)
            >= rank_limit
        ):
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a single match of the split pattern as token ids."""
        longest_match = {
            end - span: token
            for end, (span, token) in self._automaton.iter(word.decode("latin-1"))
        }
        pieces = self._spelling
        longest_prefix = self._shorter
        is_compatible = self._compatible
        tokens, position, token = [], 0, longest_match.get(0)
        while token is not None:
            if not tokens or is_compatible(tokens[-1], token):
                tokens.append(token)
                position += len(pieces[token])
                token = longest_match.get(position)
            else:
                while (token := longest_prefix.get(token)) is None:
                    token = tokens.pop()
                    position -= len(pieces[token])
        return tokens

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special tokens are treated as ordinary text."""
        return self._memo.ids(pa.array(self._split(texts), pa.list_(pa.string())))

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Pre-tokenize each text, treating letters and digits unknown to ``tokenizers`` as unassigned."""
        masked_texts = pc.replace_substring_regex(texts, self._too_new, _UNASSIGNED)
        for text, masked_text in zip(texts.to_pylist(), masked_texts.to_pylist()):
            if text == masked_text:
                yield self._pattern.findall(text)
            else:
                yield [
                    text[match.start() : match.end()]
                    for match in self._pattern.finditer(masked_text)
                ]

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        tokens = self._bytes.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        return pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(ids.value_lengths().to_numpy()), tokens
            ),
            b"",
        )


def _make_codec_loader(
    spark: SparkSession, ranks_path: str | None, pattern: str
) -> Callable[[], ByteBpe]:
    return cache_per_worker(
        spark,
        read_vocabulary(spark, ranks_path, DEFAULT_RANKS),
        lambda ranks: ByteBpe(ranks, pattern),
    )


def encode_documents(
    docs: DataFrame,
    ranks_path: str | None = None,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's doc_id and token ``ids``. With ``round_trip``, also return the ``decoded`` bytes.

    Runs row by row without a shuffle, so duplicate rows and null doc_ids are preserved. Null or empty text yields
    no tokens, other columns are ignored, and empty input gives an empty result. Letters and digits follow the
    Unicode version of the ``tokenizers`` library; characters added in later versions are split like punctuation.
    """
    get_codec = _make_codec_loader(docs.sparkSession, ranks_path, pattern)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": get_codec().encode(batch["text"]),
            }
            yield pa.record_batch(
                columns
                | (
                    {"decoded": get_codec().decode(columns["ids"])}
                    if round_trip
                    else {}
                )
            )

    input_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    return input_df.mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>" + (", decoded binary" if round_trip else ""),
    )


def decode_documents(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Return each row's doc_id and the bytes ``decoded`` from its ``ids``. The bytes may end mid-character.

    A null list is treated as empty. An out-of-vocabulary id fails the job.
    """
    get_codec = _make_codec_loader(encoded.sparkSession, ranks_path, SPLIT_PATTERN)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": get_codec().decode(batch["ids"])}
            )

    input_df = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, array()) AS ids"
    )
    return input_df.mapInArrow(decode_batches, "doc_id long, decoded binary")

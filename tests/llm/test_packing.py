import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerfold.llm.packing import (
    BestFit,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from ledgerfold.llm.queries import packed_pieces
from ledgerfold.llm.tokens import DEFAULT_TOKENIZER, tokenize_into_pieces
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_prose
from tests.support import assert_same_rows, collect_rows, create_df


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(texts, tokenizer_name=DEFAULT_TOKENIZER, max_tokens=4096):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in enumerate(texts):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            piece_tokens = token_ids[start : start + max_tokens]
            yield doc_id, piece_index, start, len(piece_tokens), np.array(
                piece_tokens, "<u4"
            ).tobytes()


def get_sequence_lengths(packed_df) -> list[list[int]]:
    """Return the piece lengths for each sequence, asserting that the pieces are contiguous from offset 0."""
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sum(lengths_by_sequence[sequence_id])
        lengths_by_sequence[sequence_id].append(length)
    return list(lengths_by_sequence.values())


def create_pieces_df(spark, lengths):
    return create_df(
        spark,
        "doc_id long, piece int, length long",
        [(i, 0, length) for i, length in enumerate(lengths)],
    )


def test_pieces_match_tokenizer_output_and_fill_sequences(
    spark, corpus_folder, sample_texts
):
    texts = [*EDGE_CASE_TEXTS, "a " * 4095, "a " * 4096, "a \x01 b\x01", *sample_texts]
    packed_df = packed_pieces(spark, corpus_folder(texts))
    expected = [
        (*piece, zlib.crc32(token_bytes))
        for *piece, token_bytes in expected_pieces(texts)
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    token_counts = [sum(lengths) for lengths in get_sequence_lengths(packed_df)]
    assert max(token_counts) <= 4096
    assert len(token_counts) <= sum(token_counts) // 4096 + 2


def test_token_ids_match_tokenizer_for_all_unicode_letters(spark):
    # Some letters, such as İ, normalize to a letter and a combining mark, which the tokenizer then splits.
    letters = [letter for letter in map(chr, range(0x32400)) if letter.isalpha()]
    templates = ("{}", "{},", "a{}", "{}b.", "{}'s")
    words = [
        templates[(i + shift) % len(templates)].format(letter)
        for i, letter in enumerate(letters)
        for shift in (0, 1)
    ]
    texts = [" ".join(words[i : i + 500]) for i in range(0, len(words), 500)] + [
        "İ, İa aİ. a, a.. a' ,a a\xa0"
    ]
    assert_same_rows(
        tokenize_into_pieces(documents(spark, texts)), expected_pieces(texts)
    )


def test_whitespace_preserving_tokenizer_receives_unsplit_text(spark):
    texts = EDGE_CASE_TEXTS[:-2]
    tokenizer_name = "byte_bpe_50k.json"
    pieces_df = tokenize_into_pieces(
        documents(spark, texts), get_tokenizer_path(tokenizer_name), max_tokens=8
    )
    assert_same_rows(pieces_df, expected_pieces(texts, tokenizer_name, 8))


def test_assembled_sequences_preserve_piece_order(spark):
    texts = [random_prose(seed, 5 + seed) for seed in range(20)]
    tokens_by_doc = {
        doc_id: token_bytes for doc_id, *_, token_bytes in expected_pieces(texts)
    }
    sequences = collect_rows(
        assemble_sequences(
            pack_documents(documents(spark, texts), fit=BestFit(tokens=200))
        )
    )
    assert sorted(
        doc_id for _, doc_ids, _, _ in sequences for doc_id in doc_ids
    ) == list(range(20))
    for _, doc_ids, lengths, token_bytes in sequences:
        assert token_bytes == b"".join(map(tokens_by_doc.get, doc_ids))
        assert len(token_bytes) == 4 * sum(lengths) <= 800


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_respects_all_capacity_limits_across_pools(spark, score):
    lengths = [random.Random(seed).choice([2, 3, 10, 30, 55]) for seed in range(400)]
    fit = BestFit(tokens=100, documents=5, attention=3500, score=score)
    sequences = get_sequence_lengths(
        pack_pieces(create_pieces_df(spark, lengths), fit, pool_pieces=50)
    )
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    for sequence in sequences:
        assert (
            sum(sequence) <= 100
            and len(sequence) <= 5
            and sum(length**2 for length in sequence) <= 3500
        )


def test_repacks_underfilled_sequences_regardless_of_partitioning(spark):
    lengths = [random.Random(seed).randint(1, 60) for seed in range(2000)]
    pieces_df = create_pieces_df(spark, lengths)
    packed_df = pack_pieces(pieces_df, BestFit(tokens=256), pool_pieces=100)
    assert len(get_sequence_lengths(packed_df)) <= sum(lengths) // 256 + 2
    assert_same_rows(
        pack_pieces(pieces_df.repartition(7), BestFit(tokens=256), pool_pieces=100),
        packed_df,
    )


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_assigns_each_piece_to_best_scoring_sequence(score):
    capacity = (100, 6, 5000)
    weights = (1.0, 0.7, 1.9)
    lengths = sorted(
        (random.Random(seed).randint(1, 70) for seed in range(200)), reverse=True
    )
    bins, _, _ = BestFit(*capacity, score, weights).place(np.array(lengths))

    def compute_cost(residual, demand):
        terms = zip(weights, residual, demand, capacity)
        return sum(
            w * (r * d if score == "dot" else (r - d) ** 2) / c**2
            for w, r, d, c in terms
        )

    residuals = []
    for length, bin_id in zip(lengths, bins):
        demand = (length, 1, length**2)
        costs = {
            i: compute_cost(residual, demand)
            for i, residual in enumerate(residuals)
            if all(r >= d for r, d in zip(residual, demand))
        }
        if costs:
            assert costs[bin_id] == pytest.approx(min(costs.values()))
        else:
            assert bin_id == len(residuals)
            residuals.append(capacity)
        residuals[bin_id] = tuple(r - d for r, d in zip(residuals[bin_id], demand))


def test_equal_length_pieces_fill_oldest_sequence_first():
    bins, offsets, is_underfilled = BestFit(tokens=10).place(np.array([5] * 5))
    assert bins.tolist() == [0, 0, 1, 1, 2]
    assert offsets.tolist() == [0, 5, 0, 5, 0]
    assert is_underfilled.tolist() == [False] * 4 + [True]


def test_rejects_invalid_capacity_and_oversized_piece():
    with pytest.raises(ValueError, match="at least 1"):
        BestFit(documents=0)
    with pytest.raises(ValueError, match="fits no sequence"):
        BestFit(tokens=100, attention=2500).place(np.array([51]))

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerfold.llm.minhash import MinHash
from ledgerfold.llm.near_dedup import near_duplicates
from ledgerfold.llm.queries import near_duplicate_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    lower_ascii,
    reference_connected_components,
    split_words,
)
from tests.support import assert_same_rows


def shingles_of(text):
    words = split_words(lower_ascii(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def expected_components(texts, min_percent):
    sets = list(map(shingles_of, texts))
    inverted_index = defaultdict(list)
    for doc_id, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b])
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def test_components_match_all_pairs_reference(spark, corpus_folder, sample_texts):
    words = [f"w{i}" for i in range(104)]
    boundary_texts = [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " end",
        "a b",
        "b a",
        " A\tb ",
        *boundary_texts,
        *sample_texts,
    ]
    assert_same_rows(
        near_duplicate_components(spark, corpus_folder(texts)),
        expected_components(texts, 85),
    )


@pytest.mark.parametrize("block_shingles", [4000, 500_000])
def test_handles_large_clusters_chains_and_shared_passages(spark, block_shingles):
    rng = random.Random(5)

    def replace_random_words(words, num_edits):
        words = list(words)
        for i in rng.sample(range(len(words)), num_edits):
            words[i] = f"x{rng.randrange(10**6)}"
        return words

    cluster = [
        replace_random_words(random_words("crowd", 150), rng.randint(0, 6))
        for _ in range(200)
    ]
    variants = [replace_random_words(words, 1) for words in cluster[:60]]
    chain = [random_words("chain", 150)]
    for _ in range(60):
        chain.append(replace_random_words(chain[-1], 3))
    shared_prefix_docs = [
        random_words("passage", 80) + random_words(seed, rng.randint(5, 60))
        for seed in range(100)
    ]
    texts = [
        " ".join(words) for words in cluster + variants + chain + shared_prefix_docs
    ]
    rng.shuffle(texts)
    components_df = near_duplicates(
        documents(spark, texts), block_shingles=block_shingles
    )
    assert_same_rows(components_df, expected_components(texts, 80))


@pytest.mark.parametrize("size", [100, 6000])
def test_minhash_collisions_are_independent_and_match_jaccard_similarity(size):
    minhash, collisions = MinHash(), []
    for trial in range(150):
        words = [f"{trial}-{i}" for i in range(size + 4)]
        sets = list(
            minhash.shingle_sets(
                pa.array([" ".join(words), " ".join(words[size // 5 :])])
            )
        )
        collisions.append(np.equal(*minhash.signatures(sets)).sum())
    assert np.mean(collisions) == pytest.approx(0.8 * 64, abs=1)
    assert np.std(collisions) == pytest.approx((64 * 0.8 * 0.2) ** 0.5, rel=0.2)
    assert min(collisions) >= minhash.min_collisions


def test_rejects_signature_too_short_for_similarity_threshold():
    with pytest.raises(ValueError, match="cannot find"):
        MinHash(min_percent=10, coordinates=16)

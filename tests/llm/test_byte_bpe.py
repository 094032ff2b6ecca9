import base64
import hashlib
import os
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerfold.llm.batches import WordTokenCache
from ledgerfold.llm.byte_bpe import (
    DEFAULT_RANKS,
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
)
from ledgerfold.llm.queries import token_digests
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, create_df


def read_rank_file(name=DEFAULT_RANKS):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def make_tiktoken_encoder(content):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module", params=[DEFAULT_RANKS, "byte_bpe_50k.tiktoken"])
def both(request):
    return ByteBpe(read_rank_file(request.param)), make_tiktoken_encoder(
        read_rank_file(request.param)
    )


def test_token_digests_match_tiktoken(spark, corpus_folder, sample_texts):
    texts = [*EDGE_CASE_TEXTS, *sample_texts]
    encode = make_tiktoken_encoder(read_rank_file())
    expected = []
    for doc_id, text in enumerate(texts):
        ids = encode(text or "")
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(token_digests(spark, corpus_folder(texts)), expected)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    | st.text("aeinst", max_size=200)
    | st.text("0 .-\n'l")
)
def test_encoding_matches_tiktoken_and_round_trips(both, text):
    codec, encode = both
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [encode(text)]
    assert codec.decode(ids).to_pylist() == [text.encode()]


def test_whitespace_and_control_character_splitting_matches_tiktoken(both):
    codec, encode = both
    texts = [
        f"a{chr(code)}{chr(code)} {chr(code)}b {chr(code)}"
        for code in [*range(256), *range(0x1680, 0x3001)]
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(encode, texts))


def test_unicode_letter_and_digit_splitting_matches_tiktoken():
    codec = ByteBpe(read_rank_file())
    encode = make_tiktoken_encoder(read_rank_file())
    characters = regex.findall(
        r"[\p{L}\p{N}\ufdd0]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [f"a{character}'s 1{character}'t" for character in characters]
    ids = codec.encode(pa.array(texts))
    assert [
        text
        for text, actual_ids in zip(texts, ids.to_pylist())
        if actual_ids != encode(text)
    ] == []
    assert codec.decode(ids).cast(pa.string()).to_pylist() == texts


def test_encoding_cost_is_linear_in_word_length():
    codec = ByteBpe(read_rank_file())
    for pattern in (b"a", b"-", b"0", b"ab", b"ther"):
        codec._compatible.cache_clear()
        codec.encode_word(pattern * 50_000)
        assert sum(codec._compatible.cache_info()[:2]) <= 10 * 50_000 * len(pattern)


def test_document_round_trip_handles_duplicates_nulls_and_empty_input(spark):
    rows = [
        (1, "twice 字", "x"),
        (1, "twice 字", "x"),
        (None, "no id", "x"),
        (2, None, "x"),
    ]
    docs_df = create_df(spark, "doc_id long, text string, ids string", rows)
    assert_same_rows(
        decode_documents(encode_documents(docs_df)),
        [(row[0], (row[1] or "").encode()) for row in rows],
    )
    assert_same_rows(
        decode_documents(create_df(spark, "doc_id long, ids array<int>", [(1, None)])),
        [(1, b"")],
    )
    assert decode_documents(encode_documents(docs_df.limit(0))).isEmpty()


def test_rejects_unknown_token_ids_and_invalid_vocabularies(both):
    with pytest.raises((ValueError, IndexError)):
        both[0].decode(pa.array([[10**6]]))
    single_byte_ranks = b"".join(
        b"%s %d\n" % (base64.b64encode(bytes([byte])), byte) for byte in range(256)
    )
    with pytest.raises(ValueError, match="no merge"):
        ByteBpe(single_byte_ranks + base64.b64encode(b"abc") + b" 256")
    with pytest.raises(ValueError, match="every byte"):
        ByteBpe(b"YQ== 0")


def test_cache_encodes_each_word_once_until_full():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return [len(word).to_bytes(4, "little") for word in words]

    cache = WordTokenCache(encode, max_bytes=400)
    for words in (["a", "bb", "a"], ["bb", "ccc"], ["a"]):
        assert cache.ids(pa.array([words, []])).to_pylist() == [
            list(map(len, words)),
            [],
        ]
    assert cache_misses == ["a", "bb", "ccc", "a"]

"""Tests for secret detection and redaction. All credentials are fake; most come from a seeded random generator."""

import base64
import hashlib
import random
import re

from ledgerfold.llm.queries import secret_findings
from ledgerfold.llm.randomness import (
    ENCODINGS,
    filter_random_tokens,
    measure_randomness,
)
from ledgerfold.llm.secret_scan import redact_secrets, secret_spans
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, random_words
from tests.support import assert_same_rows, collect_rows, create_df

HEX_SECRET = hashlib.sha1(b"made up").hexdigest()

STRUCTURED_STRINGS = [
    "AbstractSingletonProxyFactoryBean",
    "a_rather_long_snake_case_identifier",
    "pneumonoultramicroscopicsilicovolcanoconiosis",
    "usr/share/documents/examples/readme",
    "DEADBEEFDEADBEEFDEADBEEFDEADBEEF",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "0z1y2x3w4v5u6t7s8r9qApBoCnDmElFkGjHiIhJgKfLeMdNcObPa",
    "A" * 50_000,
]


def random_string(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def expected_pattern_labels(text):
    assignment_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_regex, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [label for *_, label in sorted(matches)]


def test_detects_known_patterns_at_code_point_offsets(
    spark, corpus_folder, sample_texts
):
    secret_texts = [
        HEX_SECRET,
        f'😀é Api_Key\' :  "{HEX_SECRET}" and {HEX_SECRET[:23]} and {HEX_SECRET[:24]}',
        "token=token: abcdefgh, passwd=12345, PASSWORD=123456, ſecret=abcdefgh, toKen=abcdefgh",
        "AKIA" + "X" * 15 + " xAKIAAKIA" + "7" * 30 + " secret=AKIA" + "Q" * 16,
        EDGE_CASE_TEXTS[-1] + f" {HEX_SECRET}" * 500,
    ]
    texts = [*secret_texts, *EDGE_CASE_TEXTS, *sample_texts]
    findings = collect_by_id(secret_findings(spark, corpus_folder(texts)))
    assert len(findings) == len(texts)
    for doc_id, row in findings.items():
        expected = expected_pattern_labels(texts[doc_id])
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("random")
        ] == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
        assert expected or not row["spans"]


def test_detects_random_keys_in_every_encoding_and_ignores_long_words(spark):
    keys = [
        random_string(seed, encoding.alphabet, 28 + seed)
        for encoding in ENCODINGS
        for seed in range(40)
    ]
    words = ["".join(random_words(seed, 6)) for seed in range(1000)]
    spans_df = secret_spans(
        documents(
            spark, [f"é {token} é" for token in keys + STRUCTURED_STRINGS + words]
        )
    )
    findings = collect_by_id(spans_df.filter("kind = 'random'"))
    assert max(findings) < len(keys) and len(findings) >= 0.97 * len(keys)
    assert all(
        (span["start"], span["end"]) == (2, 2 + len(keys[doc_id]))
        for doc_id, span in findings.items()
    )


def test_p_values_are_calibrated_for_random_tokens(spark):
    alphabets = [
        encoding.alphabet for encoding in ENCODINGS if not encoding.needs_digit
    ]
    tokens = [
        (n, random_string(f"{seed}{alphabet}", alphabet, n))
        for alphabet in alphabets
        for n in (20, 200)
        for seed in range(500)
    ]
    grouped_by_length = measure_randomness(
        create_df(spark, "n int, token string", tokens)
    ).groupBy("n")
    for _, p_values in collect_rows(grouped_by_length.agg({"p_value": "collect_list"})):
        for alpha in (0.01, 0.1):
            assert (
                0.3 * alpha
                < sum(p < alpha for p in p_values) / len(p_values)
                < 1.5 * alpha
            )


def test_infers_narrowest_encoding(spark):
    expected = {
        "123": "decimal",
        "1f3": "hex",
        "Z27": "base32",
        "z19": "base36",
        "zzy": "base62",
        "a+1": "base64",
    }
    expected |= dict.fromkeys([None, "", "1", "a+_", "ééé"])
    scored_df = measure_randomness(
        create_df(spark, "token string", [(token,) for token in expected])
    )
    actual_df = scored_df.selectExpr("token", "encoding", "p_value IS NULL")
    assert_same_rows(
        actual_df, [(token, name, name is None) for token, name in expected.items()]
    )


def test_threshold_adapts_to_structured_token_fraction_per_length(spark):
    def make_stratum(bits, p_values, copies=1):
        return [
            (i // copies, "hex", bits, p) for i, p in enumerate(p_values, copies)
        ] + [(0, "hex", bits, 0.02)]

    rows = make_stratum(100.0, [1e-9] * 99) + make_stratum(200.0, [0.5] * 99)
    rows += make_stratum(400.0, [0.0] * 500, copies=500) + [
        (i, "hex", 400.0, 0.5) for i in range(10, 30)
    ]
    filtered_df = filter_random_tokens(
        create_df(
            spark, "digest long, encoding string, bits double, p_value double", rows
        ),
        0.05,
    )
    assert_same_rows(
        filtered_df.filter("p_value < 0.5").select("bits", "p_value"),
        [(200.0, 0.02), (400.0, 0.02)],
    )


def test_redacts_only_secret_values(spark):
    key = base64.b64encode(hashlib.sha256(b"made up").digest()).decode()
    expected = {
        f'😀 token = "{HEX_SECRET}" stays, é {key} too': '😀 token = "§" stays, é § too',
        f"{HEX_SECRET} {HEX_SECRET}": "§ §",
        f"password: hunter.{HEX_SECRET}.x\nnext": "password: §\nnext",
        "nothing to hide": "nothing to hide",
        None: None,
    }
    assert_same_rows(
        redact_secrets(documents(spark, list(expected)), "§"),
        enumerate(expected.values()),
    )


def test_detects_and_redacts_keys_in_mixed_encoding_tokens(spark):
    # These keys are fake.
    plain_key = random_string("path", ENCODINGS[6].alphabet, 40)
    standard_key, url_safe_key = (
        f"{plain_key[:14]}{char62}{plain_key[14:28]}{char63}{plain_key[28:]}"
        for char62, char63 in ("+/", "_-")
    )
    cases = [
        ("é example.com/api-/", url_safe_key, "/edit now"),
        # The "sk_live_" prefix and the start of the key also form a random segment, so one span covers prefix and key.
        ("use ", f"sk_live_{standard_key}==", ""),
        ("😀 com/api-", f"v2/{plain_key}", " stays"),
    ]
    non_secret = "usr/share/documents/examples/a_rather_long_snake_case_identifier"
    docs = documents(spark, [*map("".join, cases), non_secret])
    expected = [
        (doc_id, "random", len(prefix), len(prefix + key))
        for doc_id, (prefix, key, _) in enumerate(cases)
    ]
    assert_same_rows(
        secret_spans(docs).select("doc_id", "kind", "start", "end"), expected
    )
    assert_same_rows(
        redact_secrets(docs, "§"),
        enumerate([*(f"{prefix}§{suffix}" for prefix, _, suffix in cases), non_secret]),
    )

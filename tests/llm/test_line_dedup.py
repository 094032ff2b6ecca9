import random
from collections import Counter
from itertools import combinations, product

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, udf, xxhash64

from ledgerfold.llm import line_dedup, word_grams
from ledgerfold.llm.line_dedup import (
    LineMatchConfig,
    drop_repeated_lines,
    compute_line_simhashes,
    repeated_lines,
)
from ledgerfold.llm.queries import line_deduplicated_documents
from ledgerfold.plans.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    reference_connected_components,
)
from tests.support import assert_same_rows, collect_rows, create_df


def tokenize_line(line):
    return regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower())


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def to_uint128(low, high):
    return low % 2**64 + (high % 2**64 << 64)


def get_block_index(bit, blocks):
    return (bit // 64 * 16 + bit % 16) % blocks


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], ["new"], [words[i], "more"]])
    return words


def count_shuffled_rows(plan):
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_simhash_is_weighted_majority_of_word_hashes(spark):
    lines = [
        "alone",
        "tie one",
        " ".join(random_words(1, 20)),
        " ".join(random_words(2, 90)),
    ]
    lines += [
        " ".join(f"word{i:05}" for i in range(size)) for size in (254, 1000, 4095)
    ]
    vocabulary_df = create_df(
        spark, "word string", [(word,) for word in set(" ".join(lines).split())]
    )
    hashed_df = vocabulary_df.select(
        "word", F.hash("word"), xxhash64("word"), xxhash64(xxhash64("word"))
    )
    hashes = {
        word: (block_hash % 5, to_uint128(low, high))
        for word, block_hash, low, high in collect_rows(hashed_df)
    }

    def get_signed_weight(word, bit, boost):
        block, bits = hashes[word]
        return (
            min(len(word), 8)
            * (boost if block == get_block_index(bit, 5) else 1)
            * (1 if bits >> bit & 1 else -1)
        )

    simhashes = collect_rows(
        compute_line_simhashes(documents(spark, lines), 5).select(
            "line.doc_id", "low", "high"
        )
    )
    assert len(simhashes) == len(lines)
    for doc_id, low, high in simhashes:
        words = set(lines[doc_id].split())
        boost = max(min(len(words) // 3, 4095 // (len(words) + 1), 16), 1)
        bit_sums = (
            sum(get_signed_weight(word, bit, boost) for word in words)
            for bit in range(128)
        )
        assert to_uint128(low, high) == sum(
            1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0
        )


def test_detects_most_lines_with_one_word_replaced(spark):
    min_recall_by_size, lines = {20: 0.7, 50: 0.95}, []
    for size in min_recall_by_size:
        for seed in range(200):
            words = random_words(f"{size} {seed}", size)
            lines += [
                words,
                [*words[: seed % size], f"other{seed}", *words[seed % size + 1 :]],
            ]
    duplicate_ids = [
        doc_id
        for doc_id, _ in collect_rows(
            repeated_lines(documents(spark, map(" ".join, lines)))
        )
    ]
    assert all(doc_id % 2 for doc_id in duplicate_ids)
    for size, min_recall in min_recall_by_size.items():
        assert (
            sum(len(lines[doc_id]) == size for doc_id in duplicate_ids)
            >= min_recall * 200
        )


@pytest.mark.parametrize(
    ("blocks", "few_left", "tile"),
    [(5, 100, 2000), (16, 100, 2000), (16, 2, 2000), (16, 100, 3)],
)
def test_groups_match_all_pairs_reference(spark, monkeypatch, blocks, few_left, tile):
    monkeypatch.setattr(line_dedup, "_FEW_LEFT", few_left)
    monkeypatch.setattr(line_dedup, "_TILE_LINES", tile)
    rng, lines = random.Random(blocks), []
    for seed in range(6):
        variants = [random_words(seed, 30)]
        for _ in range(24):
            variants.append(
                apply_random_edits(rng.choice(variants[-3:]), rng, rng.randint(0, 3))
            )
        lines += [*variants, variants[0][::-1], sorted(variants[0])]
    rng.shuffle(lines)
    docs = documents(
        spark,
        ["\n".join(map(" ".join, lines[i : i + 3])) for i in range(0, len(lines), 3)],
    )
    line_keys = [divmod(i, 3) for i in range(len(lines))]

    def is_similar(a, b):
        left = lines[3 * a[0] + a[1]]
        right = lines[3 * b[0] + b[1]]
        return 5 * edit_distance(left, right) <= max(len(left), len(right))

    roots = reference_connected_components(
        line_keys, (pair for pair in combinations(line_keys, 2) if is_similar(*pair))
    )
    expected = [key for key, root in roots.items() if key != root]
    assert len(expected) > len(lines) - len(set(map(tuple, lines))) + 20
    assert_same_rows(repeated_lines(docs, LineMatchConfig(blocks=blocks)), expected)


def test_matches_lines_at_edit_distance_threshold_but_not_above(spark):
    lines, expected = [], []
    for size, edit_type, extra_edits in product(
        [*range(4, 26), 50, 100], ("replace", "insert", "delete"), (0, 1)
    ):
        words = random_words(f"{size} {edit_type} {extra_edits}", size)
        num_edits, edited = size // (
            4 if edit_type == "insert" else 5
        ) + extra_edits, list(words)
        for i in reversed(
            [(2 * edit + 1) * size // (2 * num_edits) for edit in range(num_edits)]
        ):
            edited[i : i + 1] = {
                "replace": ["new"],
                "insert": ["new", words[i]],
                "delete": [],
            }[edit_type]
        lines += [words, edited]
        if 5 * edit_distance(words, edited) <= max(len(words), len(edited)):
            expected.append((len(lines) - 1, 0))
    assert len(expected) == len(lines) / 4
    assert_same_rows(repeated_lines(documents(spark, map(" ".join, lines))), expected)


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_groups_small_vocabulary_lines_by_edit_similarity_only(spark, percent):
    rng = random.Random(percent)
    lines = [rng.choices("abcdefgh", k=rng.randint(4, 20)) for _ in range(50)]
    lines += [apply_random_edits(line, rng, rng.randint(1, 3)) for line in lines * 2]

    def is_similar(a, b):
        return 100 * edit_distance(lines[a], lines[b]) <= (100 - percent) * max(
            len(lines[a]), len(lines[b])
        )

    line_ids = range(len(lines))
    roots = reference_connected_components(
        line_ids, (pair for pair in combinations(line_ids, 2) if is_similar(*pair))
    )
    duplicates_df = repeated_lines(
        documents(spark, map(" ".join, lines)), LineMatchConfig(percent / 100)
    )
    assert_same_rows(
        duplicates_df,
        [(line_id, 0) for line_id, root in roots.items() if line_id != root],
    )


def test_skips_hashing_for_exact_duplicates_and_chance_ngram_overlaps(
    spark, monkeypatch
):
    hash_fn, row_counts = line_dedup._hashed, []
    monkeypatch.setattr(
        line_dedup,
        "_hashed",
        lambda df, *args: row_counts.append(df.count()) or hash_fn(df, *args),
    )
    rng = random.Random(1)
    vocabulary = [f"word{i}" for i in range(30)]
    dissimilar_lines = [rng.choices(vocabulary, k=50) for _ in range(600)]
    lines = [
        *dissimilar_lines,
        *dissimilar_lines[:200],
        apply_random_edits(dissimilar_lines[0], rng, 5),
    ]
    duplicates_df = repeated_lines(documents(spark, map(" ".join, lines)))
    assert_same_rows(
        duplicates_df,
        [(line_id, 0) for line_id in range(len(dissimilar_lines), len(lines))],
    )
    assert sum(row_counts) < 30


def test_similar_lines_share_an_ngram_with_sampled_frequencies(spark, monkeypatch):
    monkeypatch.setattr(word_grams, "_SAMPLE_EVERY", 2)
    monkeypatch.setattr(word_grams, "_MAX_FREQUENT", 20)
    rng = random.Random(2)
    lines = [
        rng.choices([1, 2, 3], [6, 3, 1], k=rng.randint(1, 16)) for _ in range(200)
    ]
    rows = [(line_id, len(codes), codes) for line_id, codes in enumerate(lines)]
    encoded_df = materialize(
        spark.createDataFrame(rows, "line_id bigint, n_words int, codes array<int>")
    )
    ngrams = [set() for _ in lines]
    for line_id, ngram in collect_rows(
        word_grams.select_rarest_ngrams(encoded_df, 0.8)
    ):
        ngrams[line_id].add(ngram)
    pairs = combinations(enumerate(lines), 2)
    matches = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 5 * edit_distance(left, right) <= max(len(left), len(right))
    ]
    assert len(matches) > 100
    assert all(ngrams[a] & ngrams[b] for a, b in matches)


def test_counts_ngrams_without_shuffling_one_row_per_ngram(
    spark, configured, monkeypatch
):
    shuffle_counts = []

    def materialize_with_metrics(df):
        df.collect()
        shuffle_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return materialize(df)

    monkeypatch.setattr(word_grams, "materialize", materialize_with_metrics)
    # Each line's last four words are the first four of the next.
    lines_df = spark.range(2000).selectExpr(
        "id AS line_id", "100 AS n_words", "sequence(96 * id, 96 * id + 99) AS codes"
    )
    with configured({"spark.sql.adaptive.enabled": "false"}):
        actual = collect_rows(
            word_grams._find_repeated_ngrams(materialize(lines_df), 0.8)
        )
    assert sorted(line_id for line_id, _ in actual) == sorted(
        [*range(1999), *range(1, 2000)]
    )
    assert set(Counter(ngram for _, ngram in actual).values()) == {2}
    assert 0 < sum(shuffle_counts) < 2000 * 100 / 10


@pytest.mark.parametrize("partitions", [1, 7, 5000])
def test_returns_line_id_for_every_repeated_ngram_occurrence(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(word_grams, "_SAMPLE_EVERY", 2)
    rng = random.Random(partitions)
    lines = {
        rng.randrange(partitions) << 33 | i: rng.choices(range(1, 9), k=12)
        for i in range(300)
    }
    ids_by_ngram = {}
    for line_id, codes in lines.items():
        padded = [0, 0, *codes, 0, 0]
        for i in range(len(padded) - 3):
            ids_by_ngram.setdefault(tuple(padded[i : i + 4]), []).append(line_id)
    rows = [(line_id, len(codes), codes) for line_id, codes in lines.items()]
    encoded_df = materialize(
        spark.createDataFrame(rows, "line_id bigint, n_words int, codes array<int>")
    )
    actual = collect_rows(
        word_grams._find_repeated_ngrams(encoded_df, 0.8)
        .groupBy("gram")
        .agg(collect_list("line_id"))
    )
    assert sorted(sorted(ids) for _, ids in actual) == sorted(
        sorted(ids) for ids in ids_by_ngram.values() if len(ids) > 1
    )


def test_texts_are_split_into_lines_only_twice(spark, monkeypatch):
    split_lines = line_dedup._lines
    row_counter = spark.sparkContext.accumulator(0)
    count_udf = udf(
        lambda line_no: row_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        line_dedup,
        "_lines",
        lambda docs: split_lines(docs).filter(count_udf("line_no")),
    )
    line = " ".join(random_words("twice", 20))
    texts = [line, line.upper(), f"{line} more", "another line"]
    assert_same_rows(repeated_lines(documents(spark, texts)), [(1, 0), (2, 0)])
    assert row_counter.value == 2 * len(texts)


def test_keeps_earliest_near_duplicate_when_group_spans_partitions(spark, configured):
    rng = random.Random(4)
    doc_ids = [rng.randrange(-(2**63), 2**63) for _ in range(40)]
    groups = {
        (doc_id, line_no): rng.randrange(25)
        for doc_id in doc_ids
        for line_no in range(3)
    }
    lines = {
        key: [*random_words(group, 20), f"own{i}"]
        for i, (key, group) in enumerate(groups.items())
    }
    texts = {
        doc_id: "\n".join(" ".join(lines[doc_id, line_no]) for line_no in range(3))
        for doc_id in doc_ids
    }
    earliest_by_group = {groups[key]: key for key in sorted(groups, reverse=True)}
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        duplicates_df = repeated_lines(documents(spark, texts))
    assert_same_rows(
        duplicates_df,
        [key for key, group in groups.items() if key != earliest_by_group[group]],
    )


def test_detects_duplicate_line_with_long_punctuation_prefix(spark):
    separator = "-" * 40
    assert_same_rows(
        repeated_lines(
            documents(
                spark, [f"{separator}\nThe end", f"{separator}\n{separator} the end"]
            )
        ),
        [(1, 1)],
    )


def test_avoids_all_pairs_comparison_for_dissimilar_lines_with_shared_passage(
    spark, monkeypatch
):
    link_fn, pair_counts = line_dedup._links, []
    monkeypatch.setattr(
        line_dedup,
        "_links",
        lambda df, *args: pair_counts.append(df.count()) or link_fn(df, *args),
    )
    dissimilar_lines = [
        ["the"] * 7 + [f"{prefix}{i}" for prefix in "abc"] for i in range(600)
    ]
    # After the two edits, no n-gram is shared exclusively by a line and its near duplicate.
    similar_lines = [
        [*line[:7], f"d{i}", line[8], f"e{i}"]
        for i, line in enumerate(dissimilar_lines[::10])
    ]
    lines = [*dissimilar_lines, *similar_lines]
    duplicates_df = repeated_lines(
        documents(spark, map(" ".join, lines)), LineMatchConfig(max_bits=0)
    )
    assert_same_rows(
        duplicates_df,
        [(line_id, 0) for line_id in range(len(dissimilar_lines), len(lines))],
    )
    assert sum(pair_counts) < 20 * len(lines)


def test_selects_single_ngram_for_lines_with_shared_passage(spark):
    passage = list(range(1, 101))
    lines = [
        [*range(1000 * prefix_len, 1001 * prefix_len), *passage]
        for prefix_len in range(1, 61)
    ]
    rows = [(line_id, len(codes), codes) for line_id, codes in enumerate(lines)]
    encoded_df = materialize(
        spark.createDataFrame(rows, "line_id bigint, n_words int, codes array<int>")
    )
    actual = collect_rows(word_grams.select_rarest_ngrams(encoded_df, 0.8))
    assert sorted(line_id for line_id, _ in actual) == list(range(len(lines)))
    assert len({ngram for _, ngram in actual}) == 1


def test_indexes_rare_words_once_for_line_in_multiple_oversized_buckets(
    spark, monkeypatch
):
    pair_fn = line_dedup._across_groups
    member_counts = []
    monkeypatch.setattr(
        line_dedup,
        "_across_groups",
        lambda df: member_counts.append(df.count()) or pair_fn(df),
    )
    rng = random.Random(3)
    template = [f"fixed{i}" for i in range(60)]
    lines = []
    for _ in range(400):
        start = rng.randrange(45)
        lines.append(
            [
                *template[:start],
                *(f"own{word}" for word in rng.sample(range(1500), 16)),
                *template[start + 16 :],
            ]
        )
    lines += [apply_random_edits(line, rng, 1) for line in lines[::20]]

    def is_similar(a, b):
        max_edits = max(len(lines[a]), len(lines[b])) // 5
        return (
            len({*lines[a]} - {*lines[b]}) <= max_edits
            and edit_distance(lines[a], lines[b]) <= max_edits
        )

    line_ids = range(len(lines))
    roots = reference_connected_components(
        line_ids, (pair for pair in combinations(line_ids, 2) if is_similar(*pair))
    )
    duplicates_df = repeated_lines(
        documents(spark, map(" ".join, lines)), LineMatchConfig(max_bits=0)
    )
    assert_same_rows(
        duplicates_df,
        [(line_id, 0) for line_id, root in roots.items() if line_id != root],
    )
    assert sum(member_counts) < 14 * len(lines)


def test_avoids_all_pairs_comparison_for_large_group_after_dissimilar_first_line(
    spark, monkeypatch
):
    link_fn, pair_counts = line_dedup._links, []
    monkeypatch.setattr(
        line_dedup,
        "_links",
        lambda df, *args: pair_counts.append(df.count()) or link_fn(df, *args),
    )
    words = random_words("crowd", 400)
    lines = [words[::-1], words, *([*words, f"visitor{i}"] for i in range(600))]
    duplicate_ids = {
        doc_id
        for doc_id, _ in collect_rows(
            repeated_lines(documents(spark, map(" ".join, lines)))
        )
    }
    assert min(duplicate_ids) == 2 and len(duplicate_ids) > 590
    assert sum(pair_counts) < 20 * len(lines)


def test_distributes_skewed_bucket_across_tasks_without_duplicate_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_TILE_LINES", 10)
    members_df = spark.range(200).selectExpr(
        "0L AS bucket", "struct(id AS line) AS member", "greatest(id, 79) AS group"
    )
    pairs_df = line_dedup._across_groups(materialize(members_df))
    pairs = collect_rows(
        pairs_df.selectExpr(
            "one.line AS a", "other.line AS b", "spark_partition_id() AS task"
        )
    )
    assert sorted(tuple(sorted(row[:2])) for row in pairs) == [
        (a, b) for a, b in combinations(range(200), 2) if b > 79
    ]
    assert max(Counter(task for *_, task in pairs).values()) < 0.4 * len(pairs)


def test_keeps_first_occurrence_and_lines_without_words(spark):
    long_line = " ".join(random_words("vast", 20_000))
    texts = {
        5: "Accept cookies?\nFirst story.\n\n---\nACCEPT  COOKIES!",
        7: "accept, cookies\n\n---\nSecond story.\n",
        9: "First story",
        10: None,
        11: "",
        12: long_line,
        13: long_line + " end",
    }
    deduped = collect_by_id(drop_repeated_lines(documents(spark, texts)))
    expected_changes = {
        5: "Accept cookies?\nFirst story.\n\n---",
        7: "\n---\nSecond story.\n",
        9: "",
        13: "",
    }
    assert {
        doc_id: row["text"] for doc_id, row in deduped.items()
    } == texts | expected_changes


def test_output_lines_are_unique_and_only_similar_lines_are_dropped(
    spark, corpus_folder, sample_texts
):
    texts = [*EDGE_CASE_TEXTS, *sample_texts]
    deduped = collect_by_id(line_deduplicated_documents(spark, corpus_folder(texts)))

    def normalize_lines(doc_texts):
        return [
            tokens
            for text in doc_texts
            for line in (text or "").split("\n")
            if (tokens := tuple(tokenize_line(line)))
        ]

    before = {line: set(line) for line in normalize_lines(texts)}
    after = normalize_lines(row["text"] for row in deduped.values())
    assert len(deduped) == len(texts)
    assert len(after) == len(set(after)) < len(before)
    for dropped in before.keys() - set(after):
        candidates = (
            line
            for line, words in before.items()
            if line != dropped and len(words & before[dropped]) > len(words) / 2
        )
        assert any(
            5 * edit_distance(dropped, line) <= max(len(dropped), len(line))
            for line in candidates
        )

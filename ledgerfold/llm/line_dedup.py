"""Exact and near-duplicate line removal for a corpus, using only built-in Spark functions.

Each line is normalised to its lower-cased words, called its *form*. Two forms are linked if their word-level edit
similarity meets the threshold. Only the first line of each connected component is kept.

Forms that ``word_grams`` proves have no match are pruned. The rest are grouped into candidate *buckets*: first by
``simhash`` block, which links close duplicates cheaply, and then by their rarest n-grams, since similar forms always
share one. Large buckets with overlapping members are merged into a *family*, which is then split by its members'
rarest words; similar forms always share one of those too.

Buckets are never expanded into all pairs. Members are compared only with the bucket's first member and, in large
buckets, a few sampled members. After that, only members still in different components are compared, which yields the
same components as an all-pairs comparison. This last step runs in bounded-size *tiles* to spread it across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    first,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from ledgerfold.llm.components import find_component_roots
from ledgerfold.llm.corpus import (
    evaluate_once,
    hint_shuffle_hash,
    extract_matches,
    apply_text_edits,
    get_document_texts,
)
from ledgerfold.llm.simhash import (
    HALVES,
    block_keys,
    hamming_distance,
    compute_simhashes,
)
from ledgerfold.llm.word_grams import select_rarest_ngrams, select_rarest_words
from ledgerfold.plans.joins import null_safe_join
from ledgerfold.plans.settings import with_defaults
from ledgerfold.plans.workspace import (
    materialize_and_clean_up,
    materialize,
    materialize_with_count,
)

LINE_KEY = ["doc_id", "line_no"]
LINE_WORD = r"[\p{L}\p{N}\p{M}]+"

_DIGEST_COLUMNS = ["digest_low", "digest_high"]

# Bitmask columns in which each word of a line sets one bit.
_WORD_MASK_COLUMNS = [f"marks{part}" for part in range(4)]

# If a bucket has more than _FEW_LEFT members besides the first, they are also compared with _DRAWN sampled members.
# This reduces comparisons without affecting the result.
_FEW_LEFT, _DRAWN = 100, 3

# Buckets above this size may be split. This also reduces comparisons without affecting the result.
_SMALL_BUCKET_SIZE = 16

_SECTION_WORDS = 1000

# Approximate number of bucket members on each side of a tile.
_TILE_LINES = 2000


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings for matching duplicate lines.

    Two lines match if their word edit distance is at most ``1 - min_similarity`` times the longer line's word count.
    Lines whose 128-bit SimHashes agree on one of ``blocks`` blocks and differ in at most ``max_bits`` bits are
    compared first. Those two settings affect performance only, never the result.
    """

    min_similarity: float = 0.8
    blocks: int = 5
    max_bits: int = 32

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError(
                f"min_similarity must be above 0 and at most 1, not {self.min_similarity}"
            )
        if not 3 <= self.blocks <= 32:
            raise ValueError(f"blocks must be between 3 and 32, not {self.blocks}")


def _tokenize_line(line: Column) -> Column:
    return extract_matches(lower(line), LINE_WORD)


def _lines(docs: DataFrame) -> DataFrame:
    lines = get_document_texts(docs).select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "content")
    )
    return lines.filter(col("content").rlike(LINE_WORD))


def compute_line_simhashes(docs: DataFrame, blocks: int) -> DataFrame:
    """Return each ``line`` (doc_id, line_no) that contains a word, with its form digest, ``n_words`` and SimHash."""
    line_features = _with_line_features(_lines(docs)).withColumn(
        "line", struct(*LINE_KEY)
    )
    return _hashed(line_features, blocks, *_DIGEST_COLUMNS, "n_words")


def _with_line_features(lines: DataFrame) -> DataFrame:
    """Compute each line's ``form``, digest, ``n_words`` and word ``codes`` without storing the word array in a row."""

    def build_features(words: Column) -> Column:
        codes = transform(words, lambda word: F.hash(word))
        return struct(concat_ws(" ", words).alias("form"), codes.alias("codes"))

    normalised = lines.select(
        *LINE_KEY,
        evaluate_once(_tokenize_line(col("content")), build_features).alias("parts"),
    ).select(*LINE_KEY, "parts.*")
    digests = (
        f"xxhash64({seed}, form) AS {name}" for seed, name in enumerate(_DIGEST_COLUMNS)
    )
    return normalised.selectExpr("*", *digests, "size(codes) AS n_words")


def _get_first_occurrences(lines: DataFrame) -> DataFrame:
    """Return each form's first line (doc_id, line_no), with a compact ``line_id``, ``n_words`` and word ``codes``."""
    line_features = _with_line_features(lines)
    first_lines = line_features.groupBy(*_DIGEST_COLUMNS, "n_words").agg(
        F.min(struct(*LINE_KEY)).alias("line"), first("codes").alias("codes")
    )
    with_ids = first_lines.selectExpr(
        "monotonically_increasing_id() AS line_id", "line.*", "n_words", "codes"
    )
    return materialize(with_ids, wide=True)


def _find_duplicates_and_candidates(
    all_lines: DataFrame, first_lines: DataFrame, ngrams: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the exact duplicates and the near-duplicate candidates, using a single scan of the texts.

    Duplicates are all but the first line of each form. Candidates are first lines with ``ngrams``, plus their ``form``.
    """
    candidate_ids = ngrams.selectExpr("line_id", "true AS suspect").distinct()
    flagged = first_lines.select("line_id", *LINE_KEY).join(
        hint_shuffle_hash(candidate_ids), "line_id", "left"
    )
    selected_lines = all_lines.join(
        hint_shuffle_hash(flagged), LINE_KEY, "left"
    ).filter("line_id IS NULL OR suspect")
    form = when(col("suspect"), concat_ws(" ", _tokenize_line(col("content"))))
    materialized = materialize(
        selected_lines.select(*LINE_KEY, "line_id", form.alias("form")), wide=True
    )
    return materialized.filter("line_id IS NULL").select(
        *LINE_KEY
    ), materialized.filter("line_id IS NOT NULL")


def _hashed(forms: DataFrame, blocks: int, *keep: str) -> DataFrame:
    return compute_simhashes(
        forms.withColumn("features", array_distinct(split("form", " "))),
        ["line", *keep],
        blocks,
    )


def _find_simhash_pairs(
    forms: DataFrame, word_masks: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Pair each SimHash bucket's first member (``one``) with every ``other`` within the Hamming distance limit."""
    fields = ["line", "n_words", *_WORD_MASK_COLUMNS, *HALVES]
    members = materialize(
        _hashed(forms, matching.blocks)
        .join(hint_shuffle_hash(word_masks), "line")
        .select(*fields)
    )
    keys = block_keys(matching.blocks)
    member = struct(*fields)
    postings = members.select(explode(keys).alias("bucket"), member.alias("other"))
    buckets = postings.groupBy("bucket").agg(
        F.min("other.line").alias("line"), count("*").alias("size")
    )
    first_members = buckets.filter("size > 1").join(hint_shuffle_hash(members), "line")
    # A very long line has several SimHashes, and not all of them belong to this bucket.
    first_members = first_members.filter(array_contains(keys, col("bucket"))).select(
        "bucket", member.alias("one")
    )
    pairs = null_safe_join(
        postings, hint_shuffle_hash(first_members), ["bucket"]
    ).select("one", "other")
    return pairs.filter("one.line != other.line").filter(
        hamming_distance("one", "other") <= matching.max_bits
    )


def _assign_bucket_families(large_buckets: DataFrame) -> DataFrame:
    """Add each bucket's ``family``: the largest bucket that any of its members belongs to."""
    anchors = large_buckets.groupBy("line_id").agg(
        expr("max((size, bucket)) AS anchor")
    )
    families = (
        large_buckets.join(hint_shuffle_hash(anchors), "line_id")
        .groupBy("bucket")
        .agg(expr("max(anchor).bucket AS family"))
    )
    return materialize(
        null_safe_join(large_buckets, hint_shuffle_hash(families), ["bucket"])
    )


def _split_large_buckets(
    postings: DataFrame, forms: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return (bucket, line_id) postings, re-bucketing each family by rare words if that produces fewer pairs.

    A line's words are emitted once per family, however many of that family's buckets contain the line.
    """
    sizes = postings.groupBy("bucket").agg(count("*").alias("size"))
    is_large = f"size > {_SMALL_BUCKET_SIZE}"
    with_sizes, n_large_postings = materialize_with_count(
        null_safe_join(postings, hint_shuffle_hash(sizes), ["bucket"]), is_large
    )
    if not n_large_postings:
        return postings
    large_buckets = _assign_bucket_families(with_sizes.filter(is_large))
    families = large_buckets.groupBy("line_id").agg(
        collect_set("family").alias("families")
    )
    family_forms = forms.join(hint_shuffle_hash(families), "line_id").withColumn(
        "family", explode("families")
    )
    rare_words = select_rarest_words(family_forms, matching.min_similarity)
    word_postings = materialize(
        rare_words.selectExpr(
            "family", "xxhash64(family, gram) AS bucket", "line_id", "true AS by_word"
        )
    )
    all_postings = word_postings.unionByName(
        large_buckets.drop("size").withColumn("by_word", lit(False))
    )
    has_fewer_pairs = expr(
        "sum(if(by_word, -1D, 1D) * count * (count - 1)) > 0 AS by_word"
    )
    best_strategy = (
        all_postings.groupBy("family", "by_word", "bucket")
        .count()
        .groupBy("family")
        .agg(has_fewer_pairs)
    )
    selected_postings = null_safe_join(
        all_postings, hint_shuffle_hash(best_strategy), ["family", "by_word"], "semi"
    ).select("bucket", "line_id")
    return (
        with_sizes.filter(f"NOT {is_large}").drop("size").unionByName(selected_postings)
    )


def _with_component_roots(
    postings: DataFrame, word_masks: DataFrame, known_edges: DataFrame
) -> DataFrame:
    """Return each rare n-gram or word ``bucket``'s ``member`` rows, with the ``head`` given by ``known_edges``."""
    heads = known_edges.groupBy(col("b").alias("line")).agg(F.min("a").alias("head"))
    member = struct(
        "line",
        *LINE_KEY,
        "n_words",
        *_WORD_MASK_COLUMNS,
        coalesce("head", "line").alias("head"),
    )
    members = word_masks.join(hint_shuffle_hash(heads), "line", "left").select(
        "line_id", member.alias("member")
    )
    return postings.join(hint_shuffle_hash(members), "line_id").drop("line_id")


def _encode_words_as_chars(candidates: DataFrame) -> DataFrame:
    """Add ``spelling``, the ``form`` encoded as one character per word, so that ``levenshtein`` counts word edits.

    Each word is hashed to one of the 2 ** 20 supplementary code points, which are also added as ``codes``. The new
    ``line`` column is an id that increases with (doc_id, line_no); unlike that pair, it aggregates without a sort.
    """
    with_ids = candidates.orderBy(*LINE_KEY).withColumn(
        "line", monotonically_increasing_id()
    )
    codes = f"transform(split(form, ' '), word -> int(xxhash64(word) & {0xFFFFF}) + {0x10000}) AS codes"
    spelling = "decode(unhex(array_join(transform(codes, at -> lpad(hex(at), 8, '0')), '')), 'UTF-32') AS spelling"
    return materialize(
        with_ids.selectExpr("*", codes).selectExpr(
            "*", spelling, "size(codes) AS n_words"
        ),
        wide=True,
    )


def _compute_word_masks(forms: DataFrame) -> DataFrame:
    """Return the ids, ``n_words`` and word bitmasks of each form."""
    group_keys = ["line", "line_id", *LINE_KEY, "n_words"]
    masks = (
        expr(
            f"bit_or(if((at >> 6) % {len(_WORD_MASK_COLUMNS)} = {index}, 1L << at, 0L)) AS {name}"
        )
        for index, name in enumerate(_WORD_MASK_COLUMNS)
    )
    return materialize(
        forms.selectExpr(*group_keys, "explode_outer(codes) AS at")
        .groupBy(*group_keys)
        .agg(*masks)
    )


def _links(
    pairs: DataFrame, spellings: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return an edge (a, b) for each candidate pair (one, other) that meets the ``matching`` threshold."""
    max_edits = (
        f"int((1 - {matching.min_similarity}) * greatest(one.n_words, other.n_words))"
    )
    filtered_pairs = pairs.filter(f"abs(one.n_words - other.n_words) <= {max_edits}")
    # A bit set in only one line's mask means a word is missing from the other line, which costs an edit.
    for left, right in (("one", "other"), ("other", "one")):
        missing_bits = " + ".join(
            f"bit_count({left}.{name} & ~{right}.{name})" for name in _WORD_MASK_COLUMNS
        )
        filtered_pairs = filtered_pairs.filter(
            f"{missing_bits} + greatest({right}.n_words - {left}.n_words, 0) <= {max_edits}"
        )
    candidates = filtered_pairs.selectExpr(
        "least(one.line, other.line) AS a",
        "greatest(one.line, other.line) AS b",
        f"{max_edits} AS allowed",
    ).distinct()
    encoded_pairs = candidates.join(spellings.toDF("b", "b_words"), "b").join(
        spellings.toDF("a", "a_words"), "a"
    )
    # For long lines, summing the edit distances of each section gives an upper bound in linear time.
    sections = (
        f"substr({column}, start, {_SECTION_WORDS})"
        for column in ("a_words", "b_words")
    )
    starts = (
        f"sequence(1, greatest(length(a_words), length(b_words)), {_SECTION_WORDS})"
    )
    upper_bound = f"aggregate({starts}, 0, (edits, start) -> edits + levenshtein({', '.join(sections)}))"
    is_definite_match = (
        f"length(a_words) > {_SECTION_WORDS} AND {upper_bound} <= allowed"
    )
    return encoded_pairs.filter(
        f"if({is_definite_match}, 0, levenshtein(a_words, b_words, allowed)) >= 0"
    ).select("a", "b")


def _assign_bucket_centres(members: DataFrame) -> DataFrame:
    """Return each ``member`` with its bucket's ``size`` and the ``centres`` to compare it with.

    Each bucket's first member is excluded, as are buckets with a single head. If the first member is an outlier,
    a large component in the same bucket most likely contains one of the sampled centres.
    """
    samples = ", ".join(
        f"min_by(member, xxhash64({seed}, member.doc_id, member.line_no))"
        for seed in range(_DRAWN)
    )
    buckets = members.groupBy("bucket").agg(
        expr(
            f"if(count(1) - 1 > {_FEW_LEFT}, array(min(member), {samples}), array(min(member))) AS centres"
        ),
        expr("min(member.head) != max(member.head) AS wanted"),
        count("*").alias("size"),
    )
    with_centres = null_safe_join(
        members, hint_shuffle_hash(buckets.filter("wanted").drop("wanted")), ["bucket"]
    )
    return materialize(with_centres.filter("member.line != centres[0].line"))


def _across_groups(members: DataFrame) -> DataFrame:
    """Return the pairs (one, other) in each bucket that differ in ``group``, without self-joining its largest group."""
    group_sizes = members.groupBy("bucket", "group").count().groupBy("bucket")
    tile_grids = group_sizes.agg(
        expr("max((count, group)).group AS largest"),
        expr(f"ceil((sum(count) - max(count)) / {_TILE_LINES}) AS rows"),
        expr(f"ceil(sum(count) / {_TILE_LINES}) AS columns"),
    )
    members = materialize(
        null_safe_join(members, tile_grids.filter("rows > 0"), ["bucket"])
    )
    tile_key = ["bucket", "row", "column"]
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str, *columns: str
    ) -> DataFrame:
        coordinates = (
            f"pmod(xxhash64(member.line), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0, {replicate_axis}s - 1)) AS {replicate_axis}",
        )
        # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
        return df.selectExpr("bucket", *columns, *coordinates).repartition(
            n_partitions, *tile_key
        )

    build_side = partition_by_tile(
        members.filter("group != largest"),
        "row",
        "column",
        "member AS one",
        "group AS own_group",
        "largest",
    )
    probe_side = partition_by_tile(members, "column", "row", "member AS other", "group")
    joined = probe_side.join(build_side.hint("shuffle_hash"), tile_key)
    return joined.filter("group = largest OR group < own_group").select("one", "other")


def _find_near_duplicate_lines(
    forms: DataFrame, ngrams: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return the first ``line`` of every form that is connected to an earlier form."""
    spellings = forms.select("line", "spelling")
    word_masks = _compute_word_masks(forms)
    simhash_edges = materialize(
        _links(_find_simhash_pairs(forms, word_masks, matching), spellings, matching)
    )
    postings = ngrams.withColumnRenamed("gram", "bucket")
    with_centres = _assign_bucket_centres(
        materialize_and_clean_up(
            forms.sparkSession,
            lambda: _with_component_roots(
                _split_large_buckets(postings, forms, matching),
                word_masks,
                simhash_edges,
            ),
        )
    )
    centre_pairs = with_centres.selectExpr(
        "explode(filter(centres, centre -> centre.head != member.head)) AS one",
        "member AS other",
    )
    roots = find_component_roots(
        simhash_edges.unionByName(
            materialize(_links(centre_pairs, spellings, matching))
        )
    )

    def resolve_root(df: DataFrame, line_column: str, output_column: str) -> DataFrame:
        joined = df.join(
            hint_shuffle_hash(roots), col(line_column) == col("node"), "left"
        )
        return joined.withColumn(output_column, coalesce("root", line_column)).drop(
            "node", "root"
        )

    # A bucket's first member has already been checked against the rest, so buckets of two need no more comparisons.
    unresolved = resolve_root(
        with_centres.filter("size > 2").select("bucket", "member"),
        "member.line",
        "group",
    )
    new_edges = _links(_across_groups(materialize(unresolved)), spellings, matching)
    new_edges, n_new_edges = materialize_with_count(
        resolve_root(resolve_root(new_edges, "a", "a"), "b", "b")
    )
    duplicates = (
        roots.unionByName(find_component_roots(new_edges)) if n_new_edges else roots
    )
    return duplicates.selectExpr("node AS line")


def repeated_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return the doc_id and zero-based line_no of every exact or near-duplicate line.

    A line is a duplicate if its connected component contains an earlier line, by doc_id and then line_no.
    Lines are split on ``\\n``. Lines without a letter or digit are never duplicates, so null and empty texts have none.
    Rows that share an id are treated as one document, rows without an id are dropped, and other columns are ignored.
    """

    def build() -> DataFrame:
        all_lines = _lines(docs)
        first_lines = _get_first_occurrences(all_lines)
        eligible_lines = first_lines.filter(
            f"(1 - {matching.min_similarity}) * (n_words + 1) >= 1"
        )
        ngrams = materialize_and_clean_up(
            docs.sparkSession,
            lambda: select_rarest_ngrams(eligible_lines, matching.min_similarity),
        )
        exact_duplicates, candidates = _find_duplicates_and_candidates(
            all_lines, first_lines, ngrams
        )
        forms = _encode_words_as_chars(candidates)
        near_duplicates = forms.join(
            hint_shuffle_hash(_find_near_duplicate_lines(forms, ngrams, matching)),
            "line",
            "semi",
        )
        return exact_duplicates.unionByName(near_duplicates.select(*LINE_KEY))

    # Dictionary-encoding hashes slows down writes and saves little space.
    with with_defaults(docs.sparkSession, {"parquet.enable.dictionary": "false"}):
        return materialize_and_clean_up(docs.sparkSession, build)


def drop_repeated_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove the lines found by ``repeated_lines`` from each document, preserving all columns.

    A text that loses all its lines becomes empty, and a null text stays null.
    """

    def remove_lines(text: Column, line_numbers: Column) -> Column:
        def filter_lines(lines: Column) -> Column:
            return transform(
                array_except(sequence(lit(0), size(lines) - 1), line_numbers),
                lambda i: lines[i],
            )

        return array_join(evaluate_once(split(text, "\n"), filter_lines), "\n")

    edits = (
        repeated_lines(docs, matching)
        .groupBy("doc_id")
        .agg(collect_list("line_no").alias("edit"))
    )
    return apply_text_edits(docs, edits, remove_lines)

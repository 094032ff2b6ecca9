"""License text detection by diagonal voting, using only built-in functions.

Every word trigram in each document is hashed and joined to the template trigrams. Each match votes for its
diagonal: its position in the document minus its position in the template. A verbatim copy puts all votes on one
diagonal. Inserted or deleted words shift later votes to a nearby diagonal, so votes on nearby diagonals are pooled
and the span they cover is compared with the template. The maximum distance between pooled diagonals is derived from
the template length and the minimum score.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    inline,
    length,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    xxhash64,
)

from ledgerfold.llm.corpus import (
    hint_shuffle_hash,
    lower_ascii,
    extract_matches,
    get_document_texts,
)
from ledgerfold.llm.license_templates import TEMPLATES, Template

# Matches runs of digits, a-z and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Templates are broadcast; this limit caps the broadcast at a few tens of megabytes.
MAX_TEMPLATE_CHARS = 2_000_000

_NGRAM_SIZE = 3


def tokenize_license_text(text: Column) -> Column:
    """Lowercase A-Z and split the text into words. Span positions index into this array."""
    return extract_matches(lower_ascii(text), WORD)


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates must hold between 1 and {MAX_TEMPLATE_CHARS} characters"
        )
    if too_short := [
        text
        for _, text in templates
        if len(re.findall(WORD, text.lower())) < _NGRAM_SIZE
    ]:
        raise ValueError(
            f"a template needs at least {_NGRAM_SIZE} words: {too_short[0]!r}"
        )
    template_array = array(
        *(
            struct(lit(label).alias("label"), lit(text).alias("text"))
            for label, text in templates
        )
    )
    indexed = spark.range(1, numPartitions=1).select(
        posexplode(template_array).alias("template", "given")
    )
    return indexed.select(
        "template",
        "given.label",
        tokenize_license_text(col("given.text")).alias("words"),
    )


def _extract_ngrams(tokenized: DataFrame, key: str) -> DataFrame:
    """Explode ``words`` into n-grams, each with its position (``place``), hash (``gram``) and words (``ahead``)."""
    shifted = [
        F.slice("words", offset + 1, size("words")).alias(f"w{offset}")
        for offset in range(_NGRAM_SIZE)
    ]
    word_cols = [col(f"run.w{offset}") for offset in range(_NGRAM_SIZE)]
    ngrams = tokenized.select(
        key, posexplode(arrays_zip(*shifted)).alias("place", "run")
    )
    return ngrams.filter(word_cols[-1].isNotNull()).select(
        key,
        "place",
        xxhash64(*word_cols).alias("gram"),
        array(*word_cols).alias("ahead"),
    )


def _find_match_runs(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` position of each run of consecutive n-gram matches.

    Runs are grouped by document, template and ``diagonal``. Words are compared to rule out hash collisions.
    """
    template_ngrams = _extract_ngrams(templates, "template").withColumnsRenamed(
        {"place": "template_place", "ahead": "wanted"}
    )
    tokenized = docs.select("doc_id", tokenize_license_text(col("text")).alias("words"))
    matches = (
        _extract_ngrams(tokenized, "doc_id")
        .join(broadcast(template_ngrams), "gram")
        .filter("ahead = wanted")
    )
    matches = matches.selectExpr(
        "doc_id", "template", "place", "place - template_place AS diagonal"
    )
    keys = ["doc_id", "template", "diagonal"]
    with_run_id = matches.withColumn(
        "run",
        col("place") - row_number().over(Window.partitionBy(*keys).orderBy("place")),
    )
    return (
        with_run_id.groupBy(*keys, "run")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .drop("run")
    )


def _select_candidate_spans(runs: DataFrame, min_votes: float) -> DataFrame:
    """Return spans with enough votes whose first and last runs are at most ``drift`` diagonals apart.

    A ``verbatim`` run is never merged with others. Shorter spans are kept alongside longer ones, so a spurious
    n-gram match or a second copy nearby cannot hide a valid match.
    """
    window = Window.partitionBy("doc_id", "template", "verbatim").orderBy(
        expr("first div (size + drift)")
    )
    with_nearby_runs = runs.withColumn(
        "near",
        collect_list(struct("first", "last", "diagonal")).over(
            window.rangeBetween(0, 1)
        ),
    )
    in_range_expr = f"run.first >= first AND run.last + {_NGRAM_SIZE} - first <= size + if(verbatim, 0, drift)"
    pooled_runs = with_nearby_runs.withColumn(
        "near", expr(f"filter(near, run -> {in_range_expr})")
    )
    span_ends_expr = "filter(near, run -> run.last >= last AND abs(run.diagonal - diagonal) <= drift).last"
    spans = pooled_runs.selectExpr(
        "*", f"explode(array_distinct({span_ends_expr})) AS closing"
    )
    positions_expr = "sequence(run.first - run.diagonal, run.last - run.diagonal)"
    votes_expr = f"size(array_distinct(flatten(transform(filter(near, run -> run.last <= closing), run -> {positions_expr}))))"
    return spans.filter(
        expr(votes_expr) >= min_votes * (col("size") - _NGRAM_SIZE + 1)
    ).selectExpr(
        "doc_id",
        "template",
        "verbatim",
        "first AS first_word",
        f"closing + {_NGRAM_SIZE - 1} AS last_word",
    )


def _with_matched_words(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Deduplicate the spans and add the words each one covers as ``matched``."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        expr("collect_set((template, verbatim, first_word, last_word)) AS spans")
    )
    tokenized = docs.join(hint_shuffle_hash(spans_by_doc), "doc_id").withColumn(
        "words", tokenize_license_text(col("text"))
    )
    matched_expr = (
        "array_join(slice(words, first_word + 1, last_word - first_word + 1), ' ')"
    )
    return (
        tokenized.select("doc_id", "words", inline("spans"))
        .withColumn("matched", expr(matched_expr))
        .drop("words")
    )


def _suppress_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Apply non-maximum suppression per document and template, always keeping verbatim spans.

    Other spans are visited by descending score and dropped if a kept non-verbatim span overlaps most of them.
    """
    ranked_expr = "sort_array(collect_list((score, first_word, last_word, matched, verbatim)), false) AS ranked"
    span_groups = spans.groupBy(
        "doc_id", "template", "label", expr("if(verbatim, first_word, -1)")
    ).agg(expr(ranked_expr))
    overlap_expr = "least(span.last_word, other.last_word) - greatest(span.first_word, other.first_word)"
    suppressed_expr = f"exists(kept, other -> 2 * ({overlap_expr}) > span.last_word - span.first_word)"
    selected_expr = f"aggregate(ranked, slice(ranked, 1, 0), (kept, span) -> if({suppressed_expr}, kept, concat(kept, array(span))))"
    return span_groups.selectExpr(
        "doc_id", "template", "label", f"inline({selected_expr})"
    )


def license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.8,
    min_votes: float = 0.3,
    verbatim_below: int = 10,
) -> DataFrame:
    """Find every span of text that matches a license template.

    Returns doc_id, template (its index), label, first_word and last_word (zero-based), matched (the words found),
    verbatim and score (the edit similarity between those words and the template). A span must match at least the
    fraction ``min_votes`` of its template's n-grams and score at least ``min_score``. Templates with fewer than
    ``verbatim_below`` words must match verbatim, because every word is significant.

    Null and empty texts yield no spans. Overlapping and repeated occurrences are all reported, fuzzy matches by their
    best span. Rows are deduplicated by id, rows with a null id are dropped, and other columns are ignored.
    """
    if not 0 < min_score <= 1:
        raise ValueError(f"min_score must be above 0 and at most 1, not {min_score}")
    templates_df = _build_template_table(docs.sparkSession, templates)
    docs = get_document_texts(docs)
    template_metadata = templates_df.selectExpr(
        "template", "label", "size(words) AS size", "array_join(words, ' ') AS full"
    )
    # min_score bounds the number of character edits, and each edit inserts or deletes at most one word.
    max_drift = ceil(length("full") * (1 - min_score) / min_score).alias("drift")

    runs = _find_match_runs(docs, templates_df).join(
        broadcast(template_metadata.select("template", "size", max_drift)), "template"
    )
    runs = runs.withColumn("verbatim", expr(f"last - first + {_NGRAM_SIZE} = size"))
    candidates = _select_candidate_spans(
        runs.filter(f"verbatim OR size >= {verbatim_below}"), min_votes
    )

    score_expr = "if(verbatim, 1, 1 - levenshtein(matched, full) / greatest(length(matched), length(full)))"
    spans = (
        _with_matched_words(candidates, docs)
        .join(broadcast(template_metadata), "template")
        .withColumn("score", expr(score_expr))
    )
    return _suppress_overlapping_spans(
        spans.filter(col("score") >= min_score)
    ).selectExpr(
        "doc_id",
        "template",
        "label",
        "bigint(first_word) AS first_word",
        "bigint(last_word) AS last_word",
        "matched",
        "verbatim",
        "score",
    )

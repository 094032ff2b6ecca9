"""Queries that run each operator on a full corpus table and return compact, comparable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from ledgerfold.llm.byte_bpe import encode_documents
from ledgerfold.llm.corpus import lower_ascii, get_document_texts
from ledgerfold.llm.exact_dedup import exact_duplicates
from ledgerfold.llm.license_templates import KEY_PHRASES
from ledgerfold.llm.licenses import license_spans, tokenize_license_text
from ledgerfold.llm.line_dedup import drop_repeated_lines
from ledgerfold.llm.minhash import MinHash
from ledgerfold.llm.near_dedup import near_duplicates
from ledgerfold.llm.packing import pack_pieces
from ledgerfold.llm.quality import score_quality
from ledgerfold.llm.secret_scan import SECRET_PATTERNS, KNOWN_PATTERNS, secret_spans
from ledgerfold.llm.tokens import tokenize_into_pieces
from ledgerfold.llm.warc import WarcArchive
from ledgerfold.plans.workspace import new_temp_folder


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``documents`` table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and token ID checksum."""
    pieces = tokenize_into_pieces(read_documents(spark, corpus_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's main statistics, filter decision, quality probability and objections."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = score_quality(read_documents(spark, corpus_dir))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "objections"
    )


def exact_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, with a text digest for matching across corpora."""
    docs = read_documents(spark, corpus_dir)
    digests = get_document_texts(docs).select(
        "doc_id", sha2(lower_ascii(col("text")), 256).alias("text_sha256")
    )
    return exact_duplicates(docs).join(digests, "doc_id")


def license_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's licenses and best score. The ``base`` columns cover key phrase matches only."""
    docs = read_documents(spark, corpus_dir)

    def when_key_phrase(col_name: str) -> Column:
        return when(col("template") < len(KEY_PHRASES), col(col_name))

    matches = license_spans(docs).groupBy("doc_id")
    matches = matches.agg(
        count(when_key_phrase("label")).alias("n_base"),
        F.min(when_key_phrase("first_word")).alias("first_word"),
        F.max(when_key_phrase("first_word")).alias("last_word"),
        collect_set(when_key_phrase("label")).alias("base_labels"),
        collect_set("label").alias("labels"),
        F.max("score").alias("score"),
    )
    word_counts = get_document_texts(docs).select(
        "doc_id", size(tokenize_license_text(col("text"))).alias("n_words")
    )
    return word_counts.join(matches, "doc_id", "left").selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "coalesce(n_base, 0) AS n_base",
        "first_word",
        "last_word",
        "concat_ws(',', sort_array(base_labels)) AS base_labels",
        "concat_ws(',', sort_array(labels)) AS labels",
        "coalesce(score, 0) AS score",
    )


def line_deduplicated_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier corpus lines removed."""
    return drop_repeated_lines(read_documents(spark, corpus_dir))


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's connected component in the near-duplicate graph at an 85% similarity threshold."""
    return near_duplicates(read_documents(spark, corpus_dir), MinHash(min_percent=85))


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Round-trip the ``pages`` table through a WARC archive and return each payload's size and digest."""
    archive = WarcArchive(spark, new_temp_folder(spark, "archive"))
    archive.write(spark.read.parquet(f"{corpus_dir}/pages.parquet"))
    return archive.read(archive.index()).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


def token_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte-level token count, with digests of the token IDs and the decoded text."""
    return encode_documents(
        read_documents(spark, corpus_dir), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the known-pattern matches."""
    docs = read_documents(spark, corpus_dir)
    rank = array_position(
        lit([pattern.name for pattern in SECRET_PATTERNS]), col("kind")
    ).alias("rank")
    span = struct("start", rank, concat_ws(":", "kind", "start", "end").alias("label"))
    doc_spans = (
        secret_spans(docs)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(span)).alias("found"))
    )
    findings = (
        get_document_texts(docs)
        .join(doc_spans, "doc_id", "left")
        .selectExpr("doc_id", "coalesce(found, array()) AS found")
    )
    count_exprs = (
        f"bigint(size(filter(found, span -> span.rank = {pattern_rank}))) AS n_{pattern.name}"
        for pattern_rank, pattern in enumerate(KNOWN_PATTERNS, 1)
    )
    return findings.selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2(array_join(filter(found, span -> span.rank <= {len(KNOWN_PATTERNS)}).label, ','), 256) AS base_sha256",
        "array_join(found.label, ',') AS spans",
    )

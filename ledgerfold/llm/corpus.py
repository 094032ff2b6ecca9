"""Document normalisation rules and text expressions shared by the operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_by: tuple[str, ...] = ("text",)
) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``order_by`` values for each key.

    Duplicates are detected from the key column alone, so full rows are not shuffled if there are none.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return df
    row_struct = struct(*map(_quote_identifier, df.columns))
    deduplicated = (
        df.join(duplicate_keys, key, "semi")
        .groupBy(key)
        .agg(max_by(row_struct, struct(*order_by)).alias("row"))
    )
    return deduplicated.select("row.*").unionByName(
        df.join(duplicate_keys, key, "anti")
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document with its ``doc_id`` and a non-null ``text``."""
    return deduplicate_by_id(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        )
    )


def hint_shuffle_hash(build_side: DataFrame) -> DataFrame:
    """Mark the narrow side of a join against full texts as the build side of a shuffle hash join.

    It grows with the corpus, so it is never broadcast. Building a hash table per partition avoids sorting the texts.
    """
    return build_side.hint("shuffle_hash")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose id is not in ``rejected``, preserving all columns."""
    remaining_docs = deduplicate_by_id(docs).join(
        hint_shuffle_hash(rejected.select("doc_id")), "doc_id", "anti"
    )
    return remaining_docs.select(*map(_quote_identifier, docs.columns))


def apply_text_edits(
    docs: DataFrame, edits: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace the text with ``edit_fn(text, edit)`` for each document that has a row in ``edits`` (doc_id, edit).

    If an ``n_chars`` column exists, it is updated to the length of the edited text.
    """
    join_condition = expr("doc.doc_id = change.doc_id")
    joined = (
        deduplicate_by_id(docs)
        .alias("doc")
        .join(hint_shuffle_hash(edits.alias("change")), join_condition, "left")
    )
    edit = col("change.edit")
    edited = joined.select(
        struct("doc.*").alias("old"),
        when(edit.isNotNull(), edit_fn(col("doc.text"), edit)).alias("new"),
    )
    updates = {"text": col("new"), "n_chars": length("new")}

    def resolve_column(name: str) -> Column:
        original = col("old")[name]
        return (
            coalesce(updates[name].cast(docs.schema[name].dataType), original)
            if name in updates
            else original
        )

    return edited.select(*(resolve_column(name).alias(name) for name in docs.columns))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    The optimizer would otherwise inline it into array lambdas, which would re-evaluate it for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave other characters unchanged. Uses ``lower`` as a fast path for all-ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping matches of ``pattern``, scanning left to right."""
    return regexp_extract_all(text, lit(pattern), group)

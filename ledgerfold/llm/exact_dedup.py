"""Exact deduplication with deterministic block ids, using only built-in functions.

Texts are split into fixed-size blocks. The distinct blocks are sorted and assigned ids in that order. Pairs of
adjacent ids are then assigned ids in the same way, level by level, until each document has a single id
(Karp, Miller and Rosenberg, 1972). Two documents end with the same id at the same level if and only if their
texts are equal. Equality never relies on a hash, so a collision cannot drop a document.

The text is shuffled once, and each block at most once per task, regardless of the number of duplicates.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from ledgerfold.llm.corpus import (
    evaluate_once,
    lower_ascii,
    get_document_texts,
    exclude_documents,
)
from ledgerfold.plans.joins import null_safe_join, union_all
from ledgerfold.plans.workspace import materialize_and_clean_up, materialize_with_count


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return each ``block`` with its index (``place``) and the document's block count (``n_places``).

    Empty text yields one empty block.
    """

    def build_blocks(content: Column) -> Column:
        n_blocks = (
            greatest(ceil(length(content) / block_bytes), lit(1))
            .cast("int")
            .alias("n_places")
        )
        return transform(
            sequence(lit(0), n_blocks - 1),
            lambda i: struct(
                i.alias("place"),
                n_blocks,
                substring(content, i * block_bytes + 1, block_bytes).alias("block"),
            ),
        )

    return documents.select(
        "doc_id", inline(evaluate_once(col("text").cast("binary"), build_blocks))
    )


def _shelf(block: str) -> Column:
    """Return the block's hash bucket in the dictionary. Different blocks may collide."""
    return xxhash64(block)


def _assign_sorted_ids(distinct_df: DataFrame, *order: str) -> DataFrame:
    """Add a unique id as ``name``. Sorting first keeps the ids deterministic across task retries."""
    return distinct_df.sortWithinPartitions(*order).withColumn(
        "name", monotonically_increasing_id()
    )


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Map blocks to ids. Blocks without a hash collision join on the hash alone to avoid reshuffling the text."""
    blocks = blocks.withColumn("shelf", _shelf("block"))
    buckets = blocks.groupBy("shelf").agg(collect_set("block").alias("blocks"))
    distinct_blocks = buckets.selectExpr(
        "shelf", "size(blocks) > 1 AS crowded", "explode(blocks) AS block"
    )
    dictionary = _assign_sorted_ids(distinct_blocks, "shelf", "block").withColumn(
        "block", expr("if(crowded, block, NULL)")
    )
    dictionary, collision_count = materialize_with_count(dictionary, "crowded")
    joined_dfs = [blocks.join(dictionary.filter("NOT crowded").drop("block"), "shelf")]
    if collision_count:
        joined_dfs.append(blocks.join(dictionary.filter("crowded"), ["shelf", "block"]))
    return union_all(
        df.select("doc_id", "place", "n_places", "name") for df in joined_dfs
    )


def _assign_pair_ids(block_ids: DataFrame) -> DataFrame:
    """Build the next level by assigning ids to adjacent pairs. An unpaired last id is padded with the sentinel -1."""
    pairs = block_ids.groupBy(
        "doc_id", expr("place div 2 AS pair"), expr("(n_places + 1) div 2 AS n_pairs")
    ).agg(
        expr("max(if(place % 2 = 0, name, -1)) AS first"),
        expr("max(if(place % 2 = 1, name, -1)) AS second"),
    )
    dictionary = _assign_sorted_ids(
        pairs.select("first", "second").distinct(), "first", "second"
    )
    pair_ids = null_safe_join(pairs, dictionary, ["first", "second"])
    return pair_ids.selectExpr("doc_id", "pair AS place", "n_pairs AS n_places", "name")


def assign_content_ids(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lower_ascii,
    block_bytes: int = 2048,
) -> DataFrame:
    """Return a ``level`` and ``name`` per doc_id, which together identify its normalised text within this corpus."""
    if block_bytes < 1:
        raise ValueError(f"block_bytes must be at least 1, not {block_bytes}")

    def build_content_ids() -> DataFrame:
        block_ids = _assign_block_ids(
            _split_into_blocks(
                get_document_texts(docs).withColumn("text", normalize(col("text"))),
                block_bytes,
            )
        )
        completed_dfs = []
        for level in count():
            block_ids, pending_count = materialize_with_count(block_ids, "n_places > 1")
            completed_dfs.append(
                block_ids.filter("n_places = 1").select(
                    "doc_id", lit(level).alias("level"), "name"
                )
            )
            if not pending_count:
                return union_all(completed_dfs)
            block_ids = _assign_pair_ids(block_ids.filter("n_places > 1"))

    return materialize_and_clean_up(docs.sparkSession, build_content_ids)


def exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return each document's ``keep_id`` (the largest doc_id with equal text), ``group_size`` and ``kept`` flag.

    By default, the comparison ignores ASCII case. Null and empty texts form one group.
    Rows are deduplicated by id, rows with a null id are dropped, other columns are ignored, and empty
    input gives an empty result. ``options`` are passed to ``assign_content_ids``.
    """
    content_ids = assign_content_ids(docs, **options)
    groups = content_ids.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    joined = null_safe_join(content_ids, groups, ["level", "name"])
    return joined.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that ``exact_duplicates`` marks as ``kept``, preserving all columns."""
    return exclude_documents(docs, exact_duplicates(docs, **options).filter("NOT kept"))

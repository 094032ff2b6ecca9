"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Each is indexed under every (coordinate, value) of its signature, and the posting list sizes are counted. Two
   documents that collide in ``t`` of ``k`` lists must share one of their ``k - t + 1`` shortest lists, their
   *prefixes*. This prefix filter stops common passages, whose lists are long, from generating candidates.
3. Each document is assigned a *leader*: the most central document in any of its prefix lists. Documents that match
   their leader are its *followers* and need not be compared with each other, so a cluster of near-duplicates costs
   one comparison per member.
4. The remaining comparisons run in *tiles*: pairs of bounded-size blocks that share a prefix list.

Every edge is verified on the full shingle sets. Posting lists are never truncated or expanded into all pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    size,
    sort_array,
    struct,
)

from ledgerfold.llm.batches import slice_batches
from ledgerfold.llm.components import find_component_roots
from ledgerfold.llm.corpus import (
    hint_shuffle_hash,
    get_document_texts,
    exclude_documents,
)
from ledgerfold.llm.minhash import MinHash
from ledgerfold.plans.joins import null_safe_join
from ledgerfold.plans.workspace import materialize_and_clean_up, materialize

_KEY_LIST_TYPE = pa.list_(pa.int64())
_DIGEST_COLUMNS = ["digest_low", "digest_high"]
_FAMILY_KEY = ["leader", "follows"]

# Fixed overhead added to each document's shingle count, which also bounds the number of documents in a block.
_DOCUMENT_WEIGHT = 256


def _compute_signatures(documents: DataFrame, minhash: MinHash) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = list(minhash.shingle_sets(batch["text"]))
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": list(map(len, shingle_sets)),
            }
            columns |= {"digest_low": digests[::2], "digest_high": digests[1::2]}
            yield pa.record_batch(
                columns
                | {
                    "signature": pa.array(
                        minhash.signatures(shingle_sets), _KEY_LIST_TYPE
                    )
                }
            )

    return documents.mapInArrow(
        process_batches,
        "doc_id long, n_shingles long, digest_low long, digest_high long, signature array<long>",
    )


def _compute_prefixes(signatures: DataFrame, min_collisions: int) -> DataFrame:
    """Compute the ``prefix`` of each document with enough shared posting lists, excluding singleton lists."""
    postings = signatures.select("doc_id", explode("signature").alias("key"))
    shared_postings = null_safe_join(
        postings, postings.groupBy("key").count().filter("count > 1"), ["key"]
    )
    lists_by_doc = shared_postings.groupBy("doc_id").agg(
        sort_array(collect_list(struct("count", "key"))).alias("lists"),
        F.sum("count").alias("centrality"),
    )
    return lists_by_doc.filter(size("lists") >= min_collisions).selectExpr(
        "doc_id",
        "centrality",
        f"slice(lists.key, 1, size(lists) - {min_collisions} + 1) AS prefix",
    )


def _assign_leaders(prefixes: DataFrame) -> DataFrame:
    """Return each document that shares a prefix key with another, along with those keys and its ``leader``."""
    postings = prefixes.select("doc_id", "centrality", explode("prefix").alias("key"))
    key_stats = postings.groupBy("key").agg(
        F.max(struct("centrality", "doc_id")).alias("head"), count("*").alias("size")
    )
    shared_postings = null_safe_join(postings, key_stats.filter("size > 1"), ["key"])
    return shared_postings.groupBy("doc_id").agg(
        F.max("head")["doc_id"].alias("leader"), collect_list("key").alias("prefix")
    )


def _with_shingle_sets(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Recompute the candidates' shingle sets. They are larger than the texts, so the signature step discards them."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = list(minhash.shingle_sets(batch["text"]))
            new_columns = {
                "signature": pa.array(minhash.signatures(shingle_sets), _KEY_LIST_TYPE),
                "shingles": pa.array(shingle_sets, _KEY_LIST_TYPE),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "leader", "prefix")}
                | new_columns
            )

    return documents.mapInArrow(
        process_batches,
        "doc_id long, leader long, prefix array<long>, signature array<long>, shingles array<long>",
    )


def _assign_families(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each candidate with its ``weight`` and a ``follows`` flag that is true if it matches its leader."""
    leaders = candidates.selectExpr(
        "doc_id AS leader", "signature AS leading_signature", "shingles AS leading"
    )
    has_enough_collisions = (
        size(array_intersect("signature", "leading_signature"))
        >= minhash.min_collisions
    )
    sizes = (
        size(column).cast("long")
        for column in (array_intersect("shingles", "leading"), "shingles", "leading")
    )
    return candidates.join(leaders, "leader").select(
        "doc_id",
        "leader",
        "prefix",
        (has_enough_collisions & minhash.linked(*sizes)).alias("follows"),
        (size("shingles") + _DOCUMENT_WEIGHT).alias("weight"),
    )


def _assign_tiles(families: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each candidate to every ``tile`` pairing its block with a block of a family it shares a key with."""
    block_counts = families.groupBy(*_FAMILY_KEY).agg(
        ceil(F.sum("weight") / block_shingles).alias("blocks")
    )
    postings = null_safe_join(families, block_counts, _FAMILY_KEY).selectExpr(
        "doc_id", "struct(leader, follows, blocks) AS own", "explode(prefix) AS key"
    )
    families_by_key = postings.selectExpr("key", "own AS met").distinct()
    doc_family_pairs = (
        null_safe_join(postings, families_by_key, ["key"])
        .filter("NOT (own = met AND own.follows)")
        .drop("key")
        .distinct()
    )
    block_pairs = doc_family_pairs.selectExpr(
        "*", "explode(sequence(0, met.blocks - 1)) AS number"
    ).selectExpr(
        "doc_id",
        "if(own.follows, own.leader, doc_id) AS known",
        "struct(own AS family, pmod(xxhash64(doc_id), own.blocks) AS number) AS home",
        "struct(met AS family, number) AS away",
    )
    return block_pairs.selectExpr(
        "doc_id",
        "known",
        "struct(least(home, away) AS low, greatest(home, away) AS high) AS tile",
        "home <= away AS indexed",
        "home >= away AS probe",
    )


def _links(
    documents: DataFrame, signatures: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return enough verified edges (a, b) to span the connected components of the documents in ``signatures``."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        pairs = np.array(list(minhash.merge_tile(tile)), np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    with_leaders = materialize(
        _assign_leaders(
            materialize(_compute_prefixes(signatures, minhash.min_collisions))
        )
    )
    candidates = materialize(
        _with_shingle_sets(
            documents.join(hint_shuffle_hash(with_leaders), "doc_id"), minhash
        )
    )
    families = materialize(_assign_families(candidates, minhash))
    tiles = _assign_tiles(families, block_shingles).join(
        candidates.drop("leader"), "doc_id"
    )
    leader_edges = families.filter("follows").selectExpr("doc_id AS a", "leader AS b")
    return leader_edges.unionByName(
        tiles.groupBy("tile").applyInArrow(find_tile_edges, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = 500_000
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (its component's smallest doc_id) and ``kept`` flag.

    Text is split on ASCII whitespace with A-Z lower-cased, and shingles are compared by their 64-bit hashes.
    A null text or a text without words has no shingles and matches nothing. Rows that share an id are treated as one
    document, rows without an id are dropped, other columns are ignored, and empty input produces no rows.
    Each task holds two blocks of about ``block_shingles`` shingles at a time.
    """
    spark = docs.sparkSession
    documents = get_document_texts(docs)

    def build() -> DataFrame:
        signatures = materialize(_compute_signatures(documents, minhash))
        digests = signatures.filter("n_shingles > 0").select("doc_id", *_DIGEST_COLUMNS)
        exact_duplicates = null_safe_join(
            digests,
            digests.groupBy(*_DIGEST_COLUMNS).agg(F.min("doc_id").alias("node")),
            _DIGEST_COLUMNS,
        )
        exact_duplicates = materialize(
            exact_duplicates.filter("doc_id != node").select("doc_id", "node")
        )
        representatives = signatures.join(exact_duplicates, "doc_id", "anti")
        roots = find_component_roots(
            materialize_and_clean_up(
                spark,
                lambda: _links(documents, representatives, minhash, block_shingles),
            )
        )
        nodes = signatures.join(exact_duplicates, "doc_id", "left").withColumn(
            "node", coalesce("node", "doc_id")
        )
        with_roots = nodes.join(roots, "node", "left")
        return with_roots.selectExpr(
            "doc_id", "n_shingles", "coalesce(root, node) AS component_id"
        )

    return materialize_and_clean_up(spark, build).withColumn(
        "kept", expr("doc_id = component_id")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each ``near_duplicates`` component, preserving all columns."""
    return exclude_documents(docs, near_duplicates(docs, **options).filter("NOT kept"))

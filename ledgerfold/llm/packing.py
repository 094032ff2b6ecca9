"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its pieces' squared lengths).
Pieces are placed longest first, each into the best-scoring open sequence with enough remaining capacity in all
three dimensions, following Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).

Best-fit is sequential, so pieces are hash-partitioned into bounded-size pools, which are packed in parallel
using only the piece lengths. Pieces in underfilled sequences are then pooled again and repacked.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from ledgerfold.llm.corpus import hint_shuffle_hash
from ledgerfold.llm.tokens import tokenize_into_pieces
from ledgerfold.plans.joins import union_all
from ledgerfold.plans.workspace import materialize_with_count

_PIECE_KEY = ["doc_id", "piece"]
_PLACEMENT_SCHEMA = "doc_id long, piece int, length long, bin long, offset long, loose boolean, pool long"

# A sequence is eligible for repacking if more than this fraction of each of its capacities is unused.
_UNDERFILL_THRESHOLD = 0.01


@dataclass(frozen=True)
class BestFit:
    """Sequence capacities and the scoring heuristic for choosing among the sequences a piece fits into.

    ``documents`` and ``attention`` default to the maximum that ``tokens`` allows. With demand and residual capacity
    expressed as fractions of total capacity, ``norm`` minimises the weighted squared residual after placement,
    and ``dot`` minimises the weighted dot product of the piece's demand and the residual.
    """

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None
    score: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)

    def __post_init__(self):
        if self.score not in ("norm", "dot"):
            raise ValueError(f"score must be norm or dot, not {self.score}")
        if any(
            limit is not None and limit < 1
            for limit in (self.tokens, self.documents, self.attention)
        ):
            raise ValueError("capacities must be at least 1")

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, int((self.attention or self.tokens**2) ** 0.5))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each piece's sequence, its offset, and whether that sequence is underfilled.

        ``lengths`` must be sorted in descending order.
        """
        if lengths[0] > self.longest_piece:
            raise ValueError(f"a piece of {lengths[0]} tokens fits no sequence")
        capacity = np.array(
            [
                self.tokens,
                self.documents or self.tokens,
                self.attention or self.tokens**2,
            ]
        )
        weights = np.array(self.weights) / capacity / capacity
        demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
        residual = np.repeat(capacity[:, None], len(lengths), axis=1)
        bins = np.empty_like(lengths)
        offsets = np.empty_like(lengths)
        n_open_bins = 0
        for piece, demand in enumerate(demands):
            feasible_bins = np.flatnonzero(
                (residual[:, :n_open_bins] >= demand[:, None]).all(axis=0)
            )
            if not len(feasible_bins):
                best_bin = n_open_bins
                n_open_bins = n_open_bins + 1
            elif self.score == "dot":
                best_bin = feasible_bins[
                    ((weights * demand) @ residual[:, feasible_bins]).argmin()
                ]
            else:
                best_bin = feasible_bins[
                    (
                        weights
                        @ np.square(
                            residual[:, feasible_bins] - demand[:, None], dtype=float
                        )
                    ).argmin()
                ]
            bins[piece], offsets[piece] = best_bin, self.tokens - residual[0, best_bin]
            residual[:, best_bin] -= demand
        return (
            bins,
            offsets,
            (residual > _UNDERFILL_THRESHOLD * capacity[:, None]).all(axis=0)[bins],
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    fit: BestFit = BestFit(),
    end_id: int = 1,
) -> DataFrame:
    """Split documents with ``tokenize_into_pieces`` and assign each piece a ``sequence_id`` and ``offset``.

    A null or empty text produces a single one-token piece. Rows that share an id are treated as one document, rows
    without an id are dropped, other columns are ignored, and empty input produces no pieces.
    """
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path, fit.longest_piece, end_id), fit
    )


def pack_pieces(
    pieces: DataFrame, fit: BestFit = BestFit(), pool_pieces: int = 10_000
) -> DataFrame:
    """Assign each piece (doc_id, piece, length, and any other columns) a ``sequence_id`` and an ``offset`` within it.

    Existing columns with those two names are replaced. Ties between equal-length pieces are broken by id, and ties
    between sequences go to the oldest, so the result does not depend on partitioning. Each task holds about
    ``pool_pieces`` piece lengths at a time.
    """

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        columns = {name: pool[name] for name in pool.column_names}
        return pa.table(
            columns
            | dict(
                zip(("bin", "offset", "loose"), fit.place(pool["length"].to_numpy()))
            )
        )

    pieces, n_pending = materialize_with_count(pieces.drop("sequence_id", "offset"))
    pending = pieces
    completed = []
    next_sequence_id = 0
    while True:
        n_pools = max(1, -(-n_pending // pool_pieces))
        pooled = pending.selectExpr(
            *_PIECE_KEY, "length", f"pmod(xxhash64(doc_id, piece), {n_pools}) AS pool"
        )
        packed, n_to_repack = materialize_with_count(
            pooled.groupBy("pool").applyInArrow(pack_pool, _PLACEMENT_SCHEMA), "loose"
        )
        packed = packed.withColumn(
            "sequence_id", expr(f"{next_sequence_id} + bin * {n_pools} + pool")
        )
        if n_pools == 1 or not 0 < n_to_repack <= n_pending // 2:
            placements = union_all([*completed, packed]).select(
                *_PIECE_KEY, "sequence_id", "offset"
            )
            return pieces.join(hint_shuffle_hash(placements), _PIECE_KEY)
        completed.append(packed.filter("NOT loose"))
        pending = packed.filter("loose")
        n_pending = n_to_repack
        next_sequence_id = packed.agg(F.max("sequence_id")).first()[0] + 1


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated token ``ids`` and its pieces' ordered ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        )
    )

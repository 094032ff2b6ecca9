"""Compute 128-bit SimHashes of word sets as ``low`` and ``high`` columns, using only built-in Spark functions.

Each bit is the weighted majority of that bit across the word hashes. Words are weighted by length, up to a cap, so
that frequent short words do not make all sets look similar.

The bits are partitioned into blocks. By the pigeonhole principle, two hashes whose Hamming distance is less than
the number of blocks match on at least one block. Every word contributes to all blocks, but its weight is boosted
in one block chosen by its hash. This concentrates the bits flipped by an edit in one or two blocks, so more distant
hashes often share a block too.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit, xxhash64

HALVES = ("low", "high")

_ANSI_CONFIG_KEY = "spark.sql.ansi.enabled"

# Each 64-bit sum packs the counters for four hash bits into 16-bit lanes. Sums are assigned to blocks round-robin.
_LANE_BITS, _LANE_ONES = 16, 0x0001000100010001
_LANE_LIMIT = 1 << _LANE_BITS - 1
_LANE_SUM_KEYS = [(half, shift) for half in HALVES for shift in range(_LANE_BITS)]

_MAX_WEIGHT, _MAX_EMPHASIS = 8, 16
_MAX_CHUNK_WORDS = _LANE_LIMIT // _MAX_WEIGHT - 1


def compute_simhashes(
    word_sets: DataFrame, key_cols: Sequence[str], n_blocks: int
) -> DataFrame:
    """Return ``key_cols`` and the SimHash of each row's ``features``, a non-empty array of distinct words.

    To avoid lane overflow, sets of more than 4095 words are split into chunks of that size, with one SimHash each.
    """
    # Cap the boost so that a single word cannot dominate its block in a small set or overflow a lane in a large one.
    boost = f"least(size(features) div 3, {_MAX_CHUNK_WORDS} div (size(features) + 1), {_MAX_EMPHASIS})"
    with_boost = word_sets.selectExpr(
        *key_cols, "features", f"greatest({boost}, 1) AS emphasis"
    )
    words = with_boost.selectExpr(
        *key_cols, "emphasis", "posexplode_outer(features) AS (place, word)"
    ).selectExpr(
        "*",
        f"place div {_MAX_CHUNK_WORDS} AS stretch",
        f"least(octet_length(word), {_MAX_WEIGHT}) AS weight",
        f"pmod(hash(word), {n_blocks}) AS home",
        "xxhash64(word) AS low",
        "xxhash64(xxhash64(word)) AS high",
    )
    weights = {
        f"weight{block}": expr(f"weight * if(home = {block}, emphasis, 1)")
        for block in range(n_blocks)
    }
    thresholds = [
        f"sum(weight{block}) div 2 AS tie{block}" for block in range(n_blocks)
    ]
    lane_sums = [
        f"sum(({half} >>> {shift} & {_LANE_ONES}) * weight{index % n_blocks}) AS sum{index}"
        for index, (half, shift) in enumerate(_LANE_SUM_KEYS)
    ]
    with _without_overflow_checks(word_sets.sparkSession):
        totals = (
            words.withColumns(weights)
            .groupBy(*key_cols, "stretch")
            .agg(*map(expr, thresholds + lane_sums))
        )

    bit_exprs = {half: [] for half in HALVES}
    for index, (half, shift) in enumerate(_LANE_SUM_KEYS):
        bit_exprs[half].append(
            f"({_lanes_above(f'sum{index}', f'tie{index % n_blocks}')} << {shift})"
        )
    return totals.selectExpr(
        *key_cols, *(f"{' | '.join(bit_exprs[half])} AS {half}" for half in HALVES)
    )


@contextmanager
def _without_overflow_checks(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable ANSI mode, since the lanes cannot overflow and checking each sum is slow.

    Expressions retain the mode they were created in.
    """
    previous_mode = spark.conf.get(_ANSI_CONFIG_KEY)
    spark.conf.set(_ANSI_CONFIG_KEY, "false")
    try:
        yield
    finally:
        spark.conf.set(_ANSI_CONFIG_KEY, previous_mode)


def _lanes_above(lanes: str, threshold: str) -> str:
    """Return SQL for a bitmask with a 1 in each lane whose value exceeds ``threshold``.

    Sets each lane's top bit and subtracts ``threshold + 1``, which borrows that bit unless the lane exceeds the
    threshold. The highest lane's top bit is the sign bit, so it is flipped after the subtraction instead.
    """
    guard_bits = (_LANE_ONES >> _LANE_BITS) * _LANE_LIMIT
    difference = (
        f"({lanes} - (({threshold} + 1) * {_LANE_ONES} - {guard_bits})) ^ (1L << 63)"
    )
    return f"(({difference}) >>> {_LANE_BITS - 1} & {_LANE_ONES})"


def block_keys(n_blocks: int) -> Column:
    """Return one key per block of a row's SimHash, hashed from the block's index and bits."""

    def extract_block_bits(block: int, half: str) -> Column:
        masks = (
            f"({_LANE_ONES} << {shift})"
            for sum_half, shift in _LANE_SUM_KEYS[block::n_blocks]
            if sum_half == half
        )
        return expr(f"{half} & ({' | '.join(['0L', *masks])})")

    return array(
        *(
            xxhash64(lit(block), *(extract_block_bits(block, half) for half in HALVES))
            for block in range(n_blocks)
        )
    )


def hamming_distance(left_col: str, right_col: str) -> Column:
    """Return the Hamming distance between the SimHashes in two struct columns."""
    return expr(
        " + ".join(
            f"bit_count({left_col}.{half} ^ {right_col}.{half})" for half in HALVES
        )
    )

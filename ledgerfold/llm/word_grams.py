"""Generate blocking keys for a word-level edit similarity join by prefix filtering, using only built-in functions.

An *n-gram* is a sequence of ``q`` words, padded where it overhangs either end of its line. One edit changes at most
``q`` n-grams, so for a line of ``n`` words, at most ``q * (1 - min_similarity) * n`` n-grams are missing from any
similar line, whether longer or shorter. This is the line's *mismatch budget*. Under a global ordering, the first
n-gram that two similar lines share is therefore preceded by at most that many n-grams in each line. This holds for
any ordering; sorting rare n-grams first only reduces false positives. Hash collisions between words or n-grams can
only add candidates.

``lines`` has the columns ``line_id`` (non-negative), ``n_words`` and ``codes`` (a non-empty array of word hashes).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    sort_array,
)

from ledgerfold.plans.joins import null_safe_join, union_all
from ledgerfold.plans.settings import with_defaults
from ledgerfold.plans.workspace import materialize

# In a large corpus, dissimilar lines share too many trigrams by chance.
_NGRAM_SIZE = 4

# With more padding, an n-gram would be little more than the line's first or last word.
_MAX_OVERHANG = 2

# Truncate hashes to leave room for a frequency in the high bits.
_NGRAM_BITS = 40
_MAX_FREQUENCY = (1 << 63 - _NGRAM_BITS) - 1
_RANKED_NGRAM_SQL = f"shiftleft(least(uses, {_MAX_FREQUENCY}), {_NGRAM_BITS}) | gram"

# Shuffled n-grams take more space than the source text, so they are counted one hash shard at a time.
_SHARES = 2

# Target maximum of n-grams per task, and enough bins per task to balance the load.
_TASK_GRAMS, _TASK_BINS = 2_000_000, 16

# monotonically_increasing_id() stores the row number within a partition in this many low bits, mostly unused.
_ROW_BITS = 33

# Frequent n-grams are ranked from a sample of the lines, to avoid the skew of sending all occurrences to one task.
_SAMPLE_EVERY = 128
_FREQUENT_IN_SAMPLE = 4
_MAX_FREQUENT = 50_000


def _choose_ngram_size(min_similarity: float) -> int:
    """Choose an n-gram size small enough that the allowed edits cannot change every n-gram of a line."""
    return max(
        size
        for size in range(1, _NGRAM_SIZE + 1)
        if size == 1 or size * (1 - min_similarity) < 1
    )


def _overhang(ngram_size: int) -> int:
    return min(ngram_size - 1, _MAX_OVERHANG)


def _min_shared_ngrams_sql(min_similarity: float, ngram_size: int) -> str:
    """Return SQL for the number of n-grams that a line must share with a similar line (always at least one)."""
    mismatch_budget_sql = f"int((1 - {min_similarity}) * ({ngram_size} * n_words))"
    return f"(n_words + {2 * _overhang(ngram_size) + 1 - ngram_size} - {mismatch_budget_sql})"


def _extract_ngrams(lines: DataFrame, min_similarity: float) -> DataFrame:
    ngram_size = _choose_ngram_size(min_similarity)
    overhang = _overhang(ngram_size)
    starts_sql = f"sequence({-overhang}, n_words + {overhang - ngram_size})"
    positions = lines.selectExpr(
        "line_id", "codes", f"explode_outer({starts_sql}) AS place"
    )
    words_sql = ", ".join(
        f"coalesce(get(codes, place + {offset}), 0)" for offset in range(ngram_size)
    )
    return positions.selectExpr("line_id", f"xxhash64({words_sql}) AS gram")


def _find_frequent_ngrams(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return each ``gram`` that is frequent in a sample of the lines, with its ``rank`` (0 is the most frequent)."""
    sample = _extract_ngrams(
        lines.filter(f"pmod(xxhash64(line_id), {_SAMPLE_EVERY}) = 0"), min_similarity
    )
    frequent = (
        sample.groupBy("gram").count().filter(col("count") >= _FREQUENT_IN_SAMPLE)
    )
    top_ngrams = frequent.orderBy(desc("count"), "gram").limit(_MAX_FREQUENT)
    return materialize(
        top_ngrams.selectExpr("gram", "monotonically_increasing_id() AS rank")
    )


def _find_repeated_ngrams_binned(
    ngrams: DataFrame, num_bins: int, used_bits: int
) -> DataFrame:
    """Find repeated n-grams among occurrences (line_id, gram, rank) whose line ids fit the mask ``used_bits``.

    Per-row overhead dominates the cost of shuffling and grouping occurrences. Each occurrence is therefore packed
    into one long, with the n-gram in the high bits and the line id in the low bits, and shuffled in one array per
    hash bin. Sorting a bin makes occurrences of the same n-gram adjacent, and only those with a matching neighbour
    are unpacked into rows. Frequent n-grams are already known to repeat. They are encoded by rank and salted by
    line id into negative bins, which spreads them across all tasks.
    """
    row_bits = (used_bits % (1 << _ROW_BITS)).bit_length()
    id_bits = row_bits + (used_bits >> _ROW_BITS).bit_length()
    row_mask = (1 << row_bits) - 1
    id_mask = (1 << id_bits) - 1
    compact_id_sql = (
        f"shiftleft(line_id >> {_ROW_BITS}, {row_bits}) | (line_id & {row_mask})"
    )
    line_id_sql = f"shiftleft((use & {id_mask}) >> {row_bits}, {_ROW_BITS}) | (use & {row_mask}) AS line_id"

    packed = ngrams.selectExpr(
        f"if(rank IS NULL, (gram >>> 32) % {num_bins}, ~pmod(xxhash64(line_id), {num_bins})) AS bin",
        f"shiftleft(coalesce(rank, gram), {id_bits}) | {compact_id_sql} AS use",
    )
    binned = packed.groupBy("bin").agg(sort_array(collect_list("use")).alias("sorted"))
    exploded = binned.selectExpr("*", "posexplode_outer(sorted) AS (place, use)")
    matches_neighbour_sql = " OR ".join(
        f"(get(sorted, place {sign} 1) ^ use) >>> {id_bits} = 0" for sign in "-+"
    )
    repeated = exploded.filter(f"bin < 0 OR {matches_neighbour_sql}").selectExpr(
        "bin", f"use >>> {id_bits} AS key", line_id_sql
    )
    with_counts = repeated.selectExpr(
        "line_id",
        f"if(bin < 0, {_MAX_FREQUENCY} - key, count(1) OVER (PARTITION BY key, bin)) AS uses",
        f"xxhash64(greatest(bin, -1), key) & {(1 << _NGRAM_BITS) - 1} AS gram",
    )
    return with_counts.selectExpr("line_id", f"{_RANKED_NGRAM_SQL} AS gram")


def _find_repeated_ngrams(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``line_id`` and ``gram`` for each occurrence of a repeated n-gram, encoded so rare ones sort first."""
    spark = lines.sparkSession
    num_words, used_bits = (
        total or 0 for total in lines.agg(F.sum("n_words"), bit_or("line_id")).first()
    )
    ngrams = _extract_ngrams(lines, min_similarity).join(
        broadcast(_find_frequent_ngrams(lines, min_similarity)), "gram", "left"
    )
    shards = (
        ngrams.filter(f"pmod(gram, {_SHARES}) = {shard_id}")
        for shard_id in range(_SHARES)
    )

    # Bins are built in memory on both sides of the shuffle, so the number of tasks must scale with the corpus.
    min_tasks = num_words // (_SHARES * _TASK_GRAMS) + 1
    num_tasks = max(min_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    num_bins = num_tasks * _TASK_BINS
    settings = {
        "spark.sql.files.minPartitionNum": str(
            max(min_tasks, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_tasks),
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            2 * num_bins + 1
        ),
    }
    with with_defaults(spark, settings):
        return union_all(
            [
                materialize(_find_repeated_ngrams_binned(shard, num_bins, used_bits))
                for shard in shards
            ]
        )


def _apply_prefix_filter(
    line_ngrams: DataFrame, min_shared_sql: str, *within: str
) -> DataFrame:
    """Keep each line's prefix: the rarest ``repeated`` n-grams that could be its first match with a similar line."""
    with_prefix_length = line_ngrams.withColumn(
        "taken", expr(f"size(repeated) + 1 - {min_shared_sql}")
    ).filter("taken > 0")
    prefixes = with_prefix_length.selectExpr(
        *within,
        "line_id",
        "array_distinct(slice(sort_array(repeated), 1, taken)) AS rarest",
    )
    exploded = prefixes.selectExpr("*", "posexplode_outer(rarest) AS (place, gram)")
    prefix_ngrams = materialize(
        exploded.selectExpr(
            *within, "line_id", "gram", "get(rarest, place - 1) AS previous"
        )
    )
    block_fingerprint = expr(
        "(count(1) AS lines, min(line_id), max(line_id), bit_xor(xxhash64(line_id))) AS takers"
    )
    # A block is redundant if its lines all have the same previous n-gram, so a shared passage yields only one block.
    is_redundant = expr(
        "count(previous) = count(1) AND min(previous) = max(previous) AS met"
    )
    blocks = (
        prefix_ngrams.groupBy(*within, "gram")
        .agg(block_fingerprint, is_redundant)
        .filter("takers.lines > 1 AND NOT met")
    )
    blocking_keys = (
        blocks.groupBy(*within, "takers")
        .agg(F.min("gram").alias("gram"))
        .select(*within, "gram")
    )
    return null_safe_join(
        prefix_ngrams.drop("previous"),
        blocking_keys.hint("shuffle_hash"),
        [*within, "gram"],
        "semi",
    )


def select_rarest_ngrams(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return rows of ``line_id`` and ``gram`` such that any two similar lines share an n-gram.

    Each line's prefix consists of its rarest n-grams, one more than its mismatch budget. N-grams that appear in only
    one prefix are dropped, so a line with no output rows has no similar line. N-grams selected by the same set of
    lines are deduplicated. ``lines`` is read several times, so it should be materialized.
    """
    # A line's occurrences are spread across partitions, so map-side aggregation would gain nothing.
    by_line = (
        _find_repeated_ngrams(lines, min_similarity)
        .repartition("line_id")
        .groupBy("line_id")
    )
    line_lengths = lines.select("line_id", "n_words").hint("shuffle_hash")
    line_ngrams = by_line.agg(collect_list("gram").alias("repeated")).join(
        line_lengths, "line_id"
    )
    return _apply_prefix_filter(
        line_ngrams,
        _min_shared_ngrams_sql(min_similarity, _choose_ngram_size(min_similarity)),
    )


def select_rarest_words(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Like ``select_rarest_ngrams``, but for unigrams within each ``family``. A line may be in several families.

    Words are ranked by frequency within the family, so words from a passage common to all its lines sort last.
    """
    line_columns = ["family", "line_id", "n_words"]
    words = lines.selectExpr(*line_columns, "explode_outer(codes) AS code")
    words = words.selectExpr(
        *line_columns, f"xxhash64(family, code) & {(1 << _NGRAM_BITS) - 1} AS gram"
    )
    counts = words.groupBy("gram").agg(count("*").alias("uses")).filter("uses > 1")
    repeated = null_safe_join(words, counts.hint("shuffle_hash"), ["gram"]).selectExpr(
        *line_columns, f"{_RANKED_NGRAM_SQL} AS gram"
    )
    line_ngrams = (
        repeated.repartition("line_id")
        .groupBy(*line_columns)
        .agg(collect_list("gram").alias("repeated"))
    )
    return _apply_prefix_filter(
        line_ngrams, _min_shared_ngrams_sql(min_similarity, 1), "family"
    )

"""Finding and removing credentials, in built-in functions only.

Three kinds are known by their shape. The fourth, ``random``, is any long token that the tests of ``randomness``
cannot tell from a random string, which finds keys of unknown formats and spares long words and identifiers.
A run that mixes the signs of both base64 alphabets, such as a path with a key in it, is tested piece by piece.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    expr,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from ledgerfold.llm.corpus import (
    evaluate_once,
    extract_matches,
    apply_text_edits,
    get_document_texts,
)
from ledgerfold.llm.randomness import filter_random_tokens, measure_randomness
from ledgerfold.plans.workspace import materialize


class SecretPattern(NamedTuple):
    """A pattern that matches ASCII only, the group of it that is the secret, and that group's least length."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 0


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

KNOWN_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT, group=2, min_length=6),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
RANDOM_TOKEN_PATTERN = SecretPattern(
    "random", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
)
SECRET_PATTERNS = (*KNOWN_PATTERNS, RANDOM_TOKEN_PATTERN)

# No encoding has signs of both pairs. A cut at either pair, or at both, leaves pieces that fit one.
_IS_MIXED_ENCODING = f"kind = '{RANDOM_TOKEN_PATTERN.name}' AND secret RLIKE '[+/]' AND secret RLIKE '[_-]'"
_SPLIT_PATTERNS = "array('[+/]', '[_-]', '[+/_-]')"


def _extract_matches_with_gaps(text: Column, kind: SecretPattern) -> Column:
    """Each match with its distance from the match before it, which ``split`` tells."""

    def described(match: Column, gap: Column) -> Column:
        return struct(
            lit(kind.name).alias("kind"),
            regexp_extract(match, kind.pattern, kind.group).alias("secret"),
            lit(kind.min_length).alias("min_length"),
            length(match).alias("chars"),
            length(gap).alias("gap_chars"),
            octet_length(gap).alias("gap_bytes"),
        )

    def located(found: Column) -> Column:
        gaps = when(
            size(found) > 0, F.slice(split(text, kind.pattern), 1, size(found))
        ).otherwise(found)
        return zip_with(found, gaps, described)

    return evaluate_once(extract_matches(text, kind.pattern), located)


def _split_mixed_encodings(placed: DataFrame) -> DataFrame:
    """The matches, each run that fits no encoding replaced by its long pieces."""
    cut = placed.selectExpr(
        "*", f"explode(if({_IS_MIXED_ENCODING}, {_SPLIT_PATTERNS}, array(NULL))) AS cut"
    )
    pieces = cut.selectExpr(
        "*",
        "posexplode(if(cut IS NULL, array(secret), split(secret, cut))) AS (turn, piece)",
    )
    from_end = Window.partitionBy("doc_id", "kind", "number", "cut").orderBy(
        desc("turn")
    )
    after = F.sum(length("piece") + 1).over(
        from_end.rowsBetween(Window.unboundedPreceding, -1)
    )
    pieces = pieces.withColumn("after", coalesce(after, lit(0)))
    long = pieces.filter(
        col("cut").isNull() | col("piece").rlike(RANDOM_TOKEN_PATTERN.pattern)
    )
    return long.selectExpr(
        "doc_id",
        "kind",
        "piece AS secret",
        "if(cut IS NULL, chars, length(piece)) AS chars",
        "end - after AS end",
        "end_byte - after AS end_byte",
    ).distinct()


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    """One span for pieces that overlap, with the encoding and p-value of the longest."""
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    continues = col("start") < F.max("end").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    opened = spans.withColumn("opens", when(continues, 0).otherwise(1))
    stretches = opened.withColumn("stretch", F.sum("opens").over(in_order)).groupBy(
        "doc_id", "kind", "stretch"
    )
    return stretches.agg(
        *(F.min(name).alias(name) for name in ("start", "secret_byte")),
        *(F.max(name).alias(name) for name in ("end", "end_byte")),
        *(
            expr(f"max_by({name}, (end - start, start)) AS {name}")
            for name in ("encoding", "p_value")
        ),
    ).drop("stretch")


def _find_candidates(docs: DataFrame) -> DataFrame:
    of_all_kinds = concat(
        *(_extract_matches_with_gaps(col("text"), kind) for kind in SECRET_PATTERNS)
    )
    found = get_document_texts(docs).select(
        "doc_id", posexplode(of_all_kinds).alias("number", "match")
    )
    so_far = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ends = {
        "end": expr("sum(gap_chars + chars)"),
        "end_byte": expr("sum(gap_bytes + chars)"),
    }
    placed = found.select("*", "match.*").withColumns(
        {name: total.over(so_far) for name, total in ends.items()}
    )
    return _split_mixed_encodings(
        placed.filter("length(secret) >= min_length")
    ).selectExpr(
        "doc_id",
        "kind",
        "end - chars AS start",
        "end",
        "end_byte - length(secret) AS secret_byte",
        "end_byte",
        "xxhash64(secret) AS digest",
        "trim(TRAILING '=' FROM secret) AS token",
    )


def secret_spans(
    docs: DataFrame, false_discovery_rate: float = 0.01, min_bits: int = 80
) -> DataFrame:
    """Every secret: doc_id, kind, the match's start and end (code points, end exclusive), encoding and p_value.

    Matches of one kind are leftmost and do not overlap; those of different kinds may. ``secret_byte`` and
    ``end_byte`` bound the secret itself in UTF-8, without the name that it is assigned to. A ``random`` token
    must be able to hold ``min_bits``. The secrets themselves are neither returned nor stored in a table.

    Null and empty texts have no spans. Rows that share an id are one document, rows without an id are left out,
    other columns are ignored, and no documents give no rows.
    """
    measured = materialize(measure_randomness(_find_candidates(docs)).drop("token"))
    unshaped = col("kind") == RANDOM_TOKEN_PATTERN.name
    random = filter_random_tokens(
        measured.filter(unshaped & (col("bits") >= min_bits)), false_discovery_rate
    )
    return (
        measured.filter(~unshaped)
        .drop("digest", "bits")
        .unionByName(_merge_overlaps(random))
    )


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", **options
) -> DataFrame:
    """The documents, with all their columns, with the placeholder for each run of touching ``secret_spans``.

    A null text stays null.
    """

    def redacted(text: Column, edit: Column) -> Column:
        def pieces(content: Column) -> Column:
            gaps = transform(
                edit["gaps"],
                lambda gap: substr(content, gap["start"] + 1, gap["length"]),
            )
            return array_append(gaps, substr(content, edit["tail"] + 1)).cast(
                "array<string>"
            )

        return array_join(evaluate_once(text.cast("binary"), pieces), placeholder)

    earlier = (
        Window.partitionBy("doc_id")
        .orderBy("secret_byte")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = secret_spans(docs, **options).withColumn(
        "covered", F.max("end_byte").over(earlier)
    )
    gap = "struct(int(nvl(covered, 0)) AS start, int(secret_byte - nvl(covered, 0)) AS length)"
    gaps = f"sort_array(collect_list(if(covered IS NULL OR secret_byte > covered, {gap}, NULL)))"
    edits = spans.groupBy("doc_id").agg(
        expr(f"struct({gaps} AS gaps, int(max(end_byte)) AS tail) AS edit")
    )
    return apply_text_edits(docs, edits, redacted)

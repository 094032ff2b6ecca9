"""A battery of tests of whether a token was drawn at random, in built-in functions only.

The token's encoding is taken to be the narrowest that fits it. If its characters are independent and uniform
over that alphabet, then

- symbols occur about equally often, and so do digits, capitals and small letters by their share (chi-squared);
- every second step changes between the lower and the upper half of the alphabet (runs);
- a symbol's value says nothing about the next (serial correlation).
"""

from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
)


class Encoding(NamedTuple):
    """An alphabet. One that every plain word would fit applies only to tokens with a digit."""

    name: str
    alphabet: str
    needs_digit: bool = False


ENCODINGS = (
    Encoding("decimal", digits),
    Encoding("hex", digits + "abcdef"),
    Encoding("hex", digits + "ABCDEF"),
    Encoding("base32", "234567" + ascii_uppercase, needs_digit=True),
    Encoding("base36", digits + ascii_lowercase, needs_digit=True),
    Encoding("base36", digits + ascii_uppercase, needs_digit=True),
    Encoding("base62", digits + ascii_uppercase + ascii_lowercase),
    Encoding("base64", digits + ascii_uppercase + ascii_lowercase + "+/"),
    Encoding("base64", digits + ascii_uppercase + ascii_lowercase + "_-"),
)

_CHARACTER_CLASSES = ("0-9", "A-Z", "a-z", "+/_-")

# The upper tail of the normal distribution by formula 26.2.17 of Abramowitz and Stegun.
_TAIL_SCALE = 0.2316419
_TAIL_TERMS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)

# P-values are counted on a grid of so many grades per halving, so that no step has to sort them all.
_GRADES_PER_HALVING, _LAST_GRADE = 4, 200


def _normal_tail(z: str) -> Column:
    t = f"(1 / (1 + {_TAIL_SCALE}D * abs({z})))"
    series = " + ".join(
        f"{term}D * pow({t}, {power})" for power, term in enumerate(_TAIL_TERMS, 1)
    )
    beyond = f"exp(-{z} * {z} / 2) / sqrt(2 * pi()) * ({series})"
    return expr(f"if({z} >= 0, {beyond}, 1 - {beyond})")


def _chi_squared_z(statistic: str, freedom: str) -> str:
    """Wilson and Hilferty's normal score of a chi-squared value."""
    return f"(cbrt({statistic} / {freedom}) - 1 + 2 / (9 * {freedom})) / sqrt(2 / (9 * {freedom}))"


def _detect_encoding(token: Column) -> Column:
    def if_fitting(encoding: Encoding) -> Column:
        name, alphabet, needs_digit = encoding
        fits = token.rlike(
            ("^(?=.*[0-9])" if needs_digit else "^") + f"[{alphabet}]{{3,}}$"
        )
        return when(
            fits, struct(lit(name).alias("encoding"), lit(alphabet).alias("alphabet"))
        )

    return coalesce(*map(if_fitting, ENCODINGS))


def measure_randomness(tokens: DataFrame) -> DataFrame:
    """Add to each ``token`` its ``encoding``, the ``bits`` it can hold, and a ``p_value`` that is small unless random.

    The p-value is the smallest of the tests', with Bonferroni's correction. All three are null for a token of
    under three characters or one that fits no encoding.
    """

    def within(text: str, members: str) -> str:
        return f"regexp_count({text}, '[{members}]')"

    by_class = " + ".join(
        f"coalesce(try_divide(pow({within('token', members)}, 2), {within('alphabet', members)}), 0)"
        for members in _CHARACTER_CLASSES
    )
    inferred = tokens.select(
        struct("*").alias("given"),
        "token",
        inline(array(_detect_encoding(col("token")))),
    )
    valued = inferred.selectExpr(
        "*",
        "double(nullif(length(token), 0)) AS n",
        "double(length(alphabet)) AS m",
        "transform(split(token, ''), symbol -> instr(alphabet, symbol) - (length(alphabet) + 1) / 2) AS centred",
    )
    counted = valued.selectExpr(
        "*",
        "transform(array_distinct(centred), value -> n - size(array_remove(centred, value))) AS counts",
        "zip_with(centred, slice(centred, 2, size(centred)), (one, next) -> coalesce(one * next, 0)) AS products",
    )
    measured = counted.selectExpr(
        "*",
        "m / n * aggregate(counts, 0D, (total, seen) -> total + seen * seen) - n AS symbols",
        f"m / n * ({by_class}) - n AS classes",
        "size(filter(products, product -> product < 0)) AS changes",
        "aggregate(products, 0D, (total, product) -> total + product) AS covariation",
        "greatest("
        + " + ".join(
            f"sign({within('alphabet', members)})" for members in _CHARACTER_CLASSES
        )
        + " - 1, 1) AS kinds",
        # A short token has far fewer characters than symbols, and a more skewed statistic than chi-squared with m - 1
        # degrees of freedom. These are the degrees at which the skewness is right.
        "4 * n * (n - 1) * (m - 1) / pow(m + 2 * n - 6, 2) AS freedom",
    )
    rescaled = "(freedom + (symbols - m + 1) * sqrt(freedom * n / (m - 1) / (n - 1)))"
    scores = measured.selectExpr(
        "given",
        "encoding",
        "n * log2(m) AS bits",
        f"{_chi_squared_z(rescaled, 'freedom')} AS z_symbols",
        f"{_chi_squared_z('classes', 'kinds')} AS z_classes",
        "(abs(2 * changes - n + 1) - 1) / nullif(sqrt(n - 1), 0) AS z_runs",
        "abs(covariation) * 12 / (m * m - 1) / sqrt(n - 1) AS z_serial",
    )
    tails = [_normal_tail(z) for z in ("z_symbols", "z_classes")]
    tails += [2 * _normal_tail(z) for z in ("z_runs", "z_serial")]
    p_value = when(
        col("encoding").isNotNull(), least(lit(1.0), len(tails) * least(*tails))
    )
    return scores.select("given.*", "encoding", "bits", p_value.alias("p_value"))


def filter_random_tokens(measured: DataFrame, false_discovery_rate: float) -> DataFrame:
    """The rows (digest, encoding, bits, p_value, ...) whose token is not shown to be structured.

    Tokens are dismissed by Benjamini and Hochberg's procedure, so that of those dismissed at most the given share
    is expected to be random after all. The tests gain power with length, so each encoding and doubling of the
    length has its own threshold. It comes from all distinct tokens of the corpus, by their ``digest``.
    """
    stratum = ["encoding", "octave"]
    grade = (
        f"least(floor(-{_GRADES_PER_HALVING} * log2(p_value)), {_LAST_GRADE}) AS grade"
    )
    graded = measured.selectExpr("*", "floor(log2(bits)) AS octave", grade)
    counts = graded.groupBy(*stratum, "grade").agg(
        count_distinct("digest").alias("tokens")
    )
    same = Window.partitionBy(*stratum)
    share_as_small = F.sum("tokens").over(same.orderBy(desc("grade"))) / F.sum(
        "tokens"
    ).over(same)
    significant = (
        F.pow(2, -col("grade") / _GRADES_PER_HALVING)
        <= false_discovery_rate * share_as_small
    )
    cutoffs = counts.withColumn("significant", significant).filter("significant")
    # One row per encoding and doubling of the length: a few hundred at most.
    cutoffs = broadcast(cutoffs.groupBy(*stratum).agg(F.min("grade").alias("cutoff")))
    return (
        graded.join(cutoffs, stratum, "left")
        .filter("cutoff IS NULL OR grade < cutoff")
        .select(measured.columns)
    )

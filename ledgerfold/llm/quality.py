"""Quality filtering by weak supervision, in built-in functions only.

No single rule rejects a document. Each votes for it, against it or not at all, the ``label_model`` learns
from the whole corpus what each vote is worth, and a document stays if it is probably good.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerfold.llm.corpus import (
    WORD,
    evaluate_once,
    extract_matches,
    get_document_texts,
    exclude_documents,
)
from ledgerfold.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from ledgerfold.plans.workspace import materialize


class QualityRule(NamedTuple):
    """SQL conditions on the columns of ``text_statistics``. The rule abstains if neither holds."""

    name: str
    good: str
    bad: str


RULES = (
    QualityRule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    QualityRule(
        "capitals", "n_capitals < 0.15 * word_chars", "n_capitals > 0.3 * word_chars"
    ),
    QualityRule(
        "exclamations",
        "n_exclamations < 0.01 * n_words",
        "n_exclamations > 0.1 * n_words",
    ),
    QualityRule(
        "non_letters",
        "n_non_letters < 0.1 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    QualityRule(
        "non_words", "n_non_words < 0.05 * n_words", "n_non_words > 0.2 * n_words"
    ),
    QualityRule(
        "repeated_words",
        "n_repeat_words < 0.2 * n_words",
        "n_repeat_words > 0.5 * n_words",
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.5 * n_lines"
    ),
    QualityRule(
        "variety",
        "n_distinct_words > 4 * sqrt(n_words)",
        "n_words >= 20 AND n_distinct_words < 2 * sqrt(n_words)",
    ),
    QualityRule(
        "stop_words", "n_stop_words >= 2", "n_words >= 50 AND n_stop_words = 0"
    ),
    QualityRule(
        "sentences",
        "n_sentences > 0.02 * n_words",
        "n_words >= 50 AND n_sentences < 0.005 * n_words",
    ),
    QualityRule(
        "word_length",
        "try_divide(word_chars, n_words) BETWEEN 3 AND 10",
        "try_divide(word_chars, n_words) NOT BETWEEN 2 AND 15",
    ),
)

# The most frequent function words of English, German, French and Spanish.
_STOP_WORDS = """
    the of and to a in is that it for with was
    der die und den von zu das mit ist nicht ein
    de la le et les des en un du une que
    el y los del se las por con para
""".split()

_WINDOW_SIZE = 3


def _filter_repeated_elements(
    ordered: Column, key: Callable[[Column], Column]
) -> Column:
    """The elements of a sorted array whose key occurs more than once."""

    def repeated(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, at: (key(item) == key(get(items, at - 1)))
            | (key(item) == key(get(items, at + 1))),
        )

    return evaluate_once(ordered, repeated)


def _words_in_repeated_windows(words: Column) -> Column:
    """Sorting numbers that hold a window's hash above its place finds the suspects; their words then decide."""

    def window(start: Column) -> list[Column]:
        return [words[start + step if step else start] for step in range(_WINDOW_SIZE)]

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - _WINDOW_SIZE)
    numbers = transform(
        starts, lambda start: shiftleft(xxhash64(*window(start)), 31).bitwiseOR(start)
    )
    suspects = _filter_repeated_elements(
        sort_array(numbers), lambda number: shiftright(number, 31)
    )
    repeated = _filter_repeated_elements(
        sort_array(transform(suspects, spelled)), lambda found: found["words"]
    )
    covered = flatten(
        transform(
            repeated,
            lambda found: sequence(found["start"], found["start"] + _WINDOW_SIZE - 1),
        )
    )
    return when(size(words) > _WINDOW_SIZE, size(array_distinct(covered))).otherwise(0)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Per document, the counts that rules are written in. Words are separated by ASCII white space."""
    text = col("text")
    words = col("words")
    lines = col("lines")

    def occurrences(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": occurrences(r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": evaluate_once(words, _words_in_repeated_windows),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_stop_words": size(array_intersect(words, lit(_STOP_WORDS))),
        "n_capitals": occurrences(r"\p{Lu}"),
        "n_non_letters": occurrences(r"[^\p{L}\s\p{M}]"),
        "n_non_words": occurrences(r"(?:^|\s)[^\p{L}\s]++(?!\S)"),
        "n_exclamations": occurrences(r"[!?][!?]+"),
        "n_sentences": occurrences(r"[.!?](?!\S)|[。！？]"),
    }
    with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = get_document_texts(docs).withColumns(
        {"words": extract_matches(text, WORD), "lines": with_words}
    )
    return split.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_quality: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Per document, its ``text_statistics`` and the verdict on it.

    ``base_failed`` marks texts too short or too repetitive to be worth a vote, null and empty ones among them.
    Any other is ``kept`` if ``quality``, its posterior probability of being good, reaches ``min_quality``.
    ``objections`` names the rules that voted against it. Rows that share an id are one document, rows without
    an id are left out, other columns are ignored, and no documents give no rows.
    """
    votes = [
        when(expr(rule.bad), BAD).when(expr(rule.good), GOOD).otherwise(ABSTAIN)
        for rule in rules
    ]
    voted = materialize(compute_text_statistics(docs)).withColumn(
        "votes", array(*votes)
    )
    quality = fit_label_model(voted, len(rules)).posterior(col("votes"))
    base_failed = expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    objections = concat_ws(",", *(when(expr(rule.bad), rule.name) for rule in rules))
    verdict = {
        "base_failed": base_failed,
        "kept": ~base_failed & (quality >= min_quality),
        "quality": quality,
    }
    return voted.withColumns(verdict | {"objections": objections}).drop("votes")


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """The documents that ``score_quality`` keeps, with all their columns."""
    return exclude_documents(docs, score_quality(docs, **options).filter("NOT kept"))

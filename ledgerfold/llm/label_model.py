"""A weak-supervision label model that estimates rule accuracies from their agreement, without ground truth.

Each rule votes a document good or bad, or abstains. It has separate accuracies on good and bad documents, and
abstentions carry no evidence. Expectation-maximisation estimates both accuracies, following Dawid and Skene
(1979). Fitting needs only the count of each vote pattern. Spark aggregates these over the whole corpus, and
there are at most 3 ** n_rules patterns regardless of corpus size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12

# Priors, weighted by a pseudo-count of documents. They determine which class is the good one and stabilise the fit
# on tiny corpora. A rule rarely rejects a good document, but detects only its own kind of defect in bad ones.
_PRIOR_DOCUMENTS = 20
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.3

_MAX_STEPS, _SETTLED = 200, 1e-6

VotePatterns = Sequence[tuple[Sequence[int], int]]


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good documents and each rule's accuracy on good and on bad documents."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds = lit(self._prior_log_odds())
        for rule, weights in enumerate(self._evidence()):
            log_odds += (
                when(votes[rule] == GOOD, weights[GOOD])
                .when(votes[rule] == BAD, weights[BAD])
                .otherwise(0)
            )
        return 1 / (1 + exp(-log_odds))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio per vote. Worse-than-chance rules are ignored, not inverted."""
        return [
            {
                GOOD: max(0.0, math.log(tpr / (1 - tnr))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - tpr) / tnr)),
            }
            for tpr, tnr in zip(self.on_good, self.on_bad)
        ]

    def improved(self, patterns: VotePatterns) -> "LabelModel":
        """Run one EM iteration: compute expected good and bad counts per pattern, then re-estimate the parameters."""
        rule_weights = self._evidence()
        good_counts = []
        bad_counts = []
        for votes, n_docs in patterns:
            odds = math.exp(
                self._prior_log_odds()
                + sum(weights[vote] for weights, vote in zip(rule_weights, votes))
            )
            good_counts.append((votes, n_docs * odds / (1 + odds)))
            bad_counts.append((votes, n_docs / (1 + odds)))
        rules = range(len(rule_weights))
        return LabelModel(
            _smoothed_rate(
                sum(count for _, count in good_counts),
                sum(count for _, count in patterns),
                _PRIOR_GOOD_SHARE,
            ),
            tuple(
                _estimate_accuracy(good_counts, rule, GOOD, _PRIOR_ON_GOOD)
                for rule in rules
            ),
            tuple(
                _estimate_accuracy(bad_counts, rule, BAD, _PRIOR_ON_BAD)
                for rule in rules
            ),
        )


def _smoothed_rate(count: float, total: float, prior: float) -> float:
    return (count + _PRIOR_DOCUMENTS * prior) / (total + _PRIOR_DOCUMENTS)


def _estimate_accuracy(
    patterns: VotePatterns, rule: int, label: int, prior: float
) -> float:
    vote_counts = [
        (votes[rule], count) for votes, count in patterns if votes[rule] != ABSTAIN
    ]
    return _smoothed_rate(
        sum(count for vote, count in vote_counts if vote == label),
        sum(count for _, count in vote_counts),
        prior,
    )


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the model on the ``votes`` column of all rows, an array with one vote for each of ``n_rules`` rules."""
    if not 1 <= n_rules <= MAX_RULES:
        raise ValueError(f"the model takes 1 to {MAX_RULES} rules, not {n_rules}")
    patterns = sorted(map(tuple, votes_df.groupBy("votes").count().collect()))
    model = LabelModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_BAD,) * n_rules
    )
    for _ in range(_MAX_STEPS):
        previous, model = model, model.improved(patterns)
        if (
            math.dist(previous.on_good + previous.on_bad, model.on_good + model.on_bad)
            < _SETTLED
        ):
            break
    return model

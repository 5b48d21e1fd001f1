"""Weak supervision: estimate the accuracy of each labelling rule without ground-truth labels.

Each row has a latent label, good or bad. Each rule either abstains or votes with its own accuracy,
independently of the other rules given the label (Dawid and Skene 1979; Ratner et al. 2016).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Fitting collects one count per vote pattern, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# Prior values, and their weight expressed as a number of pseudo-observations.
PRIOR_ACCURACY = 0.8
PRIOR_GOOD_RATE = 0.5
PRIOR_PSEUDO_COUNT = 20

MAX_ITERATIONS = 500
TOLERANCE = 1e-9

VotePattern = tuple[tuple[int, ...], int]


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good rows and each rule's accuracy when it votes."""

    good_share: float
    accuracies: tuple[float, ...]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        weighted_votes = (
            votes[rule] * _log_odds(accuracy)
            for rule, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + F.exp(-sum(weighted_votes, F.lit(_log_odds(self.good_share)))))


def fit_label_model(df: DataFrame, votes: Column, n_rules: int) -> LabelModel:
    """Fit the model to the votes on all rows using expectation-maximisation (EM).

    Rows with identical votes are interchangeable, so one aggregation is reused for every
    iteration. Empty input returns the priors.
    """
    if not 0 < n_rules <= MAX_RULES:
        raise ValueError(f"Between 1 and {MAX_RULES} rules are needed, not {n_rules}.")
    counts = df.groupBy(votes.alias("votes")).count().collect()
    patterns = sorted((tuple(pattern), n_rows) for pattern, n_rows in counts)

    model = LabelModel(PRIOR_GOOD_RATE, (PRIOR_ACCURACY,) * n_rules)
    for _ in range(MAX_ITERATIONS):
        previous, model = model, _run_em_step(model, patterns)
        deltas = [new - old for new, old in zip(model.accuracies, previous.accuracies)]
        if max(map(abs, [model.good_share - previous.good_share, *deltas])) < TOLERANCE:
            break
    return model


def _run_em_step(model: LabelModel, patterns: list[VotePattern]) -> LabelModel:
    """Run one EM iteration: weight each pattern by its posterior, then update the parameters."""
    weights = [_log_odds(accuracy) for accuracy in model.accuracies]
    n_total = PRIOR_PSEUDO_COUNT
    n_good = PRIOR_PSEUDO_COUNT * PRIOR_GOOD_RATE
    n_votes = [PRIOR_PSEUDO_COUNT] * len(weights)
    n_correct = [PRIOR_PSEUDO_COUNT * PRIOR_ACCURACY] * len(weights)
    for votes, n_rows in patterns:
        log_likelihood_ratio = sum(
            vote * weight for vote, weight in zip(votes, weights)
        )
        p_good = 1 / (1 + math.exp(-_log_odds(model.good_share) - log_likelihood_ratio))
        n_total += n_rows
        n_good += n_rows * p_good
        for rule, vote in enumerate(votes):
            if vote != ABSTAIN:
                n_votes[rule] += n_rows
                n_correct[rule] += n_rows * (p_good if vote == GOOD else 1 - p_good)
    # Clamp at 0.5: a rule may be uninformative, but inverting it would swap the two labels.
    accuracies = tuple(
        max(0.5, correct / total) for correct, total in zip(n_correct, n_votes)
    )
    return LabelModel(n_good / n_total, accuracies)


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))

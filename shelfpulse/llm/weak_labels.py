"""Weak supervision: expectation-maximisation (EM) over overlapping labeling functions (Dawid and Skene, 1979).

Spark aggregates the documents into counts per distinct vote pattern, at most ``3**n`` for ``n`` labeling functions.
Those counts are sufficient statistics, so the EM iterations need no further pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD, GOOD, ABSTAIN = range(3)

# Vote pseudo-counts (bad, good, abstain) for bad and good documents. The prior assumes votes are usually correct.
PRIOR_VOTES = np.array([[2.0, 0.5, 1.0], [0.1, 2.0, 1.0]])
MAX_ITERATIONS = 100_000
TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelingFunction:
    """A heuristic that votes bad or good when the corresponding SQL condition holds, and otherwise abstains."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """Return a column that evaluates to ``BAD``, ``GOOD`` or ``ABSTAIN``."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


@dataclass(frozen=True)
class LabelModel:
    """A fitted Dawid-Skene model.

    ``vote_rates[lf, label, vote]`` is P(vote | true label) for a labeling function; ``class_shares[label]`` is the
    class prior.
    """

    labellers: Sequence[LabelingFunction]
    class_shares: np.ndarray
    vote_rates: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each labeling function, excluding abstentions."""
        joint_probs = self.class_shares[:, None] * self.vote_rates[:, :, :ABSTAIN]
        return {
            lf.name: float(probs.trace() / probs.sum())
            for lf, probs in zip(self.labellers, joint_probs)
        }

    def _log_odds(self) -> tuple[float, np.ndarray]:
        log_ratios = np.log(self.vote_rates[:, GOOD] / self.vote_rates[:, BAD])
        return (
            float(np.log(self.class_shares[GOOD] / self.class_shares[BAD])),
            log_ratios,
        )

    def posterior_of(self, vote_patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of ``GOOD`` for each vote pattern."""
        prior, log_ratios = self._log_odds()
        return (
            1
            + np.tanh(
                (
                    prior
                    + log_ratios[np.arange(len(log_ratios)), vote_patterns].sum(axis=1)
                )
                / 2
            )
        ) / 2

    def posterior(self) -> Column:
        """Return the posterior probability of ``GOOD``, computed from the labeling functions' input columns."""
        prior, log_ratios = self._log_odds()
        log_odds = sum(
            (
                F.lit(weights)[lf.vote()]
                for lf, weights in zip(self.labellers, log_ratios)
            ),
            F.lit(prior),
        )
        return 1 / (1 + F.exp(-log_odds))


def estimate(
    lfs: Sequence[LabelingFunction], vote_patterns: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Run EM on distinct ``vote_patterns`` and their ``counts``, initializing any pattern with a bad vote as bad."""
    one_hot_votes = np.eye(3)[vote_patterns]
    p_good = 1.0 - (vote_patterns == BAD).any(axis=1)
    for _ in range(MAX_ITERATIONS):
        weights = counts * np.stack([1 - p_good, p_good])
        n_docs = weights.sum(axis=1) + 1
        n_votes = np.einsum("tb,blv->ltv", weights, one_hot_votes) + PRIOR_VOTES
        model = LabelModel(
            lfs, n_docs / n_docs.sum(), n_votes / n_votes.sum(axis=2, keepdims=True)
        )
        p_good, previous_p_good = model.posterior_of(vote_patterns), p_good
        if np.abs(p_good - previous_p_good).max(initial=0) < TOLERANCE:
            return model
    raise RuntimeError(f"The label model did not settle in {MAX_ITERATIONS} iterations")


def fit_label_model(signals: DataFrame, lfs: Sequence[LabelingFunction]) -> LabelModel:
    """Estimate the labeling functions' accuracies from their votes on every row of ``signals``."""
    pattern_counts = sorted(
        signals.groupBy(F.array(*(lf.vote() for lf in lfs)).alias("ballot"))
        .count()
        .collect()
    )
    vote_patterns = np.array(
        [pattern for pattern, _ in pattern_counts], np.int64
    ).reshape(-1, len(lfs))
    return estimate(
        lfs, vote_patterns, np.array([count for _, count in pattern_counts], np.float64)
    )

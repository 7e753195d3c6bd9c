"""Generative label model that infers labels from noisy, correlated voters (labelling functions).

Votes are generated from a latent label. Given that label, each voter may also depend on one other
voter. The dependencies form the tree with maximum conditional mutual information (Chow and Liu,
1968), so correlated voters are not counted as independent evidence. Accuracies and the tree are
fitted by expectation maximization (EM) over the counts of distinct vote patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 30

# Agreement can be explained by the latent label or by a dependency, and EM tends to converge on
# whichever it fits first. Run one fit per value here, enabling dependencies from that iteration.
_FIRST_DEPENDENT_ITERATIONS = (0, 3)

# If the tree model is misspecified, the many unlabelled rows can distort the classes. Upweight
# labelled rows by this factor to counteract that (Nigam et al., 2000).
_LABELLED_WEIGHT = 20

# Pseudocounts, indexed by label and vote. They prevent zero rates and identify the toxic class.
_PRIOR_ROWS = np.array([[1.0, 0.02], [1.0, 0.1]])

# EM initialization: P(clean) with no positive votes, and its multiplier for each positive vote.
_CLEAN_WITHOUT_VOTES, _CLEAN_PER_VOTE = 0.98, 0.2


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    ``chances[label, voter, parent's vote, vote]`` is the conditional probability table. A root
    voter is its own parent in ``parents``.
    """

    toxic_share: float
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit to patterns of 0/1 ``votes``, their row ``counts`` and ``labels`` (NaN if unknown)."""
        counts = np.where(np.isnan(labels), counts, _LABELLED_WEIGHT * counts)

        def run_em(warmup_iterations: int) -> LabelModel:
            p_toxic = 1 - _CLEAN_WITHOUT_VOTES * _CLEAN_PER_VOTE ** votes.sum(axis=1)
            for iteration in range(_ITERATIONS):
                p_toxic = np.where(np.isnan(labels), p_toxic, labels)
                weights = np.stack([counts * (1 - p_toxic), counts * p_toxic])
                model = cls._most_likely(votes, weights, iteration >= warmup_iterations)
                p_toxic = model.posterior(votes)
            return model

        def penalized_log_likelihood(model: LabelModel) -> float:
            log_clean, log_toxic = model._log_chances(votes)
            log_probs = np.select(
                [labels == 0, labels == 1],
                [log_clean, log_toxic],
                np.logaddexp(log_clean, log_toxic),
            )
            n_dependencies = np.count_nonzero(
                model.parents != np.arange(votes.shape[1])
            )
            return counts @ log_probs - n_dependencies * _bic_penalty(counts.sum())

        return max(
            map(run_em, _FIRST_DEPENDENT_ITERATIONS), key=penalized_log_likelihood
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic label for each row of ``votes``."""
        log_clean, log_toxic = self._log_chances(votes)
        return sigmoid(log_toxic - log_clean)

    def _log_chances(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label with each row of ``votes``."""
        probs = self.chances[
            :, np.arange(len(self.parents)), votes[:, self.parents], votes
        ]
        return np.log(probs).sum(axis=2) + np.log(
            [[1 - self.toxic_share], [self.toxic_share]]
        )

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, weights: np.ndarray, fit_tree: bool
    ) -> LabelModel:
        n_voters = votes.shape[1]
        totals = weights.sum(axis=1)
        voters = np.arange(n_voters)
        one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * n_voters)
        joint = np.stack([(one_hot.T * weight) @ one_hot for weight in weights])
        # Joint counts, indexed by [label, voter i, voter j, vote i, vote j].
        joint = joint.reshape(2, n_voters, 2, n_voters, 2).transpose(0, 1, 3, 2, 4)
        marginal = joint[:, voters, voters].sum(axis=2)

        expected = marginal[:, :, None, :, None] * marginal[:, None, :, None, :]
        expected /= np.maximum(totals, 1e-9)[:, None, None, None, None]
        mutual_info = (joint * np.log((joint + 1e-9) / (expected + 1e-9))).sum(
            axis=(0, 3, 4)
        )
        parents = _spanning_forest(fit_tree * mutual_info - _bic_penalty(totals.sum()))

        vote_rates = marginal + _PRIOR_ROWS[:, None]
        vote_rates /= vote_rates.sum(axis=2, keepdims=True)
        conditional_probs = joint[:, parents, voters] + vote_rates[:, :, None]
        conditional_probs[:, parents == voters] = vote_rates[:, parents == voters, None]
        conditional_probs /= conditional_probs.sum(axis=3, keepdims=True)

        covariance = (joint - expected)[..., 1, 1].sum(axis=0)
        stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
        return cls(
            toxic_share=(totals[1] + 0.1) / (totals.sum() + 1),
            parents=parents,
            chances=conditional_probs,
            accuracies=(vote_rates[0, :, 0] + vote_rates[1, :, 1]) / 2,
            correlations=covariance / np.outer(stddev, stddev),
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _bic_penalty(n_rows: float) -> float:
    """Return the BIC log-likelihood penalty for one dependency, which adds two parameters."""
    return np.log(n_rows + 2)


def _spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest of positive ``gains``.

    Uses Prim's algorithm.
    """
    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gains, -1))
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents

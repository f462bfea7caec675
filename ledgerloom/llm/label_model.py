"""A generative label model that combines noisy votes into probabilistic labels.

Based on Ratner et al., "Data programming" (2016). Each labeling function (LF) fires with its own
probability, conditioned on the latent label and at most one other LF. The dependencies form a
Chow-Liu tree of the strongest correlations, so redundant LFs are not double-counted. Accuracies
and the tree are estimated by expectation-maximization from vote pattern counts.
"""

from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.logistic import sigmoid

_ITERATIONS = 30

# Pseudocounts, as (abstained, fired) per label. They provide estimates for an LF that never
# fires, and break the symmetry between the two latent classes to fix which one is positive.
_PRIOR_COUNTS = np.array([[1.99, 0.01], [1.6, 0.4]])


@dataclass(frozen=True)
class LabelModel:
    """A fitted model. `fire_rates[label, lf, parent_vote]` is the probability that an LF fires.

    An LF that is its own parent has no dependency. `accuracies` holds each LF's precision, and
    `correlations` holds the correlations between LFs conditioned on the label.
    """

    prior: float
    parents: np.ndarray
    fire_rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(label = 1) for each row of `votes`, which has one flag per LF."""
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for lf, parent in enumerate(self.parents):
            rates = self.fire_rates[:, lf, votes[:, parent].astype(int)]
            negative, positive = np.log(np.where(votes[:, lf], rates, 1 - rates))
            log_odds += positive - negative
        return sigmoid(log_odds)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to vote patterns weighted by `counts`. `labels` is NaN where unknown."""
    posteriors = np.clip((votes.sum(axis=1) - 1) * 0.5, 0, 1)
    for _ in range(_ITERATIONS):
        posteriors = np.where(np.isnan(labels), posteriors, labels)
        model = _estimate_parameters(
            votes.astype(float), counts * np.array([1 - posteriors, posteriors])
        )
        posteriors = model.posterior(votes)
    return model


def _estimate_parameters(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Run the M-step, given each vote pattern's expected count per label in `weights[label]`."""
    lf_ids = np.arange(votes.shape[1])
    one_hot = np.stack([1 - votes, votes], axis=-1)
    # joint_counts[label, i, j, vote of i, vote of j]
    joint_counts = np.einsum(
        "ln,nia,njb->lijab", weights, one_hot, one_hot, optimize=True
    )
    joint_counts += np.einsum("la,lb->lab", _PRIOR_COUNTS, _PRIOR_COUNTS / 2)[
        :, None, None
    ]
    totals = weights.sum(axis=1) + _PRIOR_COUNTS.sum(axis=1)
    marginals = joint_counts.sum(axis=4)[:, lf_ids, lf_ids]
    expected = np.einsum("lia,ljb,l->lijab", marginals, marginals, 1 / totals)

    mutual_info = (joint_counts * np.log(joint_counts / expected)).sum(axis=(0, 3, 4))
    parents = _max_spanning_tree(mutual_info, least=np.log(totals.sum()))
    conditional_counts = joint_counts[:, parents, lf_ids]
    conditional_counts[:, parents == lf_ids] = marginals[:, parents == lf_ids, None]

    covariances = (joint_counts - expected)[..., 1, 1].sum(axis=0)
    variances = (marginals.prod(axis=2) / totals[:, None]).sum(axis=0)
    covariances[lf_ids, lf_ids] = variances
    return LabelModel(
        prior=totals[1] / totals.sum(),
        parents=parents,
        fire_rates=conditional_counts[..., 1] / conditional_counts.sum(axis=-1),
        accuracies=marginals[1, :, 1] / marginals[:, :, 1].sum(axis=0),
        correlations=covariances / np.sqrt(np.outer(variances, variances)),
    )


def _max_spanning_tree(edge_weights: np.ndarray, least: float) -> np.ndarray:
    """Return each node's maximum spanning tree parent, or itself if that edge is below `least`."""
    parents = np.arange(len(edge_weights))
    visited = parents == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        visited[child] = True
        if edge_weights[parent, child] >= least:
            parents[child] = parent
    return parents

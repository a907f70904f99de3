"""A generative label model for weak supervision, which models votes given a mostly unobserved true label.

Treating correlated voters as independent would double-count their evidence, so each voter may depend on one parent
in a Chow-Liu tree (Chow and Liu, 1968). Expectation maximisation alternates between estimating the labels, the tree
and the voter accuracies.
"""

from typing import NamedTuple

import numpy as np

_SMOOTHING = 0.1
_ITERATIONS = 50

# Voters that share evidence are correlated under both labels. Without this threshold, a dependency could explain
# away the agreement that identifies the label.
_MIN_CORRELATION = 0.4

# Cap each voter's estimated recall so that a single abstention cannot override the other voters.
_MAX_RECALL = 0.8


def _unpack_votes(vote_masks: np.ndarray, num_voters: int) -> np.ndarray:
    return (vote_masks[:, None] >> np.arange(num_voters) & 1).astype(np.uint8)


def _pair_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return smoothed, weighted contingency tables indexed by (voter i, voter j, vote i, vote j)."""
    indicators = (1 - votes, votes)
    counts = np.array(
        [[(left.T * weights) @ right for right in indicators] for left in indicators]
    )
    return counts.transpose(2, 3, 0, 1) + _SMOOTHING


def _correlations(counts: np.ndarray) -> np.ndarray:
    return np.linalg.det(counts) / np.sqrt(
        counts.sum(axis=3).prod(axis=3) * counts.sum(axis=4).prod(axis=3)
    )


def _build_dependency_tree(counts: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum mutual information spanning tree, or itself if that edge is weak."""
    joint = counts / counts.sum(axis=(3, 4), keepdims=True)
    independent = joint.sum(axis=3, keepdims=True) * joint.sum(axis=4, keepdims=True)
    mutual_info = (counts * np.log(joint / independent)).sum(axis=(0, 3, 4))
    parents = np.zeros(len(mutual_info), np.int64)
    in_tree = np.arange(len(mutual_info)) == 0
    is_correlated = _correlations(counts).min(axis=0) >= _MIN_CORRELATION
    while not in_tree.all():
        candidate_edges = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(
            candidate_edges.argmax(), candidate_edges.shape
        )
        parents[child], in_tree[child] = (
            parent if is_correlated[parent, child] else child
        ), True
    return parents


class LabelModel(NamedTuple):
    """The positive class prior, each voter's parent, and the pairwise vote counts per label."""

    prior: float
    parents: np.ndarray
    counts: np.ndarray

    @classmethod
    def fit(
        cls,
        num_voters: int,
        vote_masks: np.ndarray,
        unlabelled: np.ndarray,
        positive: np.ndarray,
        negative: np.ndarray,
    ) -> "LabelModel":
        """Fit the model from distinct vote bitmasks and their unlabelled, positive and negative document counts."""
        votes = _unpack_votes(vote_masks, num_voters)
        posterior = 1 - 0.5 ** votes.sum(axis=1)
        for _ in range(_ITERATIONS):
            weights = [
                negative + unlabelled * (1 - posterior),
                positive + unlabelled * posterior,
            ]
            counts = np.array(
                [_pair_counts(votes, label_weights) for label_weights in weights]
            )
            model = cls(
                (weights[1].sum() + 1) / (np.sum(weights) + 10),
                _build_dependency_tree(counts),
                counts,
            )
            posterior = model.posterior(vote_masks)
        return model

    def _conditionals(self) -> np.ndarray:
        """Return conditional vote probabilities indexed by (label, voter, vote, parent vote)."""
        voter_ids = np.arange(len(self.parents))
        joint_counts = self.counts[:, voter_ids, self.parents]
        is_root = self.parents == voter_ids
        joint_counts[:, is_root] = joint_counts[:, is_root].sum(axis=3, keepdims=True)
        abstain_counts, vote_counts = joint_counts[1, is_root].transpose(1, 0, 2)
        joint_counts[1, is_root, 0] = np.maximum(
            abstain_counts, vote_counts * (1 / _MAX_RECALL - 1)
        )
        return joint_counts / joint_counts.sum(axis=2, keepdims=True)

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the probability of the positive label for each vote bitmask."""
        votes = _unpack_votes(vote_masks, len(self.parents))
        likelihoods = self._conditionals()[
            :, np.arange(len(self.parents)), votes, votes[:, self.parents]
        ]
        joint_negative, joint_positive = likelihoods.prod(axis=2) * [
            [1 - self.prior],
            [self.prior],
        ]
        return joint_positive / (joint_negative + joint_positive)

    def accuracies(self) -> np.ndarray:
        """Return each voter's precision: the probability that it is correct when it votes."""
        false_positives, true_positives = np.diagonal(
            self.counts[..., 1, 1], axis1=1, axis2=2
        )
        return true_positives / (false_positives + true_positives)

    def correlations(self) -> np.ndarray:
        """Return the pairwise voter correlations conditioned on each label."""
        return _correlations(self.counts)

"""A linear-chain conditional random field with binary tags (Lafferty et al., 2001).

A tag sequence `y`, with 1 for a token inside a span and 0 otherwise, has unnormalized probability

    exp(sum of y[t] * emission[t]  +  coupling * sum of y[t - 1] * y[t])

With two tags, any transition matrix reduces to this single coupling term plus biases that are
absorbed into the emissions. The tokens of multiple texts are concatenated into one array, and
`counts` holds the number of tokens in each text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fleetwarden.llm.words import counts_to_offsets

_BLOCK_SIZE = 64
# Clip log-odds to avoid overflow. Beyond this magnitude, the probability is effectively 0 or 1.
_MAX_LOG_ODDS = 200.0


class Marginals(NamedTuple):
    """The probabilities that each token is `inside` a span and that it `continues` one."""

    inside: np.ndarray
    continues: np.ndarray
    log_partition: float


def _forward_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Solve f[t] = odds[t] * (1 + transitions[t] * f[t - 1]) / (1 + f[t - 1]), with f[-1] = 0.

    Both passes are vectorized across blocks of tokens. The first computes each block's 2 x 2
    transfer matrix, which gives the next block's initial state. The second computes the per-token
    values within each block.
    """

    def to_blocks(values: np.ndarray) -> np.ndarray:
        padded = np.concatenate([values, np.ones(-len(values) % _BLOCK_SIZE)])
        return padded.reshape(-1, _BLOCK_SIZE).T.copy()

    enter_odds = to_blocks(odds)
    stay_odds = to_blocks(odds * transitions)
    outside, inside = np.eye(2)[:, :, None].repeat(enter_odds.shape[1], axis=2)
    for enter, stay in zip(enter_odds, stay_odds):
        outside, inside = outside + inside, enter * outside + stay * inside
        scale = 1 / (outside[0] + inside[0])
        outside *= scale
        inside *= scale

    initial_odds = [0.0]
    for out_out, in_out, out_in, in_in in zip(*outside.tolist(), *inside.tolist()):
        initial_odds.append(
            (out_in + in_in * initial_odds[-1]) / (out_out + in_out * initial_odds[-1])
        )

    prev_forward = np.array(initial_odds[:-1])
    forward = np.empty_like(enter_odds)
    for step, (enter, stay) in enumerate(zip(enter_odds, stay_odds)):
        prev_forward = forward[step] = (enter + stay * prev_forward) / (
            1 + prev_forward
        )
    return forward.T.ravel()[: len(odds)]


def has_previous_token(counts: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that have a predecessor in the same text."""
    mask = np.ones(counts.sum(), bool)
    mask[counts_to_offsets(counts)[:-1][counts > 0]] = False
    return mask


def forward_backward(
    emissions: np.ndarray, coupling: float, counts: np.ndarray
) -> Marginals:
    """Compute exact marginals over all tag sequences, for texts of any length."""
    odds = np.exp(np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS), dtype=float)
    transitions = np.where(has_previous_token(counts), np.exp(coupling), 1.0)
    forward = _forward_odds(odds, transitions)
    backward = _forward_odds(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
    marginal_odds = forward * backward / odds
    prev_forward = np.roll(forward, 1) * has_previous_token(counts)
    continuation_weight = prev_forward * transitions * backward
    return Marginals(
        marginal_odds / (1 + marginal_odds),
        continuation_weight / (1 + prev_forward + backward + continuation_weight),
        float(np.log1p(forward).sum()),
    )


@dataclass
class ChainCrf:
    """CRF parameters: hashed feature weights, the coupling of adjacent tags, and a fixed prior."""

    weights: np.ndarray
    coupling: float = 0.0
    prior: float = 0.0

    def marginals(
        self, features: Sequence[np.ndarray], counts: np.ndarray
    ) -> Marginals:
        """Compute marginals. `features` holds the per-token weight indices of each feature type."""
        emissions = sum(self.weights.take(indices) for indices in features)
        return forward_backward(emissions + self.prior, self.coupling, counts)


class TaggedBatch(NamedTuple):
    """A training batch of features, token counts per text and ground-truth tags."""

    features: Sequence[np.ndarray]
    counts: np.ndarray
    tags: np.ndarray


def loss_and_gradient(
    model: ChainCrf, batch: TaggedBatch
) -> tuple[float, np.ndarray, float]:
    """Return the negative log-likelihood and its gradients for the weights and the coupling."""
    marginals = model.marginals(batch.features, batch.counts)
    n_continuations = (
        batch.tags & np.roll(batch.tags, 1) & has_previous_token(batch.counts)
    ).sum()
    emission_score = sum(
        model.weights[indices[batch.tags]].sum() for indices in batch.features
    )
    errors = np.tile(marginals.inside - batch.tags, len(batch.features))
    gold_score = (
        emission_score
        + model.prior * batch.tags.sum()
        + model.coupling * n_continuations
    )
    return (
        marginals.log_partition - gold_score,
        np.bincount(np.concatenate(batch.features), errors, len(model.weights)),
        marginals.continues.sum() - n_continuations,
    )


def train(
    batches: Sequence[TaggedBatch],
    n_weights: int,
    learning_rate: float,
    tolerance: float,
) -> ChainCrf:
    """Train with AdaGrad until an epoch reduces the loss by less than `tolerance` per span token.

    The squared-gradient accumulators start at 1, which keeps updates small for features with little
    evidence.
    """
    n_inside = 1 + sum(batch.tags.sum() for batch in batches)
    n_outside = 1 + sum((~batch.tags).sum() for batch in batches)
    model = ChainCrf(np.zeros(n_weights), prior=float(np.log(n_inside / n_outside)))
    grad_sq_sums = np.ones(n_weights)
    coupling_grad_sq_sum = 1.0
    prev_loss = np.inf
    rng = np.random.default_rng(0)
    while True:
        epoch_loss = 0.0
        for batch_index in rng.permutation(len(batches)):
            loss, grads, coupling_grad = loss_and_gradient(model, batches[batch_index])
            active = np.flatnonzero(grads)
            grad_sq_sums[active] += grads[active] ** 2
            model.weights[active] -= (
                learning_rate * grads[active] / np.sqrt(grad_sq_sums[active])
            )
            coupling_grad_sq_sum += coupling_grad**2
            model.coupling -= learning_rate * coupling_grad / coupling_grad_sq_sum**0.5
            epoch_loss += loss
        if not prev_loss - epoch_loss >= tolerance * n_inside:
            return ChainCrf(
                model.weights.astype(np.float32), float(model.coupling), model.prior
            )
        prev_loss = epoch_loss

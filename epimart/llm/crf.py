"""A linear-chain conditional random field in NumPy, with training and batched Viterbi decoding.

Sequences are concatenated and delimited by their lengths. Label 0 means "outside", and every
sequence is scored as if padded with that label at both ends.
"""

import numpy as np

from epimart.llm.batches import lengths_to_offsets, concat_ranges

OUTSIDE_LABEL = 0

_SEQUENCES_PER_BATCH = 64
_LEARNING_RATE = 0.5


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    shape: tuple[int, int],
    epochs: int = 6,
    l2: float = 0.05,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the L2-regularised conditional likelihood with AdaGrad. Training is deterministic.

    `features` has one row of feature ids per token, and `shape` is (n_features, n_labels).
    Returns the feature weights, with that shape, and the label-to-label transition scores.
    """
    parameters = np.zeros(shape), np.zeros((shape[1], shape[1]))
    squared_grad_sums = [np.full_like(param, 1e-8) for param in parameters]
    starts = lengths_to_offsets(lengths)[:-1]
    sequence_ids = np.flatnonzero(lengths)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(sequence_ids)
        for batch_start in range(0, len(order), _SEQUENCES_PER_BATCH):
            batch = order[batch_start : batch_start + _SEQUENCES_PER_BATCH]
            token_indices = concat_ranges(starts[batch], lengths[batch])
            grads = compute_gradients(
                *parameters,
                features[token_indices],
                labels[token_indices],
                lengths[batch]
            )
            for param, grad, squared_grad_sum in zip(
                parameters, grads, squared_grad_sums
            ):
                grad += l2 * len(batch) / len(order) * param
                squared_grad_sum += grad**2
                param -= _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
    return parameters


def compute_gradients(
    weights: np.ndarray,
    transitions: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients of the negative log-likelihood: expected minus observed counts."""
    emissions = weights.take(features.T, axis=0).sum(axis=0)
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    steps = _steps(lengths)
    last_indices = np.cumsum(lengths) - 1
    one_hot = np.eye(len(exp_transitions))

    # `prev_forward` is the forward distribution over the label preceding each token.
    prev_forward = np.tile(one_hot[OUTSIDE_LABEL], (len(labels), 1))
    for idx in steps[1:]:
        prev_forward[idx] = _normalize_rows(
            (prev_forward[idx - 1] @ exp_transitions) * potentials[idx - 1]
        )
    backward = np.tile(exp_transitions[:, OUTSIDE_LABEL], (len(labels), 1))
    for idx in reversed(steps[1:]):
        backward[idx - 1] = _normalize_rows(
            (potentials[idx] * backward[idx]) @ exp_transitions.T
        )
    forward_message = prev_forward @ exp_transitions
    weighted_backward = potentials * backward
    weighted_backward /= (forward_message * weighted_backward).sum(
        axis=1, keepdims=True
    )
    emission_grad = forward_message * weighted_backward - one_hot[labels]

    prev_labels = np.roll(labels, 1)
    prev_labels[steps[0]] = OUTSIDE_LABEL
    transition_grad = (
        exp_transitions * (prev_forward.T @ weighted_backward)
        - one_hot[prev_labels].T @ one_hot[labels]
    )
    transition_grad[:, OUTSIDE_LABEL] += emission_grad[last_indices].sum(axis=0)
    feature_ids = features.T.ravel()
    features_per_token = features.shape[1]
    weight_grads = [
        np.bincount(feature_ids, np.tile(column, features_per_token), len(weights))
        for column in emission_grad.T
    ]
    return np.stack(weight_grads, axis=1), transition_grad


def viterbi(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the labels on each sequence's best path. Each time step is vectorised across sequences."""
    scores = emissions.astype(np.float64)
    steps = _steps(lengths)
    for idx in steps[:1]:
        scores[idx] += transitions[OUTSIDE_LABEL]
    for idx in steps[1:]:
        scores[idx] += (scores[idx - 1, :, None] + transitions).max(axis=1)

    labels = np.zeros(len(scores) + 1, np.intp)
    has_next = np.ones(len(scores), bool)
    has_next[np.cumsum(lengths) - 1] = False
    for idx in reversed(steps):
        next_labels = np.where(has_next[idx], labels[idx + 1], OUTSIDE_LABEL)
        labels[idx] = (scores[idx] + transitions.T[next_labels]).argmax(axis=1)
    return labels[:-1]


def in_doubt(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of tokens that could have a label other than outside on the best path.

    For all other tokens, the outside label's emission margin cannot be overcome by any choice of
    neighbouring labels. The best path labels them outside, so the runs between them can be decoded
    independently with the same result. This splits a long text into many short sequences that can
    be batched efficiently.
    """
    two_step_scores = transitions[:, :, None] + transitions[None, :, :]
    max_transition_gain = (
        two_step_scores - two_step_scores[:, OUTSIDE_LABEL, None, :]
    ).max(axis=(0, 2))
    is_candidate = np.zeros(len(emissions), bool)
    for label in range(1, len(transitions)):
        is_candidate |= (
            emissions[:, label] + max_transition_gain[label]
            > emissions[:, OUTSIDE_LABEL]
        )
    return is_candidate


def _steps(lengths: np.ndarray) -> list[np.ndarray]:
    """For each time step t, return the flat index of token t in every sequence longer than t."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)

"""Training and inference for a bidirectional GRU that labels every byte.

The cell follows Cho et al. (2014), with hard sigmoid gates and a softsign candidate activation,
which NumPy computes several times faster than exponentials. Texts are batched as fixed-length
windows. Token arrays are time-major, with one row per time step and one column per window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hotleg.llm.arrays import sizes_to_parent_indices, concat_ranges

# Pads a text's last window. It forces the update gate to zero, leaving the hidden state unchanged.
PADDING = 256
_UPDATE, _RESET, _CANDIDATE = range(3)


class Weights(NamedTuple):
    """Model parameters, indexed first by direction and then, where applicable, by gate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def make_windows(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded, non-overlapping windows; return the tokens and their text indices."""
    sizes = np.diff(offsets)
    window_counts = -(-sizes // length)
    text_indices = sizes_to_parent_indices(window_counts)
    mask = (
        np.arange(length)
        < (sizes[text_indices] - concat_ranges(0, window_counts) * length)[:, None]
    )
    tokens = np.full(mask.shape, PADDING, np.int16)
    tokens[mask] = data
    return tokens.T, text_indices


def initial_weights(
    hidden_size: int, num_labels: int, rng: np.random.Generator
) -> Weights:
    """Initialise small random weights, with the gates biased to 0.5."""
    inputs = rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden_size))
    inputs[:, [_UPDATE, _RESET]] += 0.5
    inputs[:, _UPDATE, PADDING] = -1e4
    recurrent = rng.normal(0, 0.3 / hidden_size**0.5, (2, 3, hidden_size, hidden_size))
    outputs = rng.normal(0, 1 / hidden_size**0.5, (2, num_labels, hidden_size))
    return Weights(
        *(param.astype(np.float32) for param in (inputs, recurrent, outputs))
    )


def predict_proba(weights: Weights, tokens: np.ndarray) -> np.ndarray:
    """Return the label probabilities for each time step and window, with zeros at padding."""
    states = [
        _stack_states(_run(weights, direction, tokens), direction)
        for direction in (0, 1)
    ]
    return _softmax(weights, states, tokens)


def compute_gradients(
    weights: Weights, tokens: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean per-byte cross-entropy by backpropagation through time."""
    steps = [list(_run(weights, direction, tokens)) for direction in (0, 1)]
    states = [_stack_states(steps[direction], direction) for direction in (0, 1)]
    is_byte = tokens != PADDING
    logit_grads = _softmax(weights, states, tokens)
    logit_grads[labels, :, np.arange(len(labels))] -= is_byte.T
    logit_grads /= is_byte.sum()

    grads = Weights(*map(np.zeros_like, weights))
    for direction in (0, 1):
        grads.outputs[direction] = np.tensordot(logit_grads, states[direction], 2)
        state_grads = _order_by_direction(
            np.tensordot(logit_grads, weights.outputs[direction], (0, 0)), direction
        )
        input_grads, grads.recurrent[direction] = _backprop_through_time(
            weights.recurrent[direction], steps[direction], state_grads
        )
        unique_tokens, inverse = np.unique(
            _order_by_direction(tokens, direction), return_inverse=True
        )
        one_hot = np.eye(len(unique_tokens), dtype=logit_grads.dtype)[inverse.ravel()]
        grads.inputs[direction][:, unique_tokens] = one_hot.T @ input_grads.reshape(
            3, tokens.size, -1
        )
    return grads


def train(
    tokens: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    num_steps: int,
    batch_size: int = 96,
    learning_rate: float = 0.03,
) -> Weights:
    """Fit the network to labelled windows with Adam. Training is deterministic."""
    rng = np.random.default_rng(0)
    weights = initial_weights(hidden_size, labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(labels), size=batch_size)
        grads = compute_gradients(
            weights, tokens[:, batch_indices], labels[batch_indices]
        )
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        lr_decay = min(1.0, 2 * (1 - (step - 1) / num_steps))
        step_size = learning_rate * lr_decay * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            grad /= max(grad_norm, 1.0)
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return weights


def _order_by_direction(
    sequence: np.ndarray | list, direction: int
) -> np.ndarray | list:
    """Convert between text order and processing order by reversing for the backward direction."""
    return sequence[::-1] if direction else sequence


def _run(weights: Weights, direction: int, tokens: np.ndarray) -> Iterator[_Step]:
    input_weights = weights.inputs[direction]
    recurrent_weights = weights.recurrent[direction]
    state = np.zeros((tokens.shape[1], input_weights.shape[-1]), input_weights.dtype)
    for step_tokens in _order_by_direction(tokens, direction):
        input_proj = input_weights.take(step_tokens, axis=1)
        hidden_proj = state @ recurrent_weights
        gates = input_proj[:_CANDIDATE]
        candidate = input_proj[_CANDIDATE]
        gates += hidden_proj[:_CANDIDATE]
        gates.clip(0, 1, out=gates)
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        candidate /= np.abs(candidate) + 1
        prev_state = state
        state = state + gates[_UPDATE] * (candidate - state)
        yield _Step(prev_state, gates, hidden_proj[_CANDIDATE], candidate, state)


def _stack_states(steps: Iterator[_Step] | list[_Step], direction: int) -> np.ndarray:
    return np.stack(_order_by_direction([step.after for step in steps], direction))


def _softmax(
    weights: Weights, states: list[np.ndarray], tokens: np.ndarray
) -> np.ndarray:
    logits = sum(
        weights.outputs[direction] @ states[direction].reshape(tokens.size, -1).T
        for direction in (0, 1)
    )
    exp_logits = np.exp(logits - logits.max(axis=0)).reshape(-1, *tokens.shape)
    return exp_logits * ((tokens != PADDING) / exp_logits.sum(axis=0))


def _backprop_through_time(
    recurrent_weights: np.ndarray, steps: list[_Step], state_grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate one direction's hidden state gradients to its inputs and recurrent weights."""
    input_grads = np.empty((3, *state_grads.shape), state_grads.dtype)
    recurrent_grads = np.zeros_like(recurrent_weights)
    transposed_weights = recurrent_weights.swapaxes(1, 2).copy()
    hidden_grad = np.zeros_like(state_grads[0])
    for t in reversed(range(len(steps))):
        prev_state, gates, hidden_proj, candidate, _ = steps[t]
        hidden_grad += state_grads[t]
        gated_grad = hidden_grad * gates[_UPDATE]
        candidate_grad = gated_grad * (1 - np.abs(candidate)) ** 2
        step_grads = np.array(
            [
                hidden_grad * (candidate - prev_state),
                candidate_grad * hidden_proj,
                candidate_grad,
            ]
        )
        step_grads[:_CANDIDATE] *= (gates > 0) & (gates < 1)
        input_grads[:, t] = step_grads
        step_grads[_CANDIDATE] *= gates[_RESET]
        recurrent_grads += prev_state.T @ step_grads
        hidden_grad += (step_grads @ transposed_weights).sum(axis=0) - gated_grad
    return input_grads, recurrent_grads

"""A GRU language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

A symbol's probability is P(class) * P(symbol | class). Classes are contiguous ranges of symbols.
Symbol 0 is the end-of-document token, and is also the first input of the next document.
"""

from __future__ import annotations

from itertools import pairwise, starmap
from math import log

import numpy as np

from shoptrail.llm.kernels.arrays import lengths_to_offsets, expand_ranges

END_TOKEN = 0

Weights = dict[str, np.ndarray]

_SCORED_AT_ONCE = 32_768
_MAX_BATCH_SIZE = 512
_UPDATES_PER_PASS = 160
_LEARNING_RATE = 0.1
# Maximum absolute contribution of the hidden state to a logit. Keeps every exponential within float32 range.
_MAX_LOGIT_RANGE = 40.0


def initial_weights(
    masses: np.ndarray, class_bounds: np.ndarray, hidden_size: int, seed: int
) -> Weights:
    """Initialise weights to predict the unigram distribution given by `masses`, regardless of context."""
    rng = np.random.default_rng(seed)
    class_masses = np.add.reduceat(masses, class_bounds[:-1])

    def init_output_layer(probs: np.ndarray) -> np.ndarray:
        return np.column_stack([np.zeros((len(probs), hidden_size)), np.log(probs)])

    gate_biases = np.zeros((3, 1, hidden_size))
    # Vary the update gate biases so that units capture both long-range and short-range context.
    gate_biases[0] = np.linspace(-3, 1, hidden_size)
    weights = {
        "embedding": rng.normal(0, 0.1, (len(masses), hidden_size)),
        "from_input": rng.normal(0, hidden_size**-0.5, (3, hidden_size, hidden_size)),
        "from_state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (3, hidden_size, hidden_size)
        ),
        "gate_biases": gate_biases,
        "classes": init_output_layer(class_masses / masses.sum()),
        "symbols": init_output_layer(
            masses / np.repeat(class_masses, np.diff(class_bounds))
        ),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _step(
    weights: Weights, input_proj: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, tuple]:
    """Run one batched GRU step from the three input projections; return the next state and the backprop cache."""
    state_proj = state @ weights["from_state"]
    gates = state_proj[:2]
    gates += input_proj[:2]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    candidate = gates[1] * state_proj[2]
    candidate += input_proj[2]
    np.tanh(candidate, out=candidate)
    delta = candidate - state
    delta *= gates[0]
    return state + delta, (state, *state_proj, candidate, delta)


def _grouped_log_softmax(
    layer: np.ndarray,
    unit_bounds: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    d_layer=None,
):
    """Return each target's log-probability within its group of output units. `targets` must be sorted.

    If `d_layer` is given, the layer's gradient is written to it and the state gradients are also returned.
    The logits of all groups share one flat buffer, so only the matrix products are computed per group.
    """
    row_bounds = np.searchsorted(targets, unit_bounds)
    group_sizes = np.diff(unit_bounds)
    row_counts = np.diff(row_bounds)
    logit_bounds = lengths_to_offsets(np.repeat(group_sizes, row_counts))
    exp_logits = np.empty(logit_bounds[-1], states.dtype)
    exp_sums = np.empty(len(states), states.dtype)
    slices = (
        starmap(slice, pairwise(b.tolist()))
        for b in (row_bounds, unit_bounds, logit_bounds[row_bounds])
    )
    blocks = [
        (rows, units, exp_logits[span].reshape(-1, units.stop - units.start))
        for rows, units, span in zip(*slices)
    ]

    # Work in base 2, as exp2 is twice as fast as exp.
    base2_weights = np.ascontiguousarray(layer.T) / log(2)
    ones = np.ones(len(layer), states.dtype)
    for rows, units, block in blocks:
        np.matmul(states[rows], base2_weights[:, units], out=block)
        np.matmul(np.exp2(block, out=block), ones[units], out=exp_sums[rows])
    target_indices = (
        logit_bounds[:-1] + targets - np.repeat(unit_bounds[:-1], row_counts)
    )
    target_exp_logits = exp_logits.take(target_indices)
    log_probs = np.log(target_exp_logits) - np.log(exp_sums)
    if d_layer is None:
        return log_probs, None

    exp_logits[target_indices] = target_exp_logits - exp_sums
    inv_sums = np.repeat(1 / exp_sums, states.shape[1]).reshape(states.shape)
    scaled_states = states * inv_sums
    d_states = np.empty_like(states[:, :-1])
    for rows, units, block in blocks:
        np.matmul(block.T, scaled_states[rows], out=d_layer[units])
        np.matmul(block, layer[units, :-1], out=d_states[rows])
    return log_probs, d_states * inv_sums[:, :-1]


def _predict(
    weights: Weights,
    class_bounds: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    grads=None,
):
    """Return the targets' log-probabilities.

    If `grads` is given, the output layers' gradients are written to it and the state gradients are also returned.
    """
    order = np.argsort(targets, kind="stable")
    targets = targets[order].astype(np.intp)
    inputs = np.empty((len(states), states.shape[1] + 1), states.dtype)
    inputs[:, :-1], inputs[:, -1] = states.take(order, axis=0), 1
    all_classes = np.array([0, len(class_bounds) - 1])
    classes = np.repeat(
        np.arange(*all_classes), np.diff(np.searchsorted(targets, class_bounds))
    )

    class_logp, d_class = _grouped_log_softmax(
        weights["classes"], all_classes, inputs, classes, grads and grads["classes"]
    )
    symbol_logp, d_symbol = _grouped_log_softmax(
        weights["symbols"], class_bounds, inputs, targets, grads and grads["symbols"]
    )
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return (class_logp + symbol_logp)[inverse_order], grads and (
        d_class + d_symbol
    ).take(inverse_order, axis=0)


def gradients(
    weights: Weights,
    class_bounds: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    state: np.ndarray,
) -> tuple[float, Weights, np.ndarray]:
    """Return a window's negative log-likelihood, its gradients (truncated at the window start) and the final state.

    `inputs` and `targets` have shape (steps, batch size).
    """
    hidden_size = state.shape[1]
    embedded = weights["embedding"].take(inputs, axis=0)
    biases = np.repeat(weights["gate_biases"], len(state), axis=1)
    states = np.empty_like(embedded)
    tape = []
    doc_starts = [np.flatnonzero(step == END_TOKEN) for step in inputs]
    state = state.copy()
    for step in range(len(inputs)):
        state[doc_starts[step]] = 0
        input_proj = embedded[step] @ weights["from_input"]
        input_proj += biases
        state, cache = _step(weights, input_proj, state)
        states[step] = state
        tape.append(cache)

    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    log_probs, d_states = _predict(
        weights, class_bounds, states.reshape(-1, hidden_size), targets.ravel(), grads
    )
    d_states = d_states.reshape(states.shape)
    d_state = np.zeros_like(state)
    w_state_t, w_input_t = (
        np.ascontiguousarray(weights[name].swapaxes(1, 2))
        for name in ("from_state", "from_input")
    )
    d_gates = np.empty_like(biases)
    d_embedded = np.empty_like(embedded)
    batch_ones = np.ones_like(state[:, :1].T)
    for step in reversed(range(len(inputs))):
        prev_state, update_gate, reset_gate, state_proj, candidate, delta = tape[step]
        d_state += d_states[step]
        d_candidate = d_state * update_gate
        d_state -= d_candidate
        np.multiply(d_state, delta, out=d_gates[0])
        np.multiply(d_candidate, 1 - candidate * candidate, out=d_gates[2])
        d_state_proj = d_gates[2] * reset_gate
        np.multiply(d_state_proj * state_proj, 1 - reset_gate, out=d_gates[1])
        grads["from_input"] += embedded[step].T @ d_gates
        grads["gate_biases"] += batch_ones @ d_gates
        (d_gates @ w_input_t).sum(axis=0, out=d_embedded[step])
        d_gates[2] = d_state_proj
        grads["from_state"] += prev_state.T @ d_gates
        d_state += (d_gates @ w_state_t).sum(axis=0)
        d_state[doc_starts[step]] = 0

    flat_indices = inputs.astype(np.intp)[:, :, None] * hidden_size + np.arange(
        hidden_size
    )
    np.add.at(grads["embedding"].ravel(), flat_indices.ravel(), d_embedded.ravel())
    return -float(log_probs.sum()), grads, state


def fit(
    weights: Weights,
    grad_sq_sums: Weights,
    class_bounds: np.ndarray,
    symbols: np.ndarray,
    window: int,
) -> None:
    """Run one epoch of AdaGrad in place, with backpropagation truncated to `window` steps.

    The concatenated documents are reshaped into a batch of parallel sequences. Each sequence's hidden
    state carries over between windows. `grad_sq_sums` accumulates the squared gradients.
    """
    batch_size = int(
        np.clip(len(symbols) // (window * _UPDATES_PER_PASS), 1, _MAX_BATCH_SIZE)
    )
    padded = np.resize(symbols, -(-len(symbols) // batch_size) * batch_size)
    inputs, targets = (
        seq.reshape(batch_size, -1).T.copy()
        for seq in (np.insert(padded[:-1], 0, END_TOKEN), padded)
    )
    state = np.zeros((batch_size, weights["embedding"].shape[1]), np.float32)
    limits = np.float32(
        [_MAX_LOGIT_RANGE / state.shape[1]] * state.shape[1] + [_MAX_LOGIT_RANGE]
    )
    for start in range(0, len(inputs), window):
        steps = slice(start, start + window)
        _, grads, state = gradients(
            weights, class_bounds, inputs[steps], targets[steps], state
        )
        for name, grad in grads.items():
            grad_sq_sums[name] += grad * grad
            weights[name] -= _LEARNING_RATE * grad / np.sqrt(grad_sq_sums[name] + 1)
        for layer in (weights["classes"], weights["symbols"]):
            np.clip(layer, -limits, limits, out=layer)


def log_likelihoods(
    weights: Weights, class_bounds: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each document's log-likelihood in nats.

    `symbols` holds the concatenated documents, each terminated by `END_TOKEN`. They run as one batch,
    sorted by descending length, and drop out of the batch as they end. Log-probabilities are computed
    one window of steps at a time, and hidden states carry over between windows.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    step_offsets = lengths_to_offsets(active_counts)
    input_proj = weights["embedding"] @ weights["from_input"] + weights["gate_biases"]
    state = np.zeros((len(lengths), input_proj.shape[2]), input_proj.dtype)
    totals = np.zeros(len(lengths))
    step = 0
    while step < len(active_counts):
        stop = max(
            step + 1,
            np.searchsorted(step_offsets, step_offsets[step] + _SCORED_AT_ONCE, "right")
            - 1,
        )
        batch_sizes = active_counts[step:stop]
        doc_indices = expand_ranges(np.zeros_like(batch_sizes), batch_sizes)
        positions = starts[doc_indices] + np.repeat(np.arange(step, stop), batch_sizes)
        # A document's first input is the previous document's END_TOKEN; index -1 wraps to the last document's.
        inputs = symbols[positions - 1].astype(np.intp)
        states = np.empty((len(positions), state.shape[1]), state.dtype)
        for rows in starmap(slice, pairwise(lengths_to_offsets(batch_sizes).tolist())):
            state = state[: rows.stop - rows.start]
            state = states[rows] = _step(
                weights, input_proj.take(inputs[rows], axis=1), state
            )[0]
        totals += np.bincount(
            doc_indices,
            _predict(weights, class_bounds, states, symbols[positions])[0],
            len(totals),
        )
        step = stop
    return totals[np.argsort(longest_first)]

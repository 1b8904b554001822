"""A bidirectional LSTM with a linear-chain CRF output layer (Huang, Xu and Yu, 2015), and its gradients.

Symbols and tags have one row per position and one column per sequence. Tag 0 is "outside". The two
directions are stacked on a leading axis and run in one loop; the second reads the sequence in reverse.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def initial_weights(
    embedding: np.ndarray, hidden_size: int, num_tags: int, rng: np.random.Generator
) -> Weights:
    """Initialise the model weights, using the given embedding matrix with one column per symbol."""
    input_size = hidden_size + len(embedding) + 1
    gates = rng.normal(0, 0.5 * input_size**-0.5, (2, 4 * hidden_size, input_size))
    gates[:, hidden_size : 2 * hidden_size, -1] = np.linspace(0, 1.5, hidden_size)
    weights = {
        "embedding": embedding,
        "gates": gates,
        "output": rng.normal(0, hidden_size**-0.5, (2, num_tags, hidden_size)),
        "bias": np.zeros((num_tags, 1)),
        "transitions": 2 * np.eye(num_tags) - 2,
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def emissions(
    weights: Weights, symbols: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return emission scores indexed by (position, tag, sequence).

    If `tape` is given, each step's activations are appended to it for backpropagation.
    """
    (seq_len, batch_size), (_, num_tags, hidden_size) = (
        symbols.shape,
        weights["output"].shape,
    )
    embedded = weights["embedding"].take(symbols, axis=1)
    inputs = np.zeros((2, weights["gates"].shape[2], batch_size), embedded.dtype)
    inputs[:, -1] = 1
    state = inputs[:, :hidden_size]
    cell = np.zeros((2, hidden_size, batch_size), embedded.dtype)
    scores = np.broadcast_to(weights["bias"], (seq_len, num_tags, batch_size)).copy()
    for step in range(seq_len):
        inputs[0, hidden_size:-1], inputs[1, hidden_size:-1] = (
            embedded[:, step],
            embedded[:, ~step],
        )
        gates = weights["gates"] @ inputs
        # One tanh call covers all four gates, as the sigmoid is a scaled and shifted tanh.
        np.tanh(gates, out=gates)
        gates[:, : 3 * hidden_size] *= 0.5
        gates[:, : 3 * hidden_size] += 0.5
        in_gate, forget_gate, out_gate, candidate = gates.reshape(
            2, 4, hidden_size, batch_size
        ).swapaxes(0, 1)
        prev_cell, cell = cell, forget_gate * cell
        cell += in_gate * candidate
        tanh_cell = np.tanh(cell)
        if tape is not None:
            tape.append(
                (
                    inputs.copy(),
                    in_gate,
                    forget_gate,
                    out_gate,
                    candidate,
                    prev_cell,
                    tanh_cell,
                )
            )
        np.multiply(out_gate, tanh_cell, out=state)
        forward, backward = weights["output"] @ state
        scores[step] += forward
        scores[~step] += backward
    return scores


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the tags' negative log-likelihood and its gradients with the scaled forward-backward algorithm."""
    scores = scores.astype(float) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(float))
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for step in range(len(exp_scores)):
        unscaled = exp_scores[step] * (
            exp_transitions.T @ forward[step - 1] if step else 1
        )
        scales[step] = unscaled.sum(axis=0)
        forward[step] = unscaled / scales[step]
    exp_scores /= scales
    for step in range(len(exp_scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(float)
    sum_axes = [(0, 2), (0, 2)]
    observed_counts = np.tensordot(one_hot[:-1], one_hot[1:], sum_axes)
    expected_counts = exp_transitions * np.tensordot(
        forward[:-1], (exp_scores * backward)[1:], sum_axes
    )
    loss = (
        np.log(scales).sum()
        - (scores * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    return (
        loss,
        (forward * backward - one_hot).astype(transitions.dtype),
        expected_counts - observed_counts,
    )


def gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the negative log-likelihood of the tags and its gradient with respect to every weight."""
    tape, hidden_size = [], weights["output"].shape[2]
    loss, d_scores, d_transitions = _crf_gradients(
        emissions(weights, symbols, tape), weights["transitions"], tags
    )
    d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
    inputs, in_gate, forget_gate, out_gate, candidate, prev_cell, tanh_cell = map(
        np.stack, zip(*tape)
    )
    d_states = weights["output"].swapaxes(1, 2) @ d_outputs
    dstate_dcell = out_gate * (1 - tanh_cell**2)
    gate_value_pairs = (
        (in_gate, candidate),
        (forget_gate, prev_cell),
        (out_gate, tanh_cell),
    )
    local_grads = [2 * gate * (1 - gate) * value for gate, value in gate_value_pairs]
    d_gates = np.concatenate([*local_grads, in_gate * (1 - candidate**2)], axis=2)

    d_inputs = np.empty_like(inputs)
    d_state = 0
    d_cell = 0
    for step in reversed(range(len(tape))):
        d_state = d_state + d_states[step]
        d_cell = d_cell + d_state * dstate_dcell[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
        d_inputs[step] = weights["gates"].swapaxes(1, 2) @ d_gates[step]
        d_state = d_inputs[step, :, :hidden_size]
        d_cell = d_cell * forget_gate[step]

    d_embedded = (
        d_inputs[:, 0, hidden_size:-1] + d_inputs[::-1, 1, hidden_size:-1]
    ).swapaxes(0, 1)
    vocab_size = weights["embedding"].shape[1]
    return loss, {
        "embedding": np.stack(
            [
                np.bincount(symbols.ravel(), row.ravel(), vocab_size)
                for row in d_embedded
            ]
        ),
        "gates": (d_gates @ inputs.swapaxes(2, 3)).sum(axis=0),
        "output": (d_outputs @ (out_gate * tanh_cell).swapaxes(2, 3)).sum(axis=0),
        "bias": d_scores.sum(axis=(0, 2))[:, None],
        "transitions": d_transitions,
    }


def fit(
    weights: Weights,
    symbols: np.ndarray,
    tags: np.ndarray,
    batch_size: int,
    learning_rate: float,
) -> Weights:
    """Run one epoch of mini-batch Adam, with the learning rate decaying linearly to zero."""
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step, start in enumerate(range(0, symbols.shape[1], batch_size), 1):
        _, grads = gradients(
            weights,
            symbols[:, start : start + batch_size],
            tags[:, start : start + batch_size],
        )
        clip_factor = max(
            1.0, np.sqrt(sum((grad**2).sum() for grad in grads.values())) / batch_size
        )
        step_size = (
            learning_rate
            * (1 - start / symbols.shape[1])
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad / clip_factor
            second_moments[name] = (
                0.99 * second_moments[name] + 0.01 * (grad / clip_factor) ** 2
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-2)
            )
    return weights


def viterbi_margins(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each sequence's Viterbi path score minus its all-outside path score, given scores from `emissions`."""
    relative_transitions = (transitions - transitions[0, 0])[:, :, None]
    best_scores = scores[0] - scores[0, 0]
    for step_scores in scores[1:]:
        best_scores = (best_scores[:, None] + relative_transitions).max(axis=0) + (
            step_scores - step_scores[0]
        )
    return best_scores.max(axis=0)


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode concatenated variable-length sequences, given one row of `scores` per position."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = offsets[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    best_scores = scores.astype(float)
    backpointers = np.zeros(scores.shape, np.int8)
    for step in range(1, len(active_counts)):
        positions = starts[: active_counts[step]] + step
        path_scores = best_scores[positions - 1, :, None] + transitions
        backpointers[positions] = path_scores.argmax(axis=1)
        best_scores[positions] += path_scores.max(axis=1)
    tags = best_scores.argmax(axis=1)
    for step in range(len(active_counts) - 1, 0, -1):
        positions = starts[: active_counts[step]] + step
        tags[positions - 1] = backpointers[positions, tags[positions]]
    return tags

"""Fit per-document mixtures of fixed components, vectorised over many documents.

Likelihoods have one row per component and one column per word, with documents concatenated. Every
document must have at least one word, and is fitted independently of the others.
"""

from __future__ import annotations

import numpy as np

from shoptrail.llm.kernels.arrays import lengths_to_offsets

_TOLERANCE = 2e-3
_MAX_STEPS = 100


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths_to_offsets(lengths)[:-1], axis=-1)


def _mixture_likelihoods(
    likelihoods: np.ndarray, lengths: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return sum(
        np.repeat(weight, lengths) * likelihood
        for weight, likelihood in zip(weights, likelihoods)
    )


def _select_documents(
    likelihoods: np.ndarray, lengths: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return likelihoods.compress(np.repeat(mask, lengths), axis=1), lengths[mask]


def fit_mixture_weights(
    likelihoods: np.ndarray, lengths: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation. A component whose initial weight is 0 stays at 0."""
    weights = initial_weights / initial_weights.sum(axis=0)
    doc_indices = np.arange(len(lengths))
    active = np.ones(len(lengths), bool)
    for _ in range(_MAX_STEPS):
        prev = weights[:, doc_indices]
        expected_counts = prev * _segment_sums(
            likelihoods / _mixture_likelihoods(likelihoods, lengths, prev), lengths
        )
        updated = expected_counts / expected_counts.sum(axis=0)
        weights[:, doc_indices[active]] = updated[:, active]
        active &= np.abs(updated - prev).max(axis=0) > _TOLERANCE
        if not active.any():
            break
        if 2 * lengths[active].sum() < lengths.sum():
            likelihoods, lengths = _select_documents(likelihoods, lengths, active)
            doc_indices = doc_indices[active]
            active = active[active]
    return weights


def select_mixtures(
    likelihoods: np.ndarray, lengths: np.ndarray, penalty: float, num_initial: int
) -> np.ndarray:
    """Choose components by greedy forward selection and return their weights, with one column per document.

    Selection starts from the most likely single component among the first `num_initial`. Candidates are
    tried in descending order of their weight in the full mixture, and kept if they add more than
    `penalty * log(words + 1)` to the log-likelihood of the refitted mixture.
    """
    doc_indices = np.arange(len(lengths))
    full_weights = fit_mixture_weights(
        likelihoods, lengths, np.ones((len(likelihoods), len(lengths)), np.float32)
    )
    component_ll = _segment_sums(np.log(likelihoods[:num_initial]), lengths)
    weights = np.zeros_like(full_weights)
    best_ll = component_ll.max(axis=0)
    weights[component_ll.argmax(axis=0), doc_indices] = 1
    for candidates in np.argsort(-full_weights, axis=0, kind="stable"):
        eligible = (weights[candidates, doc_indices] == 0) & (
            full_weights[candidates, doc_indices] * lengths >= 1
        )
        if not eligible.any():
            continue
        selected = weights > 0
        selected[candidates, doc_indices] = True
        subset, subset_lengths = _select_documents(likelihoods, lengths, eligible)
        trial = fit_mixture_weights(
            subset,
            subset_lengths,
            (selected * np.maximum(full_weights, 1e-3))[:, eligible],
        )
        trial_ll = _segment_sums(
            np.log(_mixture_likelihoods(subset, subset_lengths, trial)), subset_lengths
        )
        accept = trial_ll - best_ll[eligible] > penalty * np.log1p(subset_lengths)
        (
            weights[:, doc_indices[eligible][accept]],
            best_ll[doc_indices[eligible][accept]],
        ) = (trial[:, accept], trial_ll[accept])
    return weights


def component_posterior(
    likelihoods: np.ndarray,
    lengths: np.ndarray,
    weights: np.ndarray,
    component: np.ndarray,
) -> np.ndarray:
    """Return the posterior probability that the words attributed to each document's `component` come from it alone."""
    mask = np.arange(len(weights))[:, None] == component
    responsibility = _mixture_likelihoods(
        likelihoods, lengths, weights * mask
    ) / _mixture_likelihoods(likelihoods, lengths, weights)
    log_evidence = _segment_sums(np.log(likelihoods) * responsibility, lengths).astype(
        float
    )
    relative_likelihoods = np.exp(log_evidence - log_evidence.max(axis=0))
    return (relative_likelihoods * mask).sum(axis=0) / relative_likelihoods.sum(axis=0)

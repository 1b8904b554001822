"""Character-level LSTM-CRF span tagging for texts of any length, using overlapping windows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shoptrail.llm.kernels import lstm_crf
from shoptrail.llm.kernels.arrays import lengths_to_offsets, expand_ranges, is_run_start
from shoptrail.llm.kernels.words import to_bytes_and_offsets

WINDOW, OVERLAP = 288, 32

_STRIDE = WINDOW - OVERLAP
_INFERENCE_BATCH_SIZE = 768
_TRAINING_WINDOW = 80
_TRAINING_BATCH_SIZE = 48
_LEARNING_RATE = 0.03
_EMBEDDING_SIZE, _HIDDEN_SIZE = 7, 12

# Each ASCII character has its own symbol, and all other characters share one. Texts are padded with spaces.
_NON_ASCII, _BLANK = 128, ord(" ")
_BYTE_TO_SYMBOL = bytes(min(byte, _NON_ASCII) for byte in range(256))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _encode_symbols(utf8: bytes) -> np.ndarray:
    """Encode UTF-8 bytes as one symbol per code point."""
    return np.frombuffer(utf8.translate(_BYTE_TO_SYMBOL, _CONTINUATION_BYTES), np.uint8)


def _initial_embedding(rng: np.random.Generator) -> np.ndarray:
    """Initialise embeddings with one vector each for letters, digits and whitespace, so learning generalises within a class."""
    characters = [*map(chr, range(_NON_ASCII)), "é"]
    class_symbols = [
        ord("a" if c.isalpha() else "0" if c.isdigit() else " " if c.isspace() else c)
        for c in characters
    ]
    return rng.normal(0, 1, (_EMBEDDING_SIZE, len(characters)))[:, class_symbols]


def train(
    examples: Sequence[tuple[str, Sequence[tuple[int, int, int]]]],
    steps: int,
    seed: int,
) -> lstm_crf.Weights:
    """Train the tagger on windows sampled at random around the labelled spans.

    Each example is a text and its (start, end, tag) spans, with tags numbered from 1.
    """
    rng = np.random.default_rng(seed)
    window_size = _TRAINING_WINDOW
    sample_count = steps * _TRAINING_BATCH_SIZE
    symbols = np.empty((window_size, sample_count), np.uint8)
    tags = np.zeros((window_size, sample_count), np.int8)
    for column, example_index in enumerate(
        rng.permutation(sample_count) % len(examples)
    ):
        text, spans = examples[example_index]
        if spans:
            midpoint = sum(spans[rng.integers(len(spans))][:2]) // 2
        else:
            midpoint = rng.triangular(-1, len(text) / 2, len(text))
        offset = (
            int(midpoint)
            - window_size // 2
            + rng.integers(-window_size // 4, window_size // 4)
        )
        symbols[:, column] = _encode_symbols(
            (" " * -offset + text[max(0, offset) : offset + window_size])
            .ljust(window_size)
            .encode()
        )
        for start, end, tag in spans:
            tags[max(0, start - offset) : max(0, end - offset), column] = tag
    tag_count = 1 + max((tag for _, spans in examples for *_, tag in spans), default=1)
    weights = lstm_crf.initial_weights(
        _initial_embedding(rng), _HIDDEN_SIZE, tag_count, rng
    )
    return lstm_crf.fit(weights, symbols, tags, _TRAINING_BATCH_SIZE, _LEARNING_RATE)


def _tagged_windows(
    weights: lstm_crf.Weights, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of windows whose Viterbi path contains a span, and their scores by (window, position, tag)."""
    scores = lstm_crf.emissions(weights, np.ascontiguousarray(symbols.T))
    tagged = np.flatnonzero(
        lstm_crf.viterbi_margins(scores, weights["transitions"]) > 0
    )
    return tagged, scores[:, :, tagged].transpose(2, 0, 1)


def tag_spans(weights: lstm_crf.Weights, texts: pa.Array) -> np.ndarray:
    """Return the tagged spans as sorted rows of (text index, start, end, tag), with offsets in code points.

    Every window is decoded, and those that contain a span are merged. Overlapping scores are averaged,
    with less weight towards each window's edges, and one Viterbi path is decoded over each contiguous
    segment the windows cover. A span can therefore be longer than a window and is never duplicated.
    """
    symbols = _encode_symbols(to_bytes_and_offsets(texts)[0])
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    text_offsets = lengths_to_offsets(lengths)
    window_counts = np.maximum(1, -((OVERLAP - lengths) // _STRIDE))
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = (
        text_offsets[text_indices]
        + expand_ranges(np.zeros_like(lengths), window_counts) * _STRIDE
    )
    in_text = np.arange(WINDOW) < (text_offsets[text_indices + 1] - starts)[:, None]
    windows = np.where(
        in_text,
        sliding_window_view(np.pad(symbols, (0, WINDOW)), WINDOW)[starts],
        _BLANK,
    )

    batches = np.array_split(
        np.arange(len(windows)), 1 + len(windows) // _INFERENCE_BATCH_SIZE
    )
    decoded = [_tagged_windows(weights, windows[batch]) for batch in batches]
    tagged = np.concatenate(
        [batch[indices] for batch, (indices, _) in zip(batches, decoded)]
    )
    scores = np.concatenate([scores for _, scores in decoded])[in_text[tagged]]

    window_indices, local_positions = np.nonzero(in_text[tagged])
    positions, inverse = np.unique(
        starts[tagged][window_indices] + local_positions, return_inverse=True
    )
    blend_weights = (
        np.minimum(local_positions + 1, WINDOW - local_positions).astype(float) ** 2
    )
    blend_weights /= np.bincount(inverse, blend_weights)[inverse]
    blended = np.column_stack(
        [np.bincount(inverse, blend_weights * tag_scores) for tag_scores in scores.T]
    )
    text_indices = np.searchsorted(text_offsets, positions, "right") - 1
    is_segment_start = is_run_start(text_indices, positions - np.arange(len(positions)))
    tags = lstm_crf.viterbi_decode(
        blended,
        np.append(np.flatnonzero(is_segment_start), len(positions)),
        weights["transitions"],
    )

    is_span_start = is_segment_start | is_run_start(tags)
    positions = positions - text_offsets[text_indices]
    spans = np.column_stack(
        [
            text_indices[is_span_start],
            positions[is_span_start],
            positions[np.roll(is_span_start, -1)] + 1,
            tags[is_span_start],
        ]
    )
    return spans[tags[is_span_start] > 0]

"""Minimal perfect hash function that maps n known keys to slots 0 to n - 1, using about 4 bits per key.

Each key is a hyperedge over three vertices. Peeling the hypergraph assigns each edge a unique vertex,
and two bits per vertex are chosen so that the edge's three values sum, modulo 3, to that vertex's
position in the edge. The slot is the vertex's rank: the number of assigned vertices before it
(Botelho, Pagh and Ziviani, 2007).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shoptrail.llm.kernels.arrays import lengths_to_offsets, splitmix64_mix
from shoptrail.llm.kernels.words import hash_values

# 32 vertices of two bits each, and the number of assigned vertices in all preceding blocks.
BLOCK = np.dtype([("choices", "<u8"), ("rank", "<u4")])

_BLOCK_VERTICES = 32
_VERTICES_PER_KEY = 1.3
_UNASSIGNED = 3
_LOW_BITS = np.uint64(0x5555555555555555)
_MAX_SEEDS = 100


def _edges(keys: pa.Array, seed: int, block_count: int) -> np.ndarray:
    """Hash each key to three vertices, one in each third of the table."""
    segment_size = block_count * _BLOCK_VERTICES // 3
    hashes = hash_values(keys, seed)
    return np.stack(
        [
            (splitmix64_mix(hashes + np.uint64(i)) % segment_size).astype(np.int64)
            + i * segment_size
            for i in range(3)
        ]
    )


def _peel(
    edges: np.ndarray, vertex_count: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Peel the hypergraph into layers, or return None if it cannot be fully peeled.

    Each layer holds its edges and, for each edge, the position of a vertex that no later edge uses.
    """
    layers = []
    while edges.size:
        is_degree_one = np.bincount(edges.ravel(), minlength=vertex_count)[edges] == 1
        is_peelable = is_degree_one.any(axis=0)
        if not is_peelable.any():
            return None
        layers.append(
            (edges[:, is_peelable], is_degree_one[:, is_peelable].argmax(axis=0))
        )
        edges = edges[:, ~is_peelable]
    return layers


def _count_unassigned(choices: np.ndarray) -> np.ndarray:
    return np.bitwise_count(choices & (choices >> 1) & _LOW_BITS).astype(np.int64)


def build_perfect_hash(keys: pa.Array) -> tuple[int, np.ndarray]:
    """Build a minimal perfect hash function for distinct binary keys and return its seed and blocks."""
    block_count = int(len(keys) * _VERTICES_PER_KEY) // _BLOCK_VERTICES + 2
    for seed in range(_MAX_SEEDS):
        layers = _peel(_edges(keys, seed, block_count), block_count * _BLOCK_VERTICES)
        if layers is not None:
            break
    else:
        raise ValueError("the keys aren't distinct")
    choices = np.full(block_count * _BLOCK_VERTICES, _UNASSIGNED)
    for edges, positions in reversed(layers):
        choices[edges[positions, np.arange(len(positions))]] = (
            positions - choices[edges].sum(axis=0)
        ) % 3

    blocks = np.empty(block_count, BLOCK)
    shifts = np.arange(0, 2 * _BLOCK_VERTICES, 2, dtype=np.uint64)
    blocks["choices"] = (
        choices.reshape(block_count, -1).astype(np.uint64) << shifts
    ).sum(axis=1)
    blocks["rank"] = lengths_to_offsets(
        _BLOCK_VERTICES - _count_unassigned(blocks["choices"])
    )[:-1]
    return seed, blocks


def lookup_slots(keys: pa.Array, seed: int, blocks) -> np.ndarray:
    """Return each key's slot, reading three `blocks` per key. Unknown keys get an arbitrary value from 0 to n."""
    block_indices, vertex_offsets = np.divmod(
        _edges(keys, seed, len(blocks)), _BLOCK_VERTICES
    )
    probed = blocks[block_indices.ravel()].reshape(block_indices.shape)
    shifts = (2 * vertex_offsets).astype(np.uint64)
    selected = (probed["choices"] >> shifts & 3).sum(axis=0) % 3, np.arange(len(keys))
    preceding_choices = probed["choices"][selected] & (
        (np.uint64(1) << shifts[selected]) - np.uint64(1)
    )
    return (
        probed["rank"][selected]
        + vertex_offsets[selected]
        - _count_unassigned(preceding_choices)
    )

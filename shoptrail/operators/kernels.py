"""NumPy and Arrow kernels that run inside Spark tasks on bounded batches of data."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGE_BATCH_SIZE = 2_000_000
_ROW_BATCH_SIZE = 100_000


def count_item_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count item pairs in each batch of sorted item sets (the upper triangle of X^T X), one item at a time.

    Memory use is proportional to the batch size. Each pair is emitted once per batch, however many sets contain it.
    """
    for batch in batches:
        item_sets = batch.column("items")
        flat_items = item_sets.flatten().to_numpy()
        sizes = item_sets.value_lengths().to_numpy()
        remaining_in_set = (
            np.repeat(np.cumsum(sizes), sizes) - np.arange(len(flat_items)) - 1
        )
        indices = np.flatnonzero(remaining_in_set)
        indices = indices[np.argsort(flat_items[indices], kind="stable")]
        items, starts = np.unique(flat_items[indices], return_index=True)
        for item, item_idx in zip(items, np.split(indices, starts[1:])):
            lengths = remaining_in_set[item_idx]
            paired_idx = np.repeat(
                item_idx + 1 - (np.cumsum(lengths) - lengths), lengths
            ) + np.arange(lengths.sum())
            paired_items, counts = np.unique(flat_items[paired_idx], return_counts=True)
            yield pa.record_batch(
                {
                    "item_a": np.full(len(paired_items), item),
                    "item_b": paired_items,
                    "sets": counts,
                }
            )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def merge_nearby_rows(
    batches: Iterator[pa.RecordBatch], merges: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each coalesced batch. `merges` maps columns to Arrow aggregates; the rest are grouping keys."""
    for table in _coalesce_batches(batches, _ROW_BATCH_SIZE):
        keys = [name for name in table.column_names if name not in merges]
        aggregated = table.group_by(keys, use_threads=False).aggregate(
            list(merges.items())
        )
        aggregated = aggregated.rename_columns(
            {f"{name}_{agg_func}": name for name, agg_func in merges.items()}
        )
        yield from aggregated.select(table.column_names).to_batches()


def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-priority node in its connected component, within each coalesced batch of edges."""
    for edges in _coalesce_batches(batches, _EDGE_BATCH_SIZE):
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        priorities = np.concatenate(
            [edges["priority_a"].to_numpy(), edges["priority_b"].to_numpy()]
        )
        nodes, first_idx, inverse_idx = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        priority_order = np.argsort(priorities[first_idx], kind="stable")
        nodes = nodes[priority_order]
        a, b = np.split(np.argsort(priority_order)[inverse_idx], 2)

        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "root": nodes[root]})


def follow_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the minimum hop count to each reachable node per coalesced batch, from source nodes with known `hops`."""
    for edges in _coalesce_batches(batches, _EDGE_BATCH_SIZE):
        nodes, indices = np.unique(
            np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
            return_inverse=True,
        )
        a, b = np.split(indices, 2)
        hops = np.full(len(nodes), np.inf)
        hops[a] = edges["hops"].cast(pa.float64()).fill_null(np.inf).to_numpy()
        while (hops[a] + 1 < hops[b]).any():
            np.minimum.at(hops, b, hops[a] + 1)
        reached = np.isfinite(hops)
        yield pa.record_batch(
            {"node": nodes[reached], "found": hops[reached].astype(np.int32)}
        )

"""Vectorised word splitting on UTF-8 bytes, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoptrail.llm.kernels.arrays import lengths_to_offsets

# Separator sets. All are ASCII, so a split never falls inside a multi-byte character.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NOT_ALPHABETIC = bytes(byte for byte in range(128) if not chr(byte).isalpha())

# Bytes of text that a task processes at once. A larger document gets its own chunk.
CHUNK_BYTES = 2 << 20


class Words(NamedTuple):
    """The words of a batch of texts. The words of text `i` are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray
    byte_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def binary_array_from_offsets(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array of the values between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about `chunk_bytes` each, without splitting any text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, *, lower: bool = False
) -> Words:
    """Split texts into maximal runs of non-separator bytes. `lower` lowercases ASCII letters only."""
    data, text_offsets = to_bytes_and_offsets(texts)
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    packed = data.translate(bytes(range(256)).lower() if lower else None, separators)
    return Words(
        binary_array_from_offsets(packed, lengths_to_offsets(stops - starts)),
        np.searchsorted(starts, text_offsets),
        starts,
    )


def hash_values(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each binary value."""
    hashes = map(
        xxhash.xxh64_intdigest,
        values.to_numpy(zero_copy_only=False),
        [seed] * len(values),
    )
    return np.fromiter(hashes, np.uint64, len(values))

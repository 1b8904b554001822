"""Encode texts with the `tokenizers` library, caching the token ids of repeated words."""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from shoptrail.llm.kernels.words import binary_array_from_offsets, to_bytes_and_offsets

_CACHE_BYTES = 48 << 20
_FRAGMENTS_PER_CALL = 10_000
# Letters eligible for the fast path: ASCII, extended Latin and Cyrillic. Other scripts use the full tokenizer.
_PLAIN_WORD = " ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u027f\u0400-\u047f]*"
_IS_ASCII_LETTER = bytes(byte < 128 and chr(byte).isalpha() for byte in range(256))
_IS_PLAIN_LETTER = np.array(
    [code > 127 and bool(re.fullmatch(_PLAIN_WORD, chr(code))) for code in range(0x800)]
)

# Byte-level alphabet: printable bytes other than space map to themselves, and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def _can_split_safely(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits wherever `_fragment_offsets` does and passes plain words through unchanged."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            t.lstrip
            or t.rstrip
            or t.single_word
            or re.fullmatch(_PLAIN_WORD, t.content)
            for t in added_tokens
        )
    )


def _fragment_offsets(
    data: bytes, text_offsets: np.ndarray, added_tokens: list[bytes]
) -> np.ndarray:
    """Return byte offsets that split before a plain word's leading space and after its last letter, outside added tokens."""
    values = np.frombuffer(data, np.uint8)
    is_letter = np.frombuffer(data.translate(_IS_ASCII_LETTER), bool).copy()
    lead_offsets = np.flatnonzero(values >> 5 == 0b110)
    code_points = (values[lead_offsets].astype(int) & 0x1F) << 6 | values[
        lead_offsets + 1
    ] & 0x3F
    is_letter[lead_offsets] = is_letter[lead_offsets + 1] = _IS_PLAIN_LETTER[
        code_points
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (values[1:] < 128)
    is_boundary[:-2] |= (values[:-1] == ord(" ")) & is_letter[1:]
    for token in added_tokens:
        for match in (
            re.finditer(b"(?=%b)" % re.escape(token), data) if token in data else ()
        ):
            is_boundary[match.start() + 1 : match.start() + len(token)] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = array("I"), [0]
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return binary_array_from_offsets(ids, np.array(offsets) * ids.itemsize)


class Encoder:
    """Caching encoder whose ids exactly match `encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_fragment = _can_split_safely(self._tokenizer)
        self._added = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._known = self._known_ids = _pack_token_ids([])

    def _through_tokenizer(self, fragments: pa.Array) -> Iterator[list[int]]:
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            texts = (
                fragments[start : start + _FRAGMENTS_PER_CALL]
                .cast(pa.large_string())
                .to_pylist()
            )
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            )

    def _through_model(self, words: pa.Array) -> Iterator[list[int]]:
        """Encode plain words directly with the model, skipping the splitting and alignment that dominate tokenizer time."""
        data, offsets = to_bytes_and_offsets(words)
        byte_level_text = codecs.charmap_decode(data, "strict", _BYTE_ALPHABET)[0]
        tokenize = self._tokenizer.model.tokenize
        return (
            [token.id for token in tokenize(byte_level_text[start:stop])]
            for start, stop in pairwise(offsets.tolist())
        )

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct fragments, encoding and storing any cache misses."""
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._known = self._known_ids = _pack_token_ids([])
        cache_indices = np.full(len(fragments) + 1, -1)
        cache_indices[
            pc.index_in(self._known, fragments).fill_null(len(fragments)).to_numpy()
        ] = np.arange(len(self._known))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        is_plain = pc.match_substring_regex(
            fragments.take(misses), f"^{_PLAIN_WORD}$"
        ).to_numpy(zero_copy_only=False)
        plain_words = misses[is_plain & self._by_fragment]
        other_fragments = misses[~(is_plain & self._by_fragment)]

        cache_indices[np.append(plain_words, other_fragments)] = len(
            self._known
        ) + np.arange(len(misses))
        plain_words = fragments.take(plain_words)
        other_fragments = fragments.take(other_fragments)
        new_ids = _pack_token_ids(self._through_model(plain_words)), _pack_token_ids(
            self._through_tokenizer(other_fragments)
        )
        self._known = pa.concat_arrays([self._known, plain_words, other_fragments])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return self._known_ids.take(cache_indices[:-1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_bytes_and_offsets(texts)
        split_offsets = (
            _fragment_offsets(data, text_offsets, self._added)
            if self._by_fragment
            else np.unique(text_offsets)
        )
        fragments = binary_array_from_offsets(data, split_offsets).dictionary_encode()
        packed, byte_offsets = to_bytes_and_offsets(
            self._look_up(fragments.dictionary).take(fragments.indices)
        )
        return (
            np.frombuffer(packed, np.uint32),
            byte_offsets[np.searchsorted(split_offsets, text_offsets)] // 4,
        )

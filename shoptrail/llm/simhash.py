"""Group near duplicates by SimHash fingerprints (Charikar, 2002), matched through deletion variants.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, some segment
differs in at most one bit. Each segment is therefore indexed as is, and once per bit with that bit
replaced by a wildcard. An equi-join on these signatures finds all candidate pairs, which are then
verified by Hamming distance. Fingerprints are deduplicated first, so exact duplicates form no pairs.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm.frames import map_texts
from shoptrail.llm.kernels.words import Words, hash_values, split_words
from shoptrail.operators.graphs import connected_components
from shoptrail.sources.folders import materialize

_BITS = 64
_HASH_SEED = 42


def _shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle and the index of the text it belongs to."""
    separator = pa.scalar(b" ", pa.large_binary())
    text_indices = words.owners
    n_windows = max(0, len(text_indices) - length + 1)
    is_within_text = text_indices[:n_windows] == text_indices[length - 1 :]
    shingles = pc.binary_join_element_wise(
        *(words.values[i : i + n_windows] for i in range(length)), separator
    )
    short_indices = np.flatnonzero((words.counts > 0) & (words.counts < length))
    short_shingles = pc.binary_join(
        pa.LargeListArray.from_arrays(words.bounds, words.values).take(short_indices),
        separator,
    )
    hashes = np.concatenate(
        [
            hash_values(shingles, _HASH_SEED)[is_within_text],
            hash_values(short_shingles, _HASH_SEED),
        ]
    )
    return hashes, np.concatenate(
        [text_indices[:n_windows][is_within_text], short_indices]
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, text_indices = _shingle_hashes(
        split_words(texts, lower=True), shingle_words
    )
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = text_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def fingerprint(column: str = "text", shingle_words: int = 3) -> Column:
    """Return a text's 64-bit SimHash as a long: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on whitespace, with A-Z lowercased. Every occurrence of a shingle is counted. A text
    shorter than `shingle_words` forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", column
    )


def _bit_mask(bits) -> Column:
    return lit(
        np.uint64(sum(1 << int(bit) for bit in bits)).astype(np.int64).item()
    ).cast("long")


def _segment_bit_positions(max_distance: int) -> list[np.ndarray]:
    return np.array_split(np.arange(_BITS), max_distance // 2 + 1)


def _build_signatures(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into its signatures, each with a mask of the bits `outside` its segment.

    Segments that differ in one bit have a 0 and a 1 at the wildcard position, so the masked bit
    determines a variant's join `side`. Unmasked segments are emitted on both sides, so equal segments
    match on a single signature.
    """
    value = col("fingerprint")
    segment = col("segment")
    wildcard = col("wildcard")
    variants = [
        struct(
            _bit_mask(bits).alias("segment"),
            _bit_mask(wildcard_bits).alias("wildcard"),
            lit(side).alias("side"),
        )
        for bits in _segment_bit_positions(max_distance)
        for wildcard_bits, side in [
            ([], False),
            ([], True),
            *(([bit], False) for bit in bits),
        ]
    ]
    return fingerprints.select(value, inline(array(*variants))).select(
        value,
        xxhash64(
            segment, wildcard, value.bitwiseAND(segment.bitwiseXOR(wildcard))
        ).alias("signature"),
        (col("side") | (value.bitwiseAND(wildcard) != 0)).alias("side"),
        bitwise_not(segment).alias("outside"),
    )


def _find_hot_signature_candidates(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return a superset of the signatures shared by more than `max_bucket_rows` entries.

    A signature covers at most two segment values, so one of them must exceed half the limit.
    Counting segment values needs only one row per segment instead of one per bit.
    """
    segment_masks = array(*map(_bit_mask, _segment_bit_positions(max_distance)))
    segments = fingerprints.select(
        "fingerprint", explode(segment_masks).alias("segment")
    )
    counts = segments.groupBy(
        "segment", col("fingerprint").bitwiseAND(col("segment")).alias("fingerprint")
    ).count()
    return (
        _build_signatures(
            counts.filter(2 * col("count") > max_bucket_rows), max_distance
        )
        .select("signature")
        .distinct()
    )


def _extend_signatures(entries: DataFrame, max_distance: int) -> DataFrame:
    """Extend each signature with each of k + 1 parts of its unused bits. Pairs within k bits match on at least one."""
    unused_bits = F.filter(
        array(*(_bit_mask([bit]) for bit in range(_BITS))),
        lambda bit: bit.bitwiseAND(col("outside")) != 0,
    )

    def build_part_mask(part_index: int) -> Column:
        part_bits = F.filter(
            unused_bits, lambda _, index: index % (max_distance + 1) == part_index
        )
        return aggregate(
            part_bits, _bit_mask([]), lambda mask, bit: mask.bitwiseOR(bit)
        )

    parts = entries.withColumn(
        "part", explode(array(*map(build_part_mask, range(max_distance + 1))))
    )
    return parts.select(
        "fingerprint",
        xxhash64("signature", "part", col("fingerprint").bitwiseAND(col("part"))).alias(
            "signature"
        ),
        "side",
        col("outside").bitwiseXOR(col("part")).alias("outside"),
    )


def _verify_candidate_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    left = entries.filter(~col("side")).select(
        "signature", col("fingerprint").alias("a")
    )
    right = entries.filter("side").select("signature", col("fingerprint").alias("b"))
    # Force a sort-merge join: the planner underestimates the exploded entries and would broadcast one side.
    pairs = left.join(right.hint("merge"), "signature")
    verified_pairs = pairs.filter(
        bit_count(col("a").bitwiseXOR(col("b"))).between(1, max_distance)
    )
    return verified_pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_rows: int = 512
) -> DataFrame:
    """Return all pairs (`a`, `b`), `a < b`, of distinct `fingerprint` values within Hamming distance `max_distance`.

    Hot signatures, shared by more than `max_bucket_rows` entries, are extended until they fit the limit
    or run out of bits. This bounds the comparisons per entry without missing any pairs.
    """
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError("max_distance must be from 0 to 31")
    entries = _build_signatures(fingerprints, max_distance)
    pair_dfs = []
    hot_candidates = entries.join(
        materialize(
            _find_hot_signature_candidates(fingerprints, max_distance, max_bucket_rows)
        ),
        "signature",
        "semi",
    )
    while True:
        splittable = hot_candidates.filter(bit_count("outside") > max_distance).groupBy(
            "signature"
        )
        bucket_sizes = splittable.agg(
            count("*").alias("rows"),
            (F.min("side") != F.max("side")).alias("two_sided"),
        )
        hot_signatures = materialize(bucket_sizes.filter(col("rows") > max_bucket_rows))
        # Materialize eagerly so the driver holds the plan and broadcasts for only one signature length at a time.
        pair_dfs.append(
            materialize(
                _verify_candidate_pairs(
                    entries.join(hot_signatures, "signature", "left_anti"), max_distance
                )
            )
        )
        if hot_signatures.filter("two_sided").isEmpty():
            return reduce(DataFrame.unionByName, pair_dfs).distinct()
        hot_entries = entries.join(
            hot_signatures.filter("two_sided"), "signature", "semi"
        )
        hot_candidates = entries = materialize(
            _extend_signatures(hot_entries, max_distance)
        )


def _row_key() -> Column:
    """Build a sort key that orders by id, nulls last, with a text hash to distinguish duplicate or null ids."""
    doc_id = col("doc_id").cast("long")
    fields = {
        "no_id": doc_id.isNull(),
        "doc_id": coalesce(doc_id, lit(0)),
        "text_hash": xxhash64("text"),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _fingerprint_and_cluster(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `fingerprint`, and the smallest key in each fingerprint's connected component."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    row_fingerprints = materialize(
        documents.select(_row_key().alias("key"), fingerprint_col)
    )
    distinct_fingerprints = materialize(
        row_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components = connected_components(
        find_similar_fingerprint_pairs(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    min_keys = (
        distinct_fingerprints.join(components, "fingerprint")
        .groupBy("root")
        .agg(F.min("key").alias("leader"))
    )
    component_keys = components.join(materialize(min_keys), "root")
    canonical_keys = distinct_fingerprints.join(component_keys, "fingerprint", "left")
    return row_fingerprints, materialize(
        canonical_keys.select("fingerprint", coalesce("leader", "key").alias("leader"))
    )


def find_near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group near duplicates and return (`doc_id`, `fingerprint`, `component_id`) for every row.

    Fingerprints are connected when they differ in at most `max_distance` bits. `component_id` is the
    smallest id in the connected component, or null if all its ids are null. Null and empty texts have
    fingerprint 0 and are matched like any other. Duplicate rows each get a result, and sharing an id
    does not connect rows. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    row_fingerprints, canonical_keys = _fingerprint_and_cluster(
        documents, shingle_words, max_distance
    )

    def extract_doc_id(key: str) -> Column:
        return when(~col(f"{key}.no_id"), col(f"{key}.doc_id"))

    grouped = row_fingerprints.join(canonical_keys.hint("merge"), "fingerprint")
    return grouped.select(
        extract_doc_id("key").alias("doc_id"),
        "fingerprint",
        extract_doc_id("leader").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id, nulls last, in each group from `find_near_duplicate_groups`.

    All columns are preserved. Exactly one row per group is kept, even with null or duplicate ids; ties
    are broken by a content hash.
    """
    _, canonical_keys = _fingerprint_and_cluster(documents, shingle_words, max_distance)
    # Flatten the key into top-level columns so the window and the join share one shuffle of the texts.
    keys_to_keep = canonical_keys.select("leader.*").distinct()
    keyed_rows = documents.select(
        _row_key().alias("key"), struct("*").alias("row")
    ).select("key.*", "row")
    row_number = F.row_number().over(
        Window.partitionBy(*keys_to_keep.columns).orderBy(
            xxhash64(col("row").cast("string"))
        )
    )
    deduplicated = keyed_rows.withColumn("turn", row_number).filter(col("turn") == 1)
    return deduplicated.join(keys_to_keep.hint("merge"), keys_to_keep.columns).select(
        "row.*"
    )

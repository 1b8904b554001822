"""Mix sources to target weights by systematic sampling (Madow, 1949).

Each document in a source gets a consecutive interval whose width is its expected number of copies. The
intervals are shifted by a single random offset, and a document is emitted once per integer in its
interval, so its copy count is the expected count rounded up or down. Documents are sorted by size, so
a source's sampled word count differs from its target by less than the size of its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.llm.frames import with_global_index, sanitize_text
from shoptrail.sources.folders import materialize

# Sum expected copies in fixed point so that rounding error does not accumulate within a source.
_FIXED_POINT = "decimal(18,12)"


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return (`source`, `weight`), assigning `weight_cycle` round-robin to sources in code point order, nulls last."""
    sources = with_global_index(
        documents.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = lit([float(weight) for weight in weight_cycle])[
        (col("place") % len(weight_cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def _with_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add each source's `target` word count, allocating the budget by weighted water-filling with per-source caps."""
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = (
            share * total_words - (capped_words or 0.0)
        ) / uncapped_weight
        prev_capped_count = capped_count


def _with_word_counts(documents: DataFrame, payload: Column, seed: int) -> DataFrame:
    return documents.select(
        payload.alias("carried"),
        "source",
        regexp_count(sanitize_text(), lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("lot"),
    )


def _join_source(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    right = source_lookup.withColumnRenamed("source", "same_source")
    return df.join(right, col("source").eqNullSafe(col("same_source")), "left").drop(
        "same_source"
    )


def _with_copy_counts(
    word_counts: DataFrame,
    weights: DataFrame,
    share: float,
    max_repeats: float,
    seed: int,
) -> DataFrame:
    if share < 0 or max_repeats < 0:
        raise ValueError("share and max_repeats can't be negative")
    indexed = with_global_index(word_counts, [col("source"), col("size"), col("lot")])
    weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = indexed.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("place").alias("first_place")
    )
    sources = _with_targets(
        materialize(_join_source(sources, weights).fillna({"weight": 0.0})),
        share,
        max_repeats,
    )

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0)).cast(
        _FIXED_POINT
    )
    offset = (pmod(xxhash64(lit(seed), "source"), lit(10**9)) / 10**9).cast(
        _FIXED_POINT
    )
    # Expected copies are constant within a source, so the prefix sum reduces to a multiplication.
    prefix_sum = (col("place") - col("first_place")).cast(
        "decimal(16,0)"
    ) * expected_copies
    copy_count = floor(prefix_sum + offset + expected_copies) - floor(
        prefix_sum + offset
    )
    return _join_source(indexed, sources).withColumn("copies", copy_count.cast("long"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_repeats: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return (`doc_id`, `source`, `size`, `source_size`, `target`, `copies`) for every row of `documents`.

    Sizes are whitespace-delimited word counts. The budget is `share` times the total word count, split
    across sources by `weights` (`source`, `weight`). Each target is capped at `max_repeats` times the
    source's size, and the excess is redistributed to the other sources by weight. The result is
    deterministic on any cluster for the same rows and `seed`.

    A null text has size 0, and a null source is treated as its own source. A source with no words or no
    positive weight gets no copies. Duplicate rows and rows with a null id are sampled individually.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    word_counts = materialize(_with_word_counts(documents, col("doc_id"), seed))
    plan = _with_copy_counts(word_counts, weights, share, max_repeats, seed)
    return plan.select(
        col("carried").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_repeats: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, repeating each row by its `plan_mix` copy count and preserving all columns."""
    plan = _with_copy_counts(
        _with_word_counts(documents, struct("*"), seed),
        weights,
        share,
        max_repeats,
        seed,
    )
    return plan.select(
        "carried", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("carried.*")

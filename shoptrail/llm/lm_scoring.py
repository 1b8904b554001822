"""Score whole documents with a GRU language model trained on the corpus.

Tokens are whitespace-separated words with ASCII letters lowercased, plus one end token per document.
The network predicts the most frequent words directly, and any other word by its suffix hash bucket.
Within a bucket, probability is distributed by word count with add-one smoothing, reserving one extra
count for all unseen words. The model is therefore a distribution over an open vocabulary.

Word counts cover every training word and remain in a Spark DataFrame. The network also trains on every
document, using iterative parameter mixing: tasks train on shards in parallel and their weights are
averaged, over a few phases of increasing size (McDonald, Hall and Mann, 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    xxhash64,
)

from shoptrail.llm.frames import shard_documents, map_texts, shard_count, sanitize_text
from shoptrail.llm.kernels import gru
from shoptrail.llm.kernels.arrays import (
    group_into_lists,
    is_run_start,
    make_struct_array,
)
from shoptrail.llm.kernels.words import iter_chunks, to_bytes_and_offsets, split_words
from shoptrail.sources.folders import materialize

_SUFFIX_HASH_BITS = 9
_MAX_VOCAB_WORD_LENGTH = 64
_MIN_SYMBOL_COUNT = 20
_PHASE_GROWTH = 6
_AVERAGING_FAN_IN = 32
_SCORING_CHUNK_BYTES = 24 << 20
_REPLICA_SCHEMA = "shard long, tokens long, values binary"


class _Vocabulary(NamedTuple):
    """The vocabulary broadcast to every task: the most frequent words, with their counts and network symbols."""

    words: pa.Array
    uses: np.ndarray
    symbol_of_word: np.ndarray
    symbol_of_ending: np.ndarray
    masses: np.ndarray
    class_bounds: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` has (`word`, `uses`) for all training words; the totals include the end token."""

    counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int
    vocabulary: Broadcast
    weights: gru.Weights


def _suffix_buckets(words: pa.Array) -> np.ndarray:
    """Assign each word to a bucket by hashing its last three bytes."""
    data, offsets = to_bytes_and_offsets(words)
    padded = np.frombuffer(bytes(3) + data, np.uint8)
    suffixes = np.zeros(len(words), np.uint32)
    for i in range(3):
        suffixes = suffixes << 8 | padded[offsets[1:] + 2 - i] * (np.diff(offsets) > i)
    return (suffixes * np.uint32(0x9E3779B1) >> (32 - _SUFFIX_HASH_BITS)).astype(
        np.int32
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"]
        words = pa.chunked_array(
            [
                split_words(texts[chunk], lower=True).values
                for chunk in iter_chunks(texts)
            ]
        )
        words, counts = pc.value_counts(words).flatten()
        yield pa.record_batch(
            {
                "word": words.cast(pa.string()),
                "ending": _suffix_buckets(words),
                "uses": counts,
            }
        )


def _build_vocabulary(
    top_words: pa.Table,
    bucket_totals: pa.Table,
    document_count: int,
    network_words: int,
) -> _Vocabulary:
    counts = top_words["uses"].to_numpy()
    buckets = top_words["ending"].to_numpy()
    shortlist_size = min(network_words, int((counts >= _MIN_SYMBOL_COUNT).sum()))
    bucket_masses = np.ones(1 << _SUFFIX_HASH_BITS)
    bucket_masses[bucket_totals["ending"].to_numpy()] += (
        bucket_totals["uses"].to_numpy() + bucket_totals["words"].to_numpy()
    )
    bucket_masses -= np.bincount(
        buckets[:shortlist_size], counts[:shortlist_size] + 1, len(bucket_masses)
    )

    # Symbols follow the end token in descending order of mass, split into classes with equal sums of sqrt(mass).
    masses = np.concatenate([counts[:shortlist_size] + 1, bucket_masses])
    mass_order = np.argsort(-masses, kind="stable")
    symbols = (np.argsort(mass_order) + 1).astype(np.uint16)
    masses = np.append(document_count + 1, masses[mass_order])
    sqrt_masses = np.sqrt(masses)
    classes = (
        (np.cumsum(sqrt_masses) - sqrt_masses)
        / sqrt_masses.sum()
        * isqrt(len(masses) // 4)
    ).astype(int)
    return _Vocabulary(
        words=top_words["word"].combine_chunks().cast(pa.large_binary()),
        uses=counts,
        symbol_of_word=np.concatenate(
            [
                symbols[:shortlist_size],
                symbols[shortlist_size + buckets[shortlist_size:]],
            ]
        ),
        symbol_of_ending=symbols[shortlist_size:],
        masses=masses,
        class_bounds=np.append(np.flatnonzero(is_run_start(classes)), len(masses)),
    )


def _encode(
    texts: pa.Array, vocabulary: _Vocabulary
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the concatenated symbols of all texts and a summary of each text.

    A summary holds the token count, the sum of log10(count + 1) over words in the broadcast vocabulary,
    and the out-of-vocabulary words.
    """
    all_symbols = []
    summaries = []
    log_counts = np.append(np.log10(vocabulary.uses + 1), 0.0)
    word_chunks = [
        split_words(texts[chunk], lower=True)._replace(byte_starts=None)
        for chunk in iter_chunks(texts)
    ]
    # Look up all chunks in one call, so the vocabulary is hashed only once.
    id_chunks = pc.index_in(
        pa.chunked_array([words.values for words in word_chunks]), vocabulary.words
    )
    id_chunks = np.split(
        id_chunks.fill_null(len(vocabulary.words)).to_numpy(),
        np.cumsum([len(words.values) for words in word_chunks]),
    )
    for words, word_ids in zip(word_chunks, id_chunks):
        oov_indices = np.flatnonzero(word_ids == len(vocabulary.words))
        text_indices = words.owners
        text_count = len(words.counts)
        rare_words = words.values.take(oov_indices)
        symbols = np.append(vocabulary.symbol_of_word, np.uint16(0))[word_ids]
        symbols[oov_indices] = vocabulary.symbol_of_ending[_suffix_buckets(rare_words)]
        all_symbols.append(np.insert(symbols, words.bounds[1:], gru.END_TOKEN))
        summaries.append(
            make_struct_array(
                n_tokens=words.counts + 1,
                log_uses=np.bincount(
                    text_indices, log_counts[word_ids], text_count
                ).astype(float),
                unlisted=group_into_lists(
                    text_indices[oov_indices], text_count, rare_words.cast(pa.string())
                ),
            )
        )
    return np.concatenate(all_symbols), pa.concat_arrays(summaries)


def _flatten_weights(weights: gru.Weights) -> np.ndarray:
    return np.concatenate([values.ravel() for values in weights.values()])


def _unflatten_weights(flat: np.ndarray, shapes: dict[str, tuple]) -> gru.Weights:
    """Return the weights as views into a flat vector, so that in-place updates modify the vector."""
    parts = np.split(flat, np.cumsum([np.prod(shape) for shape in shapes.values()]))
    return {
        name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), parts)
    }


def _average_replicas(replicas: pa.Table) -> pa.Table:
    replicas = replicas.sort_by("shard")
    token_counts = replicas["tokens"].to_numpy()
    vectors = (
        np.frombuffer(values.as_buffer(), np.float32) for values in replicas["values"]
    )
    mean = sum(
        weight * vector
        for weight, vector in zip(token_counts / token_counts.sum(), vectors)
    ).astype(np.float32)
    return pa.table(
        {
            "shard": replicas["group"][:1],
            "tokens": [token_counts.sum()],
            "values": [mean.tobytes()],
        }
    )


def _train_phase(
    shards: DataFrame,
    num_shards: int,
    broadcast_vocabulary: Broadcast,
    initial_state: np.ndarray,
    shapes: dict[str, tuple],
    window: int,
) -> np.ndarray:
    """Train one replica per shard from `initial_state` and return their token-weighted mean state.

    A state has one row of weights and one row of their accumulated squared gradients.
    """
    broadcast_state = shards.sparkSession.sparkContext.broadcast(initial_state)

    def train_shard(shard: pa.Table) -> pa.Table:
        vocabulary = _Vocabulary(*broadcast_vocabulary.value)
        state = broadcast_state.value.copy()
        _, unique_indices = np.unique(shard["lot"].to_numpy(), return_index=True)
        symbols, _ = _encode(
            shard["text"].combine_chunks().take(unique_indices), vocabulary
        )
        gru.fit(
            _unflatten_weights(state[0], shapes),
            _unflatten_weights(state[1], shapes),
            vocabulary.class_bounds,
            symbols,
            window,
        )
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "tokens": [len(symbols)],
                "values": [state.tobytes()],
            }
        )

    replicas = (
        shards.withColumn("lot", xxhash64("text", "doc_id"))
        .groupBy("shard")
        .applyInArrow(train_shard, _REPLICA_SCHEMA)
    )
    while num_shards > 1:
        groups = replicas.withColumn(
            "group", floor(col("shard") / _AVERAGING_FAN_IN)
        ).groupBy("group")
        replicas, num_shards = groups.applyInArrow(
            _average_replicas, _REPLICA_SCHEMA
        ), ceil(num_shards / _AVERAGING_FAN_IN)
    means = [
        np.frombuffer(row["values"], np.float32).reshape(initial_state.shape)
        for row in replicas.collect()
    ]
    return means[0] if means else initial_state


def train_language_model(
    documents: DataFrame,
    *,
    hidden: int = 16,
    window: int = 16,
    network_words: int = 4_096,
    listed_words: int = 200_000,
    shard_bytes: int = 6 << 20,
    seed: int = 0,
) -> LanguageModel:
    """Train on the full texts of `documents`, with `hidden` units and backpropagation truncated to `window` steps.

    The network predicts at most `network_words` words directly. Counts for at most `listed_words` words of
    up to 64 bytes are broadcast, and all others are joined; this limit never affects a score.

    Null texts are treated as empty. Rows with the same id and text all contribute to the counts, but are
    deduplicated for network training. Empty input gives a model with an empty vocabulary.
    """
    if not 0 <= network_words <= min(listed_words, 60_000):
        raise ValueError("network_words can't exceed listed_words or 60,000")
    counts_df = documents.select(sanitize_text().alias("text")).mapInArrow(
        _count_words, "word string, ending int, uses long"
    )
    counts_df = materialize(
        counts_df.groupBy("word").agg(
            F.min("ending").alias("ending"), F.sum("uses").alias("uses")
        )
    )
    bucket_totals = (
        counts_df.groupBy("ending")
        .agg(F.sum("uses").alias("uses"), count("*").alias("words"))
        .toArrow()
    )
    ranked_words_df = counts_df.filter(
        octet_length("word") <= _MAX_VOCAB_WORD_LENGTH
    ).orderBy(desc("uses"), "word")
    document_count = documents.count()
    vocabulary = _build_vocabulary(
        ranked_words_df.limit(listed_words).toArrow(),
        bucket_totals,
        document_count,
        network_words,
    )
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(
        tuple(vocabulary)
    )

    weights = gru.initial_weights(
        vocabulary.masses, vocabulary.class_bounds, hidden, seed
    )
    shapes = {name: values.shape for name, values in weights.items()}
    state = np.stack(
        [_flatten_weights(weights), np.zeros_like(_flatten_weights(weights))]
    )
    phase_stops = [shard_count(documents, shard_bytes)]
    while phase_stops[0] > 1:
        phase_stops.insert(0, max(1, phase_stops[0] // _PHASE_GROWTH))
    for start, stop in zip([0, *phase_stops], phase_stops):
        state = _train_phase(
            shard_documents(documents, phase_stops[-1], range(start, stop)),
            stop,
            broadcast_vocabulary,
            state,
            shapes,
            window,
        )

    return LanguageModel(
        counts=counts_df.select("word", "uses"),
        documents=document_count,
        tokens=int(bucket_totals["uses"].to_numpy().sum()) + document_count,
        distinct_tokens=int(bucket_totals["words"].to_numpy().sum())
        + bool(document_count),
        vocabulary=broadcast_vocabulary,
        weights=_unflatten_weights(state[0], shapes),
    )


def _score(texts: pa.Array, vocabulary: _Vocabulary, weights: gru.Weights) -> pa.Array:
    symbols, summary = _encode(texts, vocabulary)
    lengths = summary.field("n_tokens").to_numpy()
    network_log_probs = gru.log_likelihoods(
        weights, vocabulary.class_bounds, symbols, lengths
    ) / np.log(10)
    log_masses = np.add.reduceat(
        np.log10(vocabulary.masses)[symbols], np.cumsum(lengths) - lengths
    )
    return make_struct_array(summary=summary, per_mass=network_log_probs - log_masses)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (`doc_id`, `n_tokens`, `n_known`, `base_score`, `score`, `perplexity`) for each row of `documents`.

    `score` is the log10 probability of the full text under the model, and `base_score` is the same under a
    unigram model with add-one smoothing. `n_known` counts the tokens seen in training.

    A null or empty text is scored as the end token alone. The hidden state carries through a text of any
    length. Duplicate rows each get a result, other columns are ignored, and empty input gives empty output.
    """
    broadcast_vocabulary = model.vocabulary
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    result_type = "struct<summary: struct<n_tokens: long, log_uses: double, unlisted: array<string>>, per_mass: double>"

    def score_texts(texts: pa.Array) -> pa.Array:
        return _score(
            texts, _Vocabulary(*broadcast_vocabulary.value), broadcast_weights.value
        )

    scored_df = documents.select(
        "doc_id",
        map_texts(score_texts, result_type, "text", _SCORING_CHUNK_BYTES).alias(
            "scored"
        ),
    )
    row_id = monotonically_increasing_id().alias("row")
    scored_df = scored_df.select(
        row_id, "doc_id", "scored.summary.*", "scored.per_mass"
    )
    scored_df = materialize(scored_df.withColumn("n_unlisted", size("unlisted")))
    # The counts have one row per word, so their partitions aren't skewed, and a shuffle hash join avoids sorting the other side.
    rare_df = scored_df.select("row", explode("unlisted").alias("word")).join(
        model.counts.hint("shuffle_hash"), "word"
    )
    log_rare_counts = F.sum(F.log10(col("uses") + 1)).alias("log_rare_uses")
    rare_df = rare_df.groupBy("row").agg(count("*").alias("n_rare"), log_rare_counts)

    log_counts = (
        col("log_uses")
        + coalesce("log_rare_uses", lit(0.0))
        + log10(model.documents + 1)
    )
    unknown_count = (
        col("n_unlisted") - coalesce("n_rare", lit(0)) + int(not model.documents)
    )
    return scored_df.join(rare_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - unknown_count).alias("n_known"),
        (
            log_counts
            - col("n_tokens") * log10(model.tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        (log_counts + col("per_mass")).alias("score"),
        F.pow(10, -(log_counts + col("per_mass")) / col("n_tokens")).alias(
            "perplexity"
        ),
    )

"""Identify the languages of a document, and their proportions, by mixture inference.

Each language is modelled as a distribution over the byte n-grams of its words, counted over all labelled
texts. A document is a mixture in which each word comes from one language. Expectation-maximisation
estimates the proportions, and penalised likelihood selects which languages are present (after Lui, Lau
and Baldwin, 2014). An additional, flat background distribution represents all languages not seen in training.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shoptrail.llm.frames import map_texts, releasing_memory, sanitize_text
from shoptrail.llm.kernels.arrays import (
    lengths_to_offsets,
    group_into_lists,
    make_struct_array,
)
from shoptrail.llm.kernels.mixtures import component_posterior, select_mixtures
from shoptrail.llm.kernels.words import (
    NOT_ALPHABETIC,
    CHUNK_BYTES,
    iter_chunks,
    to_bytes_and_offsets,
    split_words,
)

UNDETERMINED = "und"
# A profile takes 0.5 MB per language, so this bounds the broadcast to about 130 MB.
MAX_LANGUAGES = 256

_MAX_NGRAM_ORDER = 4
_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
# Floor on a word's likelihood in one language relative to another, since it may be a name or a loanword.
_MIN_LIKELIHOOD_RATIO = 1e-4


class LanguageProfiles(NamedTuple):
    """The learned languages, sorted, and the log-probability of each hashed n-gram per language, with `und` last."""

    languages: list[str]
    log_chances: np.ndarray


def _extract_words_with_letters(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the word dictionary, the ids of words that contain a letter in text order, and their count per text."""
    words = split_words(texts, NOT_ALPHABETIC, lower=True)
    encoded = words.values.dictionary_encode()
    dictionary = encoded.dictionary.cast(pa.string())
    word_ids = encoded.indices.to_numpy()
    has_letter = pc.match_substring_regex(dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )[word_ids]
    return (
        pc.utf8_lower(dictionary),
        word_ids[has_letter],
        np.diff(lengths_to_offsets(has_letter)[words.bounds]),
    )


def _ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram feature of each order at each byte of the space-padded words, and the word offsets.

    An n-gram that would cross a word boundary gets the sentinel feature index `_NUM_FEATURES`.
    """
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(" ", words, " ", "")
    )
    padded = np.frombuffer(data + bytes(_MAX_NGRAM_ORDER), np.uint8)
    features = np.empty((_MAX_NGRAM_ORDER, len(data)), np.intp)
    ngrams = np.zeros(len(data), np.uint32)
    for order in range(_MAX_NGRAM_ORDER):
        ngrams = ngrams << 8 | padded[order : order + len(data)]
        features[order] = ngrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
        features[order, offsets[1:, None] - np.arange(1, order + 1)] = _NUM_FEATURES
    return features, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_NUM_FEATURES + 1))
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_chunks(texts):
                words, word_ids, _ = _extract_words_with_letters(texts[chunk])
                features, offsets = _ngrams(words)
                frequencies = np.repeat(
                    np.bincount(word_ids, minlength=len(words)).astype(float),
                    np.diff(offsets),
                )
                totals[language] += sum(
                    np.bincount(order_features, frequencies, _NUM_FEATURES + 1)
                    for order_features in features
                )
    for language, counts in totals.items():
        observed = np.flatnonzero(counts[:_NUM_FEATURES])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(observed)),
                "feature": observed,
                "uses": counts[observed],
            }
        )


def learn_languages(labelled_df: DataFrame) -> LanguageProfiles:
    """Build profiles from the n-gram counts of `text` grouped by `lang`. Rows with no label or no letters are ignored."""
    training_df = labelled_df.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    if training_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    counts = training_df.mapInArrow(
        releasing_memory(_count_ngrams), "lang string, feature long, uses double"
    )
    counts = (
        counts.groupBy("lang", "feature").agg(F.sum("uses").alias("uses")).toArrow()
    )

    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    count_matrix = np.zeros((len(languages), _NUM_FEATURES))
    count_matrix[
        pc.index_in(counts["lang"], pa.array(languages, pa.string())), counts["feature"]
    ] = counts["uses"]
    # Smooth with a fixed probability mass per language, so unseen n-grams don't favour low-resource languages.
    probs = (
        0.99 * count_matrix / count_matrix.sum(axis=1, keepdims=True)
        + 0.01 / _NUM_FEATURES
    )
    probs = np.vstack(
        [probs, 0.5 * probs.sum(axis=0) / max(1, len(languages)) + 0.5 / _NUM_FEATURES]
    )
    return LanguageProfiles(
        languages, np.pad(np.log(probs), [(0, 0), (0, 1)]).astype(np.float32)
    )


def _word_likelihoods(words: pa.Array, log_probs: np.ndarray) -> np.ndarray:
    """Return likelihoods by (language, word), relative to each word's most likely language.

    Log-likelihoods are averaged over the n-gram orders, since every order covers the same bytes.
    """
    features, offsets = _ngrams(words)
    log_likelihoods = np.stack(
        [
            np.add.reduceat(profile.take(features).sum(axis=0), offsets[:-1])
            for profile in log_probs
        ]
    )
    return np.exp(
        np.maximum(
            (log_likelihoods - log_likelihoods.max(axis=0)) / _MAX_NGRAM_ORDER,
            np.float32(np.log(_MIN_LIKELIHOOD_RATIO)),
        )
    )


def _infer(
    texts: pa.Array, languages: list[str], log_probs: np.ndarray, penalty: float
) -> pa.Array:
    words, word_ids, word_counts = _extract_words_with_letters(texts)
    proportions = np.zeros((len(texts), len(log_probs)))
    predictions = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    if languages and len(word_ids):
        has_words = word_counts > 0
        likelihoods = _word_likelihoods(words, log_probs).take(word_ids, axis=1)
        weights = select_mixtures(
            likelihoods, word_counts[has_words], penalty, len(languages)
        )
        predictions[has_words] = weights[:-1].argmax(axis=0)
        # Prune empty components: a mixture's initial language may end up with no words assigned.
        weights *= (weights * word_counts[has_words] >= 0.5) | (
            weights == weights.max(axis=0)
        )
        proportions[has_words] = (weights / weights.sum(axis=0)).T
        scores[has_words] = weights[:-1].max(axis=0) * component_posterior(
            likelihoods, word_counts[has_words], weights, predictions[has_words]
        )

    labels = pa.array([*languages, UNDETERMINED])
    text_indices, lang_indices = np.nonzero(proportions)
    lang_indices = lang_indices[
        np.lexsort((-proportions[text_indices, lang_indices], text_indices))
    ]
    mixture = group_into_lists(
        text_indices,
        len(texts),
        make_struct_array(
            lang=labels.take(lang_indices),
            share=proportions[text_indices, lang_indices],
        ),
    )
    return make_struct_array(
        lang_pred=labels.take(predictions), score=scores.clip(0, 1), mixture=mixture
    )


def _prediction_column(
    documents: DataFrame, profiles: LanguageProfiles, penalty: float
) -> Column:
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(tuple(profiles))
    result_type = "struct<lang_pred: string, score: double, mixture: array<struct<lang: string, share: double>>>"
    chunk_bytes = CHUNK_BYTES * 8 // max(8, len(profiles.languages))
    return map_texts(
        lambda texts: _infer(texts, *broadcast_profiles.value, penalty),
        result_type,
        "text",
        chunk_bytes,
    )


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, *, penalty: float = 3.0
) -> DataFrame:
    """Return (`doc_id`, `lang_pred`, `score`, `mixture`) for each row of `documents`, based only on its full text.

    `mixture` lists the detected languages (`lang`, `share` of the words) by descending share, with `und` for
    words that match no learned language. `lang_pred` is the learned language with the largest share, with
    ties broken by name. `score`, from 0 to 1, is that share times the language's posterior probability, so
    a text entirely in an unknown language scores 0. Each additional language must raise the log-likelihood
    by `penalty * log(words + 1)`.

    A text that is null or has no letters gets `und` with score 0, as does every text if no language was
    learned. Duplicate rows each get a result. Other columns are ignored, and empty input gives empty output.
    """
    predictions_df = documents.select(
        "doc_id", _prediction_column(documents, profiles, penalty).alias("found")
    )
    return predictions_df.select("doc_id", "found.*")


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    *,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
    penalty: float = 3.0,
) -> DataFrame:
    """Keep rows whose predicted language is in `languages` and scores at least `min_score`, preserving all columns.

    `languages` defaults to all learned languages. Texts with no letters, or in an unknown language, score 0.
    """
    predictions_df = documents.select(
        struct("*").alias("row"),
        _prediction_column(documents, profiles, penalty).alias("found"),
    )
    is_target_language = col("found.lang_pred").isin(
        list(profiles.languages if languages is None else languages)
    )
    return predictions_df.filter(
        is_target_language & (col("found.score") >= min_score)
    ).select("row.*")

import random
import zlib
from collections import Counter
from math import isfinite, log10

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.kernels import gru
from shoptrail.llm.lm_scoring import score_documents, train_language_model
from tests.llm.corpora import TEXTS_SCHEMA, lower, read_stored_rows, words
from tests.shops import create_df

CLASS_BOUNDS = np.array([0, 1, 3, 6])


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    initial_weights = gru.initial_weights(np.ones(6), CLASS_BOUNDS, 4, 0)
    return {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }


def test_counts_and_base_scores_match_reference_and_gru_beats_baseline(
    spark, corpus, given_dir
):
    documents = [
        (i, [*words(lower(text)), ""])
        for i, text in read_stored_rows(corpus, "documents", "doc_id", "text")
    ]
    token_counts = Counter(
        token
        for doc_id, tokens in documents
        if not is_held_out(doc_id)
        for token in tokens
    )
    total_tokens = token_counts.total()
    expected = [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in token_counts for token in tokens),
            total_tokens,
        )
        + (
            sum(
                log10(
                    (token_counts[token] + 1) / (total_tokens + len(token_counts) + 1)
                )
                for token in tokens
            ),
        )
        for doc_id, tokens in documents
    ]
    actual = queries.language_model_scores(spark, corpus).collect()
    for row, expected_row in zip(
        sorted((row[:6] for row in actual), key=repr),
        sorted(expected, key=repr),
        strict=True,
    ):
        assert row == (*expected_row[:5], pytest.approx(expected_row[5], rel=1e-9))
    assert all(isfinite(row.score) and row.score < 0 for row in actual)
    if corpus == given_dir:
        beats_baseline = [row.score > row.base_score for row in actual if row.held_out]
        assert sum(beats_baseline) > 0.9 * len(beats_baseline)


def test_multiphase_training_learns_word_order_regardless_of_broadcast_vocabulary_size(
    spark,
):
    rng = random.Random(0)

    def make_sequential_tokens(length):
        start = rng.randrange(40)
        return [f"w{(start + step) % 40}" for step in range(length)] + [
            f"rare{rng.randrange(300)}"
        ]

    training_df = create_df(
        spark,
        [(i, " ".join(make_sequential_tokens(60))) for i in range(600)],
        TEXTS_SCHEMA,
    )
    tokens = make_sequential_tokens(200)
    texts_df = create_df(
        spark,
        [(0, " ".join(tokens)), (1, " ".join(rng.sample(tokens, len(tokens))))],
        TEXTS_SCHEMA,
    )
    scores = []
    for broadcast_vocab_size, df in (
        (1_000, training_df),
        (40, training_df.repartition(3)),
    ):
        model = train_language_model(
            df, network_words=40, listed_words=broadcast_vocab_size, shard_bytes=12_000
        )
        scores.append(score_documents(texts_df, model).orderBy("doc_id").collect())
    ordered_row, shuffled_row = scores[0]
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert ordered_row.perplexity < 2 < 30 < shuffled_row.perplexity
    assert np.array(scores[1]) == pytest.approx(np.array(scores[0]))


def test_next_token_probabilities_sum_to_one(weights):
    hidden_state = np.random.default_rng(1).normal(size=(1, 4))
    targets = np.arange(6).reshape(6, 1, 1)
    losses = [
        gru.gradients(weights, CLASS_BOUNDS, np.array([[2]]), target, hidden_state)[0]
        for target in targets
    ]
    assert np.exp(-np.array(losses)).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(2)
    window_args = (
        CLASS_BOUNDS,
        rng.integers(6, size=(7, 3)),
        rng.integers(6, size=(7, 3)),
        rng.normal(size=(3, 4)),
    )
    loss, gradients, _ = gru.gradients(weights, *window_args)
    for name, values in weights.items():
        perturbation = rng.normal(size=values.shape) * 1e-7
        perturbed_loss = gru.gradients(
            weights | {name: values + perturbation}, *window_args
        )[0]
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-4
        ), name


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    weights, monkeypatch
):
    rng = np.random.default_rng(3)
    documents = [
        np.append(rng.integers(1, 6, length), gru.END_TOKEN)
        for length in (0, 30, 4, 30, 9)
    ]
    expected = [
        -gru.gradients(
            weights,
            CLASS_BOUNDS,
            np.roll(tokens, 1)[:, None],
            tokens[:, None],
            np.zeros((1, 4)),
        )[0]
        for tokens in documents
    ]
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 7)
    lengths = np.array([len(tokens) for tokens in documents])
    assert gru.log_likelihoods(
        weights, CLASS_BOUNDS, np.concatenate(documents), lengths
    ) == pytest.approx(expected)

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from shoptrail.llm import queries
from shoptrail.llm.kernels.mixtures import fit_mixture_weights, select_mixtures
from shoptrail.llm.language_id import (
    identify_languages,
    filter_by_language,
    learn_languages,
)
from tests.comparing import to_row_multiset
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    TEXTS_SCHEMA,
    edge_case_documents,
    random_text,
    read_stored_rows,
    with_clashing_columns,
    write_tables,
)
from tests.shops import create_df


@pytest.fixture(scope="module")
def profiles(spark):
    return learn_languages(create_df(spark, edge_case_documents(), DOCUMENTS_SCHEMA))


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_predicts_language_of_held_out_documents(spark, corpus):
    documents = read_stored_rows(corpus, "documents", "doc_id", "text", "lang")
    predictions = queries.document_languages(spark, corpus).collect()
    assert Counter(
        (row.doc_id, row.held_out, row.lang_pred == "und") for row in predictions
    ) == Counter(
        (doc_id, is_held_out(doc_id), not any(map(str.isalpha, text or "")))
        for doc_id, text, _ in documents
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    labels = {
        doc_id: lang
        for doc_id, text, lang in documents
        if lang and len(text or "") > 100
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, odd_corpus, tmp_path):
    relabelled = [
        (i, text, "xx" if is_held_out(i) else lang, "other")
        for i, text, lang, _ in edge_case_documents()
    ]
    relabelled_corpus = write_tables(
        spark, tmp_path, documents=(relabelled, DOCUMENTS_SCHEMA)
    )
    assert to_row_multiset(
        queries.document_languages(spark, relabelled_corpus)
    ) == to_row_multiset(queries.document_languages(spark, odd_corpus))


def test_detects_languages_and_proportions_in_multilingual_documents(spark, profiles):
    rng = random.Random(1)
    mixtures = [
        {"ka": 300},
        {"vl": 210, "ka": 90},
        {"el": 150, "ka": 90, "vl": 60},
        {"ka": 60_000, "el": 20_000},
    ]
    texts = [
        " ".join(
            random_text(rng, length, language) for language, length in mixture.items()
        )
        for mixture in mixtures
    ]
    predictions = (
        identify_languages(
            create_df(spark, list(enumerate(texts)), TEXTS_SCHEMA), profiles
        )
        .orderBy("doc_id")
        .collect()
    )
    for mixture, row in zip(mixtures, predictions, strict=True):
        assert [component.lang for component in row.mixture] == list(mixture)
        expected_shares = [
            length / sum(mixture.values()) for length in mixture.values()
        ]
        assert [component.share for component in row.mixture] == pytest.approx(
            expected_shares, abs=0.03
        )
        assert (row.lang_pred, row.score) == (
            next(iter(mixture)),
            pytest.approx(expected_shares[0], abs=0.03),
        )


def test_single_foreign_word_does_not_add_second_language(spark, profiles):
    texts_df = create_df(
        spark, [(1, random_text(random.Random(2), 300) + " καλομηρα")], TEXTS_SCHEMA
    )
    assert identify_languages(texts_df, profiles).first().mixture == [("ka", 1.0)]


def test_unseen_language_scores_zero_and_is_filtered_out(spark, profiles):
    rng = random.Random(3)
    unseen_text = " ".join("".join(rng.choices("абвгдежзик", k=6)) for _ in range(100))
    texts_df = create_df(
        spark,
        [(1, unseen_text), (2, f"{random_text(rng, 300)} {unseen_text}")],
        TEXTS_SCHEMA,
    )
    unseen_row, mixed_row = (
        identify_languages(texts_df, profiles).orderBy("doc_id").collect()
    )
    assert (unseen_row.score, unseen_row.mixture) == (
        0,
        [("und", 1.0)],
    ) and unseen_row.lang_pred in profiles.languages
    assert (mixed_row.lang_pred, mixed_row.score) == (
        "ka",
        pytest.approx(0.75, abs=0.1),
    )
    assert [row.doc_id for row in filter_by_language(texts_df, profiles).collect()] == [
        2
    ]


def test_mixture_weights_match_grid_search_and_are_independent_per_document():
    likelihoods = np.random.default_rng(0).choice(np.float32([0.01, 0.1, 1]), (2, 500))
    sizes = np.array([200, 300])
    grid = np.linspace(0, 1, 1_001)
    weights = fit_mixture_weights(likelihoods, sizes, np.ones((2, 2), np.float32))
    log_likelihoods = np.log(
        np.column_stack([grid, 1 - grid]) @ likelihoods[:, :200]
    ).sum(axis=1)
    assert weights[0, 0] == pytest.approx(grid[log_likelihoods.argmax()], abs=0.01)
    single_doc_mixture = select_mixtures(likelihoods[:, :200], sizes[:1], 3.0, 2)
    assert (
        select_mixtures(likelihoods, sizes, 3.0, 2)[:, :1] == single_doc_mixture
    ).all()


def test_predicts_undetermined_without_labels_and_breaks_ties_by_name(spark):
    texts_df = create_df(spark, [(1, "ka ri", None, None)], DOCUMENTS_SCHEMA)
    assert identify_languages(texts_df, learn_languages(texts_df)).collect() == [
        (1, "und", 0.0, [])
    ]
    identical_profiles = learn_languages(
        texts_df.withColumn("lang", explode(lit(["b", "a"])))
    )
    assert identify_languages(texts_df, identical_profiles).first()[1:3] == (
        "a",
        pytest.approx(0.5, abs=0.01),
    )


def test_filter_by_language_preserves_matching_rows(spark, profiles):
    rows = [
        *edge_case_documents()[:3],
        edge_case_documents()[0],
        (7, None, "ka", None),
        (8, "1 2", "ka", None),
    ]
    documents_df = with_clashing_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    assert to_row_multiset(
        filter_by_language(documents_df, profiles)
    ) == to_row_multiset(documents_df.filter("doc_id < 3"))
    assert to_row_multiset(
        filter_by_language(documents_df, profiles, languages=["el"])
    ) == to_row_multiset(documents_df.filter("doc_id = 2"))

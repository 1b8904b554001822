"""Tests for PII detection and masking. All addresses, card numbers and phone numbers here are synthetic."""

import random
import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.kernels import lstm_crf, span_tagging
from shoptrail.llm.personal_data import (
    KINDS,
    Span,
    find_personal_data,
    label_examples,
    mask_personal_data,
    mask_spans,
    find_pattern_spans,
    train_tagger,
)
from tests.comparing import to_row_multiset
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    TEXTS_SCHEMA,
    edge_case_documents,
    random_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.shops import create_df

PATTERN_PARTS = [
    *"a@@...+- (é1",
    "b.c",
    "0",
    "0255",
    "256",
    "1.1",
    "4111 1111 ",
    "11111111",
    "\u0663",
]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    return (
        sum(
            sum(map(int, str(digit * (1 + index % 2))))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda v: max(map(int, v.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(extract_digits(v)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda v: 10 <= len(extract_digits(v)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(
        label_examples(create_df(spark, edge_case_documents(), DOCUMENTS_SCHEMA))
    )


def test_reports_all_pattern_spans_and_none_for_clean_documents(spark, corpus):
    documents = read_stored_rows(corpus, "documents", "doc_id", "text")
    expected = {}
    for doc_id, text in documents:
        spans = [f"{kind}:{start}:{end}" for start, end, kind in reference_spans(text)]
        counts = (sum(span.startswith(kind) for span in spans) for kind in KINDS)
        expected[doc_id, *counts, sha256(",".join(spans).encode()).hexdigest()] = (
            text,
            spans,
        )
    actual = queries.personal_data_spans(spark, corpus).collect()
    assert len(actual) == len(documents) and {row[:6] for row in actual} == set(
        expected
    )
    for row in actual:
        text, spans = expected[row[:6]]
        assert [span for span in row.spans.split(",") if span in spans] == spans
        assert re.search("[0-9@]", text or "") or not row.spans


@settings(database=None, deadline=None, derandomize=True, max_examples=1_500)
@given(st.lists(st.sampled_from(PATTERN_PARTS)))
def test_linear_time_search_matches_reference_regexes(parts):
    assert sorted(find_pattern_spans("".join(parts))) == sorted(
        reference_spans("".join(parts))
    )


def test_long_character_runs_are_scanned_in_linear_time():
    assert (
        find_pattern_spans(
            "a" * 300_000 + " @" + "7" * 300_000 + ".1.1.1 " + "@a" * 100_000
        )
        == []
    )


def test_tagger_detects_formats_missed_by_patterns_across_window_boundaries(
    spark, tagger
):
    rng, texts, expected = random.Random(3), [], []
    for start in range(
        span_tagging.WINDOW - span_tagging.OVERLAP - 30, span_tagging.WINDOW + 10
    ):
        phone = f"({rng.randint(200, 999)}) 555-{rng.randint(1_000, 9_999)}"
        for kind, value in (
            ("phone", phone),
            ("email", f"mo{random_text(rng, 1)} [at] example [dot] com"),
        ):
            texts.append(
                f"{random_text(rng, 200, 'vl')[: start - 1]} {value} {random_text(rng, 60)}"
            )
            expected.append([(start, start + len(value), kind, True)])
    actual = dict(
        find_personal_data(
            create_df(spark, list(enumerate(texts)), TEXTS_SCHEMA), tagger
        ).collect()
    )
    assert sum(
        actual[doc_id] == spans for doc_id, spans in enumerate(expected)
    ) >= 0.9 * len(expected)


def test_ignores_prose_dates_and_prices_and_detects_pii_at_end_of_long_text(
    spark, tagger
):
    rng = random.Random(4)
    non_pii_values = [
        "2024-05-17",
        "version 3.11.2",
        "$1,299.00",
        "at 12:30",
        "in 1984",
        "42%",
    ]
    texts = [
        f"{random_text(rng, 80, language)} {value} {random_text(rng, 80)}"
        for value in non_pii_values
        for language in SYLLABLES
    ]
    texts.append(random_text(rng, 100_000, "el") + " 202-555-0143")
    detected_df = find_personal_data(
        create_df(spark, list(enumerate(texts)), TEXTS_SCHEMA), tagger
    ).filter("size(spans) > 0")
    assert detected_df.collect() == [
        (len(texts) - 1, [(len(texts[-1]) - 12, len(texts[-1]), "phone", True)])
    ]


def test_masking_merges_overlapping_spans_but_not_adjacent_spans():
    spans = [
        Span(1, 6, "phone"),
        Span(2, 4, "ip"),
        Span(5, 7, "card"),
        Span(7, 9, "email"),
    ]
    assert mask_spans("0123456789", spans) == "0[PHONE][EMAIL]9"


def test_masking_only_modifies_pii_spans(spark, tagger):
    clean_text = random_text(random.Random(5), 30_000, "el")
    cases = [
        (
            1,
            "\N{GRINNING FACE} ka mo.ri@mail.example tu 192.0.2.1",
            "\N{GRINNING FACE} ka [EMAIL] tu [IP]",
        ),
        (2, f"{clean_text} 202-555-0143", f"{clean_text} [PHONE]"),
        *[(None, "4111 1111 1111 1111", "[CARD]")] * 2,
        *((3, text, text) for text in (clean_text, "", None)),
    ]
    documents_df = with_clashing_columns(
        create_df(spark, [(doc_id, text) for doc_id, text, _ in cases], TEXTS_SCHEMA)
    )
    expected_df = with_clashing_columns(
        create_df(spark, [(doc_id, text) for doc_id, _, text in cases], TEXTS_SCHEMA)
    )
    assert to_row_multiset(mask_personal_data(documents_df, tagger)) == to_row_multiset(
        expected_df
    )
    assert mask_personal_data(documents_df.limit(0), tagger).isEmpty()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = lstm_crf.initial_weights(rng.normal(size=(2, 4)), 3, 3, rng)
    weights = {name: values.astype(float) for name, values in weights.items()}
    symbols = rng.integers(4, size=(5, 2))
    tags = rng.integers(3, size=(5, 2))
    loss, gradients = lstm_crf.gradients(weights, symbols, tags)
    for name, values in weights.items():
        perturbation = rng.normal(size=values.shape) * 1e-7
        perturbed_loss, _ = lstm_crf.gradients(
            weights | {name: values + perturbation}, symbols, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-4
        ), name


def test_viterbi_decode_matches_brute_force():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 1, 7, 10])
    scores = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))

    def find_best_path(emissions):
        paths = product(range(3), repeat=len(emissions))
        return max(
            paths,
            key=lambda path: emissions[range(len(emissions)), path].sum()
            + sum(transitions[tag_pair] for tag_pair in pairwise(path)),
        )

    expected = [
        tag
        for start, stop in pairwise(bounds)
        for tag in find_best_path(scores[start:stop])
    ]
    assert lstm_crf.viterbi_decode(scores, bounds, transitions).tolist() == expected

import random
import re
from collections import defaultdict
from hashlib import sha256
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.decontamination import drop_contaminated, find_contamination
from shoptrail.llm.kernels.arrays import lengths_to_offsets
from shoptrail.llm.kernels.suffix_arrays import longest_matches, suffix_array
from tests.comparing import assert_rows_equal, to_row_multiset
from tests.llm.corpora import (
    TEXTS_SCHEMA,
    lower,
    random_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.shops import create_df

ITEMS_SCHEMA = "item_id string, text string"
SYMBOLS = st.lists(st.integers(0, 1), max_size=14)


def reference_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def test_benchmark_overlap_matches_brute_force_ngram_search(spark, corpus):
    ngram_index = defaultdict(set)
    for item_id, text in read_stored_rows(corpus, "benchmark", "item_id", "text"):
        tokens = reference_words(text)
        for start in range(max(1, len(tokens) - 9) if tokens else 0):
            ngram_index[tokens[start : start + 10]].add(item_id)
    expected, lengths = [], set(map(len, ngram_index))
    for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text"):
        tokens = reference_words(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[tokens[start : start + length]] - {None}
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert_rows_equal(
        queries.benchmark_overlap(spark, corpus).drop("longest_match"), expected
    )


@settings(database=None, deadline=None, derandomize=True, max_examples=400)
@given(
    SYMBOLS,
    st.lists(st.lists(st.sampled_from([0, 0, 1, 1, -1]), max_size=8), max_size=3),
    st.integers(1, 4),
)
def test_suffix_array_and_longest_matches_equal_brute_force(symbols, items, window):
    corpus = [*symbols, 2]
    assert suffix_array(np.array(corpus)).tolist() == sorted(
        range(len(corpus)), key=lambda start: corpus[start:]
    )
    expected = []
    for item_index, item in enumerate(items):
        last_match_end = 0
        for start in range(len(corpus) if item else 0):
            length = max(
                len(commonprefix([corpus[start:], item[offset:]]))
                for offset in range(len(item))
            )
            if length >= min(window, len(item)) and start + length > last_match_end:
                expected.append((item_index, start, length))
                last_match_end = start + length
    item_tokens = np.array(sum(items, []), np.int64)
    assert (
        sorted(
            zip(
                *longest_matches(
                    np.array(corpus),
                    item_tokens,
                    lengths_to_offsets([*map(len, items)]),
                    window,
                )
            )
        )
        == expected
    )


def test_finds_minimum_length_matches_with_large_vocabulary():
    corpus = np.random.default_rng(0).permutation(100_000)
    item_with_gap = np.concatenate([corpus[200:205], corpus[206:215]])
    items = [
        corpus[:10],
        corpus[50:51],
        corpus[60:62],
        corpus[70:73],
        item_with_gap,
        np.append(-1, corpus[-11:-1]),
    ]
    matches = longest_matches(
        corpus, np.concatenate(items), lengths_to_offsets([*map(len, items)]), 10
    )
    assert list(zip(*matches)) == [
        (0, 0, 10),
        (1, 50, 1),
        (2, 60, 2),
        (3, 70, 3),
        (5, 99_989, 10),
    ]


def test_match_spans_are_independent_of_block_and_shard_size_and_stay_within_documents(
    spark,
):
    rng = random.Random(0)
    words_a = random_text(rng, 30).split()
    words_b = random_text(rng, 12, "vl").split()
    doc_tokens = [
        ["x", *words_a[3:25], "y", *words_b],
        words_a[:9],
        words_a[9:18],
        ["again"] * 5_000,
    ]
    documents_df = create_df(
        spark,
        [(i, " ".join(tokens)) for i, tokens in enumerate(doc_tokens)],
        TEXTS_SCHEMA,
    ).coalesce(1)
    items_df = create_df(
        spark,
        [("a", " ".join(words_a)), ("b", " ".join(words_b)), ("c", "again " * 40)],
        ITEMS_SCHEMA,
    )
    for size_options in ({}, {"block_bytes": 50, "shard_bytes": 50}):
        actual = (
            find_contamination(documents_df, items_df, **size_options)
            .orderBy("doc_id")
            .collect()
        )
        assert actual[0] == (0, 36, 34, 22, ["a", "b"], [(1, 22, "a"), (24, 12, "b")])
        assert [(row.n_hit, row.longest_match) for row in actual[1:]] == [
            (0, 0),
            (0, 0),
            (5_000, 40),
        ]


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = [(1, "What is two and two?"), (1, "clean"), (1, "clean"), (None, None)]
    documents_df = with_clashing_columns(create_df(spark, rows, TEXTS_SCHEMA))
    clean_df = drop_contaminated(
        documents_df, create_df(spark, [("q", "two AND two")], ITEMS_SCHEMA)
    )
    assert clean_df.dtypes == documents_df.dtypes
    assert to_row_multiset(clean_df) == to_row_multiset(
        documents_df.filter("text IS NULL OR text = 'clean'")
    )

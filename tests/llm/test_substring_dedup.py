import random
from hashlib import sha256
from math import inf

import pytest

from shoptrail.llm import queries
from shoptrail.llm.substring_dedup import level_lengths, remove_repeated_passages
from tests.comparing import assert_rows_equal
from tests.llm.corpora import TEXTS_SCHEMA, read_stored_rows, words
from tests.shops import create_df


def reference_kept_words(documents, window):
    min_doc_ids = {}
    for doc_id, text in documents:
        tokens = tuple(words(text))
        for start in range(len(tokens) - window + 1):
            ngram = tokens[start : start + window]
            min_doc_ids[ngram] = min(
                min_doc_ids.get(ngram, inf), inf if doc_id is None else doc_id
            )
    for doc_id, text in documents:
        tokens, removed_positions = tuple(words(text)), set()
        for start in range(len(tokens) - window + 1):
            if min_doc_ids[tokens[start : start + window]] < (
                inf if doc_id is None else doc_id
            ):
                removed_positions.update(range(start, start + window))
        yield doc_id, len(tokens), len(removed_positions), [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]


def test_repeated_passages_match_brute_force_reference(spark, corpus):
    reference_rows = reference_kept_words(
        read_stored_rows(corpus, "documents", "doc_id", "text"), 50
    )
    expected = [
        (*fields, sha256(" ".join(kept_words).encode()).hexdigest())
        for *fields, kept_words in reference_rows
    ]
    assert_rows_equal(queries.repeated_passages(spark, corpus), expected)


@pytest.mark.parametrize("window", [1, 8, 11, 40])
def test_two_word_vocabulary_matches_reference_across_levels_and_shards(spark, window):
    rng = random.Random(window)
    documents = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(45))))
        for doc_id in range(60)
    ]
    deduplicated_df = remove_repeated_passages(
        create_df(spark, documents, TEXTS_SCHEMA),
        window=window,
        shortest_level=2,
        shard_bytes=300,
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words(row.text))
        for row in deduplicated_df.collect()
    ]
    assert sorted(actual) == list(reference_kept_words(documents, window))


def test_preserves_whitespace_and_repeats_within_a_document(spark):
    documents = [(1, "a b c a b c"), (2, " x\n\na b\tc  y a b c\n"), (3, "A b c")]
    actual = (
        remove_repeated_passages(create_df(spark, documents, TEXTS_SCHEMA), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed for row in actual] == [[], [(1, 4), (5, 8)], []]
    assert [row.text for row in actual] == ["a b c a b c", " x\n\ny ", "A b c"]


def test_level_lengths_double_and_levels_share_one_scan(spark, given_dir):
    assert level_lengths(50, 8) == [13, 25, 50]
    result_df = queries.repeated_passages(spark, given_dir)
    result_df.toArrow()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 3)

from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from shoptrail.llm import queries
from shoptrail.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.comparing import to_row_multiset
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    read_stored_rows,
    with_clashing_columns,
    words,
)
from tests.shops import create_df

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(source_sizes):
    weights = {
        source: index % 3 + 1
        for index, source in enumerate(
            sorted(source_sizes, key=lambda s: (s is None, s or ""))
        )
    }
    capped_targets = {}
    while weights:
        remaining_budget = Fraction(
            sum(source_sizes.values()) - sum(capped_targets.values())
        )
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source
            for source, target in targets.items()
            if target > 3 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        capped_targets |= {
            source: 3 * source_sizes[source] for source in sources_over_cap
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
    return capped_targets


def test_source_sizes_targets_and_sampled_word_counts_match_reference(spark, corpus):
    stored_rows = read_stored_rows(corpus, "documents", "doc_id", "source", "text")
    documents = [
        (doc_id, source, len(words(text))) for doc_id, source, text in stored_rows
    ]
    source_sizes = Counter()
    for _, source, size in documents:
        source_sizes[source] += size
    actual = queries.source_mix(spark, corpus).collect()
    assert Counter((row.doc_id, row.source, row.size) for row in actual) == Counter(
        documents
    )
    for source, target in reference_targets(source_sizes).items():
        source_rows, expected_copies = [
            row for row in actual if row.source == source
        ], target / max(source_sizes[source], 1)
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert all(
            row.taken
            in (floor(expected_copies) * row.size, ceil(expected_copies) * row.size)
            for row in source_rows
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - expected_copies * len(source_rows)
            )
            < 1
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark):
    documents_df = with_clashing_columns(
        create_df(spark, edge_case_documents(), DOCUMENTS_SCHEMA)
    )
    weights_df = assign_cyclic_weights(documents_df, [1, 2, 3])
    planned_copies = Counter()
    for row in plan_mix(documents_df, weights_df).collect():
        planned_copies[(row.doc_id,)] += row.copies
    mixed_df = mix_sources(documents_df.repartition(5), weights_df)
    assert mixed_df.dtypes == documents_df.dtypes
    assert to_row_multiset(mixed_df, "doc_id") == +planned_copies
    assert set(to_row_multiset(mixed_df)) <= set(to_row_multiset(documents_df))


def test_seed_changes_sample_and_sources_without_weight_are_excluded(spark):
    documents_df = create_df(
        spark, [(i, "a b", None, "abcd"[i % 4]) for i in range(400)], DOCUMENTS_SCHEMA
    )
    weights_df = create_df(
        spark, [("a", 1.0), ("b", 0.0), ("c", None), ("absent", 5.0)], WEIGHTS_SCHEMA
    )
    mixed_dfs = (
        mix_sources(documents_df, weights_df, share=0.1, seed=seed) for seed in (1, 2)
    )
    first_sample, second_sample = (
        to_row_multiset(df, "doc_id", "source") for df in mixed_dfs
    )
    assert first_sample != second_sample
    assert Counter(source for _, source in first_sample.elements()) == {"a": 40}


def test_oversized_budget_is_capped_by_max_repeats(spark):
    documents_df = create_df(
        spark, [(1, "a b", None, "x"), (2, "c", None, None)], DOCUMENTS_SCHEMA
    )
    plan_df = plan_mix(
        documents_df, assign_cyclic_weights(documents_df, [1]), share=10, max_repeats=2
    )
    assert to_row_multiset(plan_df, "doc_id", "target", "copies") == {
        (1, 4.0, 2): 1,
        (2, 2.0, 2): 1,
    }

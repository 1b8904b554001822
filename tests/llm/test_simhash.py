import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shoptrail.llm import queries, simhash
from shoptrail.llm.simhash import find_similar_fingerprint_pairs, drop_near_duplicates
from shoptrail.sources.folders import materialize
from tests.comparing import assert_rows_equal, to_row_multiset
from tests.llm.corpora import (
    TEXTS_SCHEMA,
    lower,
    random_text,
    read_stored_rows,
    with_clashing_columns,
    words,
    write_tables,
)
from tests.shops import create_df


def reference_fingerprint(text):
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(1, len(tokens) - 2) if tokens else 0)
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(documents):
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in documents]
    groups = {fingerprint: {fingerprint} for _, fingerprint in rows}
    for a, b in combinations(list(groups), 2):
        if (a ^ b).bit_count() <= 2:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (
                    i
                    for i, other in rows
                    if other in groups[fingerprint] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in rows
    ]


def test_simhash_groups_match_brute_force_reference(spark, corpus):
    assert_rows_equal(
        queries.simhash_groups(spark, corpus),
        reference_groups(read_stored_rows(corpus, "documents", "doc_id", "text")),
    )


def test_near_duplicates_are_grouped_transitively(spark, tmp_path):
    rng = random.Random(0)
    tokens = random_text(rng, 2_200).split()
    documents = [
        (doc_id, " ".join(tokens[start : start + 2_000]))
        for start, doc_id in enumerate(rng.sample(range(900), 200))
    ]
    expected = reference_groups(documents)
    in_group_distances = [
        (int(a[1], 16) ^ int(b[1], 16)).bit_count()
        for a, b in combinations(expected, 2)
        if a[2] == b[2]
    ]
    assert max(in_group_distances) > 2
    assert_rows_equal(
        queries.simhash_groups(
            spark, write_tables(spark, tmp_path, documents=(documents, TEXTS_SCHEMA))
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("distance", "bucket_rows"),
    [(0, 512), (1, 512), (2, 512), (2, 60), (3, 512), (5, 200)],
)
def test_finds_all_similar_pairs_in_skewed_buckets(spark, distance, bucket_rows):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *[rng.getrandbits(64)] * 6]
    values = {
        rng.choice(centres)
        ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4)))
        for _ in range(400)
    }
    signed = sorted(np.array(list(values), np.uint64).view(np.int64).tolist())
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = create_df(
        spark, [(value,) for value in signed], "fingerprint long"
    )
    assert_rows_equal(
        find_similar_fingerprint_pairs(fingerprints_df, distance, bucket_rows), expected
    )


def test_drop_near_duplicates_keeps_one_complete_row_per_group(spark):
    rows = [
        (5, "a b c d"),
        *[(3, "A  b c d")] * 2,
        (None, "a b c d"),
        (5, "e f g"),
        *[(None, "h i")] * 2,
    ]
    documents_df = with_clashing_columns(
        create_df(spark, [*rows, (8, None), (9, "")], TEXTS_SCHEMA)
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes and set(
        to_row_multiset(deduplicated_df)
    ) <= set(to_row_multiset(documents_df))
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(3, "A  b c d"), (5, "e f g"), (None, "h i"), (8, None)],
    )


def test_drop_near_duplicates_shuffles_text_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    deduplicated_df = drop_near_duplicates(
        create_df(spark, [(1, "a"), (2, "b")], TEXTS_SCHEMA)
    )
    text_and_key_exchange_count = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
    )
    assert text_and_key_exchange_count == 2


def get_inner_join_strategies(df):
    return re.findall(
        r"(\w+Join) \[.*\], Inner", df._jdf.queryExecution().executedPlan().toString()
    )


def test_pair_search_does_not_broadcast_fingerprints(spark, monkeypatch):
    join_strategies = []

    def materialize_spy(df):
        join_strategies.extend(get_inner_join_strategies(df))
        return materialize(df)

    monkeypatch.setattr(simhash, "materialize", materialize_spy)
    pairs_df = find_similar_fingerprint_pairs(
        materialize(create_df(spark, [(0,), (3,), (-1,)], "fingerprint long"))
    )
    assert {*join_strategies, *get_inner_join_strategies(pairs_df)} == {"SortMergeJoin"}
    assert_rows_equal(pairs_df, [(0, 3)])


def test_drop_near_duplicates_avoids_broadcast_join(spark):
    assert get_inner_join_strategies(
        drop_near_duplicates(create_df(spark, [(1, "a"), (2, "b")], TEXTS_SCHEMA))
    ) == ["SortMergeJoin"]


def test_group_assignment_avoids_broadcast_join(spark):
    groups_df = simhash.find_near_duplicate_groups(
        create_df(spark, [(1, "a"), (2, "b"), (3, "a")], TEXTS_SCHEMA)
    )
    assert get_inner_join_strategies(groups_df) == ["SortMergeJoin"]
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"), [(1, 1), (2, 2), (3, 1)]
    )

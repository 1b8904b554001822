import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.kernels import perfect_hash
from shoptrail.llm.kernels.tokenizing import Encoder
from shoptrail.llm.token_store import TokenStore, write_tokens
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    TEXTS_SCHEMA,
    edge_case_documents,
    read_stored_rows,
)
from tests.shops import create_df

EDGE_CASE_FRAGMENTS = [
    *"as'  \n\t.1é",
    "'re",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
    "\xa0",
    "\u2003",
    "\u0301",
    "\x00",
    "語",
]
EDGE_CASE_FRAGMENTS += [*"×÷ßíàřɿЀяѿλ"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text, end_id=queries.END_ID: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def test_token_files_round_trip_all_documents_in_order(spark, corpus, plain_ids):
    encoded = [
        (i, np.array(plain_ids(text), "<u4"))
        for i, text in read_stored_rows(corpus, "documents", "doc_id", "text")
    ]
    actual = sorted(
        queries.token_checksums(spark, corpus).collect(), key=lambda row: row.start
    )
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == Counter((doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded)
    assert [row.doc_id for row in actual] == sorted(
        (i for i, _ in encoded), key=lambda i: (i is None, i or 0)
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]


def test_key_lookup_across_shards_and_index_partitions(
    spark, tmp_path, tokenizer_file, plain_ids
):
    rows = [
        *edge_case_documents()[:90],
        edge_case_documents()[5],
        (None, "last", None, None),
    ]
    store_dir = tmp_path / "token store é"
    end_id = 70_000
    write_tokens(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        str(store_dir),
        tokenizer_file,
        end_id,
        shard_bytes=20_000,
        index_keys=2,
    )
    store = TokenStore(str(store_dir))
    assert all(
        store.get(doc_id).tolist() == plain_ids(text, end_id)
        for doc_id, text, *_ in rows
    )
    assert store.get(5, copy=1).tolist() == store.get(5).tolist()
    assert all(
        store.get(*key) is None
        for key in [(5, 2), (6, 1), *((missing_id, 0) for missing_id in range(90, 500))]
    )

    shards = sorted(store_dir.glob("shard-*.bin"))
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    assert len(shards) > 1
    all_ids = np.concatenate([plain_ids(text, end_id) for _, text, *_ in sorted_rows])
    assert b"".join(map(Path.read_bytes, shards)) == all_ids.astype("<u4").tobytes()
    keys_df = create_df(
        spark, [(7, 0), (5, 1), (999, 0), (0, None)], "doc_id long, copy long"
    )
    assert sorted(row[:2] for row in store.read(spark, keys_df).collect()) == [
        (5, 1),
        (7, 0),
    ]


def test_store_rejects_overwrite_and_detects_truncated_shard(
    spark, tmp_path, tokenizer_file
):
    documents_df = create_df(spark, [(1, "some text")], TEXTS_SCHEMA)
    store = write_tokens(documents_df, str(tmp_path), tokenizer_file, 2)
    with pytest.raises(FileExistsError):
        write_tokens(documents_df, str(tmp_path), tokenizer_file, 2)
    # Simulate a truncated shard.
    (tmp_path / "shard-000000.bin").write_bytes(b"\0\0")
    with pytest.raises(OSError, match="shorter"):
        store.get(1)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_caching_preserves_token_ids(name):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(database=None, deadline=None, derandomize=True, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


@pytest.mark.parametrize("count", [0, 1, 2, 24, 25, 49, 1_000, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    keys = pa.array([b"%d" % number for number in range(count)], pa.binary())
    seed, blocks = perfect_hash.build_perfect_hash(keys)
    assert sorted(perfect_hash.lookup_slots(keys, seed, blocks)) == list(range(count))
    assert 8 * blocks.nbytes <= 4 * count + 200


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.build_perfect_hash(pa.array([b"a", b"a"]))

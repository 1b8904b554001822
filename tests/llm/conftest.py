from __future__ import annotations

import random

import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, edge_case_documents, write_tables

_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    documents = edge_case_documents()
    leaked_words = documents[3][1].split()
    benchmark = [
        (9, " ".join(leaked_words[:14])),
        (10, ", ".join(leaked_words[2:18]).upper()),
    ]
    benchmark += [(11, "ka ka"), (12, None), (13, "?!")]
    benchmark += [
        (None, documents[30][1]),
        benchmark[0],
        (14, documents[96][1][-2_000:]),
    ]
    urls = [
        None,
        "",
        "no scheme/es/",
        "HTTP://WWW.Example.ORG/es/1?q=/#f",
        "x://example.org/en/19",
        "x://org",
    ]
    urls += [
        "x://notexample.org/es/",
        "x://a.com/de/",
        "x://a.com/DE/",
        "x://a.com:80/de/",
        "x://É.com/fr/\n/?a://b",
    ]
    urls += [
        "://",
        "x://" + "a." * 20_000 + "org/" + "b" * 50_000,
        "x://big-casino.net/",
        "x://a.com#/de/",
    ]
    pages = [
        (page_id, url, "<a href=//big-casino.net>" if page_id % 2 else None)
        for page_id, url in enumerate(urls)
    ]
    vectors = [
        (vec_id, [rng.randint(-2, 2) / 64 for _ in range(4)])
        for vec_id in range(-20, 45)
    ]
    vectors += [
        (60, None),
        (80, [1.0, None, 0.0, 0.0]),
        (100, [float("nan")] * 4),
        (120, [float("-inf")] * 4),
    ]
    vectors += [
        (140, [0.0] * 4),
        (160, []),
        (161, [0.5]),
        (None, [1.0] * 4),
        vectors[20],
        vectors[21],
    ]
    rows_by_table = {
        "documents": documents,
        "benchmark": benchmark,
        "embeddings": vectors,
    }
    rows_by_table["pages"] = [*pages, pages[3], (None, None, None)]
    tables = {
        table: (rows_by_table[table], schema) for table, schema in _SCHEMAS.items()
    }
    return write_tables(spark, tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_tables(
        spark,
        tmp_path_factory.mktemp("none"),
        **{table: ([], schema) for table, schema in _SCHEMAS.items()},
    )


@pytest.fixture(params=["given_dir", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Return a data directory, parametrized over the realistic, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)

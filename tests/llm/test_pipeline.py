import random
from collections import Counter

import corpus_pipeline
from shoptrail.llm.queries import read_table
from shoptrail.llm.token_store import TokenStore
from shoptrail.sources.folders import materialize
from tests.comparing import to_row_multiset
from tests.llm.corpora import DOCUMENTS_SCHEMA, random_text, write_tables


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (doc_id, random_text(rng, 100), "ka", "ab"[doc_id % 2]) for doc_id in range(30)
    ]
    question = random_text(rng, 15)
    non_alpha_text = "1 + 1"
    duplicate_text = clean_rows[4][1].upper()
    contaminated_text = f"{random_text(rng, 50)} {question}"
    bad_rows = [
        (doc_id, text, "ka", "a")
        for doc_id, text in enumerate(
            [non_alpha_text, duplicate_text, contaminated_text], 30
        )
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=(clean_rows + bad_rows, DOCUMENTS_SCHEMA),
        benchmark=([(1, question)], "item_id long, text string"),
    )
    input_df = df = read_table(spark, data_dir, "documents")
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, data_dir))
        assert name == "token_output" or df.dtypes == input_df.dtypes
        doc_ids_by_stage.append(Counter(row.doc_id for row in df.collect()))

    language_filtered, deduplicated, decontaminated, mixed, written = doc_ids_by_stage
    assert [language_filtered, deduplicated, decontaminated] == [
        Counter([*range(30), *remaining_bad_ids])
        for remaining_bad_ids in ([31, 32], [32], [])
    ]
    assert Counter(doc_id % 2 for doc_id in mixed.elements()) == {0: 10, 1: 20}
    assert written == mixed
    assert to_row_multiset(corpus_pipeline.run(spark, data_dir)) == to_row_multiset(df)


def test_token_store_manifest_matches_pipeline_output(spark, corpus, tmp_path):
    output_rows = corpus_pipeline.run(spark, corpus, str(tmp_path / "tokens")).collect()
    manifest = TokenStore(str(tmp_path / "tokens")).manifest
    assert (manifest["documents"], manifest["ids"]) == (
        len(output_rows),
        sum(row.n_tokens for row in output_rows),
    )

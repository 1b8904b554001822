"""Convert raw documents to token files for training: `python corpus_pipeline.py DATA OUT [--master 'local[8]']`.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the data directory. Every stage except the last preserves the `documents` schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shoptrail import build_session
from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.language_id import filter_by_language, learn_languages
from shoptrail.llm.mixing import assign_cyclic_weights, mix_sources
from shoptrail.llm.queries import SOURCE_WEIGHTS, read_table, store_and_verify
from shoptrail.llm.simhash import drop_near_duplicates
from shoptrail.sources.folders import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text matches one of the languages learned from the corpus labels."""
    return filter_by_language(docs, learn_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each SimHash group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their ID."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token store, then read it back and return each document's location, length and checksum."""
    return store_and_verify(docs, output_dir)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory.

    The token store is written to `output_dir`, or to a new shared directory by default.
    """
    *transform_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(write_stage(spark, docs, sf_dir, output_dir))


def main() -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files for training."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the token store")
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    args = parser.parse_args()
    result_df = run(build_session(args.master), args.data_dir, args.output_dir)
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()

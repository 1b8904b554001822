"""Queries that run each corpus operator on a data directory. Each takes `(spark, data_dir)` and returns a summary."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    replace,
    sha2,
    size,
    transform,
    trim,
)

from shoptrail.llm.decontamination import find_contamination
from shoptrail.llm.language_id import identify_languages, learn_languages
from shoptrail.llm.lm_scoring import score_documents, train_language_model
from shoptrail.llm.mixing import assign_cyclic_weights, plan_mix
from shoptrail.llm.personal_data import (
    KINDS,
    find_personal_data,
    label_examples,
    train_tagger,
)
from shoptrail.llm.simhash import find_near_duplicate_groups
from shoptrail.llm.substring_dedup import remove_repeated_passages
from shoptrail.llm.token_store import write_tokens
from shoptrail.llm.top_k import top_inner_products
from shoptrail.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from shoptrail.sources.folders import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
# Each rule is (verdict, host, path prefix).
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]
# Hosts whose names contain any of these words seed the distrust scores.
SUSPECT_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as `<name>.parquet` in `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labelled documents with one third held out."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(3, 1)
    predictions = identify_languages(
        documents, learn_languages(documents.filter(~is_held_out))
    )
    n_languages = size("mixture").alias("n_languages")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_languages
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix with source weights cycling through 1, 2, 3."""
    documents = read_table(spark, data_dir, "documents")
    plan = plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rules, falling back to host reputation."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, create_rule_table(spark, URL_RULES), blocked_words=SUSPECT_HOST_WORDS
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's personal data: counts and a digest of the regex matches, and all spans as a string."""
    documents = read_table(spark, data_dir, "documents")
    detections = find_personal_data(documents, train_tagger(label_examples(documents)))
    regex_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(regex_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(format_spans(regex_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model trained with one seventh held out."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(7, 2)
    model = train_language_model(documents.filter(~is_held_out))
    scores = score_documents(documents, model)
    scores = scores.withColumns(
        {"held_out": is_held_out, "train_tokens": lit(model.tokens).cast("long")}
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def store_and_verify(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents to a token store, read it back, and return each document's offset, length and checksum.

    `output_dir` defaults to a new shared scratch directory, and `tokenizer_dir` to `$TOKENIZER_DIR`.
    """
    spark = documents.sparkSession
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    store = write_tokens(
        documents,
        output_dir or new_scratch_path(spark, "tokens"),
        str(tokenizer_file),
        END_ID,
    )
    n_tokens = (length("ids") / 4).cast("long")
    return store.read(spark).select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def token_checksums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tokenize and store all documents, and return each one's stored offset, length and checksum."""
    return store_and_verify(read_table(spark, data_dir, "documents"), output_dir)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark, and a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed by substring deduplication, and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = col("text")
    for whitespace_char in "\t\n\v\f\r":
        normalized_text = replace(normalized_text, lit(whitespace_char), lit(" "))
    remaining_words = trim(regexp_replace(normalized_text, "  +", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 vectors by inner product for every vector whose id is divisible by 20."""
    return top_inner_products(
        read_table(spark, data_dir, "embeddings"), col("vec_id") % 20 == 0
    )

"""Helpers for generating test corpora. All texts, addresses and numbers here are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.shops import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
TEXTS_SCHEMA = "doc_id long, text string"

# Syllables used to generate words in three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ri", "mo", "tu", "ne", "shi", "wa", "yo", "ku", "mi"],
    "vl": ["vlo", "gr", "sk", "bře", "dny", "ost", "zh", "prz", "ův", "ck"],
    "el": ["κα", "λο", "μη", "ρα", "το", "νε", "σι", "πο", "δε", "φω"],
}
# Column names that the operators use internally.
CLASHING_NAMES = """row rows place size copies target weight carried lot shard bucket key leader turn found matches
fingerprint score spans start offset length copy part host path rule verdict vector rank group block origin
a.b""".split()


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    """Generate `num_words` random words in one of the synthetic languages."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return typical documents plus nulls in every column, empty and very long texts, and duplicate texts, rows and IDs."""
    rng = random.Random(0)
    languages = [*SYLLABLES]
    sources = ["web", "web", "Web", "books", "é", "\N{GRINNING FACE}", "\uff21", None]
    labels = [(languages[i % 3], sources[i % 8]) for i in range(90)]
    rows = [
        (i, random_text(rng, rng.randint(20, 160), lang), lang, source)
        for i, (lang, source) in enumerate(labels)
    ]
    passage = random_text(rng, 70)
    long_text = random_text(rng, 90_000)
    return rows + [
        (100, None, "ka", "web"),
        (101, "", None, "only empty"),
        (102, " \t\r\n\v\f ", "vl", None),
        (103, "12 + 34 = 46 \N{EM DASH} \N{GRINNING FACE}", "ka", "web"),
        (104, "Ka", "ka", "web"),
        (105, "KA\N{NO-BREAK SPACE}RI É\x00mo\x85tu\n", None, "web"),
        (106, long_text, "ka", "books"),
        (107, f"{rows[0][1]}\n\n{passage}  {passage}\t", "ka", "web"),
        (-(2**63), f"\n{passage}", "ka", "web"),
        (2**62, rows[3][1].upper(), "ka", "books"),
        (
            108,
            "Write to mo.ri@mail.example or 4111 1111 1111 1111, é +44 20 7946 0000 at 192.0.2.1.",
            "ka",
            "web",
        ),
        (None, rows[6][1], "ka", "web"),
        (None, random_text(rng, 60), "ka", None),
        (None, None, None, None),
        (9, random_text(rng, 60), "ka", "web"),
        rows[12],
        rows[12],
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def write_tables(
    spark: SparkSession, folder: Path, **tables: tuple[list[tuple], str]
) -> str:
    """Write each (rows, schema) pair as a Parquet table in `folder`, with the clashing columns added."""
    for name, (rows, schema) in tables.items():
        pq.write_table(
            with_clashing_columns(create_df(spark, rows, schema)).toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_stored_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in `folder` as a list of tuples."""
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]

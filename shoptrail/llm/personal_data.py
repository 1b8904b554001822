"""Detect and mask personal data (PII): email addresses, IP addresses, card numbers and phone numbers.

Strict regexes match the standard formats. A character-level bidirectional LSTM with CRF
transitions, trained on labelled spans, also scans the full text and adds what the regexes miss,
such as a phone number without a country code or an address obfuscated with "[at]".
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from random import Random
from string import ascii_letters, ascii_lowercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    regexp_instr,
    substr,
    xxhash64,
)

from shoptrail.llm.frames import map_texts, sanitize_text
from shoptrail.llm.kernels import span_tagging
from shoptrail.llm.kernels.arrays import group_into_lists, make_struct_array
from shoptrail.llm.kernels.lstm_crf import Weights

KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not affect the matches, but keeps the search linear on long runs of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PREFILTER_PATTERN = "[0-9@]"
# A predicted span must have at least seven characters and contain a digit, "@" or the word "at".
_PLAUSIBLE_SPAN_PATTERN = re.compile(r"(?is)\A(?=.{7}).*?(?:[0-9@]|\bat\b)")
_EXCERPT_CHARACTERS = 160

# Templates for synthetic training values: # is a digit, N a number up to 255, X a hexadecimal
# digit and W a word. Templates under None are hard negatives that only resemble personal data.
_SYNTHETIC_TEMPLATES = {
    "email": [
        "W@W.com",
        "W.W@W.W.org",
        "W_##@W-W.net",
        "W [at] W [dot] com",
        "W.W(at)W.org",
        "W[at]W.net",
        "W @ W.com",
    ],
    "ip": ["N.N.N.N", "N[.]N[.]N[.]N", "XXXX:XXX:XXXX:X:XXXX:XXXX:XXX:XXXX"],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ],
    None: [
        "#",
        "##",
        "N",
        "####",
        "#.#",
        "#.##.#",
        "####-##-##",
        "##/##/####",
        "##:##",
        "$#,###.##",
        "##%",
        "####-####",
        "@W",
        "W.com",
        "W #####",
        "(N)",
        "[W]",
        "W(W)",
        "W#",
        "X" * 32,
    ],
}


class Span(NamedTuple):
    """A text span and its kind. Offsets are in code points, and `end` is exclusive."""

    start: int
    end: int
    kind: str


def _find_emails(text: str) -> Iterator[Span]:
    """Yield leftmost email matches, scanning outwards from the `@` to avoid rescanning long runs of letters."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield Span(start, min_start, "email")


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in digits]


def _is_ip(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    reversed_digits = _extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost, non-overlapping regex matches. Invalid matches are not retried."""
    rules = [
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ]
    numeric_spans = (
        Span(*m.span(), kind)
        for kind, regex, is_valid in rules
        for m in regex.finditer(text)
        if is_valid(m[0])
    )
    return [*_find_emails(text), *numeric_spans]


def _insert_synthetic_value(context: str, rng: Random) -> tuple[str, list[Span]]:
    def generate_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))

    generators = {
        "#": lambda: rng.choice(digits),
        "N": lambda: str(rng.randrange(256)),
        "X": lambda: rng.choice(digits + "abcdef"),
        "W": generate_word,
    }
    kind = rng.choice([*KINDS, None, None])
    value = re.sub(
        "[#NXW]",
        lambda match: generators[match[0]](),
        rng.choice(_SYNTHETIC_TEMPLATES[kind]),
    )
    prefix = context[: len(context) // 2]
    suffix = context[len(context) // 2 :]
    separators = [
        f"{rng.choice(punctuation)} ",
        f"{rng.choice(punctuation)}{generate_word()} ",
    ]
    prefix += rng.choice([" ", " ", " ", "\n", " (", *separators])
    suffix = (
        rng.choice([" ", " ", " ", "\n", ". ", ", ", f"{rng.choice(punctuation)} "])
        + suffix
    )
    return prefix + value + suffix, (
        [Span(len(prefix), len(prefix + value), kind)] if kind else []
    )


def label_examples(
    documents: DataFrame,
    *,
    max_excerpts: int = 3_000,
    n_synthetic: int = 9_000,
    seed: int = 0,
) -> list[tuple[str, list[Span]]]:
    """Build weakly labelled examples for `train_tagger` from an unlabelled corpus.

    Samples up to `max_excerpts` excerpts of 160 characters, half of them centred on a digit or `@`,
    and labels them with the regexes. Adds `n_synthetic` examples by inserting alternative formats and
    hard negatives into excerpts that contain no digit or `@`.
    """
    texts = documents.select(sanitize_text().alias("text"))
    match_position = regexp_instr("text", lit(_PREFILTER_PATTERN))
    sample_key = xxhash64(lit(seed), "text")
    texts = texts.withColumns({"sign": match_position, "lot": sample_key})

    def sample_excerpts(df: DataFrame, midpoint: Column) -> list[str]:
        start = greatest(lit(1), midpoint - _EXCERPT_CHARACTERS // 2).cast("int")
        excerpts = df.select(
            "lot", substr("text", start, lit(_EXCERPT_CHARACTERS)).alias("text")
        ).distinct()
        return [
            row.text
            for row in excerpts.orderBy("lot").limit(max_excerpts // 2).collect()
        ]

    random_excerpts = sample_excerpts(texts, pmod("lot", length("text") + 1))
    labelled = [
        (text, find_pattern_spans(text))
        for text in sample_excerpts(texts.filter("sign > 0"), col("sign"))
        + random_excerpts
    ]
    rng = Random(seed)
    contexts = [
        text for text in random_excerpts if not re.search(_PREFILTER_PATTERN, text)
    ] or [""]
    return labelled + [
        _insert_synthetic_value(rng.choice(contexts), rng) for _ in range(n_synthetic)
    ]


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]], *, steps: int = 400, seed: int = 0
) -> Weights:
    """Train the tagger on short, fully labelled texts and return its weights. Training is deterministic."""
    if not examples:
        raise ValueError("the tagger needs at least one example")
    encoded = [
        (text, [(start, end, KINDS.index(kind) + 1) for start, end, kind in spans])
        for text, spans in examples
    ]
    return span_tagging.train(encoded, steps, seed)


def _find_spans(texts: pa.Array, tagger: Weights) -> pa.Array:
    get_text = lru_cache(1)(lambda index: texts[index].as_py())
    candidates = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist()
    regex_spans = [
        (i, start, end, KINDS.index(kind) + 1)
        for i in candidates
        for start, end, kind in find_pattern_spans(get_text(i))
    ]
    predictions = span_tagging.tag_spans(tagger, texts).tolist()
    tagger_spans = [
        (i, start, end, tag)
        for i, start, end, tag in predictions
        if _PLAUSIBLE_SPAN_PATTERN.match(get_text(i)[start:end])
    ]
    regex_spans, tagger_spans = (
        np.array(spans, np.int64).reshape(-1, 4)
        for spans in (regex_spans, tagger_spans)
    )

    def pack_sort_keys(spans: np.ndarray, column: int) -> np.ndarray:
        return spans[:, 0] << 32 | spans[:, column]

    # A tagger span overlaps no regex span if every regex span starting before its end has ended by its start.
    n_started = np.searchsorted(
        np.sort(pack_sort_keys(regex_spans, 1)), pack_sort_keys(tagger_spans, 2)
    )
    n_ended = np.searchsorted(
        np.sort(pack_sort_keys(regex_spans, 2)),
        pack_sort_keys(tagger_spans, 1),
        "right",
    )
    spans = np.vstack([regex_spans, tagger_spans[n_started == n_ended]])
    order = np.lexsort(spans.T[[3, 1, 0]])
    text_indices, starts, ends, tags = spans[order].T
    span_structs = make_struct_array(
        start=starts,
        end=ends,
        kind=pa.array(KINDS).take(tags - 1),
        learned=order >= len(regex_spans),
    )
    return group_into_lists(text_indices, len(texts), span_structs)


def find_personal_data(documents: DataFrame, tagger: Weights) -> DataFrame:
    """Detect personal data and return (`doc_id`, `spans`) for every row of `documents`.

    Spans (`start`, `end`, `kind`, `learned`) use code point offsets and are sorted by start, then by
    `KINDS` order. All matches from `find_pattern_spans` are included. Tagger predictions are added,
    flagged as `learned`, if they overlap no regex match, have at least seven characters, and contain a
    digit, `@` or the word "at".

    Null and empty texts have no spans. Texts are never truncated. Duplicate rows each get a result,
    other columns are ignored, and empty input returns an empty DataFrame.
    """
    result_type = (
        "array<struct<start: long, end: long, kind: string, learned: boolean>>"
    )
    return documents.select(
        "doc_id",
        map_texts(lambda texts: _find_spans(texts, tagger), result_type).alias("spans"),
    )


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace spans with placeholders such as `[EMAIL]`, merging overlaps. `spans` must be sorted by start."""
    parts, cursor = [], 0
    for start, end, kind in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _mask_texts(texts: pa.Array, tagger: Weights) -> pa.Array:
    """Mask a batch of texts, returning null for those without spans to avoid serializing them back to the JVM."""
    spans_by_text = _find_spans(texts, tagger)
    results = [None] * len(texts)
    for index in np.flatnonzero(spans_by_text.value_lengths()):
        spans = (
            Span(span["start"], span["end"], span["kind"])
            for span in spans_by_text[index].as_py()
        )
        results[index] = mask_spans(texts[index].as_py(), spans)
    return pa.array(results, pa.string())


def mask_personal_data(documents: DataFrame, tagger: Weights) -> DataFrame:
    """Mask the spans that `find_personal_data` detects in `text`, preserving all rows and other columns.

    Texts without spans, including null and empty texts, are unchanged. No shuffle is required.
    """
    masked_text = map_texts(lambda texts: _mask_texts(texts, tagger), "string")
    return documents.withColumn("text", coalesce(masked_text, "text"))

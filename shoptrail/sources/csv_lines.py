"""Validate delivered CSV lines against their feed's declared schema.

Spark's CSV reader silently repairs malformed quoting, pads short lines and skips empty ones, and it
doesn't report which line or field failed to parse. The quarantine needs that information, so lines
are split and cast with column expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    left,
    length,
    lit,
    min_by,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import IntegerType, StructType

from shoptrail.functions.events import sum_columns
from shoptrail.functions.text import try_parse, is_present
from shoptrail.model import CORE_TABLES, EVENT_SCHEMA, SCHEMAS, TEXT, build_schema
from shoptrail.sources.folders import materialize

FEED_SCHEMAS = {feed: SCHEMAS[feed] for feed in CORE_TABLES} | {"events": EVENT_SCHEMA}
QUARANTINE_SCHEMA = StructType(
    [*SCHEMAS["csv_lines"], *build_schema(reason=TEXT, bad_field=IntegerType())]
)

# Matches one field: quoted with inner quotes doubled, or free of quotes and commas. Possessive quantifiers
# keep matching time linear and avoid stack overflows on fields of any length.
_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if the quoting is malformed."""

    def unquote_field(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, transform(quoted_fields, unquote_field)
    )


def parse_lines(lines: DataFrame, feed: str, key: Sequence[str] = ()) -> DataFrame:
    """Add typed fields and a rejection `reason` to each line, treating headers as data lines.

    The reason is 'shape' for malformed quoting or a wrong field count, 'value' for a field that fails
    to cast, and 'key' for a null in one of the `key` columns. `line_text` is kept only for lines with
    a reason, which makes the result cheap to store.
    """
    schema = FEED_SCHEMAS[feed]
    text, fields = col("line_text"), col("fields")
    line = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    tokenized = lines.withColumn("line", line).withColumn(
        "fields", split_fields(col("line"))
    )
    typed = tokenized.withColumns(
        {
            field.name: try_parse(get(fields, i), field.dataType)
            for i, field in enumerate(schema)
        }
    )

    is_well_formed = fields.isNotNull() & (size(fields) == len(schema))
    cast_error_positions = [
        when(col(name).isNull() & is_present(get(fields, i)), i + 1)
        for i, name in enumerate(schema.names)
    ]
    validated = typed.withColumn(
        "bad_field", when(is_well_formed, coalesce(*cast_error_positions))
    )
    reason = when(~is_well_formed, "shape").when(col("bad_field").isNotNull(), "value")
    for column in key:
        reason = reason.when(col(column).isNull(), "key")
    validated = validated.withColumn("reason", reason)
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in schema.names)
    return validated.withColumns(
        {
            "is_empty": col("line") == "",
            "names_columns": col("line").rlike(
                rf"\A{_BYTE_ORDER_MARK}?{header_pattern}\z"
            ),
            "line_text": when(col("reason").isNotNull(), text),
        }
    ).drop("line", "fields")


def count_lines_by_status(
    parsed: DataFrame, file_column: str, header_order: Column
) -> DataFrame:
    """Compute `header_ok` and the accepted, rejected and ignored line counts per file in one aggregation.

    `parsed` is the output of `parse_lines`. The header is the line with the lowest `header_order`,
    which is null for lines that can't be the header.
    """

    def get_header_flag(flag: Column) -> Column:
        return coalesce(min_by(flag, header_order), lit(False))

    is_accepted, is_rejected = (
        ~col("is_empty") & (col("reason").isNull() == is_valid)
        for is_valid in (True, False)
    )
    accepted_count, rejected_count = (
        count_if(flag) - get_header_flag(flag).cast("long")
        for flag in (is_accepted, is_rejected)
    )
    return parsed.groupBy(file_column).agg(
        get_header_flag(col("names_columns")).alias("header_ok"),
        accepted_count.alias("accepted"),
        rejected_count.alias("rejected"),
        (count("*") - accepted_count - rejected_count).alias("ignored"),
    )


@dataclass(frozen=True)
class ValidatedLines:
    """The output of `parse_lines` for one feed, with each line accepted, rejected or ignored.

    `lines` holds every line with its `file_name` and `line_no`. `data_lines` excludes headers, and may
    omit those two columns when adding them requires a join. `tallies` holds the output of
    `count_lines_by_status` for each file or chunk, with its `file_name`.
    """

    feed: str
    lines: DataFrame
    data_lines: DataFrame
    tallies: DataFrame

    def accepted(self, *extra_columns: str) -> DataFrame:
        """Return the valid typed rows, including duplicates and nulls."""
        lines = (
            self.lines.filter(col("line_no") != 1) if extra_columns else self.data_lines
        )
        is_accepted = ~col("is_empty") & col("reason").isNull()
        return lines.filter(is_accepted).select(
            *FEED_SCHEMAS[self.feed].names, *extra_columns
        )

    def rejected(self) -> DataFrame:
        """Return the raw invalid lines with their `reason` and, for a failed cast, the field's position."""
        is_rejected = (
            (col("line_no") != 1) & ~col("is_empty") & col("reason").isNotNull()
        )
        return (
            self.lines.filter(is_rejected)
            .withColumn("feed", lit(self.feed))
            .select(*QUARANTINE_SCHEMA.names)
        )

    def file_report(self) -> DataFrame:
        """Return each file's line counts by status and whether its header matches the schema."""
        return self.tallies.groupBy("file_name").agg(
            lit(self.feed).alias("feed"),
            bool_and("header_ok").alias("header_ok"),
            *sum_columns("accepted", "rejected", "ignored"),
        )


def check_lines(lines: DataFrame, feed: str, key: Sequence[str] = ()) -> ValidatedLines:
    """Validate one feed from a table of delivered lines, parsing each line once."""
    feed_lines = lines.filter(col("feed") == feed).select(
        "file_name", "line_no", "line_text"
    )
    parsed = materialize(parse_lines(feed_lines, feed, key))
    is_header = col("line_no") == 1
    return ValidatedLines(
        feed,
        parsed,
        parsed.filter(~is_header),
        count_lines_by_status(parsed, "file_name", when(is_header, 0)),
    )

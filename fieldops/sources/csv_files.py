"""Parse delivered CSV files, each with its own header, using built-in Spark expressions.

Spark's CSV source is unsuitable here: it applies one header to all files, and cannot number
records or report why a file was rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.sources.delimited import BOM, null_if_missing
from fieldops.sources.deliveries import (
    FILE_COLUMNS,
    STATUS_OK,
    Layouts,
    intake_status,
    required_headers,
)

# Well-formed UTF-8 byte sequences (RFC 3629), with each byte read as one Latin-1 character.
_UTF8_PATTERN = (
    r"[\x00-\x7F]++|[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)
# Possessive quantifiers keep matching linear in time and avoid stack overflow on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^;\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z)({_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def _decode_text(content: Column) -> Column:
    """Decode ``content`` as UTF-8, dropping invalid bytes and any leading BOM."""
    valid_bytes = F.regexp_replace(
        F.decode(content, "ISO-8859-1"), f"(?s)((?:{_UTF8_PATTERN})++)|.", "$1"
    )
    valid_utf8 = F.when(F.is_valid_utf8(content.cast("string")), content).otherwise(
        F.encode(valid_bytes, "ISO-8859-1")
    )
    return F.regexp_replace(valid_utf8.cast("string"), rf"\A{BOM}", "")


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(field, f'(?s)"({_QUOTED_TEXT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _split_fields(record: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(";"), record), F.lit(f";({_FIELD_PATTERN})")
        ),
        _unquote,
    )


def decode_csv_files(files: DataFrame, layouts: Layouts) -> DataFrame:
    """Parse deduplicated CSV files into a decoded table (see :mod:`fieldops.sources.deliveries`).

    ``position`` numbers the data records from 1, skipping empty lines. Short records are padded with
    nulls. A record with more fields than the header has null ``fields``, and its raw text in ``overlong``.
    """
    required = required_headers(layouts)
    files_with_status = (
        files.withColumn(
            "records",
            F.regexp_extract_all(
                _decode_text(F.col("file_bytes")), F.lit(_RECORD_PATTERN)
            ),
        )
        .withColumn("header", _split_fields(F.get("records", 0)))
        .withColumns(intake_status(layouts, F.array_except(required, "header")))
        .withColumns(
            {
                "width": F.size("header"),
                "indexes": F.transform(
                    required, lambda name: F.array_position("header", name) - 1
                ),
            }
        )
    )
    file_cols = [*FILE_COLUMNS, "status", "missing_names"]
    accepted_records = F.when(F.col("status") == STATUS_OK, F.col("records")).otherwise(
        F.array(F.lit(""))
    )
    records = files_with_status.select(
        *file_cols,
        "width",
        "indexes",
        F.posexplode(accepted_records).alias("position", "record"),
    ).withColumn("values", _split_fields(F.col("record")))

    fits_header = F.size("values") <= F.col("width")
    fields = F.transform(
        "indexes", lambda index: null_if_missing(F.get("values", index.cast("int")))
    )
    return records.select(
        *file_cols,
        F.col("position").cast("bigint"),
        F.when((F.col("position") > 0) & fits_header, fields).alias("fields"),
        F.when((F.col("position") > 0) & ~fits_header, F.col("record")).alias(
            "overlong"
        ),
    )

"""Spreadsheet-compatible CSV: semicolon-delimited UTF-8 with a BOM, a header row and quotes escaped by doubling."""

from collections import defaultdict
from collections.abc import Container, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from fieldops.errors import MissingInputError
from fieldops.files import literally, path_of
from fieldops.functions.numbers import fixed_decimals
from fieldops.operators.columns import select_required, union_sources

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
SEPARATOR = ";"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Missing-value tokens written by spreadsheet and DataFrame tools.
MISSING_TOKENS = ("", "NA", "N/A", "#N/A", "NULL", "null", "NaN", "nan", "None")
# Keep each part file small enough to open in a spreadsheet and to read back in a single task.
MAX_RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {"sep": SEPARATOR, "header": True, "escape": '"', "encoding": "UTF-8"}
_COMPLETE_FIELD_PATTERN = rf'(?:"(?:[^"]++|"")*+"|(?!"))[^{SEPARATOR}]*+'
_COMPLETE_RECORD_PATTERN = (
    rf"\A{_COMPLETE_FIELD_PATTERN}(?:{SEPARATOR}{_COMPLETE_FIELD_PATTERN})*+\z"
)


def null_if_missing(field: Column) -> Column:
    return F.when(~field.isin(*MISSING_TOKENS), field)


def write_delimited(df: DataFrame, path: str, bom: bool = True) -> None:
    """Overwrite ``path`` with CSV part files, each starting with a BOM (if ``bom``) and the header.

    Strings are not trimmed, timestamps keep microsecond precision, and nulls and empty strings become empty fields.
    """
    first_col, *other_cols = df.columns
    df.toDF(BOM + first_col if bom else first_col, *other_cols).write.mode(
        "overwrite"
    ).options(
        **_CSV_OPTIONS,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat=TIME_FORMAT,
        maxRecordsPerFile=MAX_RECORDS_PER_FILE,
        # A record that starts with the comment character gets quoted, so use one that is quoted anyway.
        comment=SEPARATOR,
    ).csv(
        path
    )


def write_fixed_decimals(df: DataFrame, path: str, scale: int = 2) -> None:
    """Write CSV with :func:`write_delimited`, formatting fractional columns to exactly ``scale`` decimal places."""
    fractional_cols = [
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    ]
    write_delimited(
        df.withColumns(
            {name: fixed_decimals(df[name], scale) for name in fractional_cols}
        ),
        path,
    )


def read_export(spark: SparkSession, path: str, headers: Iterable[str]) -> DataFrame:
    """Read the output of :func:`write_delimited` as raw strings, validating each file's header."""
    schema = ", ".join(f"`{header}` string" for header in headers)
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, lineSep="\n", enforceSchema=False
    )
    return reader.schema(schema).csv(path)


def _files_by_layout(
    spark: SparkSession, path: str | list[str]
) -> dict[tuple[str, bool], list[str]]:
    """Group the paths of non-blank files by header and by whether they contain multiline records."""
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        "value",
    )
    has_open_quote = F.col("value").contains('"') & ~F.col("value").rlike(
        _COMPLETE_RECORD_PATTERN
    )
    files = (
        lines.where("trim(value) <> ''")
        .groupBy("file_path")
        .agg(F.min_by("value", "place"), F.bool_or(has_open_quote))
    )
    paths_by_layout = defaultdict(list)
    # Collects one row per file, comparable to the file listing Spark already holds on the driver.
    for uri, header, multi_line in sorted(files.collect()):
        paths_by_layout[header, multi_line].append(path_of(uri))
    return paths_by_layout


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    headers: Sequence[str],
    file_details: Sequence[str] = (),
) -> DataFrame:
    """Read ``headers`` as strings from CSV files of any size, plus the ``_metadata`` fields in ``file_details``.

    Column order may vary between files, but a missing column is an error. Undecodable bytes are
    dropped and missing-value tokens become null. Large files are split across tasks; files with multiline
    records are not splittable, so they are repartitioned after the scan. For potentially malformed deliveries,
    see :mod:`fieldops.sources.csv_files`.
    """
    replacement_char = F.lit("\N{REPLACEMENT CHARACTER}")
    dfs = []
    for (_, multi_line), paths in _files_by_layout(spark, path).items():
        records = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line).csv(
            list(map(literally, paths))
        )
        with_metadata = records.select(
            "*", *(f"_metadata.{name}" for name in file_details)
        )
        projected = select_required(with_metadata, [*headers, *file_details], paths[0])
        dfs.append(
            projected.repartition(spark.sparkContext.defaultParallelism)
            if multi_line
            else projected
        )
    if not dfs:
        raise MissingInputError(f"no delimited text at {path}")
    cleaned_cols = (
        null_if_missing(F.replace(F.col(f"`{name}`"), replacement_char)).alias(name)
        for name in headers
    )
    return union_sources(dfs).select(*cleaned_cols, *file_details)


def _quote_if_needed(field: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(field.rlike(f'[{SEPARATOR}"\r\n]'), quoted).otherwise(field)


def record_text(columns: Iterable[str], free_text: Container[str]) -> Column:
    """Serialize string columns as a CSV record with no line ending. Only ``free_text`` columns may be quoted."""
    fields = (
        _quote_if_needed(F.col(name)) if name in free_text else F.col(name)
        for name in columns
    )
    return F.concat_ws(SEPARATOR, *(F.coalesce(field, F.lit("")) for field in fields))

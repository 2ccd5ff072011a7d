"""Tests for workbook and CSV ingestion. The malformed files are synthetic test data."""

import random
import subprocess
import sys
from collections import Counter
from datetime import datetime

import pytest
from pyspark import cloudpickle

from fieldops.channels import COMMERCIAL, EMERGENCY
from fieldops.errors import MissingInputError
from fieldops.plans import intake
from fieldops.plans.staging import stage_orders
from fieldops.schemas import DELIVERIES, SHEET_COLUMNS, TIMES
from fieldops.sources import xlsx
from tests.brute_force import parse_time, read_csv_file
from tests.samples import generate_spreadsheet_visits, write_inputs, write_part
from tests.support import load_table, collect_sorted_rows
from tests.workbook_builder import (
    build_row_xml,
    build_workbook,
    build_workbook_from_xml,
)

HEADER = ";".join(COMMERCIAL.headers).encode()


def write_deliveries(data_dir, table_name, files):
    """Write (file_id, channel, content) tuples as a table with the ``DELIVERIES`` schema."""
    rows = [
        (file_id, channel, f"file{file_id}", content, datetime(2024, 3, 1))
        for file_id, channel, content in files
    ]
    write_part(data_dir, table_name, DELIVERIES, rows)
    return str(data_dir)


def expected_csv_records(data_dir):
    files = {
        row["file_id"]: row
        for row in load_table(data_dir, "order_csv_files").to_pylist()
    }
    return [
        (file_id, record_no, file["channel"], *fields)
        for file_id, file in sorted(files.items())
        for record_no, *fields in read_csv_file(file["channel"], file["file_bytes"])[1]
    ]


def test_csv_records_and_timestamps_match_python_parsers(spark, medium_dir):
    expected = expected_csv_records(medium_dir)
    assert collect_sorted_rows(intake.read_order_csv(spark, medium_dir)) == expected

    parsed_df = intake.parse_csv_orders(spark, medium_dir).select(
        "file_id", "record_no", *TIMES, "bad_times"
    )
    assert collect_sorted_rows(parsed_df) == [
        (
            *row[:2],
            *map(parse_time, row[-5:]),
            sum(text is not None and not parse_time(text) for text in row[-5:]),
        )
        for row in expected
    ]


def test_fuzzed_csv_parsing_matches_python_reader(spark, tmp_path):
    rng = random.Random(6)
    invalid = [b"\xff", b"\xe3", b"\x80", b"\xed\xa0\x80", b"\xf0\x9f\x9a", b"\xc0\xaf"]
    valid = [
        text.encode()
        for text in (
            "Ã",
            "\N{ROCKET}",
            "\N{REPLACEMENT CHARACTER}",
            "\x85",
            "\N{LINE SEPARATOR}",
        )
    ]
    tokens = [
        b";",
        b";",
        b";",
        b'"',
        b'""',
        b"\n",
        b"\r\n",
        b"a",
        b" ",
        b"\\",
        b"NA",
        b"$1",
        *valid,
        *invalid,
    ]
    files = [
        (file_id, COMMERCIAL.name, HEADER + b"\n" + b"".join(rng.choices(tokens, k=80)))
        for file_id in range(300)
    ]
    data_dir = write_deliveries(tmp_path, "order_csv_files", files)
    assert collect_sorted_rows(
        intake.read_order_csv(spark, data_dir)
    ) == expected_csv_records(data_dir)


def test_csv_edge_cases(spark, tmp_path):
    long_text = 'x"\n;' * 200_000
    records = [
        b"a\rb;12.0",
        b"",
        b";" * 12,
        b'"' + long_text.replace('"', '""').encode() + b'";12-1',
        b'""',
    ]
    content = b"\xef\xbb\xbf\r\n" + HEADER + b";PREFIXO\r\n" + b"\r\n".join(records)
    data_dir = write_deliveries(
        tmp_path / "in",
        "order_csv_files",
        [(1, COMMERCIAL.name, content)] * 2 + [(2, "OTHER", HEADER)],
    )

    parsed_df = intake.parse_csv_orders(spark, data_dir, str(tmp_path / "out")).select(
        "record_no", "crew", "order_id"
    )
    assert collect_sorted_rows(parsed_df) == [
        (1, "a\rb", 12),
        (3, long_text, None),
        (4, None, None),
    ]
    tables_dir = tmp_path / "out" / "tables"
    assert collect_sorted_rows(
        spark.read.parquet(str(tables_dir / intake.OVERLONG_TABLE))
    ) == [(1, "file1", 2, ";" * 12)]
    skipped_df = spark.read.parquet(str(tables_dir / intake.SKIPPED_CSV_TABLE))
    assert collect_sorted_rows(skipped_df.select("file_id", "status")) == [
        (2, "unknown_channel")
    ]


def test_workbook_ingestion_handles_all_cell_types(spark, tmp_path):
    shared_xml = "<si><t> PRI01 </t></si><si><r><t>CATA</t></r><r><t>LAO</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    rows_xml = (
        build_row_xml(1, [*EMERGENCY.headers, "PREFIXO"])
        + '<row r="3"><c r="A3" t="s"><v>0</v></c><c><v>12.0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c>'
        + '<c t="e"><v>#N/A</v></c><c t="str"><f>X1</f><v>NA</v></c><c r="H3" s="1"/></row>'
        + '<row><c r="L4"><v>1</v></c><c r="AB4"><v>1</v></c></row>'
        + build_row_xml(
            9,
            [
                *[None] * 6,
                45361.5,
                "2024-03-10 02:30:00",
                "45361.5",
                "1899-12-31 00:00:00",
                1,
            ],
        )
    )
    data_dir = write_deliveries(
        tmp_path,
        "order_workbooks",
        [(1, EMERGENCY.name, build_workbook_from_xml(rows_xml, shared_xml))],
    )
    assert collect_sorted_rows(
        intake.ingest_workbooks(spark, data_dir).drop("file_id", "channel")
    ) == [
        (3, " PRI01 ", "12.0", "CATALAO - GO", None, None, "NA", *[None] * 5),
        (
            9,
            *[None] * 6,
            datetime(2024, 3, 10, 12),
            datetime(2024, 3, 10, 2, 30),
            None,
            None,
            None,
        ),
    ]


def test_pickled_xlsx_reader_runs_without_package_installed():
    payload = cloudpickle.dumps((xlsx.read_columns, build_workbook([["A"], ["x"]])))
    script = (
        "import pickle, sys; sys.modules['fieldops'] = None;"
        "read, content = pickle.load(sys.stdin.buffer); print(read(content, ['A']))"
    )
    result = subprocess.run(
        [sys.executable, "-c", script], input=payload, capture_output=True, check=True
    )
    assert result.stdout.decode().strip() == "([], [(2, [('x', False)])])"


def test_intake_report_lists_status_per_file(spark, tmp_path):
    miscased = [
        name.title() if name in ("PREFIXO", "MUNICIPIO") else name
        for name in COMMERCIAL.headers
    ]
    valid = build_workbook([COMMERCIAL.headers, ["PRI01"], ["PRI01"]])
    workbooks = [
        valid,
        build_workbook([COMMERCIAL.headers]),
        build_workbook([miscased[::-1], ["x"]]),
        None,
        valid[:200],
    ]
    csv_files = [
        HEADER + b"\na\na",
        HEADER,
        ";".join(miscased[::-1]).encode() + b"\nx",
        None,
        b"\xef\xbb\xbf\n\xff",
    ]
    for table_name, contents in (
        ("order_workbooks", workbooks),
        ("order_csv_files", csv_files),
    ):
        files = [
            (file_id, COMMERCIAL.name, content)
            for file_id, content in enumerate(contents)
        ] + [(5, "comercial", None)]
        write_deliveries(
            tmp_path,
            table_name,
            files + files[:1] if table_name == "order_csv_files" else files,
        )

    expected_results = [
        ("ok", None, 2),
        ("ok", None, 0),
        ("missing_columns", "PREFIXO,MUNICIPIO", 0),
        ("unreadable", None, 0),
        ("unreadable", None, 0),
        ("unknown_channel", None, 0),
    ]
    assert collect_sorted_rows(intake.file_intake_report(spark, str(tmp_path))) == [
        (
            file_format,
            file_id,
            2 if (file_format, file_id) == ("csv", 0) else 1,
            *expected,
        )
        for file_format in ("csv", "xlsx")
        for file_id, expected in enumerate(expected_results)
    ]


def test_intake_report_matches_ingested_row_counts(spark, medium_dir):
    report = intake.file_intake_report(spark, medium_dir).where(
        "file_format = 'xlsx' AND data_rows > 0"
    )
    ingested_counts = Counter(
        row.file_id for row in intake.ingest_workbooks(spark, medium_dir).collect()
    )
    assert (
        ingested_counts
        and dict(report.select("file_id", "data_rows").collect()) == ingested_counts
    )


@pytest.fixture(scope="module")
def sheet_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("sheets"), generate_spreadsheet_visits()
    )


@pytest.mark.parametrize(
    ("extension", "content"),
    [
        ("csv", HEADER + b"\nPRI01"),
        ("xlsx", build_workbook([COMMERCIAL.headers, ["PRI01"]])),
    ],
    ids=["csv", "xlsx"],
)
def test_intake_report_includes_all_files_in_single_format_directory(
    spark, tmp_path, extension, content
):
    (tmp_path / f"comercial_a.{extension}").write_bytes(content)
    (tmp_path / f"COMERCIAL março 100%.{extension.upper()}").write_bytes(content)
    (tmp_path / f"comercial vazio.{extension}").touch()
    report = intake.file_intake_report(spark, str(tmp_path)).select(
        "file_format", "status", "data_rows"
    )
    assert collect_sorted_rows(report) == [
        (extension, "ok", 1),
        (extension, "ok", 1),
        (extension, "unreadable", 0),
    ]


def test_empty_input_directory_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        intake.ingest_workbooks(spark, str(tmp_path))
